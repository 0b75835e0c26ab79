"""One-minute rollups of every stored series, for long-term queries.

Each (series, minute) row holds min, max, mean, n and last (value at the greatest ts). All five
aggregate map-side, so the busiest series is rolled up in parallel pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rootscope.functions.tags import tag_set_label
from rootscope.session import scratch_path
from rootscope.sources.points import STORED_POINTS_SQL, stored_points
from rootscope.sources.sinks import with_date, store_partitioned
from rootscope.sources.tables import read_table

ROLLUP_COLUMNS = ["measurement", "field", "tags", "minute", "min", "max", "mean", "n", "last"]

ROLLUP_TABLE = T.StructType([
    T.StructField("measurement", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("minute", T.TimestampType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("date", T.DateType()),
])


def rollup_minutes(stored: DataFrame) -> DataFrame:
    """Minute rows per series from stored points (ts, measurement, field, tags, value)."""
    rows = stored.select("measurement", "field", tag_set_label("tags").alias("tags"),
                         F.date_trunc("minute", "ts").alias("minute"), "ts", "value")
    return (rows.groupBy("measurement", "field", "tags", "minute")
                .agg(F.min("value").alias("min"), F.max("value").alias("max"),
                     F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"),
                     F.max_by("value", "ts").alias("last"))
                .select(*ROLLUP_COLUMNS))


def rollup_series(points: DataFrame) -> DataFrame:
    """Minute rollups of every stored series from raw points."""
    return rollup_minutes(stored_points(points))


def write_rollup(rollup: DataFrame, path: str) -> DataFrame:
    """Store rollups partitioned by date and measurement, replacing the partitions written."""
    return store_partitioned(with_date(rollup, "minute"), path, ["date", "measurement"]).drop("date")


def rollup_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the minute rollups of all stored points as a table, and return it."""
    return write_rollup(rollup_series(read_table(spark, source_dir, "metric_points")), scratch_path(spark, "rollup"))


# Reference SQL (DuckDB) for rollup_series.
ROLLUP_SERIES_SQL = f"""
WITH stored AS ({STORED_POINTS_SQL})
SELECT measurement, field,
       array_to_string(list_transform(tags, lambda t: coalesce(t.key, '') || ': ' || coalesce(t.value, '')), ', ') AS tags,
       date_trunc('minute', ts) AS minute, min(value) AS min, max(value) AS max,
       avg(value) AS mean, count(*) AS n, arg_max(value, ts) AS last
FROM stored GROUP BY 1, 2, 3, 4
"""
