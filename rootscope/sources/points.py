"""Raw metric points and the 'stored points' view used by dashboards and alerting.

A raw point is identified by (ts, measurement, field, tag set). The same point can arrive more
than once: exact copies, resends with a later ingested_at, and corrections. Stored points keep
rows with a usable value and fold each point's copies into one, the latest ingested_at winning
and then the larger value. The fold is a hash aggregation keyed by the point, so copies are
combined map-side before the shuffle and no single series lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootscope.functions.tags import canonical_tags

POINT_KEY = ["ts", "measurement", "field", "tags"]


def usable_value(value: Column | str = "value") -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.isNotNull() & ~F.isnan(col)


def with_canonical_tags(points: DataFrame) -> DataFrame:
    return points.withColumn("tags", canonical_tags("tags"))


def latest_copy(value: str = "value") -> Column:
    """The value of the copy with the latest ingested_at, then the larger value."""
    return F.max_by(F.col(value), F.struct(F.col("ingested_at"), F.col(value)))


def fold_copies(rows: DataFrame) -> DataFrame:
    """One row per raw point from usable rows: the latest copy's value and arrival time.

    Rows are hash-partitioned on (measurement, field, ts), part of the point key, so the fold
    needs no further shuffle and the tag canonicalisation runs after the shuffle, in parallel.
    """
    shuffled = rows.repartition("measurement", "field", "ts")
    return (with_canonical_tags(shuffled).groupBy(*POINT_KEY)
            .agg(latest_copy().alias("value"), F.max("ingested_at").alias("ingested_at")))


def stored_points(points: DataFrame, measurement: str | None = None,
                  field: str | None = None) -> DataFrame:
    """Usable, de-duplicated points: ts, measurement, field, tags (canonical), value, ingested_at.

    Optional measurement and field filters are applied before the fold, so they reach the scan.
    """
    df = points
    if measurement is not None:
        df = df.where(F.col("measurement") == F.lit(measurement))
    if field is not None:
        df = df.where(F.col("field") == F.lit(field))
    return fold_copies(df.where(usable_value("value")))


def hour_span(points: DataFrame) -> tuple:
    """[first hour, hour after the last) of the points' timestamps, as Python datetimes.

    A single aggregate row reaches the driver; used to default a time range to the whole data.
    """
    row = points.agg(F.date_trunc("hour", F.min("ts")).alias("start"),
                     (F.date_trunc("hour", F.max("ts")) + F.expr("INTERVAL 1 HOUR")).alias("end")
                     ).first()
    return row["start"], row["end"]


def latest_ingest(points: DataFrame):
    """The newest ingested_at, the store's own notion of 'now'."""
    return points.agg(F.max("ingested_at").alias("t")).first()["t"]


# Reference SQL (DuckDB) for stored points over the metric_points view.
STORED_POINTS_SQL = """
SELECT ts, measurement, field, list_sort(tags) AS tags,
       arg_max(value, struct_pack(a := ingested_at, b := value)) AS value,
       max(ingested_at) AS ingested_at
FROM metric_points
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY ts, measurement, field, list_sort(tags)
"""

# DuckDB form of hour_span over metric_points.
HOUR_SPAN_SQL = """
SELECT date_trunc('hour', min(ts)) AS span_start,
       date_trunc('hour', max(ts)) + INTERVAL 1 HOUR AS span_end
FROM metric_points
"""
