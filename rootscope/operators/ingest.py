"""Normalization of raw points into tracked series.

Raw rows of catalog metrics are validated (a null or NaN value goes to quarantine), copies of
one raw point are folded (latest ingested_at, then larger value), and each point is mapped to
its series: the values of the metric's declared tag keys in catalog order. Several raw points
can map to one (series, ts) when the collector tags more finely than the catalog declares; they
are averaged, and n_points says how many there were.

Tags are worked out once for each different tag array, not for each row. Rows then carry the numbers of
their series and tag set, and both folds run on these numbers after a single shuffle on (series, ts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rootscope.functions.joins import broadcast_if_small
from rootscope.functions.tags import (canonical_tags, declared_label, declared_values,
                                      series_key)
from rootscope.session import cut_lineage, scratch_path
from rootscope.sources.catalog import tracked_metrics
from rootscope.sources.points import latest_copy, usable_value
from rootscope.sources.sinks import append_new, read_partitioned, upsert, with_date
from rootscope.sources.tables import read_table

SERIES = ["measurement", "field", "series_key"]
POINT_COLUMNS = ["measurement", "field", "series_key", "tags", "ts", "value", "n_points"]

POINTS_TABLE = T.StructType([
    T.StructField("measurement", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("series_key", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("date", T.DateType()),
])


def tracked_rows(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw rows of catalog metrics, with the metric's declared tag keys attached."""
    metrics = broadcast_if_small(tracked_metrics(catalog).select("measurement", "field", "tag_keys"))
    return points.join(metrics, ["measurement", "field"], "inner")


def quarantine(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of tracked metrics whose value is null or NaN, with the reason."""
    rows = tracked_rows(points, catalog).drop("tag_keys")
    return (rows.where(~usable_value("value"))
                .withColumn("reason", F.when(F.col("value").isNull(), F.lit("null value"))
                                       .otherwise(F.lit("NaN value"))))


def series_rows(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Usable raw rows of tracked metrics with their series.

    Columns: ts, measurement, field, value, ingested_at, tag_set, series_key, tags.
    """
    # (measurement, field, ts) is part of the keys of raw and of normalized points, so one shuffle on it
    # serves both folds, and the per-row tag work below runs after the shuffle, spread over its partitions.
    rows = (tracked_rows(points, catalog).where(usable_value("value"))
            .repartition("measurement", "field", "ts"))
    tags = canonical_tags("tags")
    values = declared_values(tags, F.col("tag_keys"))
    return rows.select(
        "ts", "measurement", "field", "value", "ingested_at",
        tags.alias("tag_set"),
        series_key(values).alias("series_key"),
        declared_label(F.col("tag_keys"), values).alias("tags"))


def numbered_series(rows: DataFrame) -> DataFrame:
    """The different tags of tracked rows, each with the numbers of its tag set and of its series.

    rows: measurement, field, tags and tag_keys. Columns: measurement, field, raw_tags, tag_set_no, series_no,
    leads (true for one row of each series), series_key, tags.
    """
    tags = canonical_tags("raw_tags")
    values = declared_values(tags, F.col("tag_keys"))
    found = rows.select("measurement", "field", F.col("tags").alias("raw_tags"), "tag_keys").distinct()
    # Stored before they are used, as the numbers would change if a task ran again.
    stored = cut_lineage(found.select(
        "measurement", "field", "raw_tags", tags.alias("tag_set"), series_key(values).alias("series_key"),
        declared_label(F.col("tag_keys"), values).alias("tags"), F.monotonically_increasing_id().alias("no")))

    def first_of(column: str) -> Column:
        return F.min("no").over(Window.partitionBy("measurement", "field", column))

    numbered = stored.withColumns({"tag_set_no": first_of("tag_set"), "series_no": first_of("series_key")})
    return cut_lineage(numbered.withColumn("leads", F.col("no") == F.col("series_no")).drop("no", "tag_set"))


def normalize_points(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (measurement, field, series_key, ts) of tracked metrics.

    Columns: measurement, field, series_key, tags, ts, value (mean of the raw points mapped
    here), n_points.
    """
    usable = tracked_rows(points, catalog).where(usable_value("value"))
    series = numbered_series(usable)
    known = broadcast_if_small(series.select(F.col("measurement").alias("_m"), F.col("field").alias("_f"), "raw_tags",
                                             "tag_set_no", "series_no"))
    # Only numbers are shuffled and folded, so the folds can hash them in little memory.
    rows = (usable.join(known, (F.col("measurement") == F.col("_m")) & (F.col("field") == F.col("_f"))
                        & F.col("tags").eqNullSafe(F.col("raw_tags")))
                  .select("series_no", "tag_set_no", "ts", "value",
                          F.coalesce(F.unix_micros("ingested_at"), F.lit(-2 ** 63)).alias("arrived"))
                  .repartition("series_no", "ts"))
    point = ["series_no", "ts", "tag_set_no"]
    latest = (rows.groupBy(*point, "arrived").agg(F.max("value").alias("value"))
                  .groupBy(*point).agg(F.max_by("value", "arrived").alias("value")))
    means = latest.groupBy("series_no", "ts").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_points"))
    names = broadcast_if_small(series.where("leads").select("series_no", "measurement", "field", "series_key", "tags"))
    return means.join(names, "series_no").select(*POINT_COLUMNS)


def ingest_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized points of every tracked metric from the stored raw points and catalog."""
    points = read_table(spark, source_dir, "metric_points")
    catalog = read_table(spark, source_dir, "metric_catalog")
    return normalize_points(points, catalog)


def run_ingest(spark: SparkSession, points: DataFrame, catalog: DataFrame,
               table_root: str) -> DataFrame:
    """Validate, quarantine and upsert normalized points under table_root.

    Writes table_root/quarantine (rows not there yet, partitioned by date and measurement) and upserts
    table_root/points (partitioned by date and measurement). Rerunning with the same rows or
    a superset leaves one row per key. Returns the points table as stored.
    """
    bad = with_date(quarantine(points, catalog))
    append_new(bad, f"{table_root}/quarantine", ["date", "measurement"])
    normalized = with_date(normalize_points(points, catalog))
    upsert(spark, normalized, f"{table_root}/points", SERIES + ["ts"],
           ["date", "measurement"], POINTS_TABLE)
    return read_partitioned(spark, f"{table_root}/points", POINTS_TABLE)


def ingest_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the stored raw points into new tables, and return the points table."""
    points, catalog = (read_table(spark, source_dir, name) for name in ("metric_points", "metric_catalog"))
    return run_ingest(spark, points, catalog, scratch_path(spark, "ingest")).select(*POINT_COLUMNS)


# Reference SQL (DuckDB dialect) for the normalized points, used by the tests as an
# independent statement of the same rules over the metric_points and metric_catalog views.
NORMALIZED_POINTS_SQL = """
WITH entry_index AS (
  SELECT source_id, measurements, unnest(generate_series(1, len(measurements))) AS i
  FROM metric_catalog
), entries AS (
  SELECT source_id, i - 1 AS pos, measurements[i].name AS measurement,
         measurements[i].value_field AS field,
         coalesce(measurements[i].partitions, []::VARCHAR[]) AS tag_keys
  FROM entry_index
), tracked AS (
  SELECT measurement, field, arg_min(tag_keys, source_id * 1000000 + pos) AS tag_keys
  FROM entries WHERE measurement IS NOT NULL AND field IS NOT NULL
  GROUP BY measurement, field
), raw AS (
  SELECT p.ts, p.measurement, p.field, p.value, p.ingested_at, list_sort(p.tags) AS tag_set,
         t.tag_keys
  FROM metric_points p JOIN tracked t ON p.measurement = t.measurement AND p.field = t.field
  WHERE p.value IS NOT NULL AND NOT isnan(p.value)
), keyed AS (
  SELECT *, list_transform(tag_keys,
              lambda k: coalesce(list_filter(tag_set, lambda x: x.key = k)[1].value, '')) AS vals
  FROM raw
), labelled AS (
  SELECT *, CAST(to_json(vals) AS VARCHAR) AS series_key,
         array_to_string(list_transform(generate_series(1, len(tag_keys)),
                                        lambda j: tag_keys[j] || ': ' || vals[j]), ', ') AS tags
  FROM keyed
), folded AS (
  SELECT measurement, field, series_key, tags, ts, tag_set,
         arg_max(value, struct_pack(a := ingested_at, b := value)) AS value
  FROM labelled
  GROUP BY measurement, field, series_key, tags, ts, tag_set
)
SELECT measurement, field, series_key, tags, ts, avg(value) AS value, count(*) AS n_points
FROM folded
GROUP BY measurement, field, series_key, tags, ts
"""


def quarantine_summary(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per tracked measurement, field and hour: rows quarantined for a null or a NaN value."""
    bad = quarantine(points, catalog)
    return (bad.groupBy("measurement", "field", F.date_trunc("hour", "ts").alias("hour"))
               .agg(F.sum(F.when(F.col("reason") == "null value", 1).otherwise(0)).cast("long")
                     .alias("n_null"),
                    F.sum(F.when(F.col("reason") == "NaN value", 1).otherwise(0)).cast("long")
                     .alias("n_nan"),
                    F.count(F.lit(1)).alias("n_rows")))


def quarantine_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows of every tracked metric, counted per hour and reason."""
    return quarantine_summary(read_table(spark, source_dir, "metric_points"),
                              read_table(spark, source_dir, "metric_catalog"))


# Reference SQL (DuckDB) for quarantine_summary.
QUARANTINE_SUMMARY_SQL = """
WITH tracked AS (
  SELECT DISTINCT m.name AS measurement, m.value_field AS field
  FROM (SELECT unnest(measurements) AS m FROM metric_catalog)
  WHERE m.name IS NOT NULL AND m.value_field IS NOT NULL
)
SELECT p.measurement, p.field, date_trunc('hour', p.ts) AS hour,
       count(*) FILTER (WHERE p.value IS NULL) AS n_null,
       count(*) FILTER (WHERE p.value IS NOT NULL AND isnan(p.value)) AS n_nan,
       count(*) AS n_rows
FROM metric_points p JOIN tracked t ON t.measurement = p.measurement AND t.field = p.field
WHERE p.value IS NULL OR isnan(p.value)
GROUP BY 1, 2, 3
"""
