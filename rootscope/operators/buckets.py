"""Dashboard panels: per-bucket aggregates of one metric, optionally split by a tag.

Points are stored points (usable values, copies folded). A bucket is the start of the
step-second interval holding ts, aligned to the Unix epoch; points with start ≤ ts < end count.
The time filter is applied to raw rows before the fold (ts is part of the point key), so it
reaches the Parquet scan together with the measurement and field filters.

Sums, means, minima and maxima aggregate map-side. Exact medians use the banded rank search in
functions.quantiles, so a busy bucket is never sorted whole in one task. Approximate medians use
percentile_approx, whose sketches merge map-side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.functions.joins import broadcast_if_small
from rootscope.functions.quantiles import exact_median
from rootscope.functions.tags import tag_value
from rootscope.sources.points import (STORED_POINTS_SQL, HOUR_SPAN_SQL, fold_copies,
                                      hour_span, usable_value)
from rootscope.sources.tables import read_table


def _in_range(points: DataFrame, start, end) -> DataFrame:
    return points.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))


def _stored(points: DataFrame, measurement: str, field: str, start, end) -> DataFrame:
    raw = points.where((F.col("measurement") == F.lit(measurement))
                       & (F.col("field") == F.lit(field)))
    return fold_copies(_in_range(raw, start, end).where(usable_value("value")))


def bucket_start(ts: Column, step: Column | int) -> Column:
    """Epoch-aligned bucket start; step may be a column so panels with different steps share a plan."""
    step_us = (F.lit(step) if isinstance(step, int) else step).cast("long") * F.lit(1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step_us))


def bucket_summary(points: DataFrame, measurement: str, field: str, start, end,
                   step: int) -> DataFrame:
    """Minimum, mean, maximum and count per bucket across all series of the metric."""
    stored = _stored(points, measurement, field, start, end)
    return (stored.groupBy(bucket_start(F.col("ts"), step).alias("bucket"))
                  .agg(F.min("value").alias("min"), F.avg("value").alias("mean"),
                       F.max("value").alias("max"), F.count(F.lit(1)).alias("n")))


def _tagged(points: DataFrame, measurement: str, field: str, start, end, step: int,
            tag_key: str) -> DataFrame:
    stored = _stored(points, measurement, field, start, end)
    return stored.select(bucket_start(F.col("ts"), step).alias("bucket"),
                         tag_value(F.col("tags"), tag_key).alias("tag_value"), "value")


def bucket_by_tag(points: DataFrame, measurement: str, field: str, start, end, step: int,
                  tag_key: str, agg: str) -> DataFrame:
    """agg ('mean', 'sum' or 'median') and n per (bucket, value of tag_key); null tags group together."""
    tagged = _tagged(points, measurement, field, start, end, step, tag_key)
    if agg == "median":
        return exact_median(tagged, ["bucket", "tag_value"], "value", "median") \
            .select("bucket", "tag_value", "median", "n")
    fn = {"mean": F.avg, "sum": F.sum}[agg]
    return (tagged.groupBy("bucket", "tag_value")
                  .agg(fn("value").alias(agg), F.count(F.lit(1)).alias("n")))


def approx_median_by_tag(points: DataFrame, measurement: str, field: str, start, end,
                         step: int, tag_key: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median (rank error about n/accuracy) and exact n per (bucket, tag value)."""
    tagged = _tagged(points, measurement, field, start, end, step, tag_key)
    return (tagged.groupBy("bucket", "tag_value")
                  .agg(F.percentile_approx("value", 0.5, accuracy).alias("median"),
                       F.count(F.lit(1)).alias("n")))


def _null_safe_tag(df: DataFrame) -> DataFrame:
    """Join columns that let a null tag value match itself in an equi-join."""
    return df.withColumns({"_tv": F.coalesce(F.col("tag_value"), F.lit("")),
                           "_tz": F.col("tag_value").isNull()})


def _bucket_grid(seen: DataFrame, start, end, step: Column | int) -> DataFrame:
    """Every bucket from start's bucket up to end for each (…, tag_value) row of seen."""
    step_col = F.lit(step) if isinstance(step, int) else step
    first = bucket_start(F.lit(start).cast("timestamp"), step_col)
    last = F.lit(end).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
    return seen.withColumn("bucket", F.explode(F.sequence(
        first, last, F.make_dt_interval(secs=step_col))))


def fill_empty_buckets(points: DataFrame, measurement: str, field: str, start, end, step: int,
                       tag_key: str) -> DataFrame:
    """Bucket means per tag value with every bucket from start's bucket to end, empty ones null."""
    means = _null_safe_tag(bucket_by_tag(points, measurement, field, start, end, step, tag_key,
                                         "mean"))
    grid = _bucket_grid(means.select("tag_value", "_tv", "_tz").distinct(), start, end, step)
    values = means.drop("tag_value")
    return (grid.join(values, ["bucket", "_tv", "_tz"], "left")
                .select("bucket", "tag_value", "mean",
                        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")))


PANEL_COLUMNS = ["panel_id", "measurement", "field", "agg", "tag_key", "step", "fill"]


def dashboard_panels(points: DataFrame, panels: DataFrame, start, end) -> DataFrame:
    """Every panel of a dashboard in one job.

    panels: panel_id, measurement, field, agg (min, mean, max, sum, median), tag_key (or null),
    step (seconds), fill ('null' or 'none'). Raw rows are read once for all panel metrics.
    """
    panels = broadcast_if_small(panels.select(*PANEL_COLUMNS))
    metrics = panels.select("measurement", "field").distinct()
    raw = _in_range(points, start, end).where(usable_value("value"))
    # metrics has no more rows than the size-checked panel list.
    raw = raw.join(F.broadcast(metrics), ["measurement", "field"], "left_semi")
    stored = fold_copies(raw)
    rows = stored.join(panels, ["measurement", "field"], "inner").select(
        "panel_id", "agg", "fill", "step",
        bucket_start(F.col("ts"), F.col("step")).alias("bucket"),
        F.when(F.col("tag_key").isNotNull(), tag_value(F.col("tags"), F.col("tag_key")))
         .alias("tag_value"),
        "value")
    group = ["panel_id", "bucket", "tag_value"]
    simple = (rows.where(F.col("agg") != "median")
                  .groupBy(*group, "agg")
                  .agg(F.min("value").alias("_min"), F.avg("value").alias("_mean"),
                       F.max("value").alias("_max"), F.sum("value").alias("_sum"),
                       F.count(F.lit(1)).alias("n"))
                  .select(*group,
                          F.when(F.col("agg") == "min", F.col("_min"))
                           .when(F.col("agg") == "mean", F.col("_mean"))
                           .when(F.col("agg") == "max", F.col("_max"))
                           .when(F.col("agg") == "sum", F.col("_sum")).alias("value"),
                          "n"))
    medians = exact_median(rows.where(F.col("agg") == "median").select(*group, "value"),
                           group, "value", "value").select(*group, "value", "n")
    values = _null_safe_tag(simple.unionByName(medians))
    filled_panels = panels.where(F.col("fill") == "null").select("panel_id", "step")
    seen = (values.select("panel_id", "tag_value", "_tv", "_tz").distinct()
                  .join(filled_panels, "panel_id"))
    grid = _bucket_grid(seen, start, end, F.col("step")).drop("step")
    empty = (grid.join(values.select("panel_id", "bucket", "_tv", "_tz"),
                       ["panel_id", "bucket", "_tv", "_tz"], "left_anti")
                 .select("panel_id", "bucket", "tag_value",
                         F.lit(None).cast("double").alias("value"),
                         F.lit(0).cast("long").alias("n")))
    return values.drop("_tv", "_tz").unionByName(empty)


# Default panels of the jobs below: a host and request dashboard.
SUMMARY_METRIC = ("cpu", "usage_user")
MEAN_BY_TAG = ("cpu", "usage_user", "host")
SUM_BY_TAG = ("nginx", "requests", "host")
MEDIAN_BY_TAG = ("rails.controller", "value", "server")
FILL_BY_TAG = ("mem", "used_percent", "host")
APPROX_MEDIAN_BY_TAG = ("rails.controller", "value", "method")
STEP_SECONDS = 60
APPROX_STEP_SECONDS = 300


def _job_inputs(spark: SparkSession, source_dir: str, start, end):
    points = read_table(spark, source_dir, "metric_points")
    if start is None or end is None:
        span_start, span_end = hour_span(points)
        start = span_start if start is None else start
        end = span_end if end is None else end
    return points, start, end


def bucket_summary_job(spark: SparkSession, source_dir: str, measurement: str = SUMMARY_METRIC[0],
                       field: str = SUMMARY_METRIC[1], start: datetime | None = None,
                       end: datetime | None = None, step: int = STEP_SECONDS) -> DataFrame:
    """Min, mean and max of one metric per minute over the whole stored span by default."""
    points, start, end = _job_inputs(spark, source_dir, start, end)
    return bucket_summary(points, measurement, field, start, end, step)


def bucket_mean_by_tag_job(spark: SparkSession, source_dir: str,
                           measurement: str = MEAN_BY_TAG[0], field: str = MEAN_BY_TAG[1],
                           tag_key: str = MEAN_BY_TAG[2], start=None, end=None,
                           step: int = STEP_SECONDS) -> DataFrame:
    """Mean per minute and host (by default) of CPU user time."""
    points, start, end = _job_inputs(spark, source_dir, start, end)
    return bucket_by_tag(points, measurement, field, start, end, step, tag_key, "mean")


def bucket_sum_by_tag_job(spark: SparkSession, source_dir: str,
                          measurement: str = SUM_BY_TAG[0], field: str = SUM_BY_TAG[1],
                          tag_key: str = SUM_BY_TAG[2], start=None, end=None,
                          step: int = STEP_SECONDS) -> DataFrame:
    """Sum per minute and host of the request counter, summed as stored."""
    points, start, end = _job_inputs(spark, source_dir, start, end)
    return bucket_by_tag(points, measurement, field, start, end, step, tag_key, "sum")


def bucket_median_by_tag_job(spark: SparkSession, source_dir: str,
                             measurement: str = MEDIAN_BY_TAG[0], field: str = MEDIAN_BY_TAG[1],
                             tag_key: str = MEDIAN_BY_TAG[2], start=None, end=None,
                             step: int = STEP_SECONDS) -> DataFrame:
    """Exact median request time per minute and server."""
    points, start, end = _job_inputs(spark, source_dir, start, end)
    return bucket_by_tag(points, measurement, field, start, end, step, tag_key, "median")


def fill_empty_buckets_job(spark: SparkSession, source_dir: str,
                           measurement: str = FILL_BY_TAG[0], field: str = FILL_BY_TAG[1],
                           tag_key: str = FILL_BY_TAG[2], start=None, end=None,
                           step: int = STEP_SECONDS) -> DataFrame:
    """Memory use per minute and host, with missing collections shown as empty buckets."""
    points, start, end = _job_inputs(spark, source_dir, start, end)
    return fill_empty_buckets(points, measurement, field, start, end, step, tag_key)


def approx_bucket_median_by_tag_job(spark: SparkSession, source_dir: str,
                                    measurement: str = APPROX_MEDIAN_BY_TAG[0],
                                    field: str = APPROX_MEDIAN_BY_TAG[1],
                                    tag_key: str = APPROX_MEDIAN_BY_TAG[2], start=None, end=None,
                                    step: int = APPROX_STEP_SECONDS) -> DataFrame:
    """Approximate median request time per five minutes and controller method."""
    points, start, end = _job_inputs(spark, source_dir, start, end)
    return approx_median_by_tag(points, measurement, field, start, end, step, tag_key)


def _bucket_sql(step: int) -> str:
    return f"make_timestamp((epoch_us(ts) // {step * 1_000_000}) * {step * 1_000_000})"


def _tag_sql(key: str) -> str:
    return f"list_filter(tags, lambda x: x.key = '{key}')[1].value"


_SPAN = f"span AS ({HOUR_SPAN_SQL})"
_STORED = f"stored AS ({STORED_POINTS_SQL})"


def _metric_rows(measurement: str, field: str) -> str:
    return (f"SELECT s.* FROM stored s, span WHERE s.measurement = '{measurement}' "
            f"AND s.field = '{field}' AND s.ts >= span.span_start AND s.ts < span.span_end")


# Reference SQL (DuckDB) for each default panel.
BUCKET_SUMMARY_SQL = f"""
WITH {_SPAN}, {_STORED}, m AS ({_metric_rows(*SUMMARY_METRIC)})
SELECT {_bucket_sql(STEP_SECONDS)} AS bucket, min(value) AS min, avg(value) AS mean,
       max(value) AS max, count(*) AS n
FROM m GROUP BY 1
"""

BUCKET_MEAN_BY_TAG_SQL = f"""
WITH {_SPAN}, {_STORED}, m AS ({_metric_rows(*MEAN_BY_TAG[:2])})
SELECT {_bucket_sql(STEP_SECONDS)} AS bucket, {_tag_sql(MEAN_BY_TAG[2])} AS tag_value,
       avg(value) AS mean, count(*) AS n
FROM m GROUP BY 1, 2
"""

BUCKET_SUM_BY_TAG_SQL = f"""
WITH {_SPAN}, {_STORED}, m AS ({_metric_rows(*SUM_BY_TAG[:2])})
SELECT {_bucket_sql(STEP_SECONDS)} AS bucket, {_tag_sql(SUM_BY_TAG[2])} AS tag_value,
       sum(value) AS sum, count(*) AS n
FROM m GROUP BY 1, 2
"""

BUCKET_MEDIAN_BY_TAG_SQL = f"""
WITH {_SPAN}, {_STORED}, m AS ({_metric_rows(*MEDIAN_BY_TAG[:2])})
SELECT {_bucket_sql(STEP_SECONDS)} AS bucket, {_tag_sql(MEDIAN_BY_TAG[2])} AS tag_value,
       median(value) AS median, count(*) AS n
FROM m GROUP BY 1, 2
"""

FILL_EMPTY_BUCKETS_SQL = f"""
WITH {_SPAN}, {_STORED}, m AS ({_metric_rows(*FILL_BY_TAG[:2])}),
means AS (
  SELECT {_bucket_sql(STEP_SECONDS)} AS bucket, {_tag_sql(FILL_BY_TAG[2])} AS tag_value,
         avg(value) AS mean, count(*) AS n
  FROM m GROUP BY 1, 2
), grid AS (
  SELECT t.tag_value, unnest(generate_series(
           make_timestamp((epoch_us(span.span_start) // {STEP_SECONDS * 1_000_000}) * {STEP_SECONDS * 1_000_000}),
           span.span_end - INTERVAL 1 MICROSECOND, INTERVAL {STEP_SECONDS} SECOND)) AS bucket
  FROM (SELECT DISTINCT tag_value FROM means) t, span
)
SELECT g.bucket, g.tag_value, m.mean, coalesce(m.n, 0) AS n
FROM grid g LEFT JOIN means m ON g.bucket = m.bucket AND g.tag_value IS NOT DISTINCT FROM m.tag_value
"""
