"""Alerts on watched metrics that depart from what their models expect, without bounds set by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rootscope.operators.alerts import alerts_with_resolutions
from rootscope.operators.reports import anomalous
from rootscope.session import cut_lineage
from rootscope.sources.sinks import store_partitioned, with_date

METRIC = ["measurement", "field"]
COLUMNS = ["metric_id", "triggered", "resolved", "rank", "measurement", "field", "score", "onset"]


def anomaly_alerts(scores: DataFrame, watched: DataFrame, thresholds: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Per watched metric: an alert at its first anomaly, and at the first one after each alert's resolution.

    A resolution of any of the metric's thresholds closes its open alert. Columns: metric_id, triggered,
    resolved (null while open).
    """
    metrics = watched.select(F.col("id").alias("threshold_id"), F.col("measurement_name").alias("measurement"),
                             F.col("value_field").alias("field"))
    # One time per metric, however many of its series are anomalous then.
    times = scores.where(anomalous()).select(*METRIC, F.col("ts").alias("sample_time")).distinct()
    breaches = times.join(metrics, METRIC).select("threshold_id", "sample_time", F.lit(None).cast("double").alias("value"),
                                                  F.lit(1).cast("long").alias("run_length"))
    closed = (resolutions.join(thresholds.select(F.col("id").alias("threshold_id"), "metric_id"), "threshold_id")
              .select(F.col("metric_id").alias("threshold_id"), "resolved").distinct())
    return (alerts_with_resolutions(breaches, closed)
            .select(F.col("threshold_id").alias("metric_id"), "triggered", "resolved"))


def root_causes_at(scores: DataFrame, times: DataFrame, k: int = 10) -> DataFrame:
    """For each t in times, the k metrics most anomalous in the hour up to it, recent anomalies weighted more.

    Columns: t, rank, measurement, field, score, onset (the metric's first anomaly in that hour).
    """
    hour = lambda ts: F.date_trunc("hour", ts)
    # Summed over a metric's series first, so that times meet one row per metric and ts.
    weights = (scores.where(anomalous()).groupBy(*METRIC, "ts").agg(F.sum(F.least(F.abs("error"), F.lit(1e12))).alias("weight"))
               .withColumn("hour", hour("ts")))
    start = F.col("t") - F.expr("INTERVAL 1 HOUR")
    asked = times.select("t", F.explode(F.array(hour(start), hour("t"))).alias("hour"))
    age = (F.unix_micros("t") - F.unix_micros("ts")) / 1e6
    found = (weights.join(asked, "hour").where((F.col("ts") > start) & (F.col("ts") <= F.col("t"))).groupBy("t", *METRIC)
             .agg(F.sum(F.col("weight") * (1 - age / 3600)).alias("score"), F.min("ts").alias("onset")))
    rank = F.row_number().over(Window.partitionBy("t").orderBy(F.desc("score"), *METRIC))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("t", "rank", *METRIC, "score", "onset")


def alert_on_anomalies(scores: DataFrame, watched: DataFrame, thresholds: DataFrame, resolutions: DataFrame,
                       path: str) -> DataFrame:
    """Store every alert with its ranked causes, one row each, and return the table's rows.

    The table is partitioned by the alerts' days. A rerun replaces the days it finds alerts on, so none is
    stored twice, and later resolutions show.
    """
    alerts = cut_lineage(anomaly_alerts(scores, watched, thresholds, resolutions))
    causes = root_causes_at(scores, alerts.select(F.col("triggered").alias("t")).distinct())
    rows = alerts.join(causes, alerts["triggered"] == causes["t"]).select(*COLUMNS)
    return store_partitioned(with_date(rows, "triggered"), path, ["date"]).select(*COLUMNS)
