"""Which metrics keep turning anomalous before alerts.

A metric precedes an alert at T if one of its series is anomalous from 45 minutes before T up to, but not
at, T. Only the earliest such time counts, so alerts are not joined with every anomaly: for the hour in
which an alert's window begins, one ordered pass over anomalies and windows finds each window's first
anomaly, and for the hour after it the hour's first anomaly is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rootscope.functions.timefmt import seconds_between
from rootscope.operators.reports import BEFORE, anomalous

METRIC = ["measurement", "field"]


def recurring_causes(alerts: DataFrame, scores: DataFrame) -> DataFrame:
    """Per threshold and metric, how many of the threshold's alerts the metric precedes, and how early.

    alerts: threshold_id and triggered, one row per alert. scores: measurement, field, ts and error. Columns:
    n_alerts, all of the threshold's; n_preceded, share of them, and mean_lead_seconds and
    max_lead_seconds from the earliest anomaly to the alert. Metrics that precede none are left out.
    """
    hour = lambda ts: F.date_trunc("hour", ts)
    times = scores.where(anomalous()).select(*METRIC, "ts").distinct().withColumn("hour", hour("ts"))
    first = times.groupBy(*METRIC, "hour").agg(F.min("ts").alias("first_of_hour"))
    begins = alerts.select(F.col("triggered").alias("t"), (F.col("triggered") - F.expr(BEFORE)).alias("ts")).distinct()
    windows = begins.withColumn("hour", hour("ts"))

    onward = Window.partitionBy(*METRIC, "hour").orderBy("ts").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    asked = first.select(*METRIC, "hour").join(windows, "hour").select(*METRIC, "hour", "ts", "t")
    both = times.withColumn("t", F.lit(None).cast("timestamp")).select(asked.columns).unionByName(asked)
    same_hour = (both.withColumn("first", F.min(F.when(F.col("t").isNull(), F.col("ts"))).over(onward))
                 .where(F.col("t").isNotNull()).select(*METRIC, "t", "first"))
    next_hour = (windows.select("t", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"))
                 .join(first, "hour").select(*METRIC, "t", F.col("first_of_hour").alias("first")))
    earliest = (same_hour.unionByName(next_hour).where(F.col("first") < F.col("t"))
                .groupBy(*METRIC, "t").agg(F.min("first").alias("first")))

    lead = seconds_between(F.col("triggered"), F.col("first"))
    totals = alerts.groupBy("threshold_id").agg(F.count("*").alias("n_alerts"))
    found = (alerts.join(earliest, alerts["triggered"] == earliest["t"]).groupBy("threshold_id", *METRIC)
             .agg(F.count("*").alias("n_preceded"), F.avg(lead).alias("mean_lead_seconds"), F.max(lead).alias("max_lead_seconds")))
    return found.join(totals, "threshold_id").select(
        "threshold_id", *METRIC, "n_alerts", "n_preceded", (F.col("n_preceded") / F.col("n_alerts")).alias("share"),
        "mean_lead_seconds", "max_lead_seconds")
