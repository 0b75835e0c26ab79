"""Recomputing the features of single days from stored history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.operators.features import BACKFILL_FEATURES_SQL, FEATURE_COLUMNS, SERIES, windowed_features
from rootscope.operators.ingest import NORMALIZED_POINTS_SQL, normalize_points
from rootscope.plans.incremental import FEATURES_TABLE
from rootscope.session import cut_lineage, scratch_path
from rootscope.sources.history import PARTITIONS, day_with_context, store_history
from rootscope.sources.sinks import read_partitioned, replace_days, with_date
from rootscope.sources.tables import read_table


def repair_day(spark: SparkSession, table_root: str, day: date) -> DataFrame:
    """Recompute one day's features from the stored history and replace that day in table_root/features.

    The values are those that a backfill over the whole history gives. All old rows of the day go, and no
    other day is touched. Repairing every day, in any order, leaves the table of a whole backfill.
    Returns the day's rows as stored.
    """
    rows = day_with_context(spark, table_root, day).select(*SERIES, "tags", "ts", "value")
    features = windowed_features(rows, SERIES, "value", "value").select(*FEATURE_COLUMNS)
    path = f"{table_root}/features"
    # Stored first, since the plan reads the days that are in the table to find emptied partitions.
    of_day = cut_lineage(with_date(features).where(F.col("date") == F.lit(day)))
    replace_days(of_day, path, [day], PARTITIONS, FEATURES_TABLE)
    return read_partitioned(spark, path, FEATURES_TABLE).where(F.col("date") == F.lit(day)).drop("date")


def feature_backfill_by_day_job(spark: SparkSession, source_dir: str, day: date = date(2025, 5, 3)) -> DataFrame:
    """Store the history before the span, then repair one of its days after late points arrived."""
    root = scratch_path(spark, "history")
    history, catalog = (read_table(spark, source_dir, name) for name in ("metric_history", "metric_catalog"))
    store_history(normalize_points(history, catalog), root)
    return repair_day(spark, root, day)


# Reference SQL (DuckDB) for the default day: the backfill over the whole history, cut to the day.
HISTORY_POINTS_SQL = NORMALIZED_POINTS_SQL.replace("FROM metric_points p", "FROM metric_history p")
FEATURE_BACKFILL_BY_DAY_SQL = f"""
WITH normalized_points AS ({HISTORY_POINTS_SQL}), features AS ({BACKFILL_FEATURES_SQL})
SELECT * FROM features WHERE ts >= TIMESTAMP '2025-05-03' AND ts < TIMESTAMP '2025-05-04'
"""
