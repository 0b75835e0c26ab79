"""The metric catalog: which (measurement, field) pairs are tracked and how they split into series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One row per catalog entry: source_id, position in its list, measurement, field, tag keys."""
    return (catalog
            .select("source_id", F.posexplode("measurements").alias("pos", "m"))
            .select("source_id", "pos",
                    F.col("m.name").alias("measurement"),
                    F.col("m.value_field").alias("field"),
                    F.coalesce(F.col("m.partitions"), F.array().cast("array<string>"))
                     .alias("tag_keys")))


def tracked_metrics(catalog: DataFrame) -> DataFrame:
    """One row per distinct (measurement, field) in the catalog.

    tag_keys come from the entry with the smallest source_id, first in list order; sources
    lists the distinct source ids that name the metric; n_entries counts every entry.
    """
    entries = catalog_entries(catalog).where(
        F.col("measurement").isNotNull() & F.col("field").isNotNull())
    return (entries.groupBy("measurement", "field")
            .agg(F.min_by("tag_keys", F.struct("source_id", "pos")).alias("tag_keys"),
                 F.array_sort(F.collect_set("source_id")).alias("sources"),
                 F.count(F.lit(1)).alias("n_entries")))
