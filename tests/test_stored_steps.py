"""Jobs that keep tables: what they store, and that a rerun adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rootscope.operators.ingest import run_ingest
from rootscope.operators.scoring import score
from rootscope.session import scratch_path
from rootscope.sources.exports import flatten_exports
from rootscope.sources.sinks import write_partitioned
from rootscope.sources.tables import SERIES_EXPORTS, read_table


def test_repeated_ingest_leaves_one_copy(spark, small_dir):
    root = scratch_path(spark, "ingest-test")
    points, catalog = (read_table(spark, small_dir, n) for n in ("metric_points", "metric_catalog"))
    sizes = []
    for _ in range(2):
        stored = run_ingest(spark, points, catalog, root).count()
        sizes.append((stored, spark.read.parquet(f"{root}/quarantine").count()))
    assert sizes[0] == sizes[1] and min(sizes[0]) > 0


def test_large_partitions_use_several_tasks(spark):
    """One busy partition value must not become one file."""
    path = scratch_path(spark, "rebalance-test")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select("id", F.lit("busy").alias("measurement"))
        write_partitioned(rows, path, ["measurement"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(spark.read.parquet(path).inputFiles()) > 1


def test_numbers_in_exports(spark):
    values = [["2024-01-01T00:00:00Z", v] for v in ("12d", "0x1p3", "1.5e2", " 7", "-.5", "", None)]
    export = [(1, None, "q", [("m", [], ["time", "v"], values)])]
    got = flatten_exports(spark.createDataFrame(export, SERIES_EXPORTS)).orderBy("row_index").collect()
    assert [r.value for r in got] == [None, None, 150.0, 7.0, -0.5, None, None]


def test_model_with_other_weights_is_passed_over(spark):
    features = spark.createDataFrame([("a", "f", 1.0, 2.0), ("b", "f", 1.0, 2.0)],
                                     "measurement string, field string, value double, x double")
    models = spark.createDataFrame([("a", "f", 1, 0.0, [0.5], 1.0, True), ("b", "f", 1, 0.0, [0.5, 1.0], 1.0, True)],
                                   "measurement string, field string, version long, intercept double, "
                                   "coefficients array<double>, mae double, accepted boolean")
    assert [r.measurement for r in score(features, models, inputs=["x"]).collect()] == ["a"]
