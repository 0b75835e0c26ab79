"""Incremental runs: any split into runs equals one backfill; replays change nothing."""

from __future__ import annotations

import pandas as pd
import pytest
from rootscope.operators.ingest import POINTS_TABLE, ingest_points, run_ingest
from rootscope.sources.sinks import read_partitioned
from rootscope.sources.tables import read_table
from tests.conftest import assert_frames_match

KEY = ["measurement", "field", "series_key", "ts"]


@pytest.fixture(scope="module")
def points(spark, small_dir):
    return ingest_points(spark, small_dir).cache()


def _table(spark, path, schema):
    return read_partitioned(spark, path, schema).drop("date").toPandas()


def test_ingest_upsert_superset(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "metric_points")
    catalog = read_table(spark, small_dir, "metric_catalog")
    root = str(tmp_path / "tables")
    run_ingest(spark, raw.sample(fraction=0.5, seed=3), catalog, root)
    stored = run_ingest(spark, raw, catalog, root).drop("date").toPandas()
    run_ingest(spark, raw, catalog, root)
    again = read_partitioned(spark, f"{root}/points", POINTS_TABLE).drop("date").toPandas()
    want = ingest_points(spark, small_dir).toPandas()
    assert_frames_match(stored, want, KEY)
    assert_frames_match(again, want, KEY)
    assert spark.read.parquet(f"{root}/quarantine").count() > 0
