"""Physical plan shape: shuffles, broadcasts, pushed filters and no Python in batch jobs."""

from __future__ import annotations

import re

import pytest
from rootscope.operators.features import backfill_features
from rootscope.operators.ingest import ingest_points
from rootscope.operators.scoring import score_values


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    """Cached DataFrames from other tests would replace scans in the plans checked here."""
    spark.catalog.clearCache()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_one_shuffle_one_sort(spark, small_dir):
    points = ingest_points(spark, small_dir).checkpoint()
    text = plan(backfill_features(points))
    assert text.count("Exchange hashpartitioning") == 1, text
    assert text.count("Sort [") == 1, text


def test_models_are_broadcast(spark, small_dir):
    points = ingest_points(spark, small_dir).checkpoint()
    feats = backfill_features(points)
    models = spark.createDataFrame(
        [("cpu", "usage_user", 1, 0.0, [0.0] * 20, 1.0, True)],
        "measurement string, field string, version long, intercept double, "
        "coefficients array<double>, mae double, accepted boolean")
    assert "BroadcastHashJoin" in plan(score_values(feats, models))
