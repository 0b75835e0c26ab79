"""Typed loading, cursor scans, the versioned models table and report shaping."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from rootscope.operators.models import latest_accepted, load_models, register_models
from rootscope.sources.tables import SchemaMismatch, load_typed

BASE = datetime(2024, 2, 29, 8, 15, 0)


@pytest.fixture(scope="module")
def stored(spark):
    """Five stored points one second apart, values 7, 3.5, 9.25, 0.5, 6."""
    rows = [("m", "v", '["north","7"]', "zone: north, rack: 7", BASE + timedelta(seconds=i), v)
            for i, v in zip(range(1, 6), [7.0, 3.5, 9.25, 0.5, 6.0])]
    return spark.createDataFrame(rows, "measurement string, field string, series_key string, "
                                       "tags string, ts timestamp, value double")


def _secs(df):
    return [int((t - BASE).total_seconds()) for t in df.orderBy("ts").toPandas()["ts"]]


def test_load_typed(spark):
    df = spark.createDataFrame([(1, 2.5, "x", Decimal("10.001"))],
                               "a long, b double, c string, d decimal(10,3)")
    out = load_typed(df)
    assert dict(out.dtypes)["d"] == "double"
    with pytest.raises(SchemaMismatch):
        load_typed(spark.createDataFrame([([1],)], "a array<int>"))


def test_models_table_versions(spark, tmp_path):
    path = str(tmp_path / "models")
    names = [f"f{i}" for i in range(20)]
    def rows(version, accepted):
        return spark.createDataFrame(
            [("m", "v", version, 10, 8, 0.5, [0.1] * 20, names, 1.0, 0.5, 0.4, accepted)],
            "measurement string, field string, version long, n_rows long, n_train long, "
            "intercept double, coefficients array<double>, feature_names array<string>, "
            "mae double, r2adj double, holdout_r2adj double, accepted boolean")
    register_models(rows(1, True), path)
    register_models(rows(2, False), path)
    latest = latest_accepted(load_models(spark, path)).toPandas()
    assert list(latest["version"]) == [1]
    assert load_models(spark, path).count() == 2
