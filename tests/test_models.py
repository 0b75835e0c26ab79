"""Models by value: weights, the gate, the split, and rescoring from stored features."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from rootscope.operators.features import feature_names
from rootscope.operators.models import (elastic_net, feature_moments, fit_models, merge_moments, split_of,
                                        train_models)

NAMES = feature_names("value")


def made_up(spark, n=600):
    """Three metrics: one follows two features, one is noise, one never varies."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 20)) * np.arange(1, 21) + 1e6
    x[:, 3] = 7.0
    rows = []
    for name, y in (("line", 3 * x[:, 1] - 2 * x[:, 7] + rng.normal(size=n) + 50), ("noise", rng.normal(size=n) * 9),
                    ("flat", np.full(n, 4.0))):
        rows += [(name, "v", "[]", "", i, float(y[i]), 1024, *map(float, x[i])) for i in range(n)]
    frame = spark.createDataFrame(rows, ["measurement", "field", "series_key", "tags", "second", "value", "history_rows", *NAMES])
    return frame.withColumn("ts", F.timestamp_seconds(F.col("second") * 3600)).withColumn(
        "history_rows", F.col("history_rows").cast("int")).drop("second")


def test_weights_equal_mllib(spark):
    rows = made_up(spark).withColumn("label", F.col("value")).withColumn("split", split_of(F.col("series_key"), F.col("ts")))
    found = {r.measurement: r for r in fit_models(rows, NAMES).collect()}
    for name in ("line", "noise", "flat"):
        train = VectorAssembler(inputCols=NAMES, outputCol="x").transform(rows.where((F.col("measurement") == name) & (F.col("split") == "train")))
        want = LinearRegression(featuresCol="x", labelCol="label", regParam=1.0, elasticNetParam=0.8, maxIter=500, tol=1e-12).fit(train)
        np.testing.assert_allclose(found[name].coefficients, want.coefficients.toArray(), atol=2e-3)
        near = train.agg(*[F.avg(c) for c in NAMES], F.avg("label")).first()
        np.testing.assert_allclose(found[name].intercept + np.dot(found[name].coefficients, near[:20]), near[20], rtol=1e-9)
    assert found["line"].coefficients[1] == pytest.approx(3, abs=0.5) and found["line"].coefficients[3] == 0


def test_gate_versions_and_splits(spark):
    features = made_up(spark)
    first = {r.measurement: r for r in train_models(features).collect()}
    assert {m: r.accepted for m, r in first.items()} == {"line": True, "noise": False, "flat": False}
    assert first["line"].r2adj > 0.98 and first["line"].holdout_r2adj > 0.98 and first["flat"].r2adj is None
    split = features.where("measurement = 'line'").withColumn("split", split_of(F.col("series_key"), F.col("ts")))
    assert first["line"].n_train == split.where("split = 'train'").count() and first["line"].n_rows == 600
    assert 0.7 < first["line"].n_train / 600 < 0.9
    train = split.where("split = 'train'").toPandas()
    predicted = first["line"].intercept + train[NAMES].to_numpy() @ np.array(first["line"].coefficients)
    assert first["line"].mae == pytest.approx(np.abs(train["value"] - predicted).mean())


def test_moments_of_parts_are_those_of_all_rows(spark):
    rows = made_up(spark).withColumn("label", F.col("value")).where("measurement = 'line'").repartition(7)
    parts = feature_moments(rows, ["measurement"], NAMES[:3]).collect()
    n, mean, scatter = merge_moments((p.n, np.array(p.mean), np.array(p.scatter).reshape(4, 4)) for p in parts)
    values = rows.select(*NAMES[:3], "label").toPandas().to_numpy()
    assert n == 600
    np.testing.assert_allclose(mean, values.mean(0))
    np.testing.assert_allclose(scatter / (n - 1), np.cov(values.T), rtol=1e-9, atol=1e-9)
    assert elastic_net(1, mean, scatter) is None and elastic_net(5, mean * np.nan, scatter) is None
