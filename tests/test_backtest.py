"""Models of the past tested on each next day, and the exact elastic-net fit behind them."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from rootscope.operators.backtest import backtest_models
from rootscope.operators.features import feature_names
from rootscope.operators.models import best_weights, lasso_weights

NAMES = feature_names("value")


@pytest.mark.parametrize("noise", [1.0, 1e-4])
def test_exact_weights_are_the_minimum(noise):
    """Made-up features, nearly equal to each other where the noise is small."""
    rng = np.random.default_rng(5)
    features = rng.normal(size=(500, 1)) + noise * rng.normal(size=(500, 12))
    products = features.T @ features / 500 + 1e-9 * np.eye(12)
    target = features.T @ (features[:, 0] - 2 * features[:, 3] + rng.normal(size=500)) / 500
    loss = lambda w, lasso: w @ products @ w / 2 - target @ w + lasso * np.abs(w).sum()
    for lasso in (1e-6, 0.01, 0.3, 100.0):
        exact, close = best_weights(products, target, lasso), lasso_weights(products, target, lasso, 2000)
        assert loss(exact, lasso) <= loss(close, lasso) + 1e-9
        pull = target - products @ exact
        assert (np.abs(pull) <= lasso + 1e-7).all()


def test_each_day_is_tested_on_its_past_alone(spark):
    """Made-up features of a metric that follows one of them, one that never varies, and one with a value of infinity."""
    rng = np.random.default_rng(8)
    frame = pd.DataFrame(rng.normal(size=(900, 20)) * 10, columns=NAMES)
    frame.insert(0, "ts", [datetime(2025, 1, 1 + i % 3) + timedelta(seconds=i) for i in range(900)])
    frame.insert(0, "measurement", np.repeat(["follows", "same", ""], 300))
    frame.insert(1, "field", "v")
    frame["value"] = np.where(frame.measurement == "follows", 3 * frame[NAMES[5]] + rng.normal(size=900), 4.0)
    frame.loc[frame.index[-3], "value"] = np.inf  # on the first day
    found = {(r.measurement, r.day): r for r in backtest_models(spark.createDataFrame(frame)).collect()}
    assert sorted(found) == [(m, date(2025, 1, d)) for m in ("", "follows", "same") for d in (2, 3)]
    for (measurement, day), row in found.items():
        rows = frame[frame.measurement == measurement]
        past, test = rows[rows.ts.dt.date < day], rows[rows.ts.dt.date == day]
        assert (row.n_train, row.n_test) == (len(past), len(test))
        assert row.accepted == (measurement == "follows")
        if measurement == "":
            assert row.coefficients is None and row.n_anomalous == 0
            continue
        away = [np.abs(part.value - row.intercept - part[NAMES] @ np.array(row.coefficients)) for part in (past, test)]
        assert np.allclose([row.train_mae, row.test_mae], [a.mean() for a in away])
        assert row.n_anomalous == (away[1] > 3 * row.train_mae).sum()  # more than one band width beyond the band
        if measurement == "follows":
            share = [1 - (a**2).sum() / ((p.value - p.value.mean())**2).sum() for a, p in zip(away, (past, test))]
            adjusted = [1 - (1 - s) * (len(p) - 1) / (len(p) - 21) for s, p in zip(share, (past, test))]
            assert np.allclose([row.train_r2adj, row.test_r2adj], adjusted)
            assert 2.5 < row.coefficients[5] < 3
