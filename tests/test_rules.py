"""Small hand-built rows for the band error, the anomaly test and point normalization."""

from __future__ import annotations

from datetime import datetime, timedelta

import math
import pytest
from pyspark.sql import functions as F

from rootscope.operators.ingest import normalize_points, quarantine
from rootscope.operators.scoring import band_error
from rootscope.sources.tables import SCHEMAS

BASE = datetime(2025, 5, 5)


def test_band_error_edges(spark):
    rows = [(120.0, 100.0, 0.0), (80.0, 100.0, 0.0), (100.0, 100.0, 0.0), (None, 100.0, 1.0),
            (float("nan"), 100.0, 1.0), (100.0, 100.0, None)]
    df = spark.createDataFrame(rows, "value double, p double, m double")
    got = [r["e"] for r in df.select(band_error(F.col("value"), F.col("p"), F.col("m")).alias("e")).collect()]
    assert got[0] == float("inf") and got[1] == float("-inf") and got[2] == 0.0
    assert got[3] is None and got[4] is None and got[5] is None


def test_normalization_of_odd_rows(spark):
    catalog = spark.createDataFrame(
        [(2, "h", 1, "db", [("cpu", ["host", "cpu"], "usage_user")]),
         (1, "h", 1, "db", [("cpu", ["cpu", "host"], "usage_user"), ("cpu", ["host"], "usage_user")])],
        SCHEMAS["metric_catalog"])
    t = BASE
    a = [("host", "web-1"), ("cpu", "cpu0")]
    rows = [
        # Same point twice with its tags in another order, the later arrival correcting it.
        (t, "cpu", "usage_user", a, 10.0, t + timedelta(seconds=1)),
        (t, "cpu", "usage_user", list(reversed(a)), 12.0, t + timedelta(seconds=5)),
        # An exact copy of a point: counts once.
        (t + timedelta(seconds=10), "cpu", "usage_user", a, 7.0, t + timedelta(seconds=11)),
        (t + timedelta(seconds=10), "cpu", "usage_user", a, 7.0, t + timedelta(seconds=11)),
        # A finer tag set mapping to the same series and time: averaged with the point above.
        (t + timedelta(seconds=10), "cpu", "usage_user", a + [("core", "1")], 9.0, t + timedelta(seconds=12)),
        # Missing declared tag gives "", and a host with a trailing space is its own series.
        (t, "cpu", "usage_user", [("host", "web-1 ")], 5.0, t + timedelta(seconds=1)),
        # Null and NaN values go to quarantine; an untracked metric is dropped.
        (t + timedelta(seconds=20), "cpu", "usage_user", a, None, t + timedelta(seconds=21)),
        (t + timedelta(seconds=30), "cpu", "usage_user", a, float("nan"), t + timedelta(seconds=31)),
        (t, "mem", "used", [("host", "web-1")], 1.0, t + timedelta(seconds=1)),
    ]
    points = spark.createDataFrame(rows, SCHEMAS["metric_points"])
    got = normalize_points(points, catalog).orderBy("series_key", "ts").toPandas()
    # Tag keys come from the smallest source id, first entry: (cpu, host).
    assert list(got["series_key"]) == ['["","web-1 "]', '["cpu0","web-1"]', '["cpu0","web-1"]']
    assert list(got["tags"]) == ["cpu: , host: web-1 ", "cpu: cpu0, host: web-1", "cpu: cpu0, host: web-1"]
    assert list(got["value"]) == [5.0, 12.0, 8.0]
    assert list(got["n_points"]) == [1, 1, 2]
    bad = quarantine(points, catalog).toPandas()
    assert sorted(bad["reason"]) == ["NaN value", "null value"]
