"""Features of single days from stored history, and names that folders cannot hold."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from rootscope.operators.ingest import run_ingest
from rootscope.plans.backfill import FEATURE_BACKFILL_BY_DAY_SQL, feature_backfill_by_day_job
from rootscope.session import scratch_path
from rootscope.sources.tables import SCHEMAS

from tests.conftest import assert_frames_match, duck

KEY = ["measurement", "field", "series_key", "ts"]
START = datetime(2025, 1, 1)


def test_day_equals_reference(spark, small_dir):
    got = feature_backfill_by_day_job(spark, small_dir).toPandas()
    assert len(got) > 0
    assert_frames_match(got, duck(FEATURE_BACKFILL_BY_DAY_SQL, small_dir), KEY, rtol=1e-6, atol=1e-6)


def history(spark, skip=()):
    """Made-up points: a busy series, a rare one, and one whose measurement is empty and that starts late."""
    rows = [("m", "v", "[]", START + timedelta(seconds=60 * i), float(i % 37)) for i in range(5 * 1440)]
    rows += [("rare", "v", "[]", START + timedelta(hours=11 * i), float(i * i % 11)) for i in range(11)]
    rows += [("", "v", "[]", START + timedelta(days=3, hours=i), float(i)) for i in range(20)]
    rows = [(m, f, k, "", t, v, 1) for m, f, k, t, v in rows if (m, t.day) not in skip]
    return spark.createDataFrame(rows, "measurement string, field string, series_key string, tags string, ts timestamp, "
                                       "value double, n_points long")


def test_empty_names_survive_later_runs(spark):
    """Made-up points of a metric named '' and one hour apart; each run must leave the other's rows."""
    catalog = spark.createDataFrame([(1, "db", 1, "x", [("", ["host"], "v"), ("m", [], "v")])], SCHEMAS["metric_catalog"])
    root = scratch_path(spark, "ingest-test")
    for hour in (1, 2, 2):
        at = START + timedelta(hours=hour)
        rows = [(at, name, "v", [("host", "a")], value, at) for name in ("", "m") for value in (1.0, None, None)]
        stored = run_ingest(spark, spark.createDataFrame(rows, SCHEMAS["metric_points"]), catalog, root)
    found = sorted((r.measurement, r.ts.hour) for r in stored.collect())
    assert found == [("", 1), ("", 2), ("m", 1), ("m", 2)]
    # Equal rejected rows are kept once, whatever the runs they came in.
    assert spark.read.parquet(f"{root}/quarantine").count() == 4
