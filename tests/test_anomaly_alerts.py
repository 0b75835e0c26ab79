"""Alerts on anomalies with their causes, and anomalies that late points change, on made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rootscope.operators.anomaly_alerts import alert_on_anomalies
from rootscope.operators.corrections import missed_anomalies
from rootscope.operators.features import backfill_features, feature_names
from rootscope.operators.ingest import normalize_points
from rootscope.operators.scoring import score_values
from rootscope.session import scratch_path
from rootscope.sources.tables import SCHEMAS

START = datetime(2025, 1, 1, 22)


def minutes(n):
    return START + timedelta(minutes=n)


def test_alerts_equal_a_step_by_step_replay(spark):
    rng = random.Random(4)
    scores = [(m, "v", minutes(rng.randrange(400)), rng.choice([0.0, -3.0, 2.0, float("inf"), float("nan"), None]))
              for m in ("a", "b", "c") for _ in range(60)]
    watched = [(1, "a"), (2, "b"), (3, "never"), (4, "a")]
    thresholds = [(10, 1), (11, 1), (20, 2), (40, 4)]
    closings = [(rng.choice([10, 11, 20, 20, 99]), minutes(rng.randrange(400))) for _ in range(25)]

    bad = [(m, f, t, abs(e)) for m, f, t, e in scores if e is not None and abs(e) > 1]
    want = []
    for metric_id, name in watched:
        after = datetime.min
        while times := [t for m, _, t, _ in bad if m == name and t > after]:
            at = min(times)
            ended = min((t for k, t in closings if dict(thresholds).get(k) == metric_id and t > at), default=None)
            causes = {}
            for m, _, t, e in bad:
                if at - timedelta(hours=1) < t <= at:
                    score, onset = causes.get(m, (0.0, t))
                    causes[m] = (score + min(e, 1e12) * (1 - (at - t).total_seconds() / 3600), min(onset, t))
            ranked = sorted(causes.items(), key=lambda c: (-c[1][0], c[0]))
            want += [(metric_id, at, ended, rank, m, s, onset) for rank, (m, (s, onset)) in enumerate(ranked, 1)]
            if ended is None:
                break
            after = ended

    tables = (spark.createDataFrame(scores, "measurement string, field string, ts timestamp, error double"),
              spark.createDataFrame([(i, m, "v") for i, m in watched], "id long, measurement_name string, value_field string"),
              spark.createDataFrame(thresholds, "id long, metric_id long"),
              spark.createDataFrame(closings, "threshold_id long, resolved timestamp"))
    path = scratch_path(spark, "alerts-test")
    alert_on_anomalies(*tables, path)
    got = alert_on_anomalies(*tables, path).collect()  # a rerun adds nothing
    got = sorted((r.metric_id, r.triggered, r.rank, r.resolved, r.measurement, r.onset, r.score) for r in got)
    want = sorted((i, at, rank, ended, m, onset, s) for i, at, ended, rank, m, s, onset in want)
    assert [r[:-1] for r in got] == [r[:-1] for r in want]
    assert [r[-1] for r in got] == pytest.approx([r[-1] for r in want], rel=1e-9)
    assert len({r[1] for r in got}) > 5


def test_late_points_show_missed_and_withdrawn_anomalies(spark):
    catalog = spark.createDataFrame([(1, "db", 1, "x", [("m", ["host"], "v")])], SCHEMAS["metric_catalog"])
    rows = [(minutes(i), "m", "v", [("host", host)], 10.0 + i % 2, minutes(i + 1)) for i in range(60) for host in "ab"]
    at = {host: next(i for i, r in enumerate(rows) if r[0] == minutes(30) and r[3] == [("host", host)]) for host in "ab"}
    rows[at["a"]] = (*rows[at["a"]][:4], 90.0, minutes(500))   # a peak that arrives late
    rows[at["b"]] = (*rows[at["b"]][:4], 90.0, minutes(31))    # a false peak, corrected later
    rows.append((*rows[at["b"]][:4], 10.0, minutes(500)))
    points = spark.createDataFrame(rows, SCHEMAS["metric_points"])
    weights = [0.75 if n == "value_2_1_mean" else 0.25 if n == "value_4_2_mean" else 0.0 for n in feature_names("value")]
    models = spark.createDataFrame([("m", "v", 1, 0.0, weights, 1.0, True)], "measurement string, field string, version long, "
                                   "intercept double, coefficients array<double>, mae double, accepted boolean")
    score = lambda some: score_values(backfill_features(normalize_points(some, catalog)), models)
    found = {(r.series_key, r.ts): r for r in missed_anomalies(points, catalog, models, score(points)).collect()}
    late, false = found['["a"]', minutes(30)], found['["b"]', minutes(30)]
    assert (late.change, late.live_value, late.full_value) == ("missed", None, 90.0)
    assert (false.change, false.live_value, false.full_value) == ("withdrawn", 90.0, 10.0)
    # The rows after a peak expect more of it; they change too.
    bad = lambda some: {(r.series_key, r.ts) for r in score(some).where("abs(error) > 1").collect()}
    punctual = points.where(F.col("ingested_at") <= F.col("ts") + F.expr("INTERVAL 10 MINUTES"))
    assert set(found) == bad(points) ^ bad(punctual) and len(found) > 2
