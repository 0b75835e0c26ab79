"""Recurring causes and incident reports on made-up scores and alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from rootscope.operators.causes import recurring_causes

START = datetime(2025, 1, 1, 10)
BEFORE = timedelta(minutes=45)


def test_causes_equal_a_step_by_step_count(spark):
    minutes = lambda *m: [START + timedelta(minutes=x) for x in m]
    alerts = [(1, t) for t in minutes(45, 46, 60, 130)] + [(2, t) for t in minutes(45, 600)]
    anomalies = {("a", "v"): minutes(0, 1, 44, 45, 61, 85), ("b", "v"): minutes(-1, 59.5, 131), ("", "v"): minutes(14.999)}
    scores = [(m, f, ts, error) for (m, f), of in anomalies.items() for ts in of for error in (5.0, -2.0, 1.0)]
    scores += [("c", "v", t, float("nan")) for t in minutes(40, 41)]
    found = recurring_causes(spark.createDataFrame(alerts, "threshold_id long, triggered timestamp"),
                             spark.createDataFrame(scores, "measurement string, field string, ts timestamp, error double"))
    want = {}
    for threshold in (1, 2):
        mine = [t for i, t in alerts if i == threshold]
        for metric, of in anomalies.items():
            leads = [max((t - ts).total_seconds() for ts in of if t - BEFORE <= ts < t) for t in mine
                     if any(t - BEFORE <= ts < t for ts in of)]
            if leads:
                want[(threshold, *metric)] = (len(mine), len(leads), len(leads) / len(mine), sum(leads) / len(leads), max(leads))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == want
