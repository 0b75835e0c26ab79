"""Points taken in by hourly batches: what readers see, what is written, and what a stopped fold leaves."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

from rootscope.operators.ingest import POINT_COLUMNS, normalize_points
from rootscope.session import scratch_path
from rootscope.sources.batches import (FOLD_POINT_BATCHES_SQL, KEY, append_batches, current_points, fold_batches,
                                       fold_point_batches_job, quarantined_rows)
from rootscope.sources.tables import SCHEMAS

from tests.conftest import assert_frames_match, duck

START = datetime(2025, 1, 1)


def test_history_equals_reference(spark, small_dir):
    got = fold_point_batches_job(spark, small_dir).toPandas()
    want = duck(FOLD_POINT_BATCHES_SQL, small_dir)
    assert want.n_changes.max() > 1
    assert_frames_match(got, want, KEY)


def catalog(spark):
    return spark.createDataFrame([(1, "db", 1, "x", [("", ["host"], "v")])], SCHEMAS["metric_catalog"])


def rows_of(spark, hour, *points):
    """Made-up raw rows of a metric named '': (day of ts, core, value), all arriving in one hour."""
    at = START + timedelta(hours=hour)
    return spark.createDataFrame([(START + timedelta(days=day), "", "v", [("host", "a"), ("core", core)], value,
                                   at + timedelta(minutes=i)) for i, (day, core, value) in enumerate(points)],
                                 SCHEMAS["metric_points"])


def files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root.removeprefix("file:")).rglob("*.parquet")}


def test_readers_see_every_batch_at_once_and_old_rows_stay(spark):
    batches = [rows_of(spark, 1, (0, "1", 1.0), (0, "2", 3.0), (1, "1", 5.0), (0, "1", None)),
               rows_of(spark, 2, (0, "1", 1.0), (1, "1", 5.0)),                        # copies: no change
               rows_of(spark, 3, (0, "1", 7.0), (0, "1", 9.0), (2, "1", float("nan"))),  # a correction
               rows_of(spark, 4, (0, "3", 2.0), (0, "2", 4.0))]                        # one more raw point, one other value
    for fold_after in ((), (0, 2)):
        root, arrived = scratch_path(spark, "batches-test"), None
        for i, batch in enumerate(batches):
            before = files(root)
            append_batches(batch, catalog(spark), root)
            if i == 2:
                append_batches(batch, catalog(spark), root)  # a replay
            assert before.items() <= files(root).items()
            arrived = batch if arrived is None else arrived.union(batch)
            want = normalize_points(arrived, catalog(spark)).toPandas()
            assert_frames_match(current_points(spark, root).select(POINT_COLUMNS).toPandas(), want, KEY)
            if i in fold_after:
                fold_batches(spark, root)
                append_batches(batch, catalog(spark), root)  # a replay of what is folded
        found = {r.ts.day: (r.first_batch.hour, r.last_batch.hour, r.n_changes, r.value, r.n_points)
                 for r in current_points(spark, root).collect()}
        assert found == {1: (1, 4, 3, 5.0, 3), 2: (1, 1, 1, 5.0, 1)}
        assert quarantined_rows(spark, root).count() == 2


def test_a_stopped_fold_counts_for_nothing_and_a_fold_leaves_other_days(spark):
    root = scratch_path(spark, "batches-test")
    fold_batches(spark, root)  # an empty table
    assert current_points(spark, root).count() == 0
    append_batches(rows_of(spark, 1, (0, "1", 1.0), (1, "1", 5.0)), catalog(spark), root)
    # What a fold that stopped half way leaves: a day without its rows, and no mark of success.
    half = Path(root.removeprefix("file:")) / "folded" / "fold=2025-01-01-01-stopped" / "date=2025-01-01"
    half.mkdir(parents=True)
    assert current_points(spark, root).count() == 2
    fold_batches(spark, root)
    append_batches(rows_of(spark, 2, (1, "1", 6.0)), catalog(spark), root)
    fold_batches(spark, root)
    folds = sorted(Path(root.removeprefix("file:")).glob("folded/*/_SUCCESS"))
    assert [p.name for p in folds[-1].parent.glob("date=*")] == ["date=2025-01-02"]
    assert sorted((r.value, r.n_changes) for r in current_points(spark, root).collect()) == [(1.0, 1), (6.0, 2)]
