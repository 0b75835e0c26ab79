"""Normalization and lagged features against plain SQL definitions, including chunked series."""

from __future__ import annotations

from datetime import datetime
from pyspark.sql import functions as F

from rootscope.operators.features import (BACKFILL_FEATURES_SQL, CHANGE_FEATURES_SQL, DEFAULT_BUCKET_SECONDS,
                                          DEFAULT_CHUNK_ROWS, SERIES, assign_chunks, backfill_features, change_features)
from rootscope.operators.ingest import NORMALIZED_POINTS_SQL, ingest_points
from tests.conftest import assert_frames_match, duck

KEY = ["measurement", "field", "series_key", "ts"]


def test_normalized_points_match_sql(spark, small_dir):
    got = ingest_points(spark, small_dir).toPandas()
    want = duck(NORMALIZED_POINTS_SQL, small_dir)
    assert_frames_match(got, want, KEY)


def test_features_match_plain_frames(spark, small_dir):
    points = ingest_points(spark, small_dir)
    got = backfill_features(points).toPandas()
    want = duck(f"WITH normalized_points AS ({NORMALIZED_POINTS_SQL}) {BACKFILL_FEATURES_SQL}",
                small_dir)
    assert_frames_match(got, want, KEY, rtol=1e-6, atol=1e-6)


def test_chunked_series_equal_unchunked(spark, small_dir):
    points = ingest_points(spark, small_dir).cache()
    whole = backfill_features(points).toPandas()
    pieces = backfill_features(points, chunk_rows=37, bucket_seconds=10).toPandas()
    assert_frames_match(pieces, whole, KEY, rtol=1e-9, atol=1e-9)


def test_change_features_match_sql(spark, small_dir):
    points = ingest_points(spark, small_dir)
    got = change_features(points, chunk_rows=53, bucket_seconds=20).toPandas()
    want = duck(f"WITH normalized_points AS ({NORMALIZED_POINTS_SQL}) {CHANGE_FEATURES_SQL}",
                small_dir)
    assert_frames_match(got, want, KEY, rtol=1e-6, atol=1e-6)


def test_short_series_worked_values(spark):
    """Five points a minute apart in one of two series: frames (2,1), (4,2), (8,4)."""
    rows = [("queue", "depth", key, "", datetime(2023, 3, 9, 22, 50 + i), scale * value)
            for key, scale in (('["north"]', 1.0), ('["south"]', 7.0)) for i, value in enumerate([4, 8, 6, 2, 10])]
    df = spark.createDataFrame(rows, "measurement string, field string, series_key string, "
                                     "tags string, ts timestamp, value double")
    got = backfill_features(df).where(F.col("series_key") == '["north"]').orderBy("ts").toPandas()
    assert list(got["value_2_1_mean"]) == [0, 4, 6, 7, 4]
    assert list(got["value_4_2_mean"]) == [0, 0, 4, 6, 6]
    assert list(got["value_8_4_mean"]) == [0, 0, 0, 0, 4]
    assert abs(got["value_2_1_stddev"][2] - 8 ** 0.5) < 1e-9
    assert abs(got["value_4_2_stddev"][4] - 2) < 1e-9
    assert list(got["history_rows"]) == [0, 1, 2, 3, 4]


def test_busy_series_is_spread_over_tasks(spark):
    """A series of 600,000 rows is cut into chunks, none of which has most of it."""
    rows = spark.range(600_000).select(F.lit("queue").alias("measurement"), F.lit("depth").alias("field"),
                                       F.lit("[]").alias("series_key"), F.timestamp_millis(F.col("id") * 100).alias("ts"))
    chunks = assign_chunks(rows, SERIES, DEFAULT_CHUNK_ROWS, DEFAULT_BUCKET_SECONDS).groupBy("chunk").count().collect()
    assert len(chunks) == 3 and max(c["count"] for c in chunks) < 260_000


def test_long_series_pass_by_in_batches(spark, small_dir):
    """Features need no window, which would hold a whole series, and do not depend on how rows are cut into batches."""
    points = ingest_points(spark, small_dir).cache()
    assert "Window" not in change_features(points)._jdf.queryExecution().executedPlan().toString()
    whole = [f(points).toPandas() for f in (backfill_features, change_features)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "97")
    try:
        pieces = [f(points).toPandas() for f in (backfill_features, change_features)]
    finally:
        spark.conf.set(setting, usual)
    for got, want in zip(pieces, whole):
        assert_frames_match(got, want, KEY, rtol=1e-9, atol=1e-9)
