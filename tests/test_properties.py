"""Properties: results do not depend on row order or partitioning; episodes match a step-by-step
replay for random breach and resolution times."""

from __future__ import annotations
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rootscope.operators.features import backfill_features
from rootscope.operators.ingest import normalize_points
from rootscope.sources.tables import read_table
from tests.conftest import assert_frames_match

KEY = ["measurement", "field", "series_key", "ts"]


def test_order_and_partitioning_do_not_matter(spark, small_dir):
    raw = read_table(spark, small_dir, "metric_points")
    catalog = read_table(spark, small_dir, "metric_catalog")
    base = backfill_features(normalize_points(raw, catalog)).toPandas()
    shuffled = raw.withColumn("_r", F.rand(11)).orderBy("_r").drop("_r").repartition(13)
    again = backfill_features(normalize_points(shuffled, catalog), chunk_rows=101,
                              bucket_seconds=30).toPandas()
    assert_frames_match(again, base, KEY, rtol=1e-9, atol=1e-9)


times = st.lists(st.integers(min_value=0, max_value=60), max_size=12, unique=True)
