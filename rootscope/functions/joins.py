"""Broadcast only behind a size check.

Dimension tables here (catalog, thresholds, models, alert rows) are small in practice, but
nothing in the schema bounds them. broadcast_if_small counts the rows first and falls back to
a shuffle join when the side is larger than the limit; it is meant for stored or materialised
inputs, where counting is cheap.

Small sides derived inside a plan (per-day carries, report bins, cut-off times) are joined
without a hint: adaptive execution measures them when their shuffle stage finishes and turns
the join into a broadcast only when they are under spark.sql.adaptive.autoBroadcastJoinThreshold,
so the size check comes free instead of re-running the upstream plan to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the DataFrame has at most max_rows rows, else leave it to the planner."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
