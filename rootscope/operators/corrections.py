"""Anomalies that late and corrected points brought to light, or took back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootscope.operators.features import SERIES, backfill_features
from rootscope.operators.ingest import normalize_points, series_rows
from rootscope.operators.reports import anomalous
from rootscope.operators.scoring import score_values
from rootscope.session import cut_lineage

KEY = [*SERIES, "ts"]
#: Live scoring knows a point if it arrives at most this long after its time.
LATENESS = "INTERVAL 10 MINUTES"


def missed_anomalies(points: DataFrame, catalog: DataFrame, models: DataFrame, scores: DataFrame) -> DataFrame:
    """Points that are anomalous either by all raw points or by the punctual ones alone.

    scores: those of all raw points, by the same models. change is 'missed' for anomalies that live scoring
    did not see and 'withdrawn' for those it reported wrongly; live_ columns are null for points that it did
    not know. Only series with late rows are scored anew, as the others have the same scores in both runs.
    """
    punctual = F.col("ingested_at") <= F.col("ts") + F.expr(LATENESS)
    late = cut_lineage(series_rows(points.where(~punctual), catalog).select(*SERIES).distinct())
    known = cut_lineage(normalize_points(points.where(punctual), catalog).join(late, SERIES, "left_semi"))
    live = score_values(backfill_features(known), models)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEY, F.col("value").alias(f"{name}_value"), F.col("error").alias(f"{name}_error"),
                           anomalous().alias(name))

    both = side(live, "live").join(side(scores.join(late, SERIES, "left_semi"), "full"), KEY, "full")
    was, now = (F.coalesce(F.col(name), F.lit(False)) for name in ("live", "full"))
    return both.where(was != now).select(*KEY, F.when(now, "missed").otherwise("withdrawn").alias("change"),
                                         "live_value", "live_error", "full_value", "full_error")
