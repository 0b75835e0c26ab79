"""Scoring: prediction from each metric's latest accepted model and the signed band error.

error = 0 inside [p − m, p + m]; above, (y − (p + m)) / (2m); below, (y − (p − m)) / (2m), in band
widths; with m = 0 it is +∞ above and −∞ below. Null or NaN inputs give a null error. The models
side is one row per metric and is broadcast after a size check; the dot product is unrolled into
column arithmetic so scoring stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rootscope.functions.joins import broadcast_if_small
from rootscope.operators.features import feature_names
from rootscope.operators.models import METRIC, latest_accepted, predict_expr

SCORE_COLUMNS = ["measurement", "field", "series_key", "tags", "ts", "value", "history_rows",
                 "prediction", "mae", "error", "model_version"]

SCORES_TABLE = T.StructType(
    [T.StructField("measurement", T.StringType()), T.StructField("field", T.StringType()),
     T.StructField("series_key", T.StringType()), T.StructField("tags", T.StringType()),
     T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType()),
     T.StructField("history_rows", T.IntegerType()), T.StructField("prediction", T.DoubleType()),
     T.StructField("mae", T.DoubleType()), T.StructField("error", T.DoubleType()),
     T.StructField("model_version", T.LongType()), T.StructField("date", T.DateType())])


def band_error(y: Column, p: Column, m: Column) -> Column:
    bad = (y.isNull() | p.isNull() | m.isNull() | F.isnan(y) | F.isnan(p) | F.isnan(m))
    hi = p + m
    lo = p - m
    return (F.when(bad, F.lit(None).cast("double"))
             .when((y >= lo) & (y <= hi), F.lit(0.0))
             .when(y > hi, F.when(m > 0, (y - hi) / (2 * m)).otherwise(F.lit(float("inf"))))
             .otherwise(F.when(m > 0, (y - lo) / (2 * m)).otherwise(F.lit(float("-inf")))))


def score(features: DataFrame, models: DataFrame, label: str = "value",
          inputs: Sequence[str] | None = None) -> DataFrame:
    """Feature rows of metrics with an accepted model, with prediction, mae, error, model_version."""
    inputs = list(inputs or feature_names("value"))
    # A model whose weights do not match the inputs must not stop the other metrics.
    chosen = broadcast_if_small(latest_accepted(models.where(F.size("coefficients") == len(inputs))))
    joined = features.join(chosen, METRIC, "inner")
    pred = predict_expr(inputs)
    return (joined.withColumn("prediction", pred)
                  .withColumn("error", band_error(F.col(label), F.col("prediction"), F.col("mae")))
                  .withColumnRenamed("version", "model_version"))


def score_values(features: DataFrame, models: DataFrame) -> DataFrame:
    """Scores of the value detector in the scores-table layout."""
    return score(features, models).select(*SCORE_COLUMNS)
