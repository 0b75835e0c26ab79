"""Day-by-day tests of the metrics' models: does a model of the past explain the next day?

A model needs only the means and products of its training rows. One pass sums these up per metric and day;
the model for a day then takes the sums of all earlier days together, so no row is read again for a fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rootscope.functions.joins import broadcast_if_small
from rootscope.operators.features import feature_names
from rootscope.operators.models import (METRIC, accepted_expr, elastic_net, feature_moments, fit_quality,
                                        merge_moments, predict_expr)
from rootscope.operators.reports import anomalous
from rootscope.operators.scoring import band_error
from rootscope.session import cut_lineage

BACKTEST_COLUMNS = ["measurement", "field", "day", "n_train", "n_test", "intercept", "coefficients", "train_mae",
                    "train_r2adj", "accepted", "test_mae", "test_r2adj", "n_anomalous"]


def daily_models(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Per metric and day with earlier days: intercept and weights fitted to all rows of the earlier days.

    Both are null where there is nothing finite to fit. rows: metric keys, day, label and inputs.
    """
    size = len(inputs) + 1

    def merged(parts: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
        return merge_moments((n, np.asarray(m), np.asarray(s).reshape(size, size))
                             for n, m, s in zip(parts["n"], parts["mean"], parts["scatter"]))

    def whole_day(parts: pd.DataFrame) -> pd.DataFrame:
        n, mean, scatter = merged(parts)
        return parts.head(1).assign(n=n, mean=[mean], scatter=[scatter.ravel()])

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        past, found = merged(days.head(1)), []
        for i in range(1, len(days)):
            found.append(elastic_net(*past, max_iter=None) or (None, None))
            past = merge_moments(iter([past, merged(days.iloc[i:i + 1])]))
        return days.loc[1:, [*METRIC, "day"]].assign(intercept=[f[0] for f in found], coefficients=[f[1] for f in found])

    moments = feature_moments(rows, [*METRIC, "day"], inputs)
    schema = T.StructType([rows.schema[k] for k in (*METRIC, "day")] + [
        T.StructField("intercept", T.DoubleType()), T.StructField("coefficients", T.ArrayType(T.DoubleType()))])
    # A given number of partitions: by the few bytes here, adaptive execution would fit all metrics in one task.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (moments.groupBy(*METRIC, "day").applyInPandas(whole_day, moments.schema)
            .repartition(partitions, *METRIC).groupBy(*METRIC).applyInPandas(fit, schema))


def backtest_models(features: DataFrame) -> DataFrame:
    """One row per metric and UTC day that has feature rows and earlier ones.

    The day's model is fitted to all earlier rows of the metric, and measured on them (train_) and on the
    day (test_). n_anomalous counts the day's rows outside the model's band, as wide as its train_mae.
    Rejected and impossible models keep their rows; the latter have no weights, errors or anomalies.

    Each row is scored by the models of its own and all later days, which an exact mean error needs; sums
    are formed before the shuffle.
    """
    inputs = feature_names("value")
    rows = features.where(F.col("value").isNotNull()).select(
        *METRIC, F.to_date("ts").alias("day"), F.col("value").alias("label"), *inputs)
    models = cut_lineage(daily_models(rows, inputs))
    scored = (rows.withColumnRenamed("day", "_row_day").join(broadcast_if_small(models), METRIC)
              .where(F.col("_row_day") <= F.col("day"))
              .select(*METRIC, "day", (F.col("_row_day") < F.col("day")).alias("past"), "label",
                      predict_expr(inputs).alias("prediction")))
    quality = cut_lineage(fit_quality(scored, [*METRIC, "day", "past"]))
    of = lambda past, name: quality.where(F.col("past") == past).select(
        *METRIC, "day", F.col("n").alias(f"n_{name}"), F.col("mae").alias(f"{name}_mae"), F.col("r2adj").alias(f"{name}_r2adj"))
    measured = cut_lineage(models.join(of(True, "train"), [*METRIC, "day"]).join(of(False, "test"), [*METRIC, "day"]))
    error = band_error(F.col("label"), predict_expr(inputs), F.col("train_mae"))
    outside = (rows.join(broadcast_if_small(measured.select(*METRIC, "day", "intercept", "coefficients", "train_mae")),
                         [*METRIC, "day"])
               .where(anomalous(error)).groupBy(*METRIC, "day").agg(F.count("*").alias("n_anomalous")))
    return (measured.join(outside, [*METRIC, "day"], "left")
            .withColumns({"accepted": accepted_expr(F.col("train_r2adj")),
                          "n_anomalous": F.coalesce("n_anomalous", F.lit(0))})
            .select(*BACKTEST_COLUMNS))
