"""One regression model per metric: training rows, the fit, quality measures and the registry.

Training uses each metric's newest rows (50,000 by default) across all its series. A seeded,
partition-independent split sends a row to training when the first 8 bytes of
md5(series_key || '|' || ts as ISO text), read as an unsigned number, end in 0-7 modulo 10.

The fit is an elastic-net linear regression with MLlib's loss (regParam 1.0, elasticNetParam 0.8,
standardised features, unpenalised intercept). It needs only the means and products of a metric's
features and label, which one pass over the rows sums up for all metrics at once; coordinate descent on
these 21 x 21 numbers then gives the weights, however many rows there are.
Quality (MAE, R², adjusted R²) for every metric and split is one aggregation pass over the rows
with predictions written as column expressions, not a per-metric evaluation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rootscope.functions.joins import broadcast_if_small
from rootscope.functions.timefmt import iso_micros
from rootscope.operators.features import feature_names
from rootscope.operators.scans import newest_rows

METRIC = ["measurement", "field"]
N_FEATURES = 20
TRAIN_ROWS = 50_000
REG_PARAM = 1.0
ELASTIC_NET = 0.8
#: Passes through the weights; about where 100 steps of a quasi-Newton fit end up.
MAX_ITER = 5000
TOLERANCE = 1e-7
ACCEPT_R2ADJ = 0.3

MODEL_COLUMNS = ["measurement", "field", "version", "n_rows", "n_train", "intercept",
                 "coefficients", "feature_names", "mae", "r2adj", "holdout_r2adj", "accepted"]

MODELS_TABLE = T.StructType([
    T.StructField("measurement", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2adj", T.DoubleType()),
    T.StructField("holdout_r2adj", T.DoubleType()),
    T.StructField("accepted", T.BooleanType()),
])


def split_of(series_key: Column, ts: Column) -> Column:
    """'train' or 'holdout', decided by a hash of the row's series and time only."""
    digest = F.md5(F.concat(series_key, F.lit("|"), iso_micros(ts)))
    unsigned = F.conv(F.substring(digest, 1, 16), 16, 10)
    last_digit = F.substring(unsigned, -1, 1).cast("int")
    return F.when(last_digit < 8, F.lit("train")).otherwise(F.lit("holdout"))


def training_rows(features: DataFrame, label: str = "value", inputs: Sequence[str] | None = None,
                  n: int = TRAIN_ROWS) -> DataFrame:
    """Newest n rows per metric (ties by series_key) with a non-null label, and their split."""
    inputs = list(inputs or feature_names("value"))
    rows = features.where(F.col(label).isNotNull()).select(
        *METRIC, "series_key", "ts", F.col(label).alias("label"), *inputs)
    ranked = newest_rows(rows, METRIC, n, ["series_key"]).drop("rank")
    return ranked.withColumn("split", split_of(F.col("series_key"), F.col("ts")))


def predict_expr(inputs: Sequence[str]) -> Column:
    """intercept + Σ coefficients[i]·inputs[i], unrolled so it stays inside generated code."""
    total = F.col("intercept")
    for i, name in enumerate(inputs):
        total = total + F.col("coefficients")[i] * F.col(name)
    return total


def quality_by_split(rows: DataFrame, models: DataFrame, inputs: Sequence[str],
                     n_features: int = N_FEATURES) -> DataFrame:
    """n, MAE, R² and adjusted R² per metric and split ('train', 'holdout', 'all').

    rows: metric keys, label, inputs and split. models: metric keys, intercept, coefficients.
    R² and adjusted R² are null when the label does not vary or n ≤ n_features + 1.
    """
    m = broadcast_if_small(models.select(*METRIC, "intercept", "coefficients"))
    scored = rows.join(m, METRIC, "inner").withColumn("prediction", predict_expr(inputs))
    both = scored.select(*METRIC, "split", "label", "prediction").unionByName(
        scored.select(*METRIC, F.lit("all").alias("split"), "label", "prediction"))
    return fit_quality(both, [*METRIC, "split"], n_features)


def fit_quality(scored: DataFrame, keys: Sequence[str], n_features: int = N_FEATURES) -> DataFrame:
    """n, MAE, R² and adjusted R² of prediction against label for each value of the keys."""
    resid = F.col("label") - F.col("prediction")
    agg = (scored.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.avg(F.abs(resid)).alias("mae"),
                    F.sum(resid * resid).alias("_ss_res"),
                    (F.var_pop("label") * F.count(F.lit(1))).alias("_ss_tot")))
    r2 = F.when((F.col("_ss_tot") > 0) & (F.col("n") > n_features + 1),
                1 - F.col("_ss_res") / F.col("_ss_tot"))
    r2adj = 1 - (1 - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - n_features - 1)
    return (agg.withColumn("r2", r2).withColumn("r2adj", r2adj)
               .select(*keys, "n", "mae", "r2", "r2adj"))


def accepted_expr(r2adj: Column, threshold: float = ACCEPT_R2ADJ) -> Column:
    """Accept only a number ≥ threshold; NaN (which Spark orders above every number) rejects."""
    return F.coalesce(r2adj.isNotNull() & ~F.isnan(r2adj) & (r2adj >= F.lit(threshold)),
                      F.lit(False))


def merge_moments(parts: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, means and scatter (summed products of deviations from the means) of all parts together."""
    n, mean, scatter = next(parts)
    for m, other, more in parts:
        away = other - mean
        scatter = scatter + more + np.outer(away, away) * (n * m / (n + m))
        n, mean = n + m, mean + away * (m / (n + m))
    return n, mean, scatter


def feature_moments(rows: DataFrame, keys: Sequence[str], inputs: Sequence[str]) -> DataFrame:
    """Per key and partition: n, and mean and scatter of the inputs and then the label, in one pass.

    Deviations are taken from means within each part, so large counters lose no digits.
    """
    keys, numbers = list(keys), [*inputs, "label"]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, tuple] = {}
        for batch in batches:
            for key, group in batch.groupby(keys, dropna=False, sort=False):
                values = group[numbers].to_numpy(float)
                mean = values.mean(0)
                part = (len(values), mean, (values - mean).T @ (values - mean))
                found[key] = merge_moments(iter([found[key], part])) if key in found else part
        yield pd.DataFrame([(*key, n, mean, scatter.ravel()) for key, (n, mean, scatter) in found.items()],
                           columns=[*keys, "n", "mean", "scatter"])

    schema = T.StructType([rows.schema[k] for k in keys] + [T.StructField("n", T.LongType())]
                          + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("mean", "scatter")])
    return rows.select(*keys, *numbers).mapInPandas(sums, schema)


def lasso_weights(products: np.ndarray, target: np.ndarray, lasso: float, max_iter: int) -> np.ndarray:
    """Minimise w'Pw / 2 - t'w + lasso * |w|_1 by coordinate descent from 0, at most max_iter times through w.

    Stopping there matters: where the label is so large that the penalty vanishes, the exact minimum fits
    a few outliers.
    """
    weights, left = np.zeros(len(target)), target.copy()  # left: products of features and residuals
    for _ in range(max_iter):
        largest = 0.0
        for j in range(len(target)):
            old, own = weights[j], products[j, j]
            pull = left[j] + own * old
            new = (pull - lasso) / own if pull > lasso else (pull + lasso) / own if pull < -lasso else 0.0
            if new != old:
                left -= products[j] * (new - old)
                largest, weights[j] = max(largest, abs(new - old)), new
        if largest < TOLERANCE:
            break
    return weights


def best_weights(products: np.ndarray, target: np.ndarray, lasso: float, max_steps: int = 1000) -> np.ndarray:
    """The exact minimum of the same loss, found by solving for the weights that are not 0.

    The weight whose pull exceeds the penalty most joins them; one that would change its sign on the way to the
    solution leaves at 0. max_steps only guards against rounding that lets a weight join and leave forever.
    """
    weights = np.zeros(len(target))
    for _ in range(max_steps):
        pull = target - products @ weights
        excess = np.where(weights == 0, np.abs(pull) - lasso, 0.0)
        joins = int(np.argmax(excess))
        if excess[joins] <= 1e-10:
            break
        signs = np.sign(weights)
        signs[joins] = np.sign(pull[joins])
        while True:
            used, goal = np.flatnonzero(signs), np.zeros(len(target))
            goal[used] = np.linalg.lstsq(products[np.ix_(used, used)], target[used] - lasso * signs[used], rcond=None)[0]
            turned = np.flatnonzero(goal * signs < 0)
            if not len(turned):
                break
            shares = weights[turned] / (weights[turned] - goal[turned])
            weights = weights + shares.min() * (goal - weights)
            leaves = turned[np.argmin(shares)]
            weights[leaves] = signs[leaves] = 0.0
        weights = goal
    return weights


def elastic_net(n: int, mean: np.ndarray, scatter: np.ndarray, reg: float = REG_PARAM,
                alpha: float = ELASTIC_NET, max_iter: int | None = MAX_ITER) -> tuple[float, np.ndarray] | None:
    """Intercept and weights that minimise MLlib's elastic-net loss, or None if there is nothing finite to fit.

    With features and label scaled to a standard deviation of 1, the loss is half the mean squared error
    plus reg / (label's deviation) * (alpha * |w|_1 + (1 - alpha) / 2 * |w|_2^2). Features that do not vary
    have weight 0, and so have all where the label does not. max_iter None asks for the exact minimum.
    """
    if n < 2 or not (np.isfinite(mean).all() and np.isfinite(scatter).all()):
        return None
    deviation = np.sqrt(np.diag(scatter) / (n - 1))
    spread, weights = deviation[-1], np.zeros(len(mean) - 1)
    varied = np.flatnonzero(deviation[:-1] > 0)
    if spread > 0 and len(varied):
        unit = np.where(deviation > 0, deviation, 1)
        scaled = scatter / n / np.outer(unit, unit)
        ridge = reg / spread * (1 - alpha) * np.eye(len(varied))
        loss = (scaled[np.ix_(varied, varied)] + ridge, scaled[varied, -1], reg / spread * alpha)
        found = best_weights(*loss) if max_iter is None else lasso_weights(*loss, max_iter)
        weights[varied] = found * spread / deviation[varied]
    return float(mean[-1] - mean[:-1] @ weights), weights


def fit_models(rows: DataFrame, inputs: Sequence[str], reg: float = REG_PARAM,
               alpha: float = ELASTIC_NET) -> DataFrame:
    """One model per metric, fitted to its rows of the split 'train' in one pass over all metrics.

    A metric without two such rows, or with values that are not finite, gets null weights.
    """
    def fit(parts: pd.DataFrame) -> pd.DataFrame:
        size = len(inputs) + 1
        moments = merge_moments((n, np.asarray(m), np.asarray(s).reshape(size, size))
                                for n, m, s in zip(parts["n"], parts["mean"], parts["scatter"]))
        intercept, weights = elastic_net(*moments, reg, alpha) or (None, None)
        return parts[METRIC].head(1).assign(intercept=intercept, coefficients=[weights])

    schema = T.StructType([rows.schema[k] for k in METRIC] + [
        T.StructField("intercept", T.DoubleType()), T.StructField("coefficients", T.ArrayType(T.DoubleType()))])
    moments = feature_moments(rows.where(F.col("split") == "train"), METRIC, inputs)
    # A given number of partitions: by the few bytes here, adaptive execution would fit all metrics in one task.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fitted = moments.repartition(partitions, *METRIC).groupBy(*METRIC).applyInPandas(fit, schema)
    return rows.select(*METRIC).distinct().join(fitted, METRIC, "left")


def train_models(features: DataFrame, label: str = "value", inputs: Sequence[str] | None = None,
                 n: int = TRAIN_ROWS, previous: DataFrame | None = None,
                 reg: float = REG_PARAM, alpha: float = ELASTIC_NET) -> DataFrame:
    """Train, measure and gate one model per metric; returns new rows for the models table.

    previous (an existing models table) sets the version numbers: each metric's next version.
    """
    from rootscope.session import cut_lineage

    inputs = list(inputs or feature_names("value"))
    rows = cut_lineage(training_rows(features, label, inputs, n))
    fitted = cut_lineage(fit_models(rows, inputs, reg, alpha))
    quality = quality_by_split(rows, fitted.where(F.col("intercept").isNotNull()), inputs)
    train_q = quality.where(F.col("split") == "train").select(*METRIC, "mae", "r2adj")
    hold_q = quality.where(F.col("split") == "holdout").select(
        *METRIC, F.col("r2adj").alias("holdout_r2adj"))
    counts = rows.groupBy(*METRIC).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("n_train"))
    if previous is not None:
        last = previous.groupBy(*METRIC).agg(F.max("version").alias("_last"))
    else:
        last = fitted.select(*METRIC).withColumn("_last", F.lit(0).cast("long")).limit(0)
    out = (fitted.join(counts, METRIC, "left").join(train_q, METRIC, "left")
                 .join(hold_q, METRIC, "left").join(last, METRIC, "left")
                 .withColumn("version", (F.coalesce(F.col("_last"), F.lit(0)) + 1).cast("long"))
                 .withColumn("feature_names", F.array(*[F.lit(c) for c in inputs]))
                 .withColumn("mae", F.when(F.col("intercept").isNotNull(), F.col("mae")))
                 .withColumn("accepted", F.col("intercept").isNotNull() & accepted_expr(F.col("r2adj"))))
    return out.select(*MODEL_COLUMNS)


def latest_accepted(models: DataFrame) -> DataFrame:
    """Each metric's highest accepted version: metric keys, version, intercept, coefficients, mae."""
    return (models.where(F.col("accepted"))
                  .groupBy(*METRIC)
                  .agg(F.max_by(F.struct("version", "intercept", "coefficients", "mae"), "version")
                        .alias("m"))
                  .select(*METRIC, F.col("m.version").alias("version"),
                          F.col("m.intercept").alias("intercept"),
                          F.col("m.coefficients").alias("coefficients"),
                          F.col("m.mae").alias("mae")))


def model_quality(features: DataFrame, models: DataFrame,
                  inputs: Sequence[str] | None = None) -> DataFrame:
    """MAE, R² and adjusted R² of given models on all feature rows, per train/holdout split."""
    inputs = list(inputs or feature_names("value"))
    rows = features.select(*METRIC, "series_key", "ts", F.col("value").alias("label"), *inputs) \
        .withColumn("split", split_of(F.col("series_key"), F.col("ts")))
    return quality_by_split(rows, models, inputs)


def choose_model(value_models: DataFrame, change_models: DataFrame) -> DataFrame:
    """Per metric, 'change' when its held-out adjusted R² is a number strictly above the value
    model's (or the value model has none); otherwise 'value'."""
    v = value_models.select(*METRIC, F.col("holdout_r2adj").alias("value_holdout_r2adj"))
    c = change_models.select(*METRIC, F.col("holdout_r2adj").alias("change_holdout_r2adj"))
    both = v.join(c, METRIC, "full")
    cv, vv = F.col("change_holdout_r2adj"), F.col("value_holdout_r2adj")
    c_num = cv.isNotNull() & ~F.isnan(cv)
    v_num = vv.isNotNull() & ~F.isnan(vv)
    pick = F.when(c_num & (~v_num | (cv > vv)), F.lit("change")).otherwise(F.lit("value"))
    return both.select(*METRIC, "value_holdout_r2adj", "change_holdout_r2adj", pick.alias("chosen"))


def register_models(models: DataFrame, path: str) -> None:
    """Append model rows (accepted or not) to the versioned models table."""
    models.select(*MODEL_COLUMNS).write.mode("append").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """The models table, every version; scoring picks each metric's latest accepted one."""
    return spark.read.schema(MODELS_TABLE).parquet(path)


def retrain(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Train the next version of every metric's model and register it; returns the new rows."""
    from rootscope.sources.sinks import path_exists
    from rootscope.session import cut_lineage

    previous = load_models(spark, path) if path_exists(spark, path) else None
    new = cut_lineage(train_models(features, previous=previous))
    register_models(new, path)
    return new
