"""Document quality from pairwise preferences.

A Bradley-Terry model gives every document a score such that, of two documents, the one with the
higher score is the more likely to be preferred. It is fitted on pairs of a good and a bad document
by the logistic loss of their feature differences; a quantile of the scores then parts good from bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LABELLED = 20_000
PAIRS = 200_000
EPOCHS = 30


def text_features(text: str | None) -> np.ndarray:
    """Shares of ASCII characters, and how words and their endings vary and repeat, over the whole text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, n_words = max(1, len(raw)), max(1, len(words))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    symbols = np.concatenate([counts[33:48], counts[58:65], counts[91:97], counts[123:127]])
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    again = sum(map(bytes.__eq__, words, words[1:]))
    shares = np.array([upper / n, lower / n, digits / n, counts[128:].sum() / n, symbols.sum() / n_words,
                       upper / max(1, upper + lower), len(set(words)) / n_words, again / n_words,
                       counts[10] / n_words, len(raw) / n_words / 10])
    length = [np.log1p(n_words), len(set(words)) / n_words * np.log1p(n_words), float(not words)]
    return np.concatenate([shares, np.sqrt(shares), np.sqrt(symbols / n_words), length]).astype(np.float64)


@dataclass(frozen=True)
class QualityModel:
    """Weights on standardised features; scores above the threshold are good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 lies at the threshold."""
        return 1 / (1 + np.exp(np.clip(self.threshold - self.strength(features), -50, 50)))


def fit_preferences(features: np.ndarray, good: np.ndarray, seed: int = 8) -> QualityModel:
    """Fit on pairs of a good and a bad row; without both kinds every row scores as the only kind, or as good."""
    width = features.shape[1]
    if good.all() or not good.any():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0 if good.all() else 1.0)
    rng = np.random.default_rng(seed)
    model = QualityModel(features.mean(0), features.std(0) + 1e-6, np.zeros(width), 0.0)
    rows = np.clip((features - model.mean) / model.scale, -8, 8)
    better, worse = (rng.choice(np.flatnonzero(kind), PAIRS) for kind in (good, ~good))
    weights, speed = np.zeros(width), np.full(width, 1e-8)
    for _ in range(EPOCHS):
        for at in range(0, PAIRS, 2000):
            difference = rows[better[at:at + 2000]] - rows[worse[at:at + 2000]]
            losing = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
            slope = difference.T @ losing / len(losing) - 1e-4 * weights
            speed += slope**2
            weights += 0.3 * slope / np.sqrt(speed)
    # The quantile of the scores that leaves the fewest rows on the wrong side.
    strength = rows @ weights
    order = np.argsort(strength)
    wrong = np.concatenate([[0], np.cumsum(good[order])]) + np.concatenate([[0], np.cumsum(~good[order])])[-1] \
        - np.concatenate([[0], np.cumsum(~good[order])])
    quantile = float(np.mean(np.flatnonzero(wrong == wrong.min()))) / len(order)
    return QualityModel(model.mean, model.scale, weights, float(np.quantile(strength, min(1.0, quantile))))


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on labels (doc_id, quality 0 or 1) and the texts of docs.

    At most max_labelled labels are used, chosen by a hash of their ids; only their features reach the
    driver. Labels without a document, an id or a quality are passed over.
    """
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text) for text in texts], dtype=object)

    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", features("text").alias("features")).toPandas())
    if rows.empty:
        return fit_preferences(np.zeros((0, len(text_features("")))), np.zeros(0, bool))
    return fit_preferences(np.stack(rows["features"]), rows["quality"].to_numpy() == 1)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each whole text; null and empty texts are scored as texts without words."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([text_features(text) for text in texts])) if len(texts) else [],
                         dtype="float64")

    return score(text)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, by a model that learns from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train_quality(docs, labels.where(~held_out(F.col("doc_id"), 3, 1)))
    return (docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
