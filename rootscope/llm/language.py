"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams, and a linear softmax over it
gives the language. Both are trained together by stochastic gradient descent. The temperature of the
softmax and the probability under which a prediction is rejected are set on rows kept from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.functions.joins import broadcast_if_small
from rootscope.llm.quality import held_out
from rootscope.session import cut_lineage

BUCKETS = 1 << 13
DIMENSIONS = 16
MAX_TEXTS = 6000
EPOCHS = 12
MAX_ERROR = 0.01
UNDETERMINED = "und"
#: Bytes other than letters count as spaces.
LETTERS = np.full(256, 32, np.uint32)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket is hit by the text's n-grams of two to four bytes."""
    data = LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    counts, gram = np.zeros(BUCKETS, np.int64), data
    for size in (2, 3, 4):
        gram = gram[:-1] * np.uint32(0x01000193) + data[size - 1:]
        slots = ((gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(19)
        counts += np.bincount(slots, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the softmax inputs that each bucket adds, and the calibration."""

    languages: list[str]
    table: np.ndarray
    temperature: float = 1.0
    min_probability: float = 0.0

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        return softmax(averages @ self.table / self.temperature)


def softmax(inputs: np.ndarray) -> np.ndarray:
    powers = np.exp(inputs - inputs.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def _dense(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Rows of (buckets, shares) as a matrix with a column for each bucket."""
    matrix = np.zeros((len(rows), BUCKETS), np.float32)
    for at, (slots, shares) in enumerate(rows):
        matrix[at, slots] = shares
    return matrix


def fit_languages(texts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], seed: int = 9) -> LanguageModel:
    """Train on each text's (buckets, shares); every tenth text only calibrates."""
    names = sorted(set(languages))
    truth = np.searchsorted(names, languages) if names else np.zeros(0, int)
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(names)), np.float32)
    kept = np.arange(len(truth)) % 10 == 9
    train = np.flatnonzero(~kept)
    for epoch in range(EPOCHS if len(names) > 1 else 0):
        rate = 1.0 - epoch / EPOCHS
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            rows = _dense([texts[i] for i in batch])
            hidden = rows @ embeddings
            error = softmax(hidden @ weights)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            slope = error @ weights.T
            weights -= 5 * rate * (hidden.T @ error)
            embeddings -= 50 * rate * (rows.T @ slope)
    model = LanguageModel(names, embeddings @ weights)
    if len(names) < 2 or not kept.any():
        return model
    inputs = _dense([texts[i] for i in np.flatnonzero(kept)]) @ model.table
    loss = lambda t: -np.log(softmax(inputs / t)[np.arange(kept.sum()), truth[kept]] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    found = softmax(inputs / temperature)
    sure = np.sort(found.max(1))[::-1]
    right = (found.argmax(1) == truth[kept])[np.argsort(-found.max(1), kind="stable")]
    within = np.flatnonzero(np.cumsum(~right) <= MAX_ERROR * np.arange(1, len(right) + 1))
    return LanguageModel(names, model.table, temperature, float(sure[within[-1]]) if len(within) else 1.0)


def train_languages(docs: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Learn from docs (text, lang); at most max_texts different rows, chosen by a hash of their texts.

    Rows without a language or a letter are passed over. Each language has an equal part of max_texts, so a
    rare one keeps its texts however many others there are. Hash ranges are set by the counts, so that about
    max_texts rows leave their partitions. One task fits
    that sample, and only the model reaches the driver.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, languages = [], []
        for batch in batches:
            languages += batch["lang"].tolist()
            for counts in map(subword_counts, batch["text"]):
                used = np.flatnonzero(counts)
                rows.append((used.astype(np.int32), (counts[used] / max(1, counts.sum())).astype(np.float32)))
        model = fit_languages(rows, languages)
        yield pd.DataFrame({"languages": [model.languages], "table": [model.table.astype(np.float32).tobytes()],
                            "temperature": [model.temperature], "min_probability": [model.min_probability]})

    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = cut_lineage(usable.groupBy("lang").agg(F.count("*").alias("n")))
    share = F.least(F.lit(1.0), F.lit(max_texts / max(1, counts.count())) / F.col("n"))
    # Where a text's hash lies in its language's range: under 1 for those to take, whatever the language's size.
    place = (F.xxhash64("text") / F.lit(2.0**64) + 0.5) / F.col("share")
    chosen = (usable.join(broadcast_if_small(counts.select("lang", share.alias("share"))), "lang")
              .withColumn("place", place).where("place < 1").distinct().orderBy("place", "text", "lang").limit(max_texts)
              .select("text", "lang").coalesce(1))
    found = chosen.mapInPandas(fit, "languages array<string>, table binary, temperature double, "
                                    "min_probability double").first()
    if found is None:
        return fit_languages([], [])
    table = np.frombuffer(found.table, np.float32).reshape(BUCKETS, len(found.languages))
    return LanguageModel(list(found.languages), table, found.temperature, found.min_probability)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of language, probability and accepted for each whole text.

    A null text, or one without a letter, is UNDETERMINED with probability 0, and so is every text if
    the model knows no language. accepted is false where the probability is too low to trust.
    """
    @F.pandas_udf("language string, probability double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if text is None or not model.languages or not any(map(str.isalpha, text)):
                rows.append((UNDETERMINED, 0.0, False))
                continue
            counts = subword_counts(text)
            found = model.probabilities(counts / counts.sum())
            rows.append((model.languages[found.argmax()], float(found.max()), bool(found.max() >= model.min_probability)))
        return pd.DataFrame(rows, columns=["language", "probability", "accepted"])

    return identify(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept = held_out(F.col("doc_id"), 4, 2)
    model = train_languages(docs.where(~kept))
    return (docs.select("doc_id", kept.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.probability").alias("score"), "found.accepted"))
