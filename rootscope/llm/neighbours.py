"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Scaled to the longest vector and lifted by one dimension, vectors of the largest inner product are
those at the smallest distance. Random projections cut into steps deal the vectors into buckets, apart
for each band of similar norms, so that a few long vectors do not press all others into one bucket. A
search visits its own bucket and those behind the nearest steps, in the order in which they are likely
to hold a neighbour, and ranks what it finds there by exact inner products. Bands of few vectors are
searched in full, and so is everything for queries that have found too little.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rootscope.session import cut_lineage

TABLES = 3
PROJECTIONS = 4
PROBES = 20
STEP = 2.0
PART_ROWS = 4096
#: Bands of up to this many vectors are one bucket.
FEW_ROWS = 256
BUCKET = ["dimensions", "band", "table", "bucket"]


class StableHash:
    """One table's projections of vectors with the given number of dimensions."""

    def __init__(self, table: int, dimensions: int, longest: float):
        rng = np.random.default_rng([table, dimensions])
        self.longest = longest
        self.directions = np.linalg.qr(rng.normal(size=(dimensions + 1, min(PROJECTIONS, dimensions + 1))))[0]
        self.directions *= np.sqrt(dimensions + 1)
        self.shift = rng.uniform(0, STEP, self.directions.shape[1])
        self.moves = np.array(list(product((-1, 0, 1), repeat=self.directions.shape[1])))

    def steps(self, vectors: np.ndarray, lift: np.ndarray) -> np.ndarray:
        return (np.column_stack([vectors, lift]) @ self.directions + self.shift) / STEP

    def code(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) + 2048) @ (4096 ** np.arange(cells.shape[-1]))

    def bucket(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        lift = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        return self.code(np.floor(self.steps(scaled, lift)))[:, None]

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """The buckets to visit, the likeliest first."""
        steps = self.steps(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors)))
        inside = (steps - np.floor(steps))[:, None]
        away = np.where(self.moves < 0, inside, np.where(self.moves > 0, 1 - inside, 0))
        best = np.argsort((away**2).sum(2), axis=1, kind="stable")[:, :PROBES]
        return self.code(np.floor(steps)[:, None] + self.moves[best])


def _hashed(vectors: DataFrame, method: str) -> DataFrame:
    """A row for each table and bucket that StableHash's method names in the row's band."""
    @F.pandas_udf("array<struct<table: int, bucket: long>>")
    def hashes(column: pd.Series, longest: pd.Series, rows: pd.Series) -> pd.Series:
        out = pd.Series([[{"table": 0, "bucket": 0}]] * len(column), dtype=object)
        large = column[rows > FEW_ROWS]
        for (dimensions, most), group in large.groupby([large.map(len), longest[large.index]]):
            stacked = np.stack(group)
            found = [getattr(StableHash(t, dimensions, most), method)(stacked) for t in range(TABLES)]
            for at, *buckets in zip(column.index.get_indexer(group.index), *found):
                out.iloc[at] = [{"table": t, "bucket": int(b)} for t, row in enumerate(buckets) for b in row]
        return out

    return (vectors.withColumn("hash", F.explode(hashes("vector", "longest", "rows")))
            .select("class", "vector", "dimensions", "band", "hash.*"))


def _compared(entries: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Inner products (query, class, score) of the k + 1 best entries for each probe of a bucket, and more."""
    size = lambda df, name: df.groupBy(BUCKET).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))
    # Both sides of a large bucket are cut into parts, and each pair of parts is a group of its own.
    parts = size(entries, "rows").join(size(probes, "columns"), BUCKET)
    part = lambda n: F.pmod(F.xxhash64("class"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = entries.join(parts, BUCKET).withColumn("i", part("rows")).withColumn("j", every("columns"))
    right = probes.join(parts.toDF(*parts.columns), BUCKET).withColumn("j", part("columns")).withColumn("i", every("rows"))

    def compare(stored: pd.DataFrame, sought: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or sought.empty:
            return pd.DataFrame({"query": [], "class": [], "score": []})
        scores = np.stack(sought["vector"]) @ np.stack(stored["vector"]).T
        top = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, :k + 1]
        least = np.take_along_axis(scores, top, 1).min(1, keepdims=True)
        row, column = np.nonzero(scores >= least)  # with all ties of the last
        return pd.DataFrame({"query": sought["class"].to_numpy()[row], "class": stored["class"].to_numpy()[column],
                             "score": scores[row, column]})

    key = [*BUCKET, "i", "j"]
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(compare, "query long, class long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k rows of vectors (vec_id, embedding) found nearest to each row of queries (the same columns).

    Returns query_id, rank from 1, vec_id and score, the inner product in double precision; ties go to
    the smaller vec_id. Rows with the query's own vec_id are no candidates. Vectors that are null, zero
    or hold a null or non-finite component take no part, nor do rows without an id; vectors of other
    lengths than the query's are not compared with it. Rows that repeat an id and a vector count once.
    """
    index, asked = _usable(vectors), _usable(queries)
    # Equal vectors are searched once. Only the k + 1 smallest ids of each can be among anyone's k.
    by_class = Window.partitionBy("class").orderBy("vec_id")
    members = cut_lineage(index.withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= k + 1))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    norm = F.greatest(F.sqrt(squares), F.lit(1e-150))
    # Norms of a band differ by a factor of 2 at most; those around 1 share one.
    classes = (members.where("place = 1").select("class", "vector", F.size("vector").alias("dimensions"), norm.alias("norm"))
               .withColumn("band", F.floor(F.log2("norm") + 0.5).cast("int")))
    wanted = asked.groupBy("class").agg(F.first("vector").alias("vector")).withColumn("dimensions", F.size("vector"))
    bands = F.broadcast(cut_lineage(classes.groupBy("dimensions", "band")
                                    .agg(F.max("norm").alias("longest"), F.count("*").alias("rows"))))

    entries = cut_lineage(_hashed(classes.join(bands, ["dimensions", "band"]), "bucket"))
    probes = cut_lineage(_hashed(wanted.join(bands, "dimensions"), "probes"))
    itself = wanted.select(F.col("class").alias("query"), "class", squares.alias("score"))
    near = cut_lineage(_best(_compared(entries, probes, k).unionByName(itself), members, k))

    # A query needs k rows besides its own; those that found fewer are compared with all vectors.
    sizes = members.groupBy("class").agg(F.count("*").alias("size"))
    served = near.join(sizes, "class").groupBy("query").agg(F.sum("size").alias("size")).where(F.col("size") > k)
    short = cut_lineage(wanted.join(served, wanted["class"] == served["query"], "left_anti"))
    if not short.isEmpty():
        whole = [F.lit(0).alias(name) for name in BUCKET[1:]]
        every = _compared(classes.select("class", "vector", "dimensions", *whole),
                          short.select("class", "vector", "dimensions", *whole), k)
        near = near.join(short.select(F.col("class").alias("query")), "query", "left_anti").unionByName(_best(every, members, k))
    return _ranked(near, members, asked, k)


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, vector, class) of vectors that can be compared; class stands for the vector."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    return (vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall("vector", sound) & F.exists("vector", lambda x: x != 0))
            .withColumn("vector", F.transform("vector", lambda x: x + 0.0))  # no negative zeros
            .withColumn("class", F.xxhash64("vector")).dropDuplicates(["vec_id", "class"]))


def _best(scored: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The k + 1 nearest classes of equal vectors (query, class, score) of each query."""
    least = members.where("place = 1").select("class", F.col("vec_id").alias("least"))
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "least")
    return (scored.groupBy("query", "class").agg(F.max("score").alias("score")).join(least, "class")
            .withColumn("place", F.row_number().over(by_query)).where(F.col("place") <= k + 1)
            .select("query", "class", "score"))


def _ranked(near: DataFrame, members: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of each query from its nearest classes of equal vectors."""
    by_row = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    rows = (near.join(members.select("class", "vec_id"), "class")
            .withColumn("place", F.row_number().over(by_row)).where(F.col("place") <= k + 1)
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")))
    others = F.filter("near", lambda n: n["vec_id"] != F.col("query_id"))
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("class").alias("query")).join(rows, "query")
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "found"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
