"""Clusters of embeddings around integer centroids, with distances bounded by n-simplex projection.

A few pivots span a simplex. A vector's distances to them fix its place above the simplex's base: an apex
with one coordinate for each base dimension and its height. The distance between two apexes on the same
side of the base is never above the true distance of their vectors, and that on opposite sides never
below it. The distances to the pivots are stored; each round then rules out the centroids that cannot be
nearest by these bounds, and compares exact integer distances to the others only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.session import cut_lineage

SCALE = 1024
#: Larger components, after scaling, could overflow a 64-bit squared distance.
MAX_COMPONENT = 2**26
#: The pivots are the centroids at the start of these rounds: near their last places bounds are tightest.
PIVOT_ROUNDS = (0, 2, 4)
#: A pivot this close to the others' base, as a share of its distance to the first one, adds nothing but rounding.
MIN_HEIGHT = 0.01
SLACK = 1e-6


@dataclass(frozen=True)
class Simplex:
    """Pivots in general position, and their triangular coordinates but for the first one's, the origin."""

    pivots: np.ndarray
    corners: np.ndarray

    def extended(self, candidates: np.ndarray) -> Simplex:
        """With the candidates that stand clear of the base of all pivots before them."""
        simplex = self
        for candidate in candidates:
            apex = simplex.apexes(simplex.distances(candidate[None]))[0]
            if apex[-1] > MIN_HEIGHT * np.sqrt(apex @ apex):
                corners = np.zeros((len(apex), len(apex)))
                corners[:-1, :-1], corners[-1] = simplex.corners, apex
                simplex = Simplex(np.vstack([simplex.pivots, candidate]), corners)
        return simplex

    def distances(self, vectors: np.ndarray, skip: int = 0) -> np.ndarray:
        """Squared distances of vectors to the pivots after the first skip ones."""
        return np.stack([squared_distances(vectors, pivot) for pivot in self.pivots[skip:]], 1)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Base coordinates and height of each vector, from its squared distances to the pivots."""
        squares = distances.astype(float)
        inner = ((self.corners**2).sum(1) + squares[:, :1] - squares[:, 1:]) / 2
        base = np.linalg.solve(self.corners, inner.T).T if len(self.corners) else inner
        height = np.sqrt(np.maximum(0, squares[:, 0] - (base**2).sum(1)))
        return np.column_stack([base, height])


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer vectors to one integer point."""
    away = vectors - point
    return np.einsum("ij,ij->i", away, away)


def possible_centroids(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector, which centroids can be nearest by the bounds of their apexes."""
    base = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(2)
    lower = base + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    upper = base + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    least = upper.min(1, keepdims=True)
    return lower <= least + SLACK * (1 + least)


def nearest_centroids(batch: pd.DataFrame, centroids: np.ndarray,
                      simplex: Simplex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A batch's vectors, the nearest centroid of each (ties: the smaller number) and the squared distance."""
    vectors = _stacked(batch["vector"], np.int32).astype(np.int64)
    apexes = simplex.apexes(_stacked(batch["distances"], np.int64))
    possible = possible_centroids(apexes, simplex.apexes(simplex.distances(centroids)))
    nearest = np.zeros(len(vectors), np.int64)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = squared_distances(vectors[rows], centroid)
        closer = found < distance[rows]
        nearest[rows[closer]], distance[rows[closer]] = number, found[closer]
    return vectors, nearest, distance


def _stacked(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _integers(embedding: str, dimensions: int):
    """The scaled components as integers; null for vectors that take no part."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= MAX_COMPONENT / SCALE)
    vector = F.col(embedding).cast("array<double>")
    return F.when((F.size(vector) == dimensions) & F.forall(vector, sound),
                  F.transform(vector, lambda x: F.floor(x * SCALE).cast("int")))


def _with_distances(rows: DataFrame, simplex: Simplex, known: int) -> DataFrame:
    """Rows with their stored distances to the first known pivots, and to the others too."""
    @F.pandas_udf("binary")
    def extended(vectors: pd.Series, distances: pd.Series) -> pd.Series:
        more = simplex.distances(_stacked(vectors, np.int32).astype(np.int64), known)
        return pd.Series([old + new.tobytes() for old, new in zip(distances, more)], dtype=object)

    return cut_lineage(rows.withColumn("distances", extended("vector", "distances")))


def _moved(rows: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Centroids after one round: the floor of each cluster's exact mean; empty clusters stay."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            vectors, nearest, _ = nearest_centroids(batch, centroids, simplex)
            for cluster in np.unique(nearest):
                mine = vectors[nearest == cluster]
                total[cluster] += [*mine.sum(0), len(mine)]
        cluster, place = np.nonzero(total)
        yield pd.DataFrame({"cluster": cluster, "place": place, "total": total[cluster, place]})

    found = (rows.select("vector", "distances").mapInPandas(sums, "cluster int, place int, total long")
             .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    totals = {(r.cluster, r.place): int(r.total) for r in found.collect()}  # at most one for each component
    moved, size = centroids.copy(), centroids.shape[1]
    for cluster in range(len(centroids)):
        if count := totals.get((cluster, size)):
            moved[cluster] = [totals.get((cluster, place), 0) // count for place in range(size)]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                    seed: str = "3") -> DataFrame:
    """Clusters of vectors (vec_id, embedding) as (vec_id, cluster, distance, centroid).

    Components are scaled to integers, floor(1024 * x). Rows whose embedding is null, has another
    length than dimensions, or holds a null, non-finite or huge component (over 65,536) take no part.
    Centroids start as the vectors with the smallest SHA-256 of 'seed:vec_id', rows without an id last.
    Each round assigns every vector to its nearest centroid by squared Euclidean distance (ties: the
    smaller number) and moves the centroids to the floor of their vectors' means; a centroid without
    vectors stays. distance is that to the last centroids, whose components centroid lists. Rows that
    repeat an id, or a vector, count each time. With fewer vectors than clusters, each starts one.
    """
    kept = (vectors.select(F.col("vec_id").cast("long"), _integers("embedding", dimensions).alias("vector"))
            .where("vector IS NOT NULL"))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = kept.orderBy(first.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in start], np.int64).reshape(len(start), dimensions)

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(row, np.int32).tobytes() for row in column], dtype=object)

    found = "vec_id long, cluster int, distance long"
    if not start:
        return (vectors.sparkSession.createDataFrame([], found)
                .withColumn("centroid", F.array().cast("array<long>")))
    rows = kept.select("vec_id", packed("vector").alias("vector"), F.lit(b"").alias("distances"))
    simplex, known = Simplex(centroids[:1], np.zeros((0, 0))), 0
    for number in range(rounds + 1):
        if number in PIVOT_ROUNDS:
            simplex = simplex.extended(centroids)
            if len(simplex.pivots) > known:
                rows = _with_distances(rows, simplex, known)
            known = len(simplex.pivots)
        if number < rounds:
            moved = _moved(rows, centroids, simplex)
            if (moved == centroids).all():  # and so they would in all later rounds
                break
            centroids = moved

    @F.pandas_udf("cluster int, distance long")
    def assign(vectors: pd.Series, distances: pd.Series) -> pd.DataFrame:
        batch = pd.DataFrame({"vector": vectors, "distances": distances})
        _, nearest, distance = nearest_centroids(batch, centroids, simplex)
        return pd.DataFrame({"cluster": nearest.astype(np.int32), "distance": distance})

    last = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in row]) for row in centroids])
    return (rows.select("vec_id", assign("vector", "distances").alias("found")).select("vec_id", "found.*")
            .withColumn("centroid", F.get(last, F.col("cluster"))))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of the stored embeddings, with the summed distances of each and of all."""
    found = cut_lineage(cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")))
    inertia = found.groupBy("cluster", "centroid").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(row.cluster_inertia for row in inertia)
    rows = [(row.cluster, row.cluster_inertia, total, ",".join(map(str, row.centroid))) for row in inertia]
    sums = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, components string")
    # One row for each cluster.
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("components", 256).alias("centroid_sha256"))
