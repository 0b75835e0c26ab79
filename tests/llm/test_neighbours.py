"""Nearest neighbours: recall against all inner products, and exact answers on small tables."""

from __future__ import annotations

import numpy as np

from rootscope.llm.neighbours import embedding_neighbours, nearest_neighbours


def test_recall_on_stored_vectors(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/embeddings.parquet").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    found = embedding_neighbours(spark, medium_dir).toPandas()
    hits = []
    for at in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[at]
        scores[at] = -np.inf
        mine = found[found["query_id"] == ids[at]].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 21)) and mine["score"].is_monotonic_decreasing
        np.testing.assert_allclose(mine["score"], vectors[mine["vec_id"].map(dict(zip(ids, range(len(ids)))))] @ vectors[at])
        hits.append(len(set(mine["vec_id"]) & set(ids[np.argsort(-scores)[:20]])) / 20)
    assert np.mean(hits) >= 0.9


def test_equal_vectors_ties_and_unusable_rows(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100, [2.0, 0.0]), (101, None), (102, [0.0, 0.0]), (103, [1.0, None]),
            (104, [float("nan"), 1.0]), (105, [float("inf"), 1.0]), (106, [1.0]), (None, [1.0, 0.0]), (100, [2.0, 0.0])]
    frame = spark.createDataFrame([(i, v, 0.5) for i, v in rows], "vec_id long, embedding array<double>, score double")
    found = nearest_neighbours(frame, frame.where("vec_id IN (0, 39, 100, 101, 106)"), 3).collect()
    near = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        near.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert near == {0: [(100, 2.0), (1, 1.0), (2, 1.0)], 39: [(100, 2.0), (0, 1.0), (1, 1.0)],
                    100: [(0, 2.0), (1, 2.0), (2, 2.0)]}
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_one_long_vector_and_few_candidates(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[0] *= 1e6
    frame = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    stored = list(enumerate(vectors))
    found = nearest_neighbours(frame(stored), frame(stored[1:101]), 20).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == 100
    hits = 0
    for query, mine in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert (0 in set(mine["vec_id"])) == (scores[0] > 0)
        hits += len(set(mine["vec_id"]) & set(np.argsort(-scores)[:20]))
    assert hits / 2000 >= 0.9
    # All 299 others are asked for: buckets that no probe reaches count too.
    every = nearest_neighbours(frame(stored[1:301]), frame(stored[1:11]), 299).toPandas()
    assert (every.groupby("query_id")["vec_id"].nunique() == 299).all() and len(every) == 2990
