"""Near-identical documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from rootscope.llm.jaccard import SignatureTree, near_copies, similar_documents


def brute_force(rows, size, percent):
    """doc_id -> (number of shingles, smallest linked doc_id), comparing every pair of rows."""
    sets = []
    for _, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    label = list(range(len(rows)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def result(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_shingles", "component_id").collect())


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 50)])
def test_equals_brute_force(spark, size, percent):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "  ÉTÉ é"), (6, "one two three")]
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 8, 30, 200]))
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((100 + len(rows), rng.choice([" ", "\n"]).join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_id string")
    assert result(similar_documents(docs, size, percent)) == brute_force(rows, size, percent)


def test_repeated_ids_null_ids_and_no_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(7, text), (7, "other words stand here now"), (None, text), (9, text)],
                                 "doc_id long, text string")
    got = {(r[0], r[1], r[2]) for r in similar_documents(docs).collect()}
    assert got == {(7, 4, 7), (7, 1, 7), (None, 4, 7), (9, 4, 7)}
    assert similar_documents(docs.limit(0)).count() == 0


def test_large_blocks_are_cut_into_pairs_of_parts(spark, monkeypatch):
    monkeypatch.setattr("rootscope.llm.jaccard.BLOCK_SETS", 5)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:i], "new", *words[i + 1:]])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(similar_documents(docs)) == brute_force(rows, 5, 80)


def test_tree_skips_what_is_connected(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(1)
    base = rng.integers(1, 2**60, 400).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[:395], rng.integers(1, 2**60, 5).astype(np.uint64)])) for _ in range(500)]
    tree = SignatureTree(sets, 85)
    assert len(tree.connect()) == 499


def test_stored_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert result(near_copies(spark, small_dir)) == brute_force(rows, 4, 85)
