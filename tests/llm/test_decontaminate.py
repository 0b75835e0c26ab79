"""Benchmark windows in documents against a word-by-word search."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rootscope.llm.decontaminate import benchmark_hits, contaminated_documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    out = []
    for doc_id, text in docs:
        found, covered, ids = words(text), set(), set()
        for item_id, item in items:
            wanted = words(item)
            for at in range(max(1, len(wanted) - size + 1)) if wanted else []:
                window = wanted[at:at + size]
                for start in range(len(found) - len(window) + 1):
                    if found[start:start + len(window)] == window:
                        covered |= set(range(start, start + len(window)))
                        ids |= {str(item_id)} if item_id is not None else set()
        out.append((doc_id, len(found), len(covered), sorted(ids)))
    return sorted(out, key=str)


def found(docs, benchmark, size):
    rows = benchmark_hits(docs, benchmark, size).select("doc.doc_id", "hits.*").collect()
    return sorted(((r[0], r[1], r[2], r[3]) for r in rows), key=str)


def test_equals_word_by_word_search(spark):
    items = [(1, "a b c d e"), (2, "B, c; D e f"), (10, "über ÜBER x"), (3, "a"), (4, None), (5, " .!"), (None, "q r s"),
             (6, "ΟΔΟΣ'ΑΒΓ"), (7, "İ ΣΑΣ i̇")]
    docs = [(1, "x A b-C d e f"), (2, None), (3, ""), (4, "...a b"), (5, "über ÜBER x"), (6, "über über x"), (7, "b c d"),
            (8, "a a a a"), (8, "b c"), (None, "q r s t"), (None, "none"), (9, "K c d e K")]
    frame = spark.createDataFrame([(i, t, [1], "z") for i, t in docs],
                                  "doc_id long, text string, places array<int>, words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert found(frame, benchmark, 3) == brute_force(docs, items, 3)
    assert found(frame.limit(0), benchmark, 3) == []
    assert {r[2] for r in found(frame, benchmark.limit(0), 3)} == {0}


def test_stored_documents(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    want = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()], 10)
    assert found(docs, items, 10) == want
    assert contaminated_documents(spark, small_dir).where(F.col("contaminated")).count() == sum(r[2] > 0 for r in want) > 0


def test_no_python_on_the_executors(spark, small_dir):
    plan = contaminated_documents(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
