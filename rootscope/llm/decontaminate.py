"""Benchmark items in documents, found by an exact join on word windows.

A window is a run of consecutive words of an item. A document that holds a window holds its rarest
word too, so with the words ordered by their counts over all documents, one word per window is
joined; length and position bounds remove places where the window cannot fit, and the words that
stand there are then compared with the whole window. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.functions.joins import broadcast_if_small
from rootscope.session import cut_lineage

WINDOW_WORDS = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters; none in a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def small_letters(text: Column) -> Column:
    """A-Z as a-z; other capitals stay."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each distinct window (phrase, length) and the item_ids that have it; a short item is one window."""
    words = benchmark.select("item_id", words_of(small_letters(F.col("text"))).alias("words")).where("size(words) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    return (words.withColumn("start", start)
            .select("item_id", F.slice("words", F.col("start"), size).alias("window"))
            .groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .select(F.array_join("window", " ").alias("phrase"), F.size("window").alias("length"), "items", "window"))


def _anchors(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """For each window that can occur, its rarest word over all documents and where it stands in it."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (docs.select(F.explode(words_of(small_letters(F.col("text")))).alias("word"))
              .join(broadcast_if_small(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n")))
    return (windows.select("phrase", "length", "items", F.posexplode("window").alias("at", "word"))
            .join(counts, "word", "left").groupBy("phrase", "length", "items")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("rarest"))
            .where("rarest.n > 0").select("phrase", "length", "items", "rarest.word", "rarest.at"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Rows (doc, hits): each row of docs as a struct, and what its text shares with the benchmark.

    hits holds n_words; n_hit, the words inside any occurrence of an item's window; and items, the
    sorted ids (as text) of the items with occurring windows. Null and empty texts have no words.
    Items without words are left out, an item without an id counts for n_hit and is not listed. Rows
    of docs that repeat a doc_id, or have none, are judged by their own texts.
    """
    anchors = cut_lineage(_anchors(docs, cut_lineage(item_windows(benchmark, window_words))))
    words = docs.select("doc_id", words_of(small_letters(F.col("text"))).alias("words"))
    start = F.col("pos") - F.col("at")
    places = (words.select("doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("pos", "word"))
              .join(broadcast_if_small(anchors), "word")
              .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
              .groupBy("doc_id").agg(F.collect_list(F.struct(start.alias("start"), "length", "phrase", "items"))
                                     .alias("places")))
    joined = (docs.select(F.struct(*docs.columns).alias("doc"))
              .join(places, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left")
              .select("doc", "places", words_of(F.col("doc.text")).alias("words")))
    phrase = lambda p: small_letters(F.array_join(F.slice("words", p["start"] + 1, p["length"]), " "))
    stands = F.filter("places", lambda p: phrase(p) == p["phrase"])
    covered = F.flatten(F.transform("found", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    return (joined.select("doc", F.size("words").alias("n_words"), F.coalesce(stands, F.array()).alias("found"))
            .select("doc", F.struct(F.col("n_words").cast("long").alias("n_words"),
                                    F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                                    F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"))
                    .alias("hits")))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in ten-word windows of benchmark items, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    hits = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.select("doc.doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                       (F.col("hits.n_hit") > 0).alias("contaminated"))
