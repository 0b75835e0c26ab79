"""Join of near-identical documents on word shingles, with signature trees.

Documents link when their shingle sets overlap enough. Sets that can link must share one of their
rarest shingles, which deals the documents into blocks; inside a block, a tree of OR-combined
bitmaps and size ranges is traversed against itself, and pairs of nodes that cannot hold a linked
pair are pruned. Parts that are already connected are not compared again, so a group of thousands
of near copies costs about as many comparisons as it has documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rootscope.llm.components import connected_components
from rootscope.llm.hashing import mix, shingle_hashes, word_hashes
from rootscope.session import cut_lineage

WORD_SLOTS = 1 << 18
BITMAP_BITS = 8192
LEAF_SETS = 16
BLOCK_SETS = 2000
SIZE_LEVELS = 4
#: Prefixes are longer by this fraction of the overlap that a link takes, and must share as much more.
SPARE = 64
NO_ID = -(2**63)


@dataclass
class Node:
    """Sets lo to hi of a block: the union of their bitmaps, and the range of their sizes."""

    lo: int
    hi: int
    bits: np.ndarray
    smallest: int
    largest: int
    surplus: int
    parts: tuple[Node, ...] = ()


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    flags = np.zeros(BITMAP_BITS, bool)
    flags[shingles % np.uint64(BITMAP_BITS)] = True
    return np.packbits(flags).view(np.uint64)


class SignatureTree:
    """Finds links that connect the linked sets of one block."""

    def __init__(self, sets: list[np.ndarray], min_percent: int):
        self.sets = sorted(sets, key=lambda s: int(s[0]))
        self.order = sorted(range(len(sets)), key=lambda i: int(sets[i][0]))
        self.percent = min_percent
        self.sizes = np.array([len(s) for s in self.sets])
        self.bits = np.stack([_bitmap(s) for s in self.sets])
        self.surplus = self.sizes - np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        self.labels = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def build(self, lo: int, hi: int) -> Node:
        parts: tuple[Node, ...] = ()
        if hi - lo > LEAF_SETS:
            middle = (lo + hi) // 2
            parts = (self.build(lo, middle), self.build(middle, hi))
        bits = np.bitwise_or.reduce([p.bits for p in parts] if parts else self.bits[lo:hi])
        return Node(lo, hi, bits, int(self.sizes[lo:hi].min()), int(self.sizes[lo:hi].max()),
                    int(self.surplus[lo:hi].max()), parts)

    def connected(self, one: Node, two: Node) -> bool:
        label = self.labels[one.lo]
        return bool((self.labels[one.lo:one.hi] == label).all() and (self.labels[two.lo:two.hi] == label).all())

    def hopeless(self, one: Node, two: Node) -> bool:
        """No pair of sets from the two nodes can share enough.

        Shared shingles fall on shared bits; a set has surplus more shingles than bits.
        """
        overlap = int(np.bitwise_count(one.bits & two.bits).sum()) + min(one.surplus, two.surplus)
        overlap = min(overlap, one.largest, two.largest)
        return (overlap * (100 + self.percent) < self.percent * (one.smallest + two.smallest)
                or 100 * min(one.largest, two.largest) < self.percent * max(one.smallest, two.smallest))

    def traverse(self, one: Node, two: Node) -> None:
        if self.connected(one, two) or self.hopeless(one, two):
            return
        if one is two and one.parts:
            for part in one.parts:
                self.traverse(part, part)
            self.traverse(*one.parts)
        elif one.parts and (one.hi - one.lo >= two.hi - two.lo or not two.parts):
            for part in one.parts:
                self.traverse(part, two)
        elif two.parts:
            for part in two.parts:
                self.traverse(one, part)
        else:
            self.compare(one, two)

    def compare(self, one: Node, two: Node) -> None:
        """Exact comparison of the pairs of two leaves that their own bitmaps do not rule out."""
        a, b = slice(one.lo, one.hi), slice(two.lo, two.hi)
        shared = np.bitwise_count(self.bits[a, None] & self.bits[None, b]).sum(2, dtype=np.int64)
        shared += np.minimum(self.surplus[a, None], self.surplus[None, b])
        enough = shared * (100 + self.percent) >= self.percent * (self.sizes[a, None] + self.sizes[None, b])
        for i, j in np.argwhere(enough) + (one.lo, two.lo):
            if self.labels[i] != self.labels[j]:
                common = len(self.sets[i]) + len(self.sets[j]) - len(np.union1d(self.sets[i], self.sets[j]))
                if common * (100 + self.percent) >= self.percent * (self.sizes[i] + self.sizes[j]):
                    self.labels[self.labels == self.labels[j]] = self.labels[i]
                    self.links.append((self.order[i], self.order[j]))

    def connect(self) -> list[tuple[int, int]]:
        root = self.build(0, len(self.sets))
        self.traverse(root, root)
        return self.links


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(46)).astype(np.int64)


def word_commonness(docs: DataFrame) -> np.ndarray:
    """For each of WORD_SLOTS hashed word slots, the binary logarithm of its words in all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(WORD_SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                np.add.at(total, _slots(word_hashes(text)), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    counted = docs.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    levels = np.zeros(WORD_SLOTS, np.uint64)
    found = counted.toPandas()  # at most WORD_SLOTS rows, whatever the input
    levels[found["slot"]] = np.log2(found["n"].to_numpy()).astype(np.uint64)
    return levels


def ranked_shingles(text: str, size: int, levels: np.ndarray) -> np.ndarray:
    """The text's distinct shingles as sortable numbers, those with the rarest words first."""
    words = word_hashes(text)
    if not len(words):
        return words
    commonness, size = levels[_slots(words)], min(size, len(words))
    rarest = np.lib.stride_tricks.sliding_window_view(commonness, size).min(1)
    return np.unique((rarest << np.uint64(57)) | (shingle_hashes(words, size) >> np.uint64(7)))


def _set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id of a whole set."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def similar_documents(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Each row of docs as (doc_id, n_shingles, component_id).

    n_shingles is the number of distinct runs of shingle_words words (white space separates words,
    A-Z count as a-z; a shorter text is one run). Two documents link when their sets' intersection
    is at least min_percent of their union; component_id is the smallest doc_id that links reach.
    A null text, or one without words, has no set: n_shingles 0, linked with nothing. Rows that
    repeat a doc_id keep their own sets. A null doc_id takes part, and is no component_id unless all
    ids of the component are null. Only doc_id and text are read. Shingles are compared as 57-bit
    hashes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    levels = spark.sparkContext.broadcast(word_commonness(docs))

    @F.pandas_udf("n_shingles long, set_id long, prefix array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = [ranked_shingles(text or "", shingle_words, levels.value) for text in texts]
        overlaps = [-(-min_percent * len(s) // 100) for s in sets]
        # Sets that link share 1 + overlap // SPARE of their first shingles, by the smaller one's overlap.
        prefixes = [s[:len(s) - n + 1 + n // SPARE].view(np.int64) for s, n in zip(sets, overlaps)]
        return pd.DataFrame({"n_shingles": list(map(len, sets)), "prefix": prefixes,
                             "set_id": pd.array([_set_id(s) if len(s) else None for s in sets], "Int64")})

    sketches = cut_lineage(docs.select("doc_id", sketch("text").alias("sketch")).select("doc_id", "sketch.*"))
    links = cut_lineage(_links(docs, sketches, levels, shingle_words, min_percent))
    roots = connected_components(links).withColumnRenamed("vertex", "set_id")
    sets = (sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
            .join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    components = sets.join(sets.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return (sketches.select("doc_id", "n_shingles", "set_id")
            .join(components.select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _links(docs: DataFrame, sketches: DataFrame, levels, shingle_words: int, min_percent: int) -> DataFrame:
    """Links (a, b) between set ids that connect all linked sets."""
    tokens = sketches.select(F.explode("prefix").alias("token"), "set_id", "n_shingles")
    shared = (tokens.groupBy("token").agg(F.min("set_id").alias("block"), F.max("set_id").alias("last"))
              .where("block < last").select("token", "block"))
    # Chance matches are few: a set with fewer shared shingles than a link takes has none, and leaving
    # out its least blocks is safe while they hold under half as many, since the other set of a link
    # leaves out under half as well. Exact copies count more than once, which only keeps more.
    level = F.floor(F.log("n_shingles") * SIZE_LEVELS / math.log(100 / min(min_percent, 99))).cast("int")
    smallest = F.ceil(F.col("n_shingles") * min_percent / 100)
    needed = 1 + F.floor(F.ceil(smallest * min_percent / 100) / SPARE)
    of_set = Window.partitionBy("set_id")
    least_first = of_set.orderBy("held", "block").rowsBetween(Window.unboundedPreceding, 0)
    members = cut_lineage(tokens.join(shared, "token").groupBy("block", "set_id", "n_shingles")
                          .agg(F.count("*").alias("held"))
                          .withColumn("all", F.sum("held").over(of_set))
                          .withColumn("least", F.sum("held").over(least_first))
                          .where((F.col("all") >= needed) & (2 * F.col("least") >= needed))
                          .select("block", "set_id", level.alias("level")))
    # Sets without another one of a similar size in their block link with nothing there. One level
    # more than the threshold allows makes up for rounding.
    reach = F.explode(F.sequence(F.col("level") - SIZE_LEVELS - 1, F.col("level") + SIZE_LEVELS + 1))
    similar = (members.groupBy("block", "level").count().select("block", reach.alias("level"), "count")
               .groupBy("block", "level").agg(F.sum("count").alias("n")).where("n > 1").drop("n"))
    members = cut_lineage(members.join(similar, ["block", "level"]).select("block", "set_id"))
    # Blocks of over BLOCK_SETS sets are cut into parts, and every pair of parts is a task of its own.
    parts = (members.groupBy("block").count()
             .select("block", F.ceil(F.col("count") / F.lit(BLOCK_SETS)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    dealt = (members.join(parts, "block").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("set_id", F.struct("block", F.least("part", "other").alias("i"),
                                        F.greatest("part", "other").alias("j")).alias("task")))
    texts = (sketches.where("set_id IS NOT NULL").groupBy("set_id")
             .agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("sample"))
             .join(dealt.groupBy("set_id").agg(F.collect_set("task").alias("tasks")), "set_id"))
    rows = (docs.where("text IS NOT NULL").withColumn("sample", F.coalesce("doc_id", F.lit(NO_ID)))
            .join(texts, "sample").select(F.explode("tasks").alias("task"), "set_id", "text"))

    def connect(block: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        ids = list(block)
        return [(ids[i], ids[j]) for i, j in SignatureTree(list(block.values()), min_percent).connect()]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, block = None, {}
        for batch in batches:
            found = []
            for key, set_id, text in zip(zip(batch["block"], batch["i"], batch["j"]), batch["set_id"], batch["text"]):
                if key != current:
                    found += connect(block) if len(block) > 1 else []
                    current, block = key, {}
                shingles = ranked_shingles(text, shingle_words, levels.value)
                if _set_id(shingles) == set_id:  # another text can have the same doc_id
                    block[set_id] = np.sort(mix(shingles))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(connect(block) if len(block) > 1 else [], columns=["a", "b"], dtype="int64")

    return (rows.select("task.*", "set_id", "text").repartition("block", "i", "j")
            .sortWithinPartitions("block", "i", "j").mapInPandas(join, "a long, b long"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4, min_percent=85)
