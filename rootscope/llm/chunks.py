"""Passages that repeat across documents, found by content-defined chunks.

A chunk ends at the smallest rolling gear hash of any SPAN_BYTES in a row, so the same passage is cut in
the same places whatever stands before it, and none of MIN_CHARS or more is without a whole chunk. Chunks
are matched by digest. Runs of matching neighbours are then extended to the true ends of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.session import cut_lineage

GEAR = np.random.default_rng(6).integers(0, 2**32, 256).astype(np.uint32)
WINDOW_BYTES = 16
#: Chunks are at most this long, and half of it on average.
SPAN_BYTES = 64
#: A passage that went on for longer beside a chunk would hold another whole one.
CONTEXT_CHARS = 160
MIN_CHARS = 160


RUN = ["earlier", "low", "high", "low_digest", "high_digest"]
SIDE = ["after", "digest", "row", "at", "beside", "other", "earlier"]


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """The end of each chunk of UTF-8 bytes; the last is the end of the text."""
    if len(data) <= SPAN_BYTES:
        return np.array([len(data)])
    gear, width = GEAR[data], 1
    while width < WINDOW_BYTES:  # sums of 2, 4, 8 and 16 shifted bytes
        gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width))
        width *= 2
    low = np.uint64(2**32 - 1)
    least, width = gear.astype(np.uint64) << np.uint64(32) | (low - np.arange(len(data), dtype=np.uint64)), 1
    while width < SPAN_BYTES:  # the last smallest hash of 2, 4, ... bytes
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    picked = (low - (least & low)).astype(np.int64)
    picked = picked[np.flatnonzero(np.diff(picked, prepend=-1))]
    hashes = gear[picked]
    if (hashes[1:] == hashes[:-1]).any():  # as in repeated characters: as few ends as SPAN_BYTES allows
        kept, last = [0], len(picked) - 1
        for i in range(1, len(picked)):
            if not (i < last and hashes[kept[-1]] == hashes[i] == hashes[i + 1]
                    and picked[i + 1] - picked[kept[-1]] <= SPAN_BYTES):
                kept.append(i)
        picked = picked[kept]
    ends = picked + 1
    for _ in range(3):  # never within a character
        ends = ends + ((ends < len(data)) & (data[np.minimum(ends, len(data) - 1)] & 0xC0 == 0x80))
    return np.append(np.unique(ends[ends < len(data)]), len(data))


def chunk_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Digests and ends (in characters) of a text's chunks."""
    raw = text.encode("utf-8", "replace")
    if not raw:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(raw, np.uint8)
    ends = chunk_ends(data)
    # With the bytes that made the chunk begin there, so that chunks of a few letters do not match by chance.
    digests = np.array([xxhash.xxh3_64_intdigest(raw[max(0, a - WINDOW_BYTES):b])
                        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], np.uint64)
    return digests.view(np.int64), np.cumsum(data & 0xC0 != 0x80)[ends - 1]


def _runs(start: np.ndarray, end: np.ndarray, digest: np.ndarray, earlier: bool) -> list[dict]:
    """Where each run of neighbouring chunks begins and ends; the chunks are given in order."""
    if not len(start):
        return []
    cuts = np.flatnonzero(start[1:] != end[:-1])
    first, last = np.append(0, cuts + 1), np.append(cuts, len(start) - 1)
    columns = (start[first], end[last], digest[first], digest[last])
    return [dict(zip(RUN, (earlier, *run))) for run in zip(*(c.tolist() for c in columns))]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text beside each named chunk, read away from it."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        out = []
        for row, packed, sides in zip(batch["row"], batch["packed"], batch["sides"]):
            text = unpack(packed).decode()
            for side in sides:
                at = side["at"]
                beside = text[at:at + CONTEXT_CHARS] if side["after"] else text[max(0, at - CONTEXT_CHARS):at][::-1]
                if beside:
                    out.append((side["after"], side["digest"], row, at, beside, 0, 0))
        yield pd.DataFrame(out, columns=SIDE)


def _shared_length(a: str, b: str) -> int:
    """How many characters two texts begin with alike."""
    if a == b:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many characters beside a chunk a text sorted before it shares: of any other row, and of an earlier row.

    Of the texts gone by, it is enough to know the least and largest row for each length that the last one
    shares with them, so a chunk may stand in any number of rows.
    """
    chunk, last_row, last = None, 0, ""
    lengths: list[tuple[int, int, int]] = []  # ascending: shared characters, least row, largest row
    for batch in batches:
        others, earliers = batch["other"].tolist(), batch["earlier"].tolist()
        for i, (after, digest, row, beside) in enumerate(zip(*(batch[c] for c in ("after", "digest", "row", "beside")))):
            if chunk != (after, digest):
                chunk, lengths = (after, digest), []
            else:
                shared, least, largest = _shared_length(last, beside), last_row, last_row
                while lengths and lengths[-1][0] >= shared:
                    _, low, high = lengths.pop()
                    least, largest = min(least, low), max(largest, high)
                lengths.append((shared, least, largest))
            last_row, last = row, beside
            others[i] = max(others[i], next((n for n, low, high in reversed(lengths) if low != row or high != row), 0))
            earliers[i] = max(earliers[i], next((n for n, low, _ in reversed(lengths) if low < row), 0))
        yield batch.assign(other=others, earlier=earliers)


def repeated_passages(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each passage of a document that other documents repeat, as characters start to end.

    Columns: doc_id; start; end; copied_chars, how many of them an earlier row of docs has already:
    removing these leaves one copy of everything. A passage is a stretch of at least min_chars characters
    made up of chunks that each occur in another row too, and of the text beside them that such a row
    shares. Rows without such passages, null and empty texts are not returned. Rows that repeat a doc_id,
    or have none, count as documents of their own.
    """
    @F.pandas_udf("digests array<long>, ends array<int>, packed binary")
    def cut(texts: pd.Series) -> pd.DataFrame:
        pack = zstandard.ZstdCompressor().compress
        return pd.DataFrame([(*chunk_text(text or ""), pack((text or "").encode())) for text in texts],
                            columns=["digests", "ends", "packed"])

    @F.pandas_udf("array<struct<earlier: boolean, low: int, high: int, low_digest: long, high_digest: long>>")
    def runs_of(ends: pd.Series, lengths: pd.Series, digests: pd.Series, copied: pd.Series) -> pd.Series:
        out = []
        for end, length, digest, copies in zip(ends, lengths, digests, copied):
            order = np.argsort(end)
            end, digest, copies = end[order], digest[order], copies[order].astype(bool)
            start = end - length[order]
            out.append(_runs(start, end, digest, False) + _runs(start[copies], end[copies], digest[copies], True))
        return pd.Series(out, dtype=object)

    @F.pandas_udf("array<struct<start: long, end: long, copied_chars: long>>")
    def passages(spans: pd.Series) -> pd.Series:
        out = []
        for row in spans:
            whole, copies = (_merged([(s["start"], s["end"]) for s in row if s["earlier"] == kind]) for kind in (False, True))
            out.append([{"start": a, "end": b, "copied_chars": sum(max(0, min(b, d) - max(a, c)) for c, d in copies)}
                        for a, b in whole if b - a >= min_chars])
        return pd.Series(out, dtype=object)

    # Stored, so that each row keeps its number. Texts are compressed, as they are shuffled once.
    rows = cut_lineage(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), cut("text").alias("chunks"))
                       .select("doc_id", "row", "chunks.*"))
    end = F.get("ends", "place")
    start = F.when(F.col("place") > 0, F.get("ends", F.col("place") - 1)).otherwise(F.lit(0))
    # All chunks are shuffled, so each is no more than its digest and place.
    chunks = (rows.select("row", "ends", F.posexplode("digests").alias("place", "digest"))
              .select("row", "digest", end.alias("end"), (end - start).cast("short").alias("length")))
    repeated = (chunks.groupBy("digest").agg(F.min("row").alias("first"), F.max("row").alias("last"))
                .where("first < last").select("digest", "first"))
    # The places of repeated chunks are few beside all chunks, and all that the steps below need.
    places = cut_lineage(chunks.join(repeated, "digest").select(*chunks.columns, (F.col("first") < F.col("row")).alias("copied")))
    fields = ("end", "length", "digest", "copied")
    of_row = places.groupBy("row").agg(F.collect_list(F.struct(*fields)).alias("chunks"))
    runs = cut_lineage(of_row.select("row", F.explode(runs_of(*(F.col(f"chunks.{name}") for name in fields))).alias("run"))
                       .select("row", "run.*"))

    sought = (runs.select(F.lit(False).alias("after"), F.col("low_digest").alias("digest"))
              .union(runs.select(F.lit(True), "high_digest")).distinct())
    at = F.when(F.col("after"), F.col("end")).otherwise(F.col("end") - F.col("length"))
    sides = places.join(sought, "digest").groupBy("row").agg(F.collect_list(F.struct("after", "digest", at.alias("at"))).alias("sides"))
    side = "after boolean, digest long, row long, at int, beside string, other int, earlier int"
    # In sorted order the nearest text of another row shares the most. One pass looks back, and one ahead: its
    # order is the exact reverse, equal texts included.
    order = ["after", "digest", "beside", "row", "at"]
    shared = cut_lineage(
        sides.join(rows, "row").select("row", "packed", "sides").mapInPandas(_contexts, side)
        .repartition("after", "digest", F.substring("beside", 1, 1)).sortWithinPartitions(*order).mapInPandas(_shared, side)
        .sortWithinPartitions(*order, ascending=False).mapInPandas(_shared, side).select("after", "row", "at", "other", "earlier"))
    beside = lambda after, at, name: shared.where(F.col("after") == after).select(
        "row", F.col("at").alias(at), F.struct("other", "earlier").alias(name))
    more = lambda name: F.coalesce(F.when(F.col("earlier"), F.col(name)["earlier"]).otherwise(F.col(name)["other"]), F.lit(0))
    spans = (runs.join(beside(False, "low", "left"), ["row", "low"], "left").join(beside(True, "high", "right"), ["row", "high"], "left")
             .groupBy("row").agg(F.collect_list(F.struct("earlier", (F.col("low") - more("left")).alias("start"),
                                                         (F.col("high") + more("right")).alias("end"))).alias("spans")))
    return (spans.join(rows.select("row", "doc_id"), "row").select("doc_id", F.explode(passages("spans")).alias("passage"))
            .select("doc_id", "passage.*"))


def repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that stand in more than one document."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
