"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Only the histogram of piece lengths reaches
the driver: lengths are placed longest first, each into the shortest open packs, which changes the
counts of packing patterns and not single sequences. The patterns are joined back to the pieces by
their rank among pieces of the same length.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.functions.joins import broadcast_if_small
from rootscope.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Splits a text into the pieces that byte pairs are merged in, as published with the vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_RUN = re.compile(r" \s")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
CACHED_WORDS = 1_000_000


class Tokenizer(dict):
    """Byte-level BPE that remembers the ids of the words it met first.

    A single space starts a new piece, so a text can be cut at its spaces and each word encoded with
    the space before it. Texts in which white space follows a space are encoded as a whole.
    """

    def __init__(self, folder: str):
        super().__init__()
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=PIECES, mergeable_ranks=ranks,
                                     special_tokens=SPECIAL_TOKENS)

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.bpe.encode_ordinary(" " + word)).tobytes()
        if len(self) < CACHED_WORDS and len(word) < 40:
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        first, *words = text.split(" ")
        if SPACE_RUN.search(text) or any(token in text for token in SPECIAL_TOKENS):
            return self.whole(text)
        return self.whole(first) + b"".join(map(self.__getitem__, words))


@cache
def load_tokenizer(folder: str) -> Tokenizer:
    """One tokenizer for all tasks of a Python process."""
    return Tokenizer(folder)


@dataclass(frozen=True)
class Pattern:
    """Sequences that hold pieces of these lengths, and how many of them there are."""

    lengths: tuple[int, ...]
    count: int


def pack_lengths(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Packing patterns that hold every length of the histogram, shortest pack first."""
    done: list[Pattern] = []
    open_packs: list[tuple[int, tuple[int, ...], int]] = []  # used tokens, lengths, count

    def put(used: int, lengths: tuple[int, ...], count: int) -> None:
        if used == capacity:
            done.append(Pattern(lengths, count))
        elif count:
            heapq.heappush(open_packs, (used, lengths, count))

    for length in sorted(histogram, reverse=True):
        left, filled = histogram[length], []
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                used, lengths, count = heapq.heappop(open_packs)
                taken = min(left, count)
                put(used, lengths, count - taken)
            else:
                used, lengths, taken = 0, (), left
                # As many pieces of this length as fit go into each new pack.
                several = min(capacity // length, left)
                if several > 1:
                    taken = left // several
                    filled.append((length * several, (length,) * several, taken))
                    left -= taken * several
                    continue
            filled.append((used + length, (*lengths, length), taken))
            left -= taken
        for pack in filled:
            put(*pack)
    return done + [Pattern(lengths, count) for _, lengths, count in sorted(open_packs)]


def _slots(patterns: list[Pattern]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: the first rank of each of its slots, and there the sequence, offset and use."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            rank = ranks.get(length, 0)
            slots.setdefault(length, []).append((rank, sequence, offset, sum(pattern.lengths)))
            ranks[length] = rank + pattern.count
            offset += length
        sequence += pattern.count
    return {length: tuple(np.array(rows, np.int64).T) for length, rows in slots.items()}


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    A document's tokens are its text's ids and END_OF_DOCUMENT; a null or empty text has the latter
    alone. Columns: doc_id; start, the document's tokens before the piece; length; doc_tokens;
    sequence_id; offset, the place in the sequence, where pieces follow each other without gaps;
    sequence_length, the tokens that the whole sequence holds; token_ids, the piece's ids as
    little-endian unsigned 32-bit numbers. Each row of docs is packed, whether or not its doc_id is
    null or repeated. tokenizer_dir holds the vocabulary (default: the variable TOKENIZER_DIR).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, ranks = load_tokenizer(folder), [0] * (sequence_tokens + 1)
        shard, end = TaskContext.get().partitionId(), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in zip(batch["doc_id"][at:at + 500], batch["text"][at:at + 500]):
                    ids = tokenizer.encode(text or "") + end
                    for start in range(0, len(ids) // 4, sequence_tokens):
                        piece = ids[4 * start:4 * (start + sequence_tokens)]
                        length = len(piece) // 4
                        rows.append((doc_id, start, length, len(ids) // 4, piece, shard, ranks[length]))
                        ranks[length] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "token_ids",
                                                  "shard", "rank"])

    # The stored table fixes shard and rank, which a repeated task could number differently.
    # Ids travel as text, since pandas has no null among whole numbers.
    pieces = cut_lineage(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        tokenize, "doc_id string, start long, length long, doc_tokens long, token_ids binary, shard int, rank long")
        .withColumn("doc_id", F.col("doc_id").cast("long")))
    counts = cut_lineage(pieces.groupBy("length", "shard").agg(F.count("*").alias("n")))
    histogram = counts.groupBy("length").agg(F.sum("n")).collect()  # at most sequence_tokens rows
    slots = _slots(pack_lengths(dict(map(tuple, histogram)), sequence_tokens))

    @F.pandas_udf("sequence_id long, offset long, sequence_length long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 3), np.int64)
        for length, group in ranks.groupby(lengths.to_numpy()):
            first, sequence, offset, used = slots[length]
            at = np.searchsorted(first, group, side="right") - 1
            rows = ranks.index.get_indexer(group.index)
            out[rows] = np.stack([sequence[at] + group.to_numpy() - first[at], offset[at], used[at]], 1)
        return pd.DataFrame(out, columns=["sequence_id", "offset", "sequence_length"])

    before = counts.selectExpr("length", "shard", "sum(n) OVER (PARTITION BY length ORDER BY shard) - n AS earlier")
    return (pieces.join(broadcast_if_small(before, 1_000_000), ["length", "shard"])
            .withColumn("place", place("length", F.col("rank") + F.col("earlier")))
            .select("doc_id", "start", "length", "doc_tokens", "place.*", "token_ids"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "sequence_length")
