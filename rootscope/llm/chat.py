"""Conversations as token sequences for training, assembled from separately encoded segments.

A turn is an opening control string that tells the role, the text, and an end. Each text is encoded by
itself and the ids of the control strings are put between, so no text can merge with them or produce
them. Control strings that stand in a text are escaped as well, so that the formatted text can be split
into the same turns. Prefix sums over the turns' lengths give each turn's place in its conversation, and
the stretch of tokens that counts for the loss.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rootscope.llm.packing import load_tokenizer

#: Control strings and their ids, the first ones that the vocabulary leaves free.
CONTROLS = {"<s>": 50257, "</s>": 50258, "[INST]": 50259, "[/INST]": 50260, "<<SYS>>": 50261}
OPENINGS = {"system": "<<SYS>>", "user": "[INST]", "assistant": "[/INST]"}
#: Before the name of any other role, which ends like a text.
NAMED, END = "<s>", "</s>"
LEARNED = "assistant"
CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))


def escape(text: str) -> str:
    """text without control strings: each gets a backslash after its first character, or one more."""
    return CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The text that escape was given."""
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


class ChatTokenizer:
    """Turns to token ids and back."""

    def __init__(self, folder: str):
        self.bpe = load_tokenizer(folder).bpe
        self.strings = {number: string for string, number in CONTROLS.items()}

    def encode(self, role: str, text: str) -> np.ndarray:
        opening = [CONTROLS[OPENINGS[role]]] if role in OPENINGS else [
            CONTROLS[NAMED], *self.bpe.encode_ordinary(escape(role)), CONTROLS[END]]
        return np.array([*opening, *self.bpe.encode_ordinary(escape(text)), CONTROLS[END]], "<u4")

    def text(self, ids: np.ndarray) -> str:
        """The text of ids, without control strings and escapes."""
        return unescape(self.bpe.decode(ids[ids < min(self.strings)].tolist()))

    def formatted(self, ids: np.ndarray) -> str:
        """The ids as text, control strings included."""
        places = np.flatnonzero(ids >= min(self.strings))
        parts = [self.bpe.decode(part[part < min(self.strings)].tolist()) for part in np.split(ids, places)]
        return parts[0] + "".join(self.strings[int(ids[at])] + part for at, part in zip(places, parts[1:]))

    def decode(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of one turn."""
        roles = {CONTROLS[opening]: role for role, opening in OPENINGS.items()}
        if int(ids[0]) in roles:
            return roles[int(ids[0])], self.text(ids)
        name_end = int(np.flatnonzero(ids == CONTROLS[END])[0])
        return self.text(ids[:name_end]), self.text(ids[name_end:])


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The turns (conv_id, turn, role, text) of each conversation as consecutive pieces of its tokens.

    Columns: conv_id; place, from 0; start, the conversation's tokens before the piece; length;
    loss_start and loss_end, the tokens of the conversation that count for the loss, which are an
    assistant's text and the end after it (null for other roles); token_ids, little-endian unsigned
    32-bit numbers. Each row of turns is a piece, repeated ones too, in the order of turn (null first),
    then of role and how the text begins. Null roles and texts are empty; other columns are not read. Rows without a
    conv_id are one conversation. tokenizer_dir holds the vocabulary (default: the variable TOKENIZER_DIR).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    @F.pandas_udf("binary")
    def encode(roles: pd.Series, texts: pd.Series) -> pd.Series:
        tokenizer = ChatTokenizer(folder)
        return pd.Series([tokenizer.encode(*turn).tobytes() for turn in zip(roles, texts)], dtype=object)

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    pieces = turns.select("conv_id", "turn", role.alias("role"), F.struct(F.substring(text, 1, 50), F.xxhash64(text)).alias("tie"),
                          encode(role, text).alias("token_ids"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "tie")
    length = F.floor(F.length("token_ids") / 4)
    end = F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    learned = F.col("role") == LEARNED
    return (pieces.withColumn("place", F.row_number().over(in_order) - 1)
            .withColumn("end", end).withColumn("start", F.col("end") - length)
            .select("conv_id", "place", "start", length.alias("length"), F.when(learned, F.col("start") + 1).alias("loss_start"),
                    F.when(learned, F.col("end")).alias("loss_end"), "token_ids"))


def loss_mask(start: int, length: int, loss_start: float, loss_end: float) -> np.ndarray:
    """Which tokens of a piece count for the loss: the prefix sums of +1 where it starts and -1 where it ends."""
    change = np.zeros(length + 1, np.int64)
    if not np.isnan(loss_start):
        change[[int(loss_start) - start, int(loss_end) - start]] += [1, -1]
    return np.cumsum(change)[:-1].astype(bool)


def conversation_digests(pieces: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What the pieces of format_conversations say when read back, one row for each conversation.

    Columns: conv_id; n_turns; turns_sha256, over role, line feed, text and line feed of each turn;
    loss_chars and loss_sha256, the text that counts for the loss; formatted_chars, the characters of
    the formatted text. A conversation passes through one task turn by turn, as a digest needs its
    bytes in order; only the current turn is held.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, n_turns = ChatTokenizer(folder), 0
        for batch in batches:
            done = []
            for conv_id, start, length, lo, hi, data, last in batch.itertuples(index=False):
                if not n_turns:
                    turns, loss, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0
                ids = np.frombuffer(data, "<u4")
                turns.update("{}\n{}\n".format(*tokenizer.decode(ids)).encode())
                learned = tokenizer.text(ids[loss_mask(start, length, lo, hi)])
                loss.update(learned.encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(learned), chars + len(tokenizer.formatted(ids))
                if last:
                    done.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    n_turns = 0
            yield pd.DataFrame(done, columns=columns)

    # The window brings each conversation together in order, without a shuffle where it is so already.
    last = F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull()
    # Ids travel as text, since pandas has no null among whole numbers.
    ordered = pieces.withColumn("last", last).select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"), "start", "length",
        F.col("loss_start").cast("double"), F.col("loss_end").cast("double"), "token_ids", "last")
    return (ordered.mapInPandas(read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
            .withColumn("conv_id", F.when(F.col("conv_id") != "", F.col("conv_id")).cast("long")))
