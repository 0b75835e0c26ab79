"""Secrets in texts: known formats, and hard-to-guess values in a credential context.

A value next to a word such as password or token is a secret only if it is hard to guess. Its guess
cost is the cheapest way to spell it out of common words, dates, repeats, keyboard walks and
brute-force spans, found by dynamic programming over its characters.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
CONTEXT_WORDS = ("password", "passwd", "passphrase", "pwd", "secret", "token", "credential", "bearer",
                 "api_key", "apikey", "api-key", "access_key", "access-key", "private_key", "private-key")
#: A context word before a value of 8 characters or more; the groups are the sign between them and the value's start.
CREDENTIAL = re.compile(rf"""(?:{"|".join(CONTEXT_WORDS)})(?=[\w-]{{0,30}}["']?\s{{0,5}}(:|=>?|\s)\s{{0,5}}["']?"""
                        r"""()[^\s"'<>|,;]{8})""", re.IGNORECASE | re.ASCII)
VALUE = re.compile(r"""[^\s"'<>|,;]+""", re.ASCII)
KINDS = ["assign", "access", "hex", "value"]

#: Words that guessers try first, most common first.
COMMON_WORDS = """password qwerty admin welcome login letmein dragon monkey football baseball master shadow
sunshine princess iloveyou superman batman trustno michael jordan hunter killer summer winter spring autumn
secret test user guest root default example changeme pass word love hello freedom whatever computer internet
server database token access key public private demo sample dummy your here none null true false string value
the and for that with this from have""".split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
WALKS = "|".join([*KEYBOARD_ROWS, *(row[::-1] for row in KEYBOARD_ROWS)])
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: Vocabularies of public tokenizers: byte sequences and their ranks, more common ones first.
VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
UNSPELL = str.maketrans("013457@$!", "oieastasi")
MIN_GUESSES_LOG10 = 10.0


@cache
def word_ranks(folder: str) -> dict[str, int]:
    """How many guesses it takes to reach a word: first COMMON_WORDS, then the words that vocabularies hold whole."""
    ranks: dict[str, int] = {}
    for name in VOCABULARIES:
        with open(os.path.join(folder, name), "rb") as lines:
            for token, rank in map(bytes.split, lines):
                word = base64.b64decode(token).decode("utf-8", "replace")
                if len(word) > 3 and word[0] == " " and word[1:].isalpha():
                    word, rank = word[1:].lower(), int(rank) + len(COMMON_WORDS)
                    ranks[word] = min(rank, ranks.get(word, rank))
    return ranks | {word: rank for rank, word in enumerate(COMMON_WORDS, 2)}


def _alphabet(char: str) -> int:
    return 10 if char.isdigit() else 26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 100


def guesses_log10(value: str) -> float:
    """The decimal logarithm of the guesses that the cheapest segmentation of value takes.

    Words are priced by the vocabularies in the folder that the variable TOKENIZER_DIR names.
    """
    ranks = word_ranks(os.environ["TOKENIZER_DIR"])
    lower = value.lower()
    plain = lower.translate(UNSPELL) if len(lower) == len(value) else lower
    cost = [0.0] + [math.inf] * len(value)
    same = dict.fromkeys((1, 2, 3, 4, 8), 0)  # how many characters up to here equal the one that far before
    for end in range(1, len(value) + 1):
        cost[end] = cost[end - 1] + math.log10(_alphabet(value[end - 1]))
        for start in range(max(0, end - 16), end - 2):
            part = lower[start:end]
            spelled = part if part in ranks else plain[start:end]
            options = []
            if spelled in ranks:  # twice the guesses for capitals, and again for digits as letters
                changes = (value[start:end] != part) + (spelled != part)
                options.append(math.log10(ranks[spelled] * 2**changes))
            if part in WALKS:
                options.append(math.log10(4 * len(KEYBOARD_ROWS) * 10 * len(part)))
            if DATE.fullmatch(part):
                options.append(math.log10(366 * 120))
            if options:  # one more for the choice among kinds of segments
                cost[end] = min(cost[end], cost[start] + min(options) + math.log10(4))
        for width in same:  # the last characters repeat what stands before them
            same[width] = same[width] + 1 if end > width and value[end - 1] == value[end - 1 - width] else 0
            if times := same[width] // width:
                cost[end] = min(cost[end], cost[end - times * width] + math.log10(1 + times))
    return cost[-1]


def _hard_values(text: str, min_guesses_log10: float) -> Iterator[tuple[int, int]]:
    """Start and end of the values after context words that are hard to guess.

    Without ':' or '=' before it a value needs a digit, as prose has long words there too.
    """
    done = 0  # a value within one that was judged already is part of it
    for match in CREDENTIAL.finditer(text):
        if (start := match.start(2)) < done:
            continue
        value = VALUE.match(text, start)[0]
        if not match[1].isspace() or re.search(r"\d", value):
            done = start + len(value)
            if guesses_log10(value) >= min_guesses_log10:
                yield start, done


def secret_spans(text: str, min_guesses_log10: float = MIN_GUESSES_LOG10) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start and then in the order of KINDS."""
    lower, spans = text.lower(), []
    if any(word in lower for word in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        spans += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    if any(word in lower for word in CONTEXT_WORDS):
        spans += [("value", *span) for span in _hard_values(text, min_guesses_log10)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def secrets_in(text: Column, min_guesses_log10: float = MIN_GUESSES_LOG10) -> Column:
    """The secrets of each text, as an array of (kind, start, end); empty where the text is null.

    Kinds: assign, a credential word with an assigned value of 8 characters or more; access, an access
    key id; hex, 32 or more hexadecimal digits in a row; value, a value after a credential word that
    takes at least 10 ** min_guesses_log10 guesses, and has a digit unless ':' or '=' stands before it.
    start and end count code points, end exclusive.
    """
    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(t, min_guesses_log10)]
                          if t else [] for t in texts], dtype=object)

    return find(text)


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """docs with every secret in text replaced by mask, and n_chars as the new length.

    Overlapping secrets share one mask. Null texts stay null; all rows and other columns stay.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            kept, at = [], 0
            for _, start, end in secret_spans(text or ""):
                if start >= at:
                    kept += [text[at:start], mask]
                at = max(at, end)
            out.append("".join(kept) + text[at:] if kept else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", clean("text")).withColumn("n_chars", F.length("text").cast("long"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many secrets of each kind each document holds, where they stand, and a digest of the known formats."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", secrets_in(F.col("text")).alias("found"))
    counts = [F.size(F.array_remove(F.transform("found.kind", lambda k: k == kind), False)).cast("long")
              .alias(f"n_{kind}") for kind in KINDS]
    known = F.filter("found", lambda s: s["kind"] != "value")
    return found.select("doc_id", *counts[:3], F.sha2(_joined(known), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"), counts[3])
