"""License notices in texts: short names, and a containment join with known notices.

A text block is any run of as many words as a notice has. It matches when it holds at least a given
share of the notice's distinct words. With the words ordered from rare to common over all documents,
such a block must hold one of the notice's rarest few, so only blocks around those are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Names that identify a license wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Opening sentences of widely used license notices, with their labels.
NOTICES = [
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work."),
]
MIN_CONTAINMENT = 0.8
#: Paragraphs of fewer distinct words, such as headings, do not tell a license.
MIN_PARAGRAPH_WORDS = 12


def words_of(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z as a-z."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def known_notices() -> list[tuple[str, str]]:
    """NOTICES and every paragraph and numbered item of the license texts, with their labels."""
    out = list(NOTICES)
    for file in sorted(files("rootscope.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        paragraphs = re.split(r"\n\s*\n|\n(?=\s*\d\. )", file.read_text("utf-8"))
        out += [(file.name.removesuffix(".txt"), p) for p in paragraphs if len(set(words_of(p))) >= MIN_PARAGRAPH_WORDS]
    return list({(label, *words_of(text)): (label, text) for label, text in out}.values())


@dataclass(frozen=True)
class Notice:
    """A notice's words; prefix holds the rare ones of which every matching block has one."""

    label: str
    length: int
    words: frozenset[bytes]
    needed: int
    prefix: frozenset[bytes]


def word_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of the vocabulary stands in all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(filter(vocabulary.__contains__, words_of(text)))
        yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    rows = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    return {bytes(word): n for word, n in rows}


def order_notices(notices: list[tuple[str, str]], counts: dict[bytes, int], min_containment: float) -> list[Notice]:
    """Notices with their prefixes by the word counts."""
    out = []
    for label, text in notices:
        words = words_of(text)
        by_rarity = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        needed = math.ceil(min_containment * len(by_rarity) - 1e-9)
        out.append(Notice(label, len(words), frozenset(words), needed,
                          frozenset(by_rarity[:len(by_rarity) - needed + 1])))
    return out


def matching_blocks(words: list[bytes], notice: Notice) -> list[tuple[int, int, float]]:
    """Runs of overlapping blocks that match: first word, end, and the largest share that one of them holds."""
    runs: list[tuple[int, int, float]] = []
    held, first, done = Counter(), 0, 0  # held: the notice's words from first on, before done
    for at in (i for i, word in enumerate(words) if word in notice.prefix):
        # Blocks that hold this word end in the notice.length places from here on.
        start = max(done, at - notice.length + 1)
        if start > done:
            held.clear()
            first = start
        for end in range(start, min(at + notice.length, len(words))):
            if words[end] in notice.words:
                held[words[end]] += 1
            left = end - notice.length
            if left >= first and words[left] in held:
                held[words[left]] -= 1
                if not held[words[left]]:
                    del held[words[left]]
            done = end + 1
            if len(held) >= notice.needed:
                low, share = max(0, left + 1), len(held) / len(notice.words)
                if runs and low < runs[-1][1]:
                    low, share = runs[-1][0], max(share, runs.pop()[2])
                runs.append((low, done, share))
    return runs


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per row of docs with the licenses that its text names or quotes.

    Columns: doc_id; n_words; places, the (label, word) of every name in PHRASES, word counted from 0;
    notices, the (label, start, end, containment) of every run of overlapping blocks that each hold at
    least min_containment of a notice's distinct words, as words counted from 0, end exclusive. Null and
    empty texts have no words, places or notices.
    """
    notices = known_notices() if notices is None else notices
    vocabulary = frozenset(word for _, text in notices for word in words_of(text))
    ordered = order_notices(notices, word_counts(docs, vocabulary), min_containment)
    prefixes = frozenset().union(*(notice.prefix for notice in ordered))
    phrases = {f" {phrase} ".encode(): label for phrase, label in PHRASES.items()}

    @F.pandas_udf("n_words long, places array<struct<label: string, word: long>>, "
                  "notices array<struct<label: string, start: long, end: long, containment: double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            joined, places, quoted = b" " + b" ".join(words) + b" ", [], []
            for phrase, label in phrases.items():
                at = joined.find(phrase)
                while at >= 0:
                    places.append({"label": label, "word": joined.count(b" ", 0, at)})
                    at = joined.find(phrase, at + 1)
            present = vocabulary.intersection(words)
            for notice in ordered if not present.isdisjoint(prefixes) else []:
                if not present.isdisjoint(notice.prefix) and len(notice.words & present) >= notice.needed:
                    quoted += [dict(zip(("label", "start", "end", "containment"), (notice.label, *run)))
                               for run in matching_blocks(words, notice)]
            rows.append((len(words), places, quoted))
        return pd.DataFrame(rows, columns=["n_words", "places", "notices"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licenses each document names or quotes, where the names stand, how sure a quote is, and where the quotes stand."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    named, quoted = F.col("places.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
        F.array_join(F.transform("notices", lambda n: F.concat_ws(":", n["label"], n["start"], n["end"])), ",")
        .alias("quotes"))
