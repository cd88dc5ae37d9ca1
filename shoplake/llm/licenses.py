"""License notices in texts: fixed phrases, and an exact set-similarity join with notice templates.

A text is cut into overlapping blocks, twice as long as the notices sought in
them, so that a notice of usual length always lies in one block whole. A block
names a license when it holds most of the distinct words of one of its notices.
The join orders words by how rare they are among all blocks. Then a match must
hold one of a template's rarest words (prefix filter), enough words at all
(length filter), and enough of them from the first common word on (positional
filter). Only blocks that pass are compared in full, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrow_pass import each_batch
from shoplake.llm.storage import stored
from shoplake.llm.text_arrays import pieces, text_buffer, words

#: Distinct words of a notice, in percent, that a block must hold.
MIN_CONTAINMENT_PERCENT = 80

#: Phrases that name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices by license.
NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed"
        " on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
}

#: Every byte as it counts in words: lower case, and a space for what is neither letter, digit nor part of a longer character.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 32


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the offsets of each row's words among them."""
    _, _, hashes, bounds = words(_PLAIN[data], offsets)
    return hashes, bounds


def _hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return _plain_words(data, np.array([0, len(data)]))[0].tolist()


class Templates:
    """Notices as sets of word numbers, sorted into levels by length.

    A level's blocks step by a power of two that no notice of it exceeds.
    """

    def __init__(self, notices: Mapping[str, list[str]], phrases: Mapping[str, str], percent: int):
        found = [(label, _hashes(text)) for label, texts in notices.items() for text in texts]
        sought = [_hashes(phrase) for phrase in phrases]
        self.known = np.array(sorted({h for _, t in found for h in t} | {h for p in sought for h in p}), np.uint64)
        number = {h: k for k, h in enumerate(self.known.tolist())}
        self.phrases = [[number[h] for h in p] for p in sought]
        #: (label, step, distinct words, how many of them a block must hold)
        self.sets = []
        for label, text in found:
            members = sorted({number[h] for h in text})
            self.sets.append((label, 1 << (len(text) - 1).bit_length(), members, -(-percent * len(members) // 100)))
        self.levels = {}
        for _, step, members, need in self.sets:
            wanted, least = self.levels.get(step, (np.zeros(len(number), bool), need))
            wanted[members] = True
            self.levels[step] = (wanted, min(least, need))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of every word, -1 for words in no template."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)


def _places(numbers: np.ndarray, row_of: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of ``phrase`` stand one after the other in one row."""
    last = len(numbers) - len(phrase) + 1
    if last <= 0:
        return np.zeros(0, np.int64)
    hit = row_of[:last] == row_of[len(phrase) - 1 :]
    for k, word in enumerate(phrase):
        hit &= numbers[k : k + last] == word
    return np.flatnonzero(hit)


def _blocks(numbers: np.ndarray, row_of: np.ndarray, at: np.ndarray, step: int, wanted: np.ndarray, least: int):
    """Blocks with at least ``least`` different wanted words: (row, words) of each."""
    hits = np.flatnonzero((numbers >= 0) & wanted[numbers])
    # Keys sort by row, block and word; a word lies in the block it starts in and in the one before.
    block = row_of[hits] * (int(at.max(initial=0)) // step + 2) + at[hits] // step + 1
    both = np.concatenate([block, (block - 1)[at[hits] >= step]])
    word = np.concatenate([numbers[hits], numbers[hits][at[hits] >= step]])
    keys = np.unique(both * len(wanted) + word)
    starts = np.flatnonzero(np.diff(keys // len(wanted), prepend=-1))
    ends = np.append(starts[1:], len(keys))
    width = (int(at.max(initial=0)) // step + 2) * len(wanted)
    for a, b in zip(starts[ends - starts >= least].tolist(), ends[ends - starts >= least].tolist(), strict=True):
        yield int(keys[a] // width), (keys[a:b] % len(wanted)).tolist()


def _scan(docs: DataFrame, templates: Templates, id_col: str, text_col: str) -> DataFrame:
    """One pass over whole texts: word and phrase counts, and the blocks that may match.

    The length filter acts here already: ordinary text leaves no blocks.
    """

    def make():
        def handle(batch: pa.RecordBatch) -> dict:
            data, offsets = text_buffer(batch.column("text"))
            rows = len(offsets) - 1
            n_words, phrases = np.zeros(rows, np.int64), np.zeros((rows, len(templates.phrases)), np.int64)
            first, last = [None] * rows, [None] * rows
            blocks = [[] for _ in range(rows)]
            for row, end, part, part_offsets in pieces(data, offsets):
                hashes, bounds = _plain_words(part, part_offsets)
                n_words[row:end] = np.diff(bounds)
                row_of = np.repeat(np.arange(end - row), np.diff(bounds))
                at = np.arange(len(hashes)) - bounds[row_of]
                numbers = templates.numbers(hashes)
                for k, phrase in enumerate(templates.phrases):
                    for place in _places(numbers, row_of, phrase).tolist():
                        r, start = row + int(row_of[place]), int(at[place])
                        phrases[r, k] += 1
                        first[r] = start if first[r] is None else min(first[r], start)
                        last[r] = start if last[r] is None else max(last[r], start)
                for step, (wanted, least) in templates.levels.items():
                    for r, members in _blocks(numbers, row_of, at, step, wanted, least):
                        blocks[row + r].append({"step": step, "words": members})
            return {
                "id": batch.column("id"), "content": batch.column("content"), "n_words": n_words,
                "phrases": phrases.tolist(), "first_word": first, "last_word": last, "blocks": blocks,
            }

        return handle

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))
    schema = (
        f"id {dict(rows.dtypes)['id']}, content long, n_words long, phrases array<long>, first_word long, last_word long,"
        " blocks array<struct<step: int, words: array<int>>>"
    )
    return each_batch(rows, make, schema)


def _matches(sets: DataFrame, templates: Templates) -> DataFrame:
    """The set-similarity join of blocks (doc, step, words) with all templates: doc, label, containment."""
    spark = sets.sparkSession
    # One count per word of the templates: bounded, however large the corpus is.
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in counts}
    order = sorted(range(len(templates.known)), key=lambda w: (frequency.get(w, 0), w))
    rank = {w: k for k, w in enumerate(order)}
    prefixes = []
    for label, step, members, need in templates.sets:
        ranks = sorted(rank[w] for w in members)
        prefixes += [(step, r, i, label, need, ranks) for i, r in enumerate(ranks[: len(ranks) - need + 1])]
    index = F.broadcast(spark.createDataFrame(prefixes, "step int, rank int, i int, label string, need int, template array<int>"))
    ranks = F.array(*[F.lit(rank[w]) for w in range(len(rank))])
    ordered = sets.select("doc", "step", F.array_sort(F.transform("words", lambda w: F.get(ranks, w))).alias("block"))
    candidates = (
        ordered.select("doc", "step", "block", F.posexplode("block").alias("j", "rank")).join(index, ["step", "rank"])
        .filter(F.least(F.size("template") - F.col("i"), F.size("block") - F.col("j")) >= F.col("need"))
    )
    common = F.size(F.array_intersect("block", "template"))
    return candidates.filter(common >= F.col("need")).select("doc", "label", (common / F.size("template")).alias("containment"))


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: Mapping[str, list[str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """The licenses that each document names or quotes.

    Returns one row per input row: id, n_words, n_base (places of all
    phrases), first_word and last_word (smallest and largest start of such a
    place, counted in words; null without one), base_labels (licenses of the
    phrases), labels (those of matching blocks, too) and score: 1 with a
    phrase, else the largest part of a notice found in a block, 0 without any.
    Labels are distinct, sorted and joined by commas.

    Null and empty texts have no words and no labels. Texts of any length are
    read whole. Rows may repeat ids or lack them; each is judged by its own
    text. Other columns do not matter.
    """
    templates = Templates(notices, phrases, percent)
    scanned = stored(_scan(docs, templates, id_col, text_col), "license-blocks").withColumn("doc", F.struct("id", "content"))
    blocks = scanned.select("doc", F.explode("blocks").alias("b")).select("doc", "b.step", "b.words")
    found = _matches(blocks, templates).groupBy("doc").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment")
    )
    named = F.array_compact(F.array(*[F.when(F.get("phrases", F.lit(k)) > 0, label) for k, label in enumerate(phrases.values())]))
    quoted = F.coalesce("found", F.array().cast("array<string>"))
    n_base = F.aggregate("phrases", F.lit(0).cast("long"), lambda total, n: total + n)
    return scanned.join(found, "doc", "left").select(
        F.col("id").alias(id_col), "n_words", n_base.alias("n_base"), "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
