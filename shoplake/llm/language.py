"""Language identification by rank-order profiles.

The most frequent character n-grams of a text, in order of frequency, make its
profile. A text gets the language whose profile has them in the most similar
order: each n-gram costs the distance between its two ranks, and one that the
language's profile lacks costs the most.

N-grams are counted by bucket: letters are hashed over runs of one to three
characters, case is ignored, and everything between words counts as one blank.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.arrow_pass import each_batch

#: N-grams in a profile.
PROFILE_SIZE = 400
#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 15
UNDETERMINED = "und"

_LETTERS = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """The runs of letters in a text. The pattern takes signs such as ½ for letters, too."""
    words = _LETTERS.findall(text)
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts per bucket of the 1- to 3-grams of a text's words; None without letters."""
    words = _words(text.lower())
    if not words:
        return None
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    counts = np.bincount(_bucket(codes), minlength=BUCKETS)
    counts[_BLANK] = 0
    pairs = codes[:-1] * np.uint32(0x01000193) ^ codes[1:]
    counts += np.bincount(_bucket(pairs), minlength=BUCKETS)
    counts += np.bincount(_bucket(pairs[:-1] * np.uint32(0x01000193) ^ codes[2:]), minlength=BUCKETS)
    return counts


def _bucket(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


_BLANK = int(_bucket(np.array([32], np.uint32))[0])


def profile(counts: np.ndarray) -> np.ndarray:
    """The most frequent buckets, most frequent first; ties go by bucket."""
    found = np.flatnonzero(counts)
    if len(found) > PROFILE_SIZE:
        least = np.partition(counts[found], -PROFILE_SIZE)[-PROFILE_SIZE]
        found = found[counts[found] >= least]
    return found[np.argsort(-counts[found], kind="stable")][:PROFILE_SIZE]


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A profile per language from all labelled texts.

    Counts are summed within each task before they are shuffled. Only the
    top PROFILE_SIZE buckets per language reach the driver. Rows without a
    text or a language are passed over.
    """
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(counts[found], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    counted = rows.selectExpr(f"cast(`{lang_col}` as string) as lang", f"`{text_col}` as text").mapInArrow(
        count, "lang string, bucket long, n long"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "bucket")
    top = (
        counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE_SIZE)
    )
    profiles: dict[str, list] = {}
    for row in top.select("lang", "rank", "bucket").orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["bucket"])
    return {lang: np.array(buckets) for lang, buckets in sorted(profiles.items())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every document: id, lang_pred, score.

    One row per input row. A text that is null or has no letters is ``und``
    with score 0, as is every text when no profile is given. The score is the
    share of the largest possible distance that the best profile avoids.
    Ties go to the first language in alphabetical order. Other columns, null
    and repeated ids do not matter.
    """
    langs = list(profiles)
    ranks = np.full((len(langs), BUCKETS), PROFILE_SIZE, np.int32)
    for row, buckets in zip(ranks, profiles.values(), strict=True):
        row[buckets] = np.arange(len(buckets))

    def make():
        def best(text: str | None) -> tuple[str, float]:
            counts = ngram_counts(text or "")
            if counts is None or not langs:
                return UNDETERMINED, 0.0
            own = profile(counts)
            away = np.abs(ranks[:, own] - np.arange(len(own), dtype=np.int32))
            away[ranks[:, own] == PROFILE_SIZE] = PROFILE_SIZE
            cost = away.sum(axis=1)
            winner = int(cost.argmin())
            return langs[winner], 1.0 - float(cost[winner]) / (PROFILE_SIZE * len(own))

        def handle(batch: pa.RecordBatch) -> dict:
            found = [best(t.as_py()) for t in batch.column("text")]
            return {"id": batch.column("id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return handle

    kind = docs.schema[id_col].dataType.simpleString()
    return each_batch(
        docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text"), make, f"id {kind}, lang_pred string, score double"
    ).withColumnRenamed("id", id_col)
