"""Exact deduplication that one huge group of copies cannot slow down.

Copies are combined in three steps: inside each task, then between the tasks
that share a salt, then between the winners of all salts. So a group that
holds a large part of the table reaches the last step as one row per salt.
Every step groups by the digest *and* the text itself, so texts only count as
copies when they are equal in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Salts between the local and the global step.
SALTS = 16


def _combined(texts: DataFrame, first: list[Column], then: list[Column]) -> DataFrame:
    """Group rows (digest, text, ...) by text in salted steps.

    The salt is the task's, so that a task sends at most one row per text.
    """
    salted = texts.withColumn("salt", F.spark_partition_id() % SALTS)
    return salted.groupBy("digest", "salt", "text").agg(*first).groupBy("digest", "text").agg(*then)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's group of equal texts, and whether the document stays.

    Returns one row per input row: id, keep_id (largest id of the group),
    group_size, kept, text_sha256. A null text counts as empty. Null ids never
    win against others and are not kept, unless the whole group has none; then
    keep_id is null and all stay. Rows that repeat an id and a text are marked
    alike. Other columns do not matter.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("digest", F.sha2("text", 256))
    winners = _combined(
        rows,
        [F.max("id").alias("keep_id"), F.count("*").alias("n")],
        [F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")],
    ).drop("text")
    return rows.select("id", "digest").join(winners, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts, one row with the largest id stays.

    All columns are kept as they are. A null text is a copy of an empty one.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct(F.col(text_col).isNull().alias("was_null"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("row"),
        F.struct(F.col(id_col)).alias("rank"),
    ).withColumn("digest", F.sha2("text", 256))
    best = [F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank")]
    kept = _combined(rows, best, best)
    names = {c: F.col(f"row.c{i}") for i, c in enumerate(others)}
    names[text_col] = F.when(~F.col("row.was_null"), F.col("text"))
    return kept.select(*[names[c].alias(c) for c in docs.columns])
