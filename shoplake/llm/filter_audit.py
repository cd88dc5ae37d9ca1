"""How document filters interact: what each removes in every order they can run in.

Each document becomes a mask with one bit per filter that it fails, and equal
masks are counted together. So however many documents there are, only the
cells (part, mask) remain, at most 32 a part for five filters. Every cell is
then played through all orders with SQL's higher-order functions: a fold over
an order carries the filters seen so far, and each step yields one struct of
counts, weighted by the cell. The structs of a part's cells are added up
element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3

#: Counts of one step of one order.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of single texts: too short, repetitive, shouting, with symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _mask(fails: list[Column]) -> Column:
    """One bit for each condition that holds."""
    bits = [F.when(fail, F.lit(1 << k)).otherwise(F.lit(0)) for k, fail in enumerate(fails)]
    return sum(bits[1:], bits[0])


def failure_masks(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """Each document's part, mask of failed filters, and whether it is labelled good or toxic.

    The filters are those of ``text_filters`` and last, as E, being a copy of a
    text with a smaller id. Copies are found by digest: a group of any size
    sends one row per task, and only its first document is looked up again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    fails = text_filters(F.col("text"))
    rows = stored(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"))
        .select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _mask(list(fails.values())).alias("mask")),
        "filter-masks",
    )
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["id", "digest"], "left").join(marks, "id", "left").select(
        "part", (F.col("mask") + F.when(copy, 1 << len(fails)).otherwise(0)).alias("mask"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )


def play_orders(masks: DataFrame, filters: str) -> DataFrame:
    """Count what every filter removes at every step of every order, per part.

    ``masks`` has the columns part, mask, good and toxic; bit k of a mask
    stands for the k-th letter of ``filters``. Returns part, filter_order,
    step, the COUNTS and shapley: what the step's filter removes, summed over
    all orders at whatever step.
    """
    number = {letter: k for k, letter in enumerate(filters)}
    names = ["".join(order) for order in permutations(filters)]
    orders = F.array(*[F.array(*[F.lit(1 << number[letter]) for letter in name]) for name in names])
    cells = masks.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    mask, n = F.col("mask"), F.col("n")
    nothing = F.lit(0).cast("long")

    def step(seen: Column, bit: Column) -> Column:
        fails, earlier = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(seen) != 0
        removed = fails & ~earlier
        weighed = {
            "kept": (~fails & ~earlier, n), "removed": (removed, n), "redundant": (fails & earlier, n),
            "unique_fails": (mask == bit, n), "good_lost": (removed, F.col("good")), "toxic_lost": (removed, F.col("toxic")),
        }
        return F.struct(bit.alias("bit"), *[F.when(when, count).otherwise(nothing).alias(c) for c, (when, count) in weighed.items()])

    def play(order: Column) -> Column:
        """The steps of one order, each knowing the filters that ran before it."""
        seen = F.transform(order, lambda _, i: F.aggregate(F.slice(order, 1, i), F.lit(0), lambda a, bit: a + bit))
        return F.zip_with(seen, order, step)

    played = cells.select("part", F.flatten(F.transform(orders, play)).alias("steps"))

    def add(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: F.struct(x.bit.alias("bit"), *[(x[c] + y[c]).alias(c) for c in COUNTS]))

    # A part has at most one cell per mask, so what is gathered here is bounded.
    merged = played.groupBy("part").agg(F.collect_list("steps").alias("cells")).select(
        "part", F.aggregate(F.slice("cells", 2, 1 << len(filters)), F.get("cells", F.lit(0)), add).alias("steps")
    )

    def removed_by(bit: int) -> Column:
        return F.aggregate("steps", nothing, lambda a, s: a + F.when(s.bit == bit, s.removed).otherwise(nothing))

    total = F.array(*[removed_by(1 << k) for k in range(len(filters))])
    width = len(filters)
    at = F.col("at")
    return merged.select("part", total.alias("totals"), F.posexplode("steps").alias("at", "s")).select(
        "part",
        F.get(F.array(*[F.lit(name) for name in names]), (at / width).cast("int")).alias("filter_order"),
        (at % width + 1).alias("step"),
        *[F.col(f"s.{c}").alias(c) for c in COUNTS],
        F.get("totals", F.bit_count(F.col("s.bit") - 1)).alias("shapley"),
    )


def audit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """What five filters remove from each part of a corpus, in all 120 orders.

    ``labels`` has the id and the columns quality and toxic, 1 or 0; documents
    without a row count as neither, and of repeated rows any 1 counts. Null
    texts are empty and null parts the part "". Texts of any length are read
    whole. A document without an id is never a copy; of rows that repeat an id
    and a text, all count as the first. An empty table has no parts and gives
    no rows. Other columns do not matter.
    """
    return play_orders(failure_masks(docs, labels, id_col, text_col, part_col), "ABCDE")
