"""Quality rules: repeated text within a document, boilerplate lines across documents.

A line that many documents of one host share is boilerplate (menus, notices).
Lines are normalised and hashed, and the different documents with each line are
counted per host; a family of near copies is one document. A line that more
than a certain share of a host's documents have is removed from the texts of
that host. A text that stands on several hosts loses the lines of each of them
everywhere, so its copies stay copies. A document of which too little is left
is rejected.

Everything is built from SQL expressions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

#: A document needs this many words.
MIN_WORDS = 50
#: Most of its words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: Different documents of a host, in percent, that may share a line.
MAX_PERCENT_PER_LINE = 5
#: Different documents that may share a line however small the host is.
MAX_DOCUMENTS_PER_LINE = 20
#: Characters, in percent, that must be left once boilerplate lines are gone.
MIN_LEFT_PERCENT = 30
#: Five-word windows by which texts are compared, those with the smallest hashes.
SKETCH = 128
#: How many of these bring texts together for the comparison.
KEYS = 16
#: Windows, in percent, that near copies have in common. A little less than the 80 of similar
#: documents: the copies of one text differ more from each other than from it.
NEAR_COPY_PERCENT = 75

#: What tells a text from any other text.
CONTENT = ["h1", "h2", "chars"]

_SPACE = r"[\x20\x09-\x0D]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the same text has twice or more.

    Windows are compared by 64-bit hashes. Sorting them with their positions
    puts equal ones side by side.
    """

    def windows(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.size(h) - 2),
            lambda first, i: F.struct(F.xxhash64(first, F.get(h, i + 1), F.get(h, i + 2)).alias("h"), i.alias("at")),
        )

    def repeated(s: Column) -> Column:
        """Ascending positions of the windows that equal a neighbour in sorted order."""
        same = F.transform(
            s, lambda w, i: F.when((w.h == F.get(s, i - 1).h) | (w.h == F.get(s, i + 1).h), w["at"])
        )
        return F.array_sort(F.array_compact(same))

    def covered(positions: Column) -> Column:
        """Words under the windows at these positions."""
        own = F.transform(positions, lambda p, i: F.least(F.coalesce(F.get(positions, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    found = _let(hashes, lambda h: _let(F.sort_array(windows(h)), lambda s: _let(repeated(s), covered)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(found).cast("long")


def features(text: Column) -> list[Column]:
    """Counts of one text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return [
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
    ]


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, spacing and the values of digits.

    A line of nothing but numbers is itself: its values are all it says.
    """
    plain = F.trim(F.lower(F.regexp_replace(line, r"\s+", " ")))
    return F.xxhash64(F.when(plain.rlike(r"\p{L}"), F.regexp_replace(plain, r"\d+", "0")).otherwise(plain))


def _content(text: Column) -> list[Column]:
    """The CONTENT columns of a text."""
    return [F.xxhash64(text).alias("h1"), F.hash(text).alias("h2"), F.char_length(text).alias("chars")]


def _sketch(text: Column) -> Column:
    """The smallest hashes of a text's five-word windows, ascending."""

    def windows(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 4, F.lit(1))),
            lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, 5)]),
        )

    words = F.array_remove(F.split(text, _SPACE + "+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.array_distinct(F.slice(F.sort_array(_let(hashes, windows)), 1, SKETCH))


def _shared_percent(a: Column, b: Column) -> Column:
    """Share of the windows of two texts that both have, judged by their sketches."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return _let(smallest, lambda s: 100 * F.size(F.array_intersect(s, F.array_intersect(a, b))) / F.size(s))


def _near_copies(texts: DataFrame) -> DataFrame:
    """Texts (host, h1) that are near copies of another text of the host.

    Each of a text's KEYS smallest hashes names the first text that has it, and
    the text is compared with those named. So a family of any size is compared
    with its first members only, of which the very first is not returned.
    Pages that share just a menu meet as well, but differ too much.
    """
    keys = texts.select("host", "h1", F.explode("keys").alias("key"))
    firsts = (
        keys.groupBy("host", "key").agg(F.min("h1").alias("first"), F.count("*").alias("texts"))
        .filter(F.col("texts") > 1).drop("texts")
    )
    pairs = keys.join(firsts, ["host", "key"]).filter(F.col("first") != F.col("h1")).select("host", "h1", "first").distinct()
    sketches = texts.select("host", "h1", "sketch")
    return (
        pairs.join(sketches, ["host", "h1"]).join(sketches.toDF("host", "first", "other"), ["host", "first"])
        .filter(_shared_percent(F.col("sketch"), F.col("other")) >= NEAR_COPY_PERCENT).select("host", "h1").distinct()
    )


def boilerplate(docs: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """Texts that hold boilerplate lines: h1, h2, chars, lines (hashes to remove), removed_chars.

    Copies and near copies of a text on one host count as one document: what
    only they share is their own text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.transform(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda line: F.struct(_line_hash(line).alias("line"), F.char_length(line).alias("n")),
    )
    # The upper halves of the hashes keep their order and tell two texts' windows apart well enough.
    halves = F.transform("sketch", lambda h: F.shiftright(h, 32).cast("int"))
    texts = stored(
        docs.select(F.xxhash64(host_col).alias("host"), *_content(text), _sketch(text).alias("sketch"), lines.alias("lines"))
        .select("host", *CONTENT, F.slice("sketch", 1, KEYS).alias("keys"), halves.alias("sketch"), "lines")
        .dropDuplicates(["host", *CONTENT]),
        "document-lines",
    )
    rows = texts.select("host", *CONTENT, F.posexplode("lines").alias("at", "l")).select("host", *CONTENT, "at", "l.line", "l.n")
    different = texts.select("host", "h1", F.array_distinct("lines.line").alias("lines")).join(_near_copies(texts), ["host", "h1"], "left_anti")
    sizes = different.groupBy("host").agg(F.count("*").alias("size"))
    frequent = (
        different.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > MAX_DOCUMENTS_PER_LINE).join(sizes, "host")
        .filter(100 * F.col("documents") > MAX_PERCENT_PER_LINE * F.col("size")).select("host", "line")
    )
    return (
        rows.join(frequent, ["host", "line"], "left_semi").select(*CONTENT, "at", "line", "n").distinct()
        .groupBy(*CONTENT).agg(F.collect_set("line").alias("lines"), F.sum("n").alias("removed_chars"))
    )


def _base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def _depleted(chars: Column, removed_chars: Column) -> Column:
    return 100 * (chars - F.coalesce(removed_chars, F.lit(0))) < MIN_LEFT_PERCENT * chars


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Quality counts and verdict of every document.

    Returns one row per input row: id, the columns of ``features``,
    base_failed (too short or too repetitive) and kept (neither that nor
    depleted by the removal of boilerplate). A null text has no words and
    fails. Documents without a host count as one host. Null and repeated ids
    do not matter, nor do other columns.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("id"), *_content(text), *features(text))
    judged = counted.join(boilerplate(docs, host_col, text_col).drop("lines"), CONTENT, "left")
    failed = _base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~_depleted(F.col("chars"), F.col("removed_chars"))).alias("kept"),
    )


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass ``judge``, without their boilerplate lines.

    All columns are kept; texts without boilerplate stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("row"), text.alias("text"))
    words = F.array_remove(F.split(F.col("text"), _SPACE + "+"), "")
    passing = rows.filter(~_let(words, lambda w: _base_failed(F.size(w), repeated_words(w)))).select("row", "text", *_content(F.col("text")))
    judged = passing.join(boilerplate(docs, host_col, text_col), CONTENT, "left")
    kept = judged.filter(~_depleted(F.col("chars"), F.col("removed_chars")))
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("lines", _line_hash(line)))
    cleaned = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return kept.select(*[
        (cleaned if c == text_col else F.col(f"row.c{i}")).alias(c) for i, c in enumerate(docs.columns)
    ])
