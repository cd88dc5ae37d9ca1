"""Remove personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are the
protected entities. A word that keeps company with one entity reveals it even
where the entity itself is blacked out, such as a name beside an address. How
much it reveals is estimated from the whole corpus: the information that the
word carries about the entity (their pointwise mutual information), as a share
of all there is to know about it (the entity's own information content). The
share is 1 if the word occurs only near this entity.

Words whose share exceeds a threshold are generalised to a placeholder; those
that all but name the entity are removed. That holds wherever they stand, in
documents without the entity, too.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrow_pass import each_batch
from shoplake.llm.storage import stored

#: Kinds of personal data, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: Share of an entity's information from which a word is generalised, and from which it is removed.
GENERALISE_FROM = 0.9
REMOVE_FROM = 0.98
#: Different surroundings in which a word must accompany an entity; copies of a text are one.
MIN_CONTEXTS = 3
#: Words on either side of an entity that count as near it.
WINDOW = 8
#: Bits of the filter that picks the words to look up among the revealing ones.
FILTER_BITS = 1 << 23

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile("[0-9]")
_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")

Span = tuple[str, int, int]


def find_emails(text: str) -> list[Span]:
    """Addresses: a domain, and all characters before its @ that a name may have."""
    found, floor = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            found.append(("email", start, domain.end()))
            floor = domain.end()
    return found


def find_ips(text: str) -> list[Span]:
    """Four numbers of at most 255 joined by dots; longer chains are read in fours."""
    found = []
    for chain in _NUMBERS.finditer(text):
        parts, start = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in four):
                found.append(("ip", start, end))
            start = end + 1
    return found


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_cards(text: str) -> list[Span]:
    """Runs of 16 to 19 digits, single spaces and hyphens between them, with a valid check digit."""
    found = []
    for run in _CARD.finditer(text):
        digits = run[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", run.start(), run.end()))
    return found


def find_phones(text: str) -> list[Span]:
    """International numbers of 8 to 15 digits after a plus sign."""
    return [
        ("phone", run.start(), run.end())
        for run in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(run[0])) <= 15
    ]


def find_entities(text: str) -> list[Span]:
    """All personal data in a text, by kind and start; offsets are code points."""
    found = find_emails(text) if "@" in text else []
    if _DIGIT.search(text):
        found += find_ips(text) + find_cards(text) + find_phones(text)
    return found


def _outside(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether a stretch of text overlaps none of the spans."""
    spans = sorted(spans)
    starts = [start for start, _ in spans]
    ends = list(accumulate((end for _, end in spans), max, initial=0))
    return lambda start, end: ends[bisect_left(starts, end)] <= start


def near_words(text: str, spans: list[Span]) -> list[dict]:
    """Words beside each entity: the entity's value, the word and a hash of the surroundings."""
    bounds = array("q", chain.from_iterable(word.span() for word in _WORD.finditer(text)))
    starts, ends = bounds[::2], bounds[1::2]
    outside = _outside([(start, end) for _, start, end in spans])
    found = []
    for kind, start, end in spans:
        before, after = bisect_right(ends, start), bisect_left(starts, end)
        near = [
            (starts[i], ends[i]) for i in (*range(max(0, before - WINDOW), before), *range(after, min(len(starts), after + WINDOW)))
        ]
        context = zlib.crc32(" ".join(text[at:to] for at, to in near).encode())
        entity = f"{kind}:{text[start:end].lower()}"
        found += [{"entity": entity, "term": text[at:to].lower(), "context": context} for at, to in near if outside(at, to)]
    return found


def _filter(terms: DataFrame) -> np.ndarray:
    """A bit for each word hash, set if a term may have it; its size does not depend on the terms."""
    bit = (F.crc32(F.col("term").cast("binary")) % FILTER_BITS + 1).alias("bit")
    parts = (
        terms.select(bit).groupBy(F.bitmap_bucket_number("bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    )
    size = 1 << 12  # bytes of one bitmap
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts:
        out[(part - 1) * size : part * size] = np.frombuffer(bits, np.uint8)
    return out


def _places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of the terms (term, share) outside of personal data: row, start, end, share.

    ``texts`` has row, text and spans. Words that pass the filter are joined
    with the terms, so it saves work but decides nothing.
    """
    bits = texts.sparkSession.sparkContext.broadcast(_filter(terms).tobytes())

    def find(batches):
        known = bits.value
        for batch in batches:
            out: dict[str, list] = {"row": [], "term": [], "start": [], "end": []}
            for row, text, spans in zip(*(batch.column(c) for c in ("row", "text", "spans")), strict=True):
                words = [(w, w[0].lower()) for w in _WORD.finditer(text.as_py() or "")]
                hashes = {term: zlib.crc32(term.encode()) % FILTER_BITS for _, term in words}
                may = {term for term, h in hashes.items() if known[h >> 3] >> (h & 7) & 1}
                if not may:
                    continue
                outside = _outside([(s["start"], s["end"]) for s in spans.as_py()])
                for word, term in words:
                    start, end = word.span()
                    if term in may and outside(start, end):
                        for column, value in zip(out.values(), (row.as_py(), term, start, end), strict=True):
                            column.append(value)
            yield pa.RecordBatch.from_pydict(out, schema=found)

    found = pa.schema([("row", pa.int64()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return texts.mapInArrow(find, "row long, term string, start int, end int").join(terms, "term").drop("term")


def _documents_per_term(docs: DataFrame) -> DataFrame:
    """(term, documents) from every text, summed within each Arrow batch first."""

    def count(batches):
        for batch in batches:
            totals: Counter = Counter()
            for text in batch.column("text"):
                totals.update(set(_WORD.findall((text.as_py() or "").lower())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], names=["term", "n"]
            )

    return docs.mapInArrow(count, "term string, n long")


def disclosures(found: DataFrame, docs: DataFrame) -> DataFrame:
    """How strongly words reveal entities: entity, term, share, for shares over the threshold.

    ``found`` has the ``near`` words per document, ``docs`` the texts. Only
    words seen beside an entity in MIN_CONTEXTS different surroundings are
    judged. Their documents are counted over the whole corpus.
    """
    near = found.select("row", F.explode("near").alias("n")).select("row", "n.entity", "n.term", "n.context")
    pairs = stored(
        near.groupBy("entity", "term", "row").agg(F.min("context").alias("context"))
        .groupBy("entity", "term").agg(F.count("*").alias("together"), F.count_distinct("context").alias("contexts"))
        .filter(F.col("contexts") >= MIN_CONTEXTS),
        "entity-terms",
    )
    terms = _documents_per_term(docs).join(pairs.select("term").distinct(), "term", "left_semi")
    with_term = terms.groupBy("term").agg(F.sum("n").alias("with_term"))
    with_entity = near.select("entity", "row").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    total = found.count()
    information = F.log(F.lit(total) / F.col("with_entity"))
    revealed = F.log(F.lit(total) * F.col("together") / (F.col("with_entity") * F.col("with_term")))
    return (
        pairs.join(with_term, "term").join(with_entity, "entity")
        .select("entity", "term", F.when(information > 0, revealed / information).otherwise(0.0).alias("share"))
        .filter(F.col("share") >= GENERALISE_FROM)
    )


def find_spans(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Everything to sanitise in each document.

    Returns one row per input row: the ``carry`` columns, spans (personal
    data, by kind and start) and terms (revealing words by start, each with
    the share of an entity's information that it reveals). Offsets are in code
    points, ends exclusive. A null or empty text has neither. Repeated rows
    count as documents of their own, null values in other columns do not
    matter.
    """
    carry = carry or []
    stays = carry if text_col in carry else [*carry, text_col]
    carried = docs.select(
        F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(stays)]).alias("carried"),
        F.col(text_col).alias("text"),
    )

    def make():
        task, seen = TaskContext.get().partitionId(), [0]

        def handle(batch: pa.RecordBatch) -> dict:
            texts = [t.as_py() or "" for t in batch.column("text")]
            spans = [find_entities(t) for t in texts]
            first = (task << 33) + seen[0]
            seen[0] += len(texts)
            return {
                "row": range(first, first + len(texts)),
                "carried": batch.column("carried"),
                "spans": [[{"kind": k, "start": s, "end": e} for k, s, e in found] for found in spans],
                "near": [near_words(t, found) if found else [] for t, found in zip(texts, spans, strict=True)],
            }

        return handle

    kind = carried.schema["carried"].dataType.simpleString()
    found = stored(each_batch(
        carried, make,
        f"row long, carried {kind}, spans array<struct<kind:string,start:int,end:int>>, "
        "near array<struct<entity:string,term:string,context:long>>",
    ), "personal-data")
    texts = found.select("row", F.col(f"carried.c{stays.index(text_col)}").alias("text"), "spans")
    revealing = stored(
        disclosures(found, texts.select("text")).groupBy("term").agg(F.max("share").alias("share")), "revealing-terms"
    )
    terms = (
        _places(texts, revealing)
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "share"))).alias("terms"))
    )
    none = F.array().cast("array<struct<start:int,end:int,share:double>>")
    return found.join(terms, "row", "left").select(
        *[F.col(f"carried.c{i}").alias(c) for i, c in enumerate(carry)],
        "spans", F.coalesce("terms", none).alias("terms"),
    )


def redact(text: str, spans: list[dict], terms: list[dict]) -> str:
    """The text with entities and revealing words replaced or removed.

    Where entities of two kinds overlap, their joint stretch gets one placeholder.
    """
    marks = [(s["start"], s["end"], f"[{s['kind'].upper()}]") for s in spans]
    marks += [(t["start"], t["end"], "" if t["share"] >= REMOVE_FROM else "[WORD]") for t in terms]
    out, at = [], 0
    for start, end, label in sorted(marks):
        if start >= at:
            out += [text[at:start], label]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data and revealing words taken out of their texts.

    All rows and columns are kept; texts without findings, nulls included,
    stay as they are.
    """
    columns = docs.columns
    # Positions stand in for the names, which may clash with those used here.
    found = find_spans(docs.toDF(*[f"c{i}" for i in range(len(columns))]), f"c{columns.index(text_col)}", [f"c{i}" for i in range(len(columns))])
    text = f"c{columns.index(text_col)}"

    def make():
        def handle(batch: pa.RecordBatch) -> dict:
            out = {c: batch.column(c) for c in batch.schema.names}
            rows = zip(out[text], out["spans"], out["terms"], strict=True)
            out[text] = [
                redact(t.as_py(), s.as_py(), w.as_py()) if len(s) or len(w) else t.as_py() for t, s, w in rows
            ]
            return out

        return handle

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema if f.name.startswith("c"))
    return each_batch(found, make, kinds).toDF(*columns)
