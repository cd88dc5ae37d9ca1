"""Join documents whose sets of word n-grams have a high Jaccard similarity.

A document that shares enough n-grams with another must occur often enough on
the inverted lists of the other's n-grams. DivideSkip finds such documents: it
merges the short lists with a heap, which leaves few candidates, and looks
these up in the long lists by binary search.

Spread over a cluster, this takes three steps:

1. List lengths are estimated from counts of all n-grams in a fixed number of
   buckets. With all but the shortest lists set aside as long, a partner must
   appear on at least one short list; only those are built.
2. Documents that meet on a short list form a block, named after one of them.
   Blocks with one name are joined, so a family of near copies meets a few
   times, not once per n-gram. N-grams of shared boilerplate are on long lists
   and bring no documents together.
3. The blocks' documents are searched against each other by DivideSkip, with
   their whole sets of n-grams. Within a block only links that join documents
   not yet connected are returned.

Equal sets are one document throughout. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrow_pass import each_batch
from shoplake.llm.graph import components
from shoplake.llm.storage import stored
from shoplake.llm.text_arrays import mix, ngram_hashes, pieces, text_buffer, words

#: Words in an n-gram, and the similarity from which documents are joined, in percent.
NGRAM = 5
MIN_PERCENT = 80
#: Buckets for the estimate of list lengths; the table of counts takes four bytes each.
LENGTH_BUCKETS = 1 << 20
#: Documents searched together; larger blocks are searched in pairs of parts.
BLOCK_PART = 500

_SHIFT = np.uint64(64 - LENGTH_BUCKETS.bit_length() + 1)


def ngram_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, A-Z lower-cased.

    A text with fewer words than NGRAM has its whole sequence as one n-gram; one
    without words has none.
    """
    data, offsets = text_buffer(column)
    for _, _, part, rows in pieces(data, offsets):
        _, _, hashes, bounds = words(part, rows, lower=True)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            n = min(NGRAM, end - start)
            yield np.unique(ngram_hashes(hashes[start:end] + np.uint64(n), n)) if n else hashes[:0]


def list_lengths(docs: DataFrame) -> np.ndarray:
    """Documents per bucket of n-grams, over all documents; as large for any input."""

    def count(batches):
        totals = np.zeros(LENGTH_BUCKETS, np.int64)
        for batch in batches:
            for found in ngram_sets(batch.column("text")):
                np.add.at(totals, found >> _SHIFT, 1)
        for part, values in enumerate(totals.reshape(16, -1)):
            yield pa.RecordBatch.from_pydict({"part": [part], "totals": [values.tobytes()]})

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("totals"), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(values.as_buffer(), np.int64)
        for part, values in totals.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "totals": [np.minimum(values, 2**31 - 1).astype(np.int32).tobytes()]})

    summed = docs.mapInArrow(count, "part long, totals binary").repartition(16, "part").mapInArrow(add, "part long, totals binary")
    totals = np.zeros((16, LENGTH_BUCKETS // 16), np.int32)
    for row in summed.collect():
        totals[row["part"]] = np.frombuffer(row["totals"], np.int32)
    return totals.ravel()


def needed(size: int) -> int:
    """N-grams that any partner of a set of this size must share with it."""
    return -(-MIN_PERCENT * size // 100)


def signatures(docs: DataFrame, lengths: np.ndarray) -> DataFrame:
    """Per document: id, n (set size), digest and check of the set, and short lists it is on.

    ``short`` holds the n-grams with the shortest lists, one more than a
    partner may lack. Of equal sets in a task, only the first has them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lengths)

    def make():
        seen: set[int] = set()

        def handle(batch: pa.RecordBatch) -> dict:
            n, digest, check, short = [], [], [], []
            for found in ngram_sets(batch.column("text")):
                n.append(len(found))
                digest.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                check.append(int(mix(found.copy()).sum(dtype=np.uint64).view(np.int64)))
                if len(found) and digest[-1] not in seen:
                    seen.add(digest[-1])
                    order = np.argsort(shared.value[found >> _SHIFT], kind="stable")
                    short.append(found[order[: len(found) - needed(len(found)) + 1]].view(np.int64))
                else:
                    short.append(None)
            return {"id": batch.column("id"), "n": n, "digest": digest, "check": check, "short": short}

        return handle

    return each_batch(docs, make, "id long, n long, digest long, check long, short array<long>")


def blocks(signed: DataFrame) -> DataFrame:
    """Documents that meet on a short list and are near enough in size: block, part, digest.

    The smaller of two partners shares at least 8/9 of its n-grams, so it need
    only be looked for on the first ninth of its lists.
    """
    shared = F.ceil(2 * MIN_PERCENT * F.col("n") / (100 + MIN_PERCENT))
    lists = signed.select("digest", "n", F.posexplode("short").alias("at", "ngram")).select(
        "ngram", "n", (F.col("at") > F.col("n") - shared).alias("larger_only"), "digest"
    )

    def meet(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        columns = [np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in batches]) for c in ("ngram", "n", "larger_only", "digest")]
        del batches
        order = np.lexsort(columns[::-1])
        ngram, n, larger_only, digest = (c[order] for c in columns)

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """Whether rows a and b, the latter not smaller, may be partners."""
            return (ngram[a] == ngram[b]) & (100 * n[a] >= MIN_PERCENT * n[b])

        def keep(rows: np.ndarray) -> None:
            nonlocal ngram, n, larger_only, digest
            ngram, n, larger_only, digest = ngram[rows], n[rows], larger_only[rows], digest[rows]

        keep(np.r_[True, (ngram[1:] != ngram[:-1]) | (digest[1:] != digest[:-1])])  # copies from several tasks
        at = np.arange(len(n))
        smaller = np.r_[0, np.maximum.accumulate(np.where(larger_only, -1, at))[:-1]]
        has_smaller = (smaller >= 0) & (smaller < at) & near(smaller, at)
        has_larger = ~larger_only & np.r_[near(at[:-1], at[1:]), False]
        keep(has_smaller | has_larger)
        if not len(n):
            return
        at = np.arange(len(n))
        first = np.flatnonzero(np.r_[True, ~near(at[:-1], at[1:])])
        block = np.repeat(np.minimum.reduceat(digest, first), np.diff(np.r_[first, len(n)]))
        order = np.lexsort((digest, block))
        block, digest = block[order], digest[order]
        new = np.r_[True, (block[1:] != block[:-1]) | (digest[1:] != digest[:-1])]
        yield pa.RecordBatch.from_arrays([pa.array(block[new]), pa.array(digest[new])], names=["block", "digest"])

    met = stored(lists.repartition("ngram").mapInArrow(meet, "block long, digest long").distinct(), "ngram-blocks")
    # A block of k parts is searched as every two parts together.
    sizes = met.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_PART).alias("k"))
    own = F.pmod(F.xxhash64("digest"), F.col("k"))
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("k") - 1), lambda other: (other != own) | (F.col("k") == 1)),
        lambda other: F.least(own, other) * F.col("k") + F.greatest(own, other),
    )
    return met.join(sizes, "block").select("block", F.explode(pairs).alias("part"), "digest")


def divide_skip(lists: list[list[int]], least: int) -> list[int]:
    """The numbers on at least ``least`` of the sorted lists.

    The longest lists are set aside: the more there are, the fewer numbers
    need merging but the more candidates need looking up.
    """
    lists = sorted(filter(None, lists), key=len)
    if len(lists) < least:
        return []
    aside = min(least - 1, int(least / (0.01 * log2(len(lists[-1]) + 1) + 1)))
    short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
    found = []
    for number, same in groupby(heapq.merge(*short)):
        count = sum(1 for _ in same)
        if count < least - aside:
            continue
        for left, numbers in zip(range(aside, 0, -1), long, strict=True):
            if count >= least or count + left < least:
                break
            at = bisect_left(numbers, number)
            count += at < len(numbers) and numbers[at] == number
        if count >= least:
            found.append(number)
    return found


def search_block(digests: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets of a block, as many as connect them.

    Each set is first compared with the one of middling size. In a family of
    near copies that links most of them, and these need no further links to
    each other. So only the rest is indexed, and every set looked for in it.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    group = list(range(len(sets)))
    links = []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    def link(i: int, j: int) -> bool:
        """Whether the two sets are similar; joins their groups if so."""
        small, large = sorted((len(sets[i]), len(sets[j])))
        if small < needed(large):
            return False
        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * shared < MIN_PERCENT * (small + large - shared):
            return False
        group[root(i)] = root(j)
        links.append((digests[i], digests[j]))
        return True

    middle = order[len(order) // 2]
    family = [i for i in order if i == middle or link(i, middle)]
    rest = sorted(set(order).difference(family), key=lambda i: len(sets[i]))
    index: dict[int, list[int]] = {}
    for place, i in enumerate(rest + family if rest else []):
        ngrams = sets[i].tolist()
        for other in divide_skip([index[g] for g in ngrams if g in index], needed(len(ngrams))):
            if root(i) != root(rest[other]):
                link(i, rest[other])
        if place < len(rest):
            for g in ngrams:
                index.setdefault(g, []).append(place)
    return links


def _search(met: DataFrame, sets: DataFrame) -> DataFrame:
    """Run search_block on every block: a, b (digests of similar sets)."""
    rows = met.join(sets, "digest").repartition("block", "part").sortWithinPartitions("block", "part")

    def search(batches):
        def each():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("block", "part", "digest", "ngrams")), strict=True)

        for _, members in groupby(each(), key=lambda r: r[:2]):
            members = list(members)
            links = search_block([m[2] for m in members], [np.frombuffer(m[3], np.uint64) for m in members])
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], names=["a", "b"])

    return rows.select("block", "part", "digest", "ngrams").mapInArrow(search, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by near-equal n-gram sets: id, n_ngrams, component_id.

    Two documents link when their sets' Jaccard similarity is MIN_PERCENT or
    more; component_id is the smallest id that links lead to. Returns one row
    per input row. Texts without words, null or empty ones included, link with
    nothing and are their own component. Ids are whole numbers; a row with a
    null id takes its component from the others of its group and has none if
    it is alone. Other columns do not matter.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(rows, list_lengths(rows.select("text"))), "ngram-signatures")
    met = blocks(signed)

    first = signed.filter("n > 0").groupBy("digest", "check").agg(F.min("id").alias("first"))
    wanted = met.select("digest").distinct().join(first, "digest").select(F.col("first").alias("id"))

    def make():
        def handle(batch: pa.RecordBatch) -> dict:
            sets = list(ngram_sets(batch.column("text")))
            digests = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
            return {"digest": digests, "ngrams": [s.tobytes() for s in sets]}

        return handle

    sets = each_batch(rows.join(wanted, "id", "left_semi"), make, "digest long, ngrams binary").dropDuplicates(["digest"])
    links = _search(met, sets)
    named = first.select("digest", "first")
    edges = links.join(named.toDF("a", "from"), "a").join(named.toDF("b", "to"), "b").select("from", "to")
    found = components(edges)
    groups = first.join(found, first["first"] == found["node"], "left").select(
        "digest", "check", F.coalesce("component", "first").alias("component")
    )
    return signed.join(groups, ["digest", "check"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_ngrams"), F.coalesce("component", "id").alias("component_id")
    )


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one left of each group of similar ones: that with the smallest id.

    All columns are kept as they are. A row without an id stands behind all
    others of its group. Rows that repeat an id stay or go together.
    """
    # Rows without an id get a large one made from their text.
    made = F.shiftrightunsigned(F.xxhash64(F.col(text_col)), 2) + F.lit(2**62)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), made).alias("id"), F.col(text_col).alias("text"))
    gone = similar_documents(rows, "id").filter("component_id != id").select("id").distinct()
    kept = rows.join(gone, "id", "left_anti")
    return kept.select("row.*")
