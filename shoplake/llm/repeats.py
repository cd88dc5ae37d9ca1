"""Find windows of symbols that occur earlier in a corpus.

The search behind the removal of repeated byte strings and word sequences. A
window is 2q consecutive symbols of one document. Sending every window across
the cluster would multiply the data, so documents are cut into *segments*:
runs of neighbouring windows that share their smallest q-gram (by hash). Where
two documents agree, they are cut alike.

1. Segments are sent to the index by their q-gram. If a whole segment stands
   earlier in the corpus, all of its windows are repeats. This settles copies
   and the inside of repeated passages.
2. Segments that only share their q-gram with a different segment may lie at the
   edge of a repeat. The first of each kind is checked window by window.

Documents travel in *shards* of a few megabytes. The index answers with one bit
per item, in the order in which the shard lists them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.text_arrays import mix, pieces, span_hashes, text_buffer

#: Bytes of a hash that are sent. An item has two hashes, its key and its kind, which together tell it from all others.
_SENT_BYTES = 6
#: A row without an id comes after all others.
_LAST = 2**63 - 1
_BLOCK = 1 << 22


class Symbols(NamedTuple):
    """A shard's documents as symbols: running hash sums and where documents start and end."""

    sums: np.ndarray
    bounds: np.ndarray


class Segments(NamedTuple):
    first: np.ndarray  # its first window
    last: np.ndarray  # its last window
    gram: np.ndarray  # hash of the q-gram that all its windows share
    whole: np.ndarray  # hash of all its symbols
    doc: np.ndarray  # its document's place in the shard


class Search(NamedTuple):
    """What to look for: half the window, how to read a shard, and what counts as earlier.

    With ``within``, an earlier place in the same document counts, too;
    otherwise only documents with a smaller id do.
    """

    q: int
    read: Callable[[np.ndarray, np.ndarray], Symbols]
    within: bool


def shards(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents packed together: shard, ids, sizes (bytes per text), texts (compressed)."""

    def pack(batches):
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("id").fill_null(_LAST)
            for start, end, data, offsets in pieces(*text_buffer(batch.column("text"))):
                yield pa.RecordBatch.from_pydict({
                    "shard": [shard], "ids": [ids.slice(start, end - start).to_pylist()],
                    "sizes": [np.diff(offsets)], "texts": [pa.compress(data.tobytes(), "zstd", asbytes=True)],
                })
                shard += 1

    rows = docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
    return stored(rows.mapInArrow(pack, "shard long, ids array<long>, sizes array<long>, texts binary"), "shards")


def unpack(batch: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each shard of a batch: its other columns, ids, bytes and offsets."""
    names = [n for n in batch.schema.names if n not in ("ids", "sizes", "texts")]
    for i in range(batch.num_rows):
        ids, sizes = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ids", "sizes"))
        offsets = np.r_[0, np.cumsum(sizes)].astype(np.int64)
        data = pa.decompress(batch.column("texts")[i].as_buffer(), int(offsets[-1]), "zstd") if offsets[-1] else b""
        yield {n: batch.column(n)[i] for n in names}, ids, np.frombuffer(data, np.uint8), offsets


def _smallest(grams: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value, the leftmost if equal, in every run of ``width`` values.

    Values are compared by their upper 40 bits, with the place below them.
    """
    count = len(grams) - width + 1
    out = np.empty(max(count, 0), np.int64)
    for lo in range(0, count, _BLOCK):
        part = grams[lo : lo + _BLOCK + width - 1] & np.uint64(0xFFFFFFFFFF000000)
        part |= np.arange(len(part), dtype=np.uint64)
        reach = 1
        while reach * 2 <= width:
            part = np.minimum(part[:-reach], part[reach:])
            reach *= 2
        if reach < width:
            part = np.minimum(part[: len(part) - (width - reach)], part[width - reach :])
        out[lo : lo + len(part)] = (part & np.uint64(0xFFFFFF)).astype(np.int64) + lo
    return out


def segments(symbols: Symbols, q: int) -> Segments:
    """Cut a shard's documents into segments, in order."""
    sums, bounds = symbols
    places = np.arange(len(sums) - q)
    grams = span_hashes(sums, places, places + q) if len(places) else np.zeros(0, np.uint64)
    smallest = _smallest(grams, q + 1)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(smallest)]
    inside = np.flatnonzero(places[: len(smallest)] + 2 * q <= ends)  # windows within one document
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Segments(none, none, none.view(np.uint64), none.view(np.uint64), none)
    own = smallest[inside]
    cut = np.flatnonzero((own[1:] != own[:-1]) | (inside[1:] != inside[:-1] + 1))
    first, last = inside[np.r_[0, cut + 1]], inside[np.r_[cut, len(inside) - 1]]
    whole = span_hashes(sums, first, last + 2 * q)
    return Segments(first, last, grams[smallest[first]], whole, np.searchsorted(bounds, first, side="right") - 1)


def _short(hashes: np.ndarray) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :_SENT_BYTES].tobytes()


def _long(sent: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(sent.as_buffer(), np.uint8).reshape(-1, _SENT_BYTES)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :_SENT_BYTES] = packed
    return out.view(np.uint64).ravel()


class Items(NamedTuple):
    """Things of a shard to look for in the index, in order.

    Items with equal ``key`` and ``kind`` are equal.
    """

    key: np.ndarray
    kind: np.ndarray
    id: np.ndarray  # its document's id


def _earlier(items: Items, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of these items stands earlier among them, and whether its key has other kinds."""
    order = np.lexsort((items.id, items.kind, items.key))
    key, kind, ids = (column[order] for column in items)
    new_key = np.r_[True, key[1:] != key[:-1]]
    new = new_key | np.r_[True, kind[1:] != kind[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    repeated, kinds = np.empty((2, len(order)), bool)
    repeated[order] = ~new if within else ids[first] < ids
    kinds[order] = (np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_key)) > 1)[np.cumsum(new_key) - 1]
    return repeated, kinds


def _to_ask(items: Items, within: bool, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items that their own shard doesn't settle, by index partition, and each partition's limits.

    Of many equal items in a shard, such as a line that every page of a site
    has, only those of one document are sent.
    """
    if not len(items.key):
        return np.zeros(0, np.int64), np.zeros(parts + 1, np.int64), np.zeros(0, bool)
    settled, _ = _earlier(items, within)
    ask = np.flatnonzero(~settled)
    part = ((items.key[ask] >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return ask[order], np.searchsorted(part[order], np.arange(parts + 1)), settled


def _ask(table: DataFrame, items_of: Callable, within: bool, parts: int) -> DataFrame:
    """Look all items up in the index: shard, part, repeated and edge (a bit per item asked for).

    An item is an edge if it is new but its key is known with another kind.
    """

    def send(batches):
        for batch in batches:
            for row, ids, data, offsets in unpack(batch):
                items = items_of(row, ids, data, offsets)
                ask, limits, _ = _to_ask(items, within, parts)
                out: dict[str, list] = {name: [] for name in sent.names}
                for p in np.flatnonzero(np.diff(limits)):
                    own = ask[limits[p] : limits[p + 1]]
                    starts = np.flatnonzero(np.r_[True, items.id[own][1:] != items.id[own][:-1]])
                    values = (
                        row["shard"].as_py(), p, items.id[own][starts], np.diff(np.r_[starts, len(own)]),
                        _short(items.key[own]), _short(items.kind[own]),
                    )
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
                yield pa.RecordBatch.from_pydict(out, schema=sent)

    sent = pa.schema([
        ("shard", pa.int64()), ("part", pa.int32()), ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
        ("keys", pa.binary()), ("kinds", pa.binary()),
    ])

    def answer(batches):
        rows = [(b, i) for b in batches for i in range(b.num_rows)]
        if not rows:
            return
        rows.sort(key=lambda r: r[0].column("shard")[r[1]].as_py())
        keys, kinds = (np.concatenate([_long(b.column(c)[i]) for b, i in rows]) for c in ("keys", "kinds"))
        ids = np.concatenate([
            np.repeat(*(b.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ids", "counts"))) for b, i in rows
        ])
        repeated, other = _earlier(Items(keys, kinds, ids), within)
        edge, at = other & ~repeated, 0
        for b, i in rows:
            to = at + len(b.column("keys")[i].as_buffer()) // _SENT_BYTES
            yield pa.RecordBatch.from_pydict({
                "shard": b.column("shard").slice(i, 1), "part": b.column("part").slice(i, 1),
                "repeated": [np.packbits(repeated[at:to]).tobytes()], "edge": [np.packbits(edge[at:to]).tobytes()],
            })
            at = to

    asked = table.mapInArrow(send, "shard long, part int, ids array<long>, counts array<int>, keys binary, kinds binary")
    answers = asked.repartitionById(parts, F.col("part")).mapInArrow(answer, "shard long, part int, repeated binary, edge binary")
    return stored(answers, "index-answers").groupBy("shard").agg(F.collect_list(F.struct("part", "repeated", "edge")).alias("answers"))


def _answers(items: Items, answers: pa.Scalar, within: bool, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The repeated items and the edges of a shard, from its own content and the index's answers."""
    ask, limits, repeated = _to_ask(items, within, parts)
    edge = np.zeros(len(repeated), bool)
    for answer in answers.as_py() or []:
        own = ask[limits[answer["part"]] : limits[answer["part"] + 1]]
        for flags, field in ((repeated, "repeated"), (edge, "edge")):
            flags[own] = np.unpackbits(np.frombuffer(answer[field], np.uint8), count=len(own)).astype(bool)
    return np.flatnonzero(repeated), np.flatnonzero(edge)


def _windows(symbols: Symbols, cut: Segments, edge: np.ndarray, ids: np.ndarray, q: int) -> tuple[np.ndarray, Items]:
    """The windows of some segments: their places, and what identifies them.

    A window's identifier is made from those of its two q-grams: windows in
    the same q-gram's bucket are told apart by the bucket q symbols later. The
    kind is a second hash of both, as the key alone is too short for a large
    corpus.
    """
    sizes = cut.last[edge] - cut.first[edge] + 1
    place = np.repeat(cut.first[edge] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum()) if len(edge) else edge
    bucket, later = (span_hashes(symbols.sums, place + k, place + k + q) for k in (0, q))
    key = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + later)
    kind = mix(later * np.uint64(0xC2B2AE3D27D4EB4F) + bucket)
    return place, Items(key, kind, ids[np.repeat(cut.doc[edge], sizes)])


def covered(docs: DataFrame, search: Search, finish: Callable, schema: str, id_col: str, text_col: str) -> DataFrame:
    """Mark every symbol under a window that occurs earlier, and finish each shard.

    ``finish(ids, data, offsets, removed)`` gets a shard's ids (2**63 - 1 for
    null), bytes and offsets and one flag per symbol, and returns the columns
    of ``schema``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    q, within = search.q, search.within

    def whole(row, ids, data, offsets) -> Items:
        cut = segments(search.read(data, offsets), q)
        return Items(cut.gram, cut.whole, ids[cut.doc])

    def single(row, ids, data, offsets) -> Items:
        symbols = search.read(data, offsets)
        cut = segments(symbols, q)
        _, edge = _answers(Items(cut.gram, cut.whole, ids[cut.doc]), row["answers"], within, parts)
        return _windows(symbols, cut, edge, ids, q)[1]

    found = shards(docs, id_col, text_col)
    asked = found.join(_ask(found, whole, within, parts), "shard", "left")
    checked = _ask(asked, single, within, parts).withColumnRenamed("answers", "checked")

    def end(batches):
        for batch in batches:
            for row, ids, data, offsets in unpack(batch):
                symbols = search.read(data, offsets)
                cut = segments(symbols, q)
                repeated, edge = _answers(Items(cut.gram, cut.whole, ids[cut.doc]), row["answers"], within, parts)
                place, items = _windows(symbols, cut, edge, ids, q)
                place = place[_answers(items, row["checked"], within, parts)[0]]
                edges = np.zeros(len(symbols.sums), np.int64)
                np.add.at(edges, np.r_[cut.first[repeated], place], 1)
                np.add.at(edges, np.r_[cut.last[repeated], place] + 2 * q, -1)
                yield pa.RecordBatch.from_pydict(finish(ids, data, offsets, np.cumsum(edges)[:-1] > 0))

    return asked.join(checked, "shard", "left").mapInArrow(end, schema)
