"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the lengths matter for packing, and there are at most ``capacity``
different ones. So the documents are tokenised and counted per length with
Spark; the table of counts, whose size does not depend on the data, is packed
on the driver into *fillings* (a multiset of lengths and how often to use
it); and every piece then looks up its place by its rank among the pieces of
its length.

The counts are packed by bin completion. The longest remaining length opens a
sequence, and the fillings that complete it are tried: first a few that are
quickly found, then all others beside which no piece fits, least waste first. A
branch ends when its waste so far shows that it cannot beat the best packing
known, which at first is the best-fit one.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.arrow_pass import each_batch
from shoplake.llm.storage import stored
from shoplake.llm.word_tokenizer import token_ids, token_memo

#: Steps each of the two searches may spend beyond the first descent; the best packing found is kept.
SEARCH_STEPS = 20_000
#: Longest pieces for which a filling is tried before all fillings are listed.
BRANCHES = 3

Filling = tuple[int, ...]


def completions(counts: dict[int, int], lengths: list[int], room: int) -> Iterator[Filling]:
    """Quickly found ways to fill ``room`` from the lengths in stock.

    ``lengths`` are those in stock, ascending. A filling that leaves no room
    dominates all others that start with the same piece, so exact pairs are
    given first. The others take the longest piece that fits, then complete
    what is left the same way; no remaining piece would fit beside them.
    """
    best_first = lengths[: bisect_right(lengths, room)][::-1]
    if not best_first:
        yield ()
        return
    if best_first[0] == room:
        yield (room,)
        return
    for one in best_first:
        other = room - one
        if other > one:
            break
        if counts.get(other, 0) > (other == one):
            yield (one, other)
            break
    for first in best_first[:BRANCHES]:
        taken, left = [first], room - first
        used = Counter(taken)
        at = bisect_right(lengths, left) - 1
        while at >= 0:
            size = lengths[at]
            fit = min(left // size, counts[size] - used[size])
            if fit > 0:
                taken += [size] * fit
                used[size] += fit
                left -= fit * size
            at = min(at, bisect_right(lengths, left)) - 1
        yield tuple(taken)


def _with_sum(sizes: list[int], counts: dict[int, int], reach: list[int], target: int) -> Iterator[Filling]:
    """All fillings with this sum, longest pieces first; bit s of ``reach[i]`` says if the first i sizes can add up to s."""
    if not target:
        yield ()
        return
    for i in range(min(len(reach) - 1, bisect_right(sizes, target)) - 1, -1, -1):
        if not reach[i + 1] >> target & 1:
            return
        for n in range(min(counts[sizes[i]], target // sizes[i]), 0, -1):
            if reach[i] >> (target - n * sizes[i]) & 1:
                for rest in _with_sum(sizes, counts, reach[: i + 1], target - n * sizes[i]):
                    yield (sizes[i],) * n + rest


def all_completions(counts: dict[int, int], lengths: list[int], room: int) -> Iterator[Filling]:
    """Every way to fill ``room`` beside which no piece in stock fits, least waste first.

    All pieces no longer than the waste are then in the filling.
    """
    known = None
    for left in range(room + 1):
        short = bisect_right(lengths, left)
        if short != known:
            known, taken = short, sum(size * counts[size] for size in lengths[:short])
            if taken + left > room:
                return
            beside = tuple(size for size in reversed(lengths[:short]) for _ in range(counts[size]))
            sizes, reach = lengths[short : bisect_right(lengths, room)], [1]
            for size in sizes:
                sums, more, step = reach[-1], min(counts[size], room // size), 1
                while more:
                    step = min(step, more)
                    sums |= sums << step * size & (2 << room) - 1
                    more -= step
                    step *= 2
                reach.append(sums)
        target = room - left - taken
        if target < 0:
            return
        if reach[-1] >> target & 1:
            for filling in _with_sum(sizes, counts, reach, target):
                yield filling + beside


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each, covering every counted piece.

    Depth-first over completed sequences. The first descent takes the best
    filling at each step, as often as the stock allows, which is the best-fit
    packing; later branches are cut once their waste reaches that of the best
    packing known. A search among the quickly found fillings alone comes
    first, as it varies more of the packing in as many steps; the second is
    among all. Each stops when no packing can use fewer sequences, when all are
    tried, or after SEARCH_STEPS.
    """
    total = sum(size * n for size, n in counts.items())
    fewest = -(-total // capacity)
    best: list[tuple[Filling, int]] = []
    best_count = None

    def opened() -> tuple[int, dict[int, int], list[int]]:
        """The longest piece, and the stock and its lengths without it."""
        lengths = sorted(stock)
        longest = lengths[-1]
        rest = dict(stock)
        rest[longest] -= 1
        if not rest[longest]:
            del rest[longest]
            lengths.pop()
        return longest, rest, lengths

    def option(longest: int, filling: Filling) -> tuple[Filling, int, int]:
        """A whole sequence, how often the stock allows it, and its waste."""
        whole = (longest, *sorted(filling, reverse=True))
        return whole, min(stock[size] // n for size, n in Counter(whole).items()), capacity - sum(whole)

    def quick_options() -> list[tuple[Filling, int, int]]:
        longest, rest, lengths = opened()
        found = dict.fromkeys(option(longest, filling) for filling in completions(rest, lengths, capacity - longest))
        return sorted(reversed(found), key=lambda o: o[2])

    def beaten(more: int) -> bool:
        """Whether a branch that wastes this much more cannot beat the best packing."""
        return best_count is not None and -(-(total + waste + more) // capacity) >= best_count

    def options() -> Iterator[tuple[Filling, int, int]]:
        """What to try next. Whenever this resumes, the stock is as it was at its start."""
        last = path[-1][0] if path else None  # more of it is a branch of its own
        quick = quick_options()
        yield from (o for o in quick if o[0] != last)
        if not thorough:
            return
        tried = {o[0] for o in quick} | {last}
        for fewer in (False, True):
            longest, rest, lengths = opened()
            for filling in all_completions(rest, lengths, capacity - longest):
                whole, times, left = option(longest, filling)
                if beaten(left):
                    break
                if fewer and whole != last:
                    yield from ((whole, n, left) for n in range(times - 1, 0, -1))
                elif not fewer and whole not in tried:
                    yield whole, times, left

    for thorough in (False, True):
        stock = {size: n for size, n in counts.items() if n}
        path: list[tuple[Filling, int]] = []
        used = waste = steps = 0
        trail = [options()] if stock else []
        while trail and steps <= SEARCH_STEPS and best_count != fewest:
            chosen = next(trail[-1], None)
            if chosen is None:
                trail.pop()
                if path:
                    filling, times = path.pop()
                    used -= times
                    waste -= times * (capacity - sum(filling))
                    for size in filling:
                        stock[size] = stock.get(size, 0) + times
                continue
            filling, times, left = chosen
            steps += best_count is not None
            if beaten(times * left):
                continue
            for size in filling:
                stock[size] -= times
                if not stock[size]:
                    del stock[size]
            path.append((filling, times))
            used += times
            waste += times * left
            if stock:
                trail.append(options())
            else:
                if best_count is None or used < best_count:
                    best, best_count = list(path), used
                trail.append(iter(()))
    return best


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str, with_ids: bool
) -> DataFrame:
    """Tokenise documents and cut those over ``capacity`` into pieces.

    ``task`` and ``nth`` give each piece's place among the pieces of its
    length that the same task made.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()

    def make():
        memo, task, seen = token_memo(description), TaskContext.get().partitionId(), Counter()
        end, step = array("I", [end_id]).tobytes(), 4 * capacity

        def handle(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {k: [] for k in ("id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids")}
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = token_ids(text.as_py() or "", memo) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    length = len(part) // 4
                    values = (key, piece, at // 4, length, zlib.crc32(part), task, seen[length], part if with_ids else None)
                    seen[length] += 1
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
            return out

        return handle

    kind = docs.schema[id_col].dataType.simpleString()
    return each_batch(
        docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text"), make,
        f"id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long, ids binary",
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. Only longer documents are cut. Returns one row per
    piece: id, piece (from 0), start (its document's tokens before it),
    length, ids_crc32 (of the little-endian 32-bit ids), sequence_id, offset
    (its place in the sequence, without gaps) and, with ``with_ids``, ids
    (those 32-bit ids as bytes). Repeated rows and null ids are packed like
    any other row.
    """
    found = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids), "token-pieces")
    per_task = found.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")

    # At most one row per possible length.
    counts = {r["length"]: r["n"] for r in found.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(pack_lengths(counts, capacity))

    def make():
        def handle(batch: pa.RecordBatch) -> dict:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(places["key"], (length << 44) | rank, side="right") - 1
            within = rank - (places["key"][at] & ((1 << 44) - 1))
            bin_, nth = np.divmod(within, places["per_sequence"][at])
            out = {c: batch.column(c) for c in batch.schema.names if c != "rank"}
            return out | {"sequence_id": places["sequence"][at] + bin_, "offset": places["offset"][at] + nth * length}

        return handle

    columns = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    ranked = found.join(firsts, ["length", "task"]).select(*columns, (F.col("first") + F.col("nth")).alias("rank"))
    kinds = ", ".join(f"{c} {t}" for c, t in ranked.select(*columns).dtypes)
    return each_batch(ranked, make, f"{kinds}, sequence_id long, offset long").withColumnRenamed("id", id_col)


def _places(fillings: list[tuple[Filling, int]]) -> dict[str, np.ndarray]:
    """For each length, runs of ranks that share a filling, and where they go.

    A run's pieces fill its sequences one after another, ``per_sequence`` in each.
    """
    taken: Counter = Counter()
    rows, sequence = [], 0
    for filling, times in fillings:
        offset = 0
        for size, n in Counter(filling).items():
            rows.append(((size << 44) | taken[size], n, sequence, offset))
            taken[size] += n * times
            offset += n * size
        sequence += times
    columns = zip(*sorted(rows), strict=True) if rows else ([], [], [], [])
    return {k: np.array(v, np.int64) for k, v in zip(("key", "per_sequence", "sequence", "offset"), columns, strict=True)}
