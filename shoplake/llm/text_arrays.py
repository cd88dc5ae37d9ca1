"""Vectorised words and rolling hashes over Arrow string columns.

Texts are handled as the UTF-8 bytes Arrow already holds. A piece of a batch
(a few megabytes of whole documents) is hashed at once with numpy, so memory
stays bounded by the piece, or by the longest single document.

Hashes are 64-bit polynomial hashes over a table of random symbol values,
followed by a mixing step; equal strings always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 5
_SYMBOLS = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about PIECE_BYTES: (first row, last row + 1, bytes, offsets)."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), rows)
        lo, hi = offsets[row], offsets[end]
        yield row, end, data[lo:hi], offsets[row : end + 1] - lo
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole word, in place."""
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, for ``size`` positions at least."""
    return _powers(max(1 << 21, 1 << int(size).bit_length()))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash sums: position i holds the sum over the first i bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[data] * powers(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end); equal bytes give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False):
    """Words (runs of non-space bytes) of every row.

    Returns starts, ends and hashes of all words, and the offsets of each
    row's words among them. With ``lower``, A-Z hash as a-z.
    """
    space = _SPACE[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(space[1:], space[:-1], out=edge[1:-1]) if len(data) else None
    edge[offsets] = True  # a word never runs on into the next row
    bounds = np.flatnonzero(edge)
    if len(data) == 0:
        bounds = np.zeros(0, np.int64)
    starts, ends = bounds[:-1], bounds[1:]
    is_word = ~space[starts]
    starts, ends = starts[is_word], ends[is_word]
    hashes = span_hashes(prefix_hashes(_LOWER[data] if lower else data), starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive symbols (``len(symbols) - n + 1`` of them)."""
    count = max(0, len(symbols) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += symbols[k : k + count]
    return mix(out)
