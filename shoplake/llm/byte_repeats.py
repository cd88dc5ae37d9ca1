"""Remove byte strings that occur in an earlier document.

A distributed suffix sort that goes no deeper than needed. Suffixes are put
into buckets by the 25 bytes they start with. A bucket is refined by the
identifiers of the buckets that its suffixes have 25 bytes later, which orders
them by their first 50 bytes. Suffixes left in one bucket start with the same
50-byte string.

``repeats`` sorts only as many suffixes as can matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shoplake.llm.repeats import _LAST, Search, Symbols, covered
from shoplake.llm.text_arrays import prefix_hashes

#: Length of the strings that may not repeat, in bytes; even.
STRING_BYTES = 50


def _read(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    return Symbols(prefix_hashes(data), offsets)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take every byte out that lies in a 50-byte string which a smaller id's text has, too.

    Returns one row per input row: id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (the remaining bytes, which may cut a character).
    Strings are judged on the texts as they came. Null texts are empty. Ids
    are whole numbers; rows that repeat an id don't remove each other's text,
    and rows without an id come after all others. Other columns do not matter.
    """

    def finish(ids, data, offsets, removed):
        starts = removed & ~np.r_[False, removed[:-1]]
        # A run that goes on in the next document starts anew there.
        inner = offsets[:-1][(offsets[:-1] < len(data))]
        starts[inner] = removed[inner]
        total, runs = (np.r_[0, np.cumsum(flags)] for flags in (removed, starts))
        kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return {
            "id": [None if i == _LAST else i for i in ids.tolist()], "n_bytes": np.diff(offsets),
            "n_removed": np.diff(total[offsets]), "n_spans": np.diff(runs[offsets]), "kept": kept,
        }

    search = Search(STRING_BYTES // 2, _read, within=False)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return covered(docs, search, finish, schema, id_col, text_col).withColumnRenamed("id", id_col)
