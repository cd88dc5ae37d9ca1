"""Remove word sequences that occur earlier in the corpus.

A relative Lempel-Ziv parse: documents are written as factors copied from an
indexed reference, which here is all text that comes earlier. The reference is
indexed in blocks, one per partition. Each stretch of a document is looked up
in the block that would hold it, and neighbouring stretches found there join
into one factor, as long as possible. A factor of 20 words or more is a
duplicate. Where a factor ends, the windows that reach across its boundary are
checked one by one, so nothing is missed there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shoplake.llm.repeats import _LAST, Search, Symbols, covered
from shoplake.llm.text_arrays import powers, words

#: Words in a sequence that may not repeat; even.
SEQUENCE_WORDS = 20


def _read(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    _, _, hashes, bounds = words(data, offsets)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(len(sums))[0][: len(hashes)], out=sums[1:])
    return Symbols(sums, bounds)


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take every word out that lies in a 20-word sequence which starts earlier in the corpus, too.

    Earlier means in a document with a smaller id, or further up in the same
    one. Returns one row per input row: id, n_words, n_removed and kept (the
    remaining words, joined by single spaces). Sequences are judged on the
    texts as they came. Null texts have no words. Ids are whole numbers; rows
    that repeat an id are read as if one followed the other, and rows without
    an id come after all others. Other columns do not matter.
    """

    def finish(ids, data, offsets, removed):
        starts, ends, _, bounds = words(data, offsets)
        text = data.tobytes()
        kept = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            left = np.flatnonzero(~removed[a:b]) + a
            kept.append(b" ".join([text[s:e] for s, e in zip(starts[left].tolist(), ends[left].tolist(), strict=True)]).decode())
        total = np.r_[0, np.cumsum(removed)]
        return {
            "id": [None if i == _LAST else i for i in ids.tolist()], "n_words": np.diff(bounds),
            "n_removed": np.diff(total[bounds]), "kept": kept,
        }

    search = Search(SEQUENCE_WORDS // 2, _read, within=True)
    schema = "id long, n_words long, n_removed long, kept string"
    return covered(docs, search, finish, schema, id_col, text_col).withColumnRenamed("id", id_col)
