"""Token counts of documents under a SentencePiece model.

Method: the whole-token shortcut. Before any text is read, the vocabulary is
tried against the model itself: every piece that starts with the word mark
and encodes alone as exactly that one piece is a *whole token*. A pre-token
that is a whole token counts as one without any merging; only the other
distinct pre-tokens go through the model's merges.

A text may be cut into pre-tokens only where no piece can reach across. The
vocabulary is checked for that too: no piece may hold a word mark after
another character. Then the counts of a text's pre-tokens add up to the
library's own count.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shoplake.llm.arrow_pass import each_batch
from shoplake.llm.word_memo import WordMemo

MARK = "▁"
_PRE_TOKEN = re.compile(" *[^ ]+| +$")


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> frozenset[str]:
    """Words (without their mark) that the model encodes as one token.

    Raises ValueError if the vocabulary lacks the mark as a piece, or holds one
    that reaches from one pre-token into the next: counts would not add up.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if MARK not in pieces or any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
        raise ValueError("this vocabulary has no mark of its own or a piece that spans two words")
    words = [p[1:] for p in pieces if len(p) > 1 and p[0] == MARK and p[1] != MARK]
    whole = {w for w, ids in zip(words, model.encode(words, num_threads=1), strict=True) if len(ids) == 1}
    # A mark without a word, as after a text's last space; the library drops it if encoded alone.
    return frozenset(whole | {""})


def pre_tokens(text: str) -> list[str]:
    """Cut a text at the start of every word; each part lacks its first space."""
    text = text.replace(MARK, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [p[1:] for p in _PRE_TOKEN.findall(" " + text)]
    return text.split(" ")


@lru_cache(maxsize=1)
def _count_memo(model_bytes: bytes) -> WordMemo:
    """Tokens per word, kept for all tasks that a Python worker runs."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    whole = whole_tokens(model)

    def merge(words: list[str]) -> list[int]:
        rest = [w for w in words if w not in whole]
        merged = iter(map(len, model.encode(rest, num_threads=1)))
        return [1 if w in whole else next(merged) for w in words]

    return WordMemo(merge)


def count_tokens(
    docs: DataFrame, model_path: str, max_tokens: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens per document: id, n_bytes, n_tokens, over_limit.

    One row per input row, in any order. A null text counts as empty, and an
    empty text has no tokens. Null or repeated ids and other columns do not
    matter. Begin, end and other special tokens are not counted; strings that
    look like special tokens are ordinary text.
    """
    model_bytes = _read_bytes(model_path)

    def make():
        memo = _count_memo(model_bytes)

        def handle(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text").fill_null("")
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            n_tokens = pa.array([sum(memo.of(pre_tokens(t.as_py()))) for t in texts], pa.int64())
            return {"id": batch.column("id"), "n_bytes": n_bytes, "n_tokens": n_tokens,
                    "over_limit": pc.greater(n_tokens, max_tokens)}

        return handle

    kind = docs.schema[id_col].dataType.simpleString()
    return each_batch(
        docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text"), make,
        f"id {kind}, n_bytes long, n_tokens long, over_limit boolean",
    ).withColumnRenamed("id", id_col)


def _read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
