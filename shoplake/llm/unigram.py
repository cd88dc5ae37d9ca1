"""SentencePiece encoding and decoding by a shared-prefix Viterbi search.

The best segmentation of a word is the one whose pieces have the highest sum
of scores. Distinct words of a batch, each led by the word mark, are sorted,
which lays them out as a trie in depth-first order: a word shares a prefix
with the word before it, and the forward scores of that prefix are kept
instead of computed again.
"""

from __future__ import annotations

import math
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shoplake.llm.arrow_pass import each_batch
from shoplake.llm.token_counts import MARK, _read_bytes, pre_tokens
from shoplake.llm.word_memo import WordMemo

_BYTE = re.compile(r"<0x([0-9A-F]{2})>$")
#: How far an unknown character scores below the worst piece of the vocabulary.
UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """Pieces, scores and byte tokens of a SentencePiece model.

    The scores of a unigram model are log-probabilities and are used as they
    are. Those of a merge-trained model are only ranks; with ``ranked`` the
    piece of rank r gets the log-probability Zipf's law gives it.
    """

    def __init__(self, model_bytes: bytes, ranked: bool):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.unknown = model.unk_id()
        self.bytes = {int(_BYTE.match(self.pieces[i])[1], 16): i for i in ids if model.is_byte(i)}
        value = {i: bytes([b]) for b, i in self.bytes.items()}
        self.special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        self.spelled = pa.array(
            [b"" if i in self.special else value.get(i) or self.pieces[i].replace(MARK, " ").encode() for i in ids], pa.large_binary()
        )
        plain = [i for i in ids if not (model.is_byte(i) or i in self.special or model.is_unused(i))]
        if ranked:
            total = math.log(sum(1 / (r + 1) for r in range(len(plain))))
            score = {i: -math.log(r + 1) - total for r, i in enumerate(sorted(plain, key=model.get_score, reverse=True))}
        else:
            score = {i: model.get_score(i) for i in plain}
        #: (score, token) of every piece, and None for what is only the end of pieces.
        self.endings = {self.pieces[i][k:]: None for i in plain for k in range(len(self.pieces[i]))}
        self.endings |= {self.pieces[i]: (score[i], i) for i in plain}
        self.unknown_score = min(score.values()) - UNKNOWN_PENALTY

    def fallback(self, char: str) -> list[int]:
        """Tokens of a character that no piece covers."""
        if len(self.bytes) == 256:
            return [self.bytes[b] for b in char.encode()]
        return [self.unknown]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Best segmentation of each word, as 32-bit token ids; the mark is added here.

        For the first k characters of a word, ``scores[k]`` is the best score,
        ``starts[k]`` where the last piece of that segmentation starts, and
        ``tokens[k]`` its token. The last piece is sought backwards, one character
        more at a time, for as long as any piece ends so.
        """
        order = sorted(range(len(words)), key=words.__getitem__)
        out: list[bytes] = [b""] * len(words)
        scores, starts, tokens = [0.0], [0], [-1]
        ending, unknown, before = self.endings.get, self.unknown_score, ""
        for at in order:
            word = MARK + words[at].replace(" ", MARK)
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del scores[shared + 1 :], starts[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best, first, token = scores[-1] + unknown, end - 1, -1
                for start in range(end - 1, -1, -1):
                    if piece := ending(word[start:end], False):
                        total = scores[start] + piece[0]
                        if total >= best:  # of equal segmentations, the one with the longer last piece
                            best, first, token = total, start, piece[1]
                    elif piece is False:
                        break
                scores.append(best)
                starts.append(first)
                tokens.append(token)
            ids: list[int] = []
            end = len(word)
            while end:
                start = starts[end]
                if tokens[end] >= 0:
                    ids.append(tokens[end])
                else:
                    ids.extend(reversed(self.fallback(word[start:end])))
                end = start
            ids.reverse()
            out[at] = array("i", ids).tobytes()
            before = word
        return out

    def decode(self, sequences: pa.ListArray) -> list[str]:
        """The text of each token sequence; the first word's mark is dropped."""
        parts = self.spelled.take(sequences.flatten())
        ends = np.r_[0, np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)]
        tokens = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(sequences), 0).to_numpy(zero_copy_only=False), dtype=np.int64)]
        data, limits = memoryview(parts.buffers()[2] or b""), ends[tokens].tolist()
        return [str(data[i:j], "utf-8", "replace").removeprefix(" ") for i, j in zip(limits, limits[1:])]


@lru_cache(maxsize=1)
def _vocabulary(model_bytes: bytes, ranked: bool) -> tuple[Vocabulary, WordMemo]:
    """A vocabulary and the token ids of words, kept for all tasks that a Python worker runs."""
    vocabulary = Vocabulary(model_bytes, ranked)
    return vocabulary, WordMemo(vocabulary.encode_words)


def encode(
    docs: DataFrame, model_path: str, ranked: bool, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Token ids of every document: id, ids (array of int), and with ``decoded`` the text they stand for.

    One row per input row. A null or empty text gives an empty array. Other
    columns, null and repeated ids do not matter; texts may be of any length. ``ranked`` says that the
    model's scores are merge ranks (see Vocabulary).
    """
    model_bytes = _read_bytes(model_path)

    def make():
        vocabulary, memo = _vocabulary(model_bytes, ranked)

        def handle(batch: pa.RecordBatch) -> dict:
            rows = [b"".join(memo.of(pre_tokens(t.as_py() or ""))) for t in batch.column("text")]
            offsets = array("i", [0])
            for row in rows:
                offsets.append(offsets[-1] + len(row) // 4)
            values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(rows))])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            return {"id": batch.column("id"), "ids": ids} | ({"text": vocabulary.decode(ids)} if decoded else {})

        return handle

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>{', text string' * decoded}"
    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    return each_batch(rows, make, schema).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of token sequences: id, ids, text. A null sequence gives an empty text."""
    model_bytes = _read_bytes(model_path)

    def make():
        vocabulary = Vocabulary(model_bytes, ranked=False)

        def handle(batch: pa.RecordBatch) -> dict:
            ids = batch.column("ids")
            return {"id": batch.column("id"), "ids": ids, "text": vocabulary.decode(ids)}

        return handle

    kind = tokens.schema[id_col].dataType.simpleString()
    return each_batch(
        tokens.selectExpr(f"`{id_col}` as id", f"`{ids_col}` as ids"), make, f"id {kind}, ids array<int>, text string"
    ).withColumnsRenamed({"id": id_col, "ids": ids_col})
