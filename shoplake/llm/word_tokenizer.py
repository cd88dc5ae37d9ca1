"""Fast token ids from a word-level BPE tokenizer.

The tokenizer must lower-case, drop white space and mark the ends of words, as
those described by a ``tokenizers`` file with the suffix ``</w>`` do. Then a
text's ids are those of its words in a row, so each distinct word is tokenised
once. Plain Latin words have their merges done by ``tiktoken``, which applies
the same merge order several times faster; all others go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from shoplake.llm.word_memo import WordMemo

_END = "</w>"
#: Stands for the end of a word in merges; no plain word holds it.
_MARK = "\0"
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: A comma or full stop after a plain word and before a space, which the tokenizer splits off anyway.
#: Some other letters end in a mark once they are normalised, and the tokenizer joins marks and stops.
_CLOSING = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])([.,])(?=[ \n]|\Z)")


def _byte_names() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merges(tokenizer: Tokenizer) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary as merge ranks, and which ids end a word."""
    names = _byte_names()
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    vocabulary = {t: i for t, i in tokenizer.get_vocab().items() if t not in special}
    ends = np.zeros(max(vocabulary.values()) + 2, bool)
    ranks = {}
    for token, number in vocabulary.items():
        ended = token.endswith(_END) and token != _END
        ends[number] = ended
        raw = bytes(names[c] for c in (token.removesuffix(_END) if ended else token))
        if _MARK.encode() not in raw:
            ranks[raw + _MARK.encode() * ended] = number
    ranks[_MARK.encode()] = len(ends) - 1
    return tiktoken.Encoding("words", pat_str=f"[^{_MARK}]+{_MARK}", mergeable_ranks=ranks, special_tokens={}), ends


@lru_cache(maxsize=1)
def token_memo(description: str) -> WordMemo:
    """Token ids per word, kept for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
    tokenizer = Tokenizer.from_str(description)
    merges, ends = _merges(tokenizer)

    def tokenise(words: list[str]) -> list[bytes]:
        plain = [bool(_PLAIN.fullmatch(w)) for w in words]
        joined = "".join([w.lower() + _MARK for w, p in zip(words, plain, strict=True) if p])
        ids = np.array(merges.encode_ordinary(joined), dtype=np.uint32)
        to = (4 * (np.flatnonzero(ends[ids]) + 1)).tolist()
        sent = ids.tobytes()
        found = iter([sent[a:b] for a, b in zip([0, *to], to)])
        return [
            next(found) if p else array("I", tokenizer.encode(w, add_special_tokens=False).ids).tobytes()
            for w, p in zip(words, plain, strict=True)
        ]

    return WordMemo(tokenise)


def token_ids(text: str, memo: WordMemo) -> bytes:
    """The token ids of a text, as 32-bit numbers."""
    return b"".join(memo.of(_CLOSING.sub(r" \1", text).replace("\n", " ").split(" ")))
