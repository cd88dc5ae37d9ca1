"""Results per distinct word, computed in bulk and kept within a size limit."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence


class WordMemo:
    """Remembers the result of each distinct word and computes missing ones together.

    Natural text repeats its words, so a tokenizer need only see each distinct
    word once. Of more than ``limit`` words, those used lately are kept, which
    bounds memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 500_000):
        self._compute, self._half = compute, limit // 2
        self._known: dict = {}
        self._older: dict = {}

    def of(self, words: Sequence[str]) -> Iterable:
        """The results of ``words``, in order."""
        missing = set(words).difference(self._known)
        if missing:
            if len(self._known) + len(missing) > self._half:
                self._older, self._known = self._known, {}
                missing = set(words)
            new = []
            for word in missing:
                if word in self._older:
                    self._known[word] = self._older[word]
                else:
                    new.append(word)
            self._known.update(zip(new, self._compute(new), strict=True))
        return map(self._known.__getitem__, words)
