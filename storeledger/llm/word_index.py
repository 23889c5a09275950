"""A compressed full-text index (FM-index) over sequences of word ids, in numpy.

The suffixes of the text are sorted once; what is kept of them is the word before each
suffix, in a wavelet matrix that answers "how many of the first i are word w", and the
position of every few suffixes.  Phrases are searched last word first, all at once, and
found rows are walked back to the nearest kept position.

Word 0 separates sequences: phrases never hold it, so no occurrence crosses it.
"""

from __future__ import annotations

import numpy as np

#: Every position that is a multiple of this, and every start of a sequence, is kept.
SAMPLED = 8


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, each read up to the next separator.

    Ranks by ever longer beginnings are doubled until no two agree.  Each separator has
    a rank of its own, so the longest sequence bounds the number of rounds.
    """
    n = len(words)
    apart = words == 0
    first = np.where(apart, np.cumsum(apart) - 1, words.astype(np.int64) + apart.sum())
    rank = np.unique(first, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - length)] = rank[length:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(pair[order][1:] != pair[order][:-1])])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = fresh
        if n == 0 or fresh[-1] == n - 1:
            return order
        length *= 2


class WordIndex:
    """Search phrases of word ids in ``words``, which must end with a separator."""

    def __init__(self, words: np.ndarray, largest: int) -> None:
        order = suffix_order(words)
        before = words[order - 1]
        self._bits = max(1, int(largest).bit_length())
        self._below = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=largest + 1))])
        # For word 0 the order of rows says nothing, so no walk may need to pass one.
        kept = (order % SAMPLED == 0) | (before == 0)
        self._kept, self._position = kept, np.where(kept, order, -1)
        self._before = before
        self._ones, self._zeros = [], []
        level = before
        for bit in reversed(range(self._bits)):
            one = (level >> bit) & 1
            self._ones.append(np.concatenate([[0], np.cumsum(one)]).astype(np.int32))
            self._zeros.append(len(level) - int(one.sum()))
            level = np.concatenate([level[one == 0], level[one == 1]])

    def _rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word precedes one of the first ``row`` suffixes."""
        start = np.zeros_like(row)
        for depth, bit in enumerate(reversed(range(self._bits))):
            ones, one = self._ones[depth], ((word >> bit) & 1).astype(bool)
            row = np.where(one, self._zeros[depth] + ones[row], row - ones[row])
            start = np.where(one, self._zeros[depth] + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence.

        ``phrases`` has a phrase a row, right-aligned; ``sizes`` says how many words count.
        """
        number = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._before), np.int64)
        for back in range(phrases.shape[1]):
            active = np.flatnonzero((sizes[number] > back) & (low < high))
            if not len(active):
                break
            word = phrases[number[active], phrases.shape[1] - 1 - back]
            low[active] = self._below[word] + self._rank(word, low[active])
            high[active] = self._below[word] + self._rank(word, high[active])
        found = np.maximum(0, high - low)
        phrase = np.repeat(number, found)
        row = np.arange(found.sum()) + np.repeat(low - np.cumsum(found) + found, found)
        position = np.zeros(len(row), np.int64)
        walking, steps = np.arange(len(row)), 0
        while len(walking):
            at = row[walking]
            here = self._kept[at]
            position[walking[here]] = self._position[at[here]] + steps
            walking, at = walking[~here], at[~here]
            word = self._before[at]
            row[walking] = self._below[word] + self._rank(word, at)
            steps += 1
        return phrase, position
