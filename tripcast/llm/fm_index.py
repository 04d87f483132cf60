"""FM-index over a delimited vocabulary, searched for words one edit away.

The text is ``#word#word...`` read as a ring, with the words in code-point order, so the
rank of a delimiter is the place of the word behind it. A pattern is matched from its end
to its front; every match is a range of suffix ranks, and all patterns advance together.
"""

from __future__ import annotations

import numpy as np

PATTERNS_PER_SEARCH = 4_000


def spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(span number, value) of all whole numbers in the spans from ``starts``."""
    number = np.repeat(np.arange(len(starts)), lengths)
    return number, np.arange(len(number)) + (starts - np.cumsum(lengths) + lengths)[number]


def rotation_order(text: np.ndarray) -> np.ndarray:
    """Starts of all rotations of text in sorted order, by prefix doubling."""
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * len(text) + np.roll(rank, -width)
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order], prepend=key[order[0]]) != 0
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(steps)
        width *= 2
        if rank[order[-1]] == len(text) - 1 or width > len(text):
            return order


class VocabularyIndex:
    """Suffix ranks of distinct, non-empty words given in code-point order."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(words)).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.size = len(text)
        self.before = text[rotation_order(text) - 1]
        # the place of (letter, rank) among all such pairs is the rank of the longer suffix
        self.pairs = np.sort(self.before * (self.size + 1) + np.arange(self.size))

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank ranges of the suffixes with one more letter in front."""
        at = letter * (self.size + 1)
        return np.searchsorted(self.pairs, at + low), np.searchsorted(self.pairs, at + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range number, letter): the distinct letters in front of each range's suffixes.

        Patterns with the same end share a range, which is read once for all of them.
        """
        ranges, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, last = np.divmod(ranges, self.size + 1)
        number, ranks = spans(first, last - first)
        pairs = np.unique(number << 21 | self.before[ranks])
        place = np.searchsorted(pairs >> 21, np.arange(len(ranges) + 1))
        owner, at = spans(place[which], np.diff(place)[which])
        return owner, pairs[at] & (1 << 21) - 1

    def one_edit_away(self, patterns: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern number, word number) of words that differ by one letter from a pattern.

        The last ``exact`` letters of a pattern must match; the letter inserted, deleted or
        replaced is in front of them. A pair may come more than once. Few patterns advance
        at a time, since each may branch into every letter.
        """
        who, word = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start in range(0, len(patterns), PATTERNS_PER_SEARCH):
            stop = start + PATTERNS_PER_SEARCH
            found = self._one_edit_away(patterns[start:stop], exact[start:stop])
            who.append(found[0] + start)
            word.append(found[1])
        return np.concatenate(who), np.concatenate(word)

    def _one_edit_away(self, patterns: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = np.array([len(p) for p in patterns])
        letters = np.frombuffer("".join(patterns).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.cumsum(length) - length

        # ranges of the patterns' matched ends; ``left`` letters are still to match
        who, left = np.arange(len(patterns)), length.copy()
        low, high = self.extend(np.zeros(len(patterns), np.int64), np.zeros(len(patterns), np.int64),
                                np.full(len(patterns), self.size))
        edited = np.zeros(len(patterns), bool)
        found = []
        while len(who):
            # a finished pattern with its edit is a word if a delimiter stands in front
            ended = edited & (left == 0)
            start, stop = self.extend(np.zeros(ended.sum(), np.int64), low[ended], high[ended])
            hit = stop > start
            found.append((who[ended][hit], start[hit]))

            nexts = []
            goes = left > 0
            a, b = self.extend(letters[first[who[goes]] + left[goes] - 1], low[goes], high[goes])
            nexts.append((who[goes], left[goes] - 1, a, b, edited[goes]))

            free = np.flatnonzero(~edited & (left <= length[who] - exact[who]))
            skip = free[left[free] > 0]
            nexts.append((who[skip], left[skip] - 1, low[skip], high[skip], np.ones(len(skip), bool)))
            owner, letter = self.letters_before(low[free], high[free])
            owner, letter = free[owner[letter > 0]], letter[letter > 0]
            a, b = self.extend(letter, low[owner], high[owner])
            nexts.append((who[owner], left[owner], a, b, np.ones(len(owner), bool)))
            other = left[owner] > 0
            other[other] = letters[first[who[owner[other]]] + left[owner[other]] - 1] != letter[other]
            nexts.append((who[owner[other]], left[owner[other]] - 1, a[other], b[other], np.ones(other.sum(), bool)))

            who, left, low, high, edited = (np.concatenate(parts) for parts in zip(*nexts))
            alive = high > low
            who, left, low, high, edited = who[alive], left[alive], low[alive], high[alive], edited[alive]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
