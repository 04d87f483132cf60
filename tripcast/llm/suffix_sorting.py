"""Repeated passages of a text from its sorted suffixes, in two stages.

First only the suffixes that are smaller than their successor are sorted directly. Then
one scan over the buckets of first bytes, from small to large, puts every other suffix in
place: it follows its successor, which the scan has met before. Passages of a fixed length
are compared, so suffixes are sorted by at least that many bytes. Places from which no
asked passage can be reached are left out.
"""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one number that sorts like them; text has eight bytes more."""
    return np.ndarray((len(text) - 8,), ">u8", np.ascontiguousarray(text), 0, (1,)).astype(np.uint64)


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For every place: whether its suffix is smaller than the one that starts a byte later."""
    turns = np.flatnonzero(text[:-1] != text[1:])
    smaller = np.zeros(len(text), bool)
    smaller[:turns[-1] + 1 if len(turns) else 0] = np.repeat(text[turns] < text[turns + 1], np.diff(turns, prepend=-1))
    return smaller


def sort_directly(places: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Places in the order of the ``length`` bytes from them on, or a few more."""
    places = places[np.argsort(words[places], kind="stable")]
    first = np.ones(len(places), bool)
    first[1:] = words[places[1:]] != words[places[:-1]]
    for depth in range(8, length, 8):
        tied = ~first
        tied[:-1] |= ~first[1:]
        tied = np.flatnonzero(tied)
        if not len(tied):
            break
        group, word = np.cumsum(first)[tied], words[places[tied] + depth]
        order = np.lexsort((word, group))
        places[tied], word = places[tied[order]], word[order]
        first[tied[1:]] |= word[1:] != word[:-1]
    return places


def sorted_suffixes(text: np.ndarray, words: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The places marked in ``wanted``, and those needed to sort them, by their suffixes' first ``length`` bytes.

    The text must end in a suffix that is smaller than its successor, then one more byte.
    """
    smaller = smaller_than_next(text)
    anchors = np.flatnonzero(smaller)
    # a larger suffix is placed through its successors, up to the next smaller one
    last = np.flatnonzero(wanted[:-1] & ~wanted[1:])
    steps = np.zeros(len(text) + 1, np.int32)
    np.add.at(steps, np.flatnonzero(np.diff(wanted, prepend=False) & wanted), 1)
    np.add.at(steps, anchors[np.searchsorted(anchors, last)] + 1, -1)
    needed = np.cumsum(steps[:-1]) > 0
    direct = sort_directly(np.flatnonzero(needed & smaller), words, length)
    follows = needed & ~smaller
    bounds = np.searchsorted(text[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        larger, level = [], np.concatenate(buckets[byte]) if buckets[byte] else direct[:0]
        while len(level):
            larger.append(level)
            level = level[follows[level - 1] & (text[level - 1] == byte)] - 1
        bucket = np.concatenate([*larger, direct[bounds[byte]:bounds[byte + 1]]])
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket[follows[bucket - 1] & (text[bucket - 1] > byte)] - 1
        letters = text[before]
        before = before[np.argsort(letters, kind="stable")]
        ends = np.cumsum(np.bincount(letters, minlength=256))
        for letter in np.flatnonzero(np.diff(ends, prepend=0)):
            buckets[letter].append(before[ends[letter - 1] if letter else 0:ends[letter]])
    return np.concatenate(out) if out else direct


def seen_before(text: bytes, wanted: np.ndarray, length: int) -> np.ndarray:
    """For every place: whether it is wanted and its next ``length`` bytes also start at an earlier wanted place.

    ``length`` is at least 8, and wanted places have that many bytes from them on.
    """
    seen = np.zeros(len(text), bool)
    if not wanted.any():
        return seen
    padded = np.frombuffer(text + b"\0\1" + bytes(length + 16), np.uint8)
    words = eight_bytes(padded)
    marked = np.append(wanted, [False, False])
    order = sorted_suffixes(padded[:len(marked)], words, marked, length)
    order = order[marked[order]]
    # neighbours in this order whose common prefix is long enough
    alike = np.arange(len(order) - 1)
    for depth in [*range(0, length - 8, 8), length - 8]:
        alike = alike[words[order[alike] + depth] == words[order[alike + 1] + depth]]
    starts = np.ones(len(order), bool)
    starts[alike + 1] = False
    earliest = np.minimum.reduceat(order, np.flatnonzero(starts))
    seen[order] = order != earliest[np.cumsum(starts) - 1]
    return seen
