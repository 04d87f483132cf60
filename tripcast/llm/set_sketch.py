"""SetSketch registers of word shingles: exponentially spaced, truncated minima.

Every element of a set gives each of the ``REGISTERS`` registers an exponentially
distributed value; a register keeps the smallest value it sees and stores it on a
logarithmic scale of base ``BASE``. Registers of a union are the element-wise maxima of
the stored levels, and two sets agree in a register with a probability close to their
Jaccard similarity, so bands of registers serve as locality-sensitive keys.

The values of one element are the arrivals of a Poisson process whose points are dealt
to registers at random, so a set is sketched by looking only at early arrivals: about
REGISTERS * log(REGISTERS) points in all, however many elements the set has.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
REGISTERS = 160
BASE = 1.001
MAX_LEVEL = 65534
# Arrivals are generated until e^-COVER of the registers would still be empty.
COVER = 13.0
# How a stored sketch is laid out: the set's size and its register levels.
SKETCH = np.dtype([("size", "<i8"), ("levels", "<u2", REGISTERS)])

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_PLACES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of
    one to four words has its whole word sequence as its only shingle; a null text or one
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    if n < SHINGLE_WORDS:
        return mix((codes * _PLACES[:n]).sum(keepdims=True) + np.uint64(n))
    last = n - SHINGLE_WORDS + 1
    sums = codes[:last] * _PLACES[0]
    for k in range(1, SHINGLE_WORDS):
        sums += codes[k:last + k] * _PLACES[k]
    sums = np.sort(mix(sums))
    return sums[np.concatenate(([True], sums[1:] != sums[:-1]))]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Size and register levels of each non-empty set, one SKETCH record per set."""
    first = np.full(len(sets) * REGISTERS, np.inf)
    todo, reach = np.arange(len(sets)), COVER
    while len(todo):
        sizes = np.array([len(sets[i]) for i in todo])
        state = np.concatenate([sets[i] for i in todo])
        row = np.repeat(todo, sizes)
        until = np.repeat(reach / sizes, sizes)
        at = np.zeros(len(state))
        while len(state):
            state = mix(state + _MIX)
            at = at - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / REGISTERS
            early = at <= until
            state, row, until, at = state[early], row[early], until[early], at[early]
            register = (mix(state ^ _MIX) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(first, row * REGISTERS + register, at)
        # a register that no early arrival reached needs a longer look at its set
        open_rows = np.isinf(first.reshape(-1, REGISTERS)[todo]).any(axis=1)
        todo, reach = todo[open_rows], reach * 2
    levels = np.floor(1 - np.log(first) / np.log(BASE))
    records = np.zeros(len(sets), SKETCH)
    records["size"] = [len(s) for s in sets]
    records["levels"] = np.clip(levels, 0, MAX_LEVEL).reshape(-1, REGISTERS)
    return records


def estimate_jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets from their sketches.

    The likelihood counts in how many registers one set is ahead, behind or level; it is
    unimodal in the similarity, so a ternary search over its feasible range finds the peak.
    """
    ahead, behind = (a["levels"] > b["levels"]).sum(axis=1), (a["levels"] < b["levels"]).sum(axis=1)
    level = REGISTERS - ahead - behind
    u = a["size"] / (a["size"] + b["size"])
    v = 1 - u

    def p(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = p(u - v * j), p(v - u * j)
        tiny = 1e-300
        return ahead * np.log(up + tiny) + behind * np.log(down + tiny) + level * np.log(np.maximum(1 - up - down, tiny))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(40):
        third = (high - low) / 3
        left, right = low + third, high - third
        better = likelihood(left) < likelihood(right)
        low, high = np.where(better, left, low), np.where(better, high, right)
    return (low + high) / 2
