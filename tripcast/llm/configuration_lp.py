"""Packing a histogram of lengths into bins with a configuration linear program.

A configuration says how many pieces of each length share one bin. The program asks for
the fewest bins such that every length is covered as often as it occurs. It is solved
approximately by multiplicative weights: every length has a weight, the configuration
with the largest total weight is found by a knapsack dynamic program, gets some bins,
and the lengths it covers lose weight. The solution is rounded down to whole bins, and
what it leaves over is placed by best fit.

The work depends on the number of distinct lengths only, not on the number of pieces.
"""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]


def best_configuration(values: np.ndarray, capacity: int) -> Configuration:
    """Lengths (repeats allowed) that fit into capacity and have the largest total value.

    ``values[l]`` is the value of a piece of length l; zero for lengths that do not occur.
    """
    best = np.zeros(capacity + 1)
    chosen = np.zeros(capacity + 1, np.int64)
    lengths = np.flatnonzero(values)
    worth = values[lengths]
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        if fits[room]:
            totals = best[room - lengths[:fits[room]]] + worth[:fits[room]]
            k = int(totals.argmax())
            best[room], chosen[room] = totals[k], lengths[k]
    room, out = capacity, []
    while room and chosen[room]:
        out.append(int(chosen[room]))
        room -= out[-1]
    return tuple(out)


def fractional_cover(counts: np.ndarray, capacity: int, rounds: int, step: float) -> dict[Configuration, float]:
    """Bins for each configuration, found by multiplicative weights; scaled to the counts."""
    need = counts.astype(float)
    lengths = np.arange(len(counts))
    weights = np.where(need > 0, lengths / capacity, 0.0)
    covered = np.zeros(len(counts))
    bins: dict[Configuration, float] = {}
    for _ in range(rounds):
        open_weights = np.where(covered < need, weights, 0.0)
        if not open_weights.any():
            break
        configuration = best_configuration(open_weights, capacity)
        used, times = np.unique(configuration, return_counts=True)
        # as many bins as the scarcest length in the configuration can still fill
        amount = float(((need[used] - covered[used]) / times).min())
        amount = max(amount, min(1.0, float((need[used] / times).min())))
        bins[configuration] = bins.get(configuration, 0.0) + amount
        covered[used] += amount * times
        weights[used] *= np.exp(-step * amount * times / need[used])
    return bins


def pack_histogram(counts: np.ndarray, capacity: int, rounds: int = 500, step: float = 0.2) -> list[tuple[Configuration, int]]:
    """(configuration, number of bins) pairs that hold every piece exactly once.

    ``counts[l]`` is the number of pieces of length l, 1 <= l <= capacity.
    """
    left = counts.astype(np.int64).copy()
    packed: list[tuple[Configuration, int]] = []
    for configuration, amount in sorted(fractional_cover(left, capacity, rounds, step).items(), key=lambda x: (-x[1], x[0])):
        used, times = np.unique(configuration, return_counts=True)
        whole = min(int(amount + 1e-9), int((left[used] // times).min()))
        if whole:
            packed.append((configuration, whole))
            left[used] -= whole * times
    plain = best_fit(counts, capacity)
    packed += best_fit(left, capacity)
    return min(packed, plain, key=lambda bins: sum(n for _, n in bins))


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Configuration, int]]:
    """Place lengths in descending order, each into the fullest bins that have room.

    Bins with equal contents are handled together, so a length that occurs a million
    times costs a few steps.
    """
    open_bins: dict[int, Counter[Configuration]] = {}
    done: Counter[Configuration] = Counter()

    def keep(configuration: Configuration, bins: int) -> None:
        room = capacity - sum(configuration)
        if room:
            open_bins.setdefault(room, Counter())[configuration] += bins
        else:
            done[configuration] += bins

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        rooms = [r for r in open_bins if r >= length]
        heapq.heapify(rooms)
        while left and rooms:
            room = heapq.heappop(rooms)
            for configuration, bins in sorted(open_bins.pop(room).items()):
                per_bin = room // length
                filled = min(bins, left // per_bin)
                if filled:
                    keep(configuration + (length,) * per_bin, filled)
                    left -= filled * per_bin
                if bins > filled:
                    if left and left < per_bin:
                        keep(configuration + (length,) * left, 1)
                        left, filled = 0, filled + 1
                    if bins > filled:
                        keep(configuration, bins - filled)
        per_bin = capacity // length
        if left >= per_bin:
            keep((length,) * per_bin, left // per_bin)
        if left % per_bin:
            keep((length,) * (left % per_bin), 1)
    for group in open_bins.values():
        done.update(group)
    return sorted(done.items())
