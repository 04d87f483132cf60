"""A factorization machine over sets of hashed terms, fitted with NumPy.

score = bias + sum of term weights + sum over pairs of terms of the dot product of their
factors, passed through a sigmoid. The pairwise part lets two terms that are harmless
alone raise the score together.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from tripcast.llm.common import lower_words

def hashed_terms(text: str | None) -> np.ndarray:
    """CRC-32 of the text's distinct terms: its lower-cased words and their first 4 and 5 bytes.

    Word starts stand for the stem, so inflected forms that training never saw still count.
    """
    words = set(lower_words(text))
    terms = words | {w[:5] for w in words} | {w[:4] for w in words}
    return np.unique(np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms)))


@dataclass
class TermModel:
    """Weights and factors of the known terms, sorted by hash."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def rows(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(document, known term) pairs of documents given as distinct terms."""
        if not len(self.terms) or not documents:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        terms = np.concatenate(documents)
        owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        return owner[known], place[known]

    def margins(self, owner: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the sigmoid, and the factor sums that their gradient needs."""
        sums = np.stack([np.bincount(owner, self.factors[term, k], n) for k in range(self.factors.shape[1])], axis=1)
        squares = np.bincount(owner, (self.factors[term] ** 2).sum(axis=1), n)
        linear = np.bincount(owner, self.weights[term], n)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums

    def probabilities(self, documents: list[np.ndarray]) -> np.ndarray:
        owner, term = self.rows(documents)
        return sigmoid(self.margins(owner, term, len(documents))[0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(documents: list[np.ndarray], labels: np.ndarray, terms: np.ndarray, factors: int = 4, epochs: int = 40,
        batch: int = 256, rate: float = 0.1, shrink: float = 1e-4, seed: int = 11) -> TermModel:
    """Fit to documents, each an array of distinct terms, and 0/1 labels with AdaGrad steps.

    Only ``terms`` get weights; ``shrink`` is the ridge penalty.
    """
    rng = np.random.default_rng(seed)
    terms = np.sort(terms)
    if not len(documents):
        return TermModel(np.empty(0, np.uint32), np.empty(0), np.empty((0, factors)), 0.0)
    rate_of_ones = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = TermModel(terms, np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), factors)), float(np.log(rate_of_ones / (1 - rate_of_ones))))
    owner, term = model.rows(documents)
    edges = np.searchsorted(owner, np.arange(len(documents) + 1))
    weight_squares, factor_squares, bias_square = np.full(len(terms), 1e-4), np.full((len(terms), factors), 1e-4), 1e-4
    for _ in range(epochs if len(terms) else 0):
        order = rng.permutation(len(documents))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            picked = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in chosen])
            own, own_term = np.repeat(np.arange(len(chosen)), edges[chosen + 1] - edges[chosen]), term[picked]
            margin, sums = model.margins(own, own_term, len(chosen))
            miss = (sigmoid(margin) - labels[chosen]) / len(chosen)
            touched, slot = np.unique(own_term, return_inverse=True)
            slope = np.bincount(slot, miss[own], len(touched))
            pull = miss[own, None] * (sums[own] - model.factors[own_term])
            factor_slope = np.stack([np.bincount(slot, pull[:, k], len(touched)) for k in range(factors)], axis=1)
            factor_slope += shrink * model.factors[touched]
            weight_squares[touched] += slope ** 2
            factor_squares[touched] += factor_slope ** 2
            step = rate / np.sqrt(weight_squares[touched])
            model.weights[touched] -= step * (slope + shrink * model.weights[touched])
            model.factors[touched] -= rate * factor_slope / np.sqrt(factor_squares[touched])
            bias_square += miss.sum() ** 2
            model.bias -= rate * miss.sum() / np.sqrt(bias_square)
    return model
