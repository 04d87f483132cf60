"""A linear-chain conditional random field over the words of a text.

A word's score for each label is the sum of learned weights of its character n-grams
(n-grams that touch a word boundary are its affixes) and of its entry in a lexicon of
frequent words; learned transition weights tie neighbouring words together. Labels are
read off the forward-backward posteriors, so one text may change language half-way.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

WORD_OR_BREAK = re.compile(r"[^\W\d_]+|\n")
BUCKETS = 1 << 15
GRAM_SIZES = (1, 2, 3, 4)


def gram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of the bracketed words, and the word each belongs to."""
    marked = [f"<{w}>" for w in words]
    chars = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in marked])
    buckets, owners = [], []
    code = np.zeros(len(chars), np.uint64)
    for n in range(1, max(GRAM_SIZES) + 1):
        code = code[:len(chars) - n + 1] * np.uint64(1_000_003) + chars[n - 1:]
        if n in GRAM_SIZES:
            inside = owner[:len(code)] == owner[n - 1:]
            mixed = (code[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - 15)).astype(np.int64))
            owners.append(owner[:len(code)][inside])
        if n == len(chars):
            break
    return np.concatenate(buckets), np.concatenate(owners)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label posteriors of every word and the expected number of each transition.

    ``scores`` holds the words of all sequences one after another. Every step advances all
    sequences that are still running, longest first.
    """
    n_labels = scores.shape[1]
    expected = np.zeros((n_labels, n_labels))
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    steps = int(lengths.max(initial=0))
    running = np.searchsorted(-lengths[order], -np.arange(steps + 1), side="left")
    local, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
    forward, posterior = np.empty_like(local), np.empty_like(local)
    ahead = None
    for t in range(steps):
        rows = first[:running[t]] + t
        ahead = local[rows] * (np.exp(opening) if t == 0 else ahead[:len(rows)] @ step)
        ahead /= ahead.sum(axis=1, keepdims=True)
        forward[rows] = ahead
    behind = np.empty((0, n_labels))
    for t in range(steps - 1, -1, -1):
        rows = first[:running[t]] + t
        now = np.ones((len(rows), n_labels))
        if len(behind):
            going_on = len(behind)
            here = forward[rows[:going_on]]
            total = ((here @ step) * behind).sum(axis=1, keepdims=True)
            expected += step * ((here / total).T @ behind)
            now[:going_on] = behind @ step.T
            now /= now.sum(axis=1, keepdims=True)
        both = forward[rows] * now
        posterior[rows] = both / both.sum(axis=1, keepdims=True)
        behind = local[rows] * now
    return posterior, expected


@dataclass
class WordTagger:
    """Learned weights, and the word scores derived from them as words are met."""

    labels: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    opening: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None
    memory: int = 400_000

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        grams, owners = gram_features(words)
        entries = [(BUCKETS + self.lexicon[w], i) for i, w in enumerate(words) if w in self.lexicon]
        listed = np.array(entries, np.int64).reshape(-1, 2)
        return np.concatenate([grams, listed[:, 0]]), np.concatenate([owners, listed[:, 1]])

    def word_scores(self, words: list[str]) -> np.ndarray:
        features, owners = self.features(words)
        return np.stack([np.bincount(owners, self.weights[features, k], len(words)) for k in range(len(self.labels))], axis=1)

    def score(self, words: list[str]) -> np.ndarray:
        """Scores of the words in order; each distinct word is worked out once and kept."""
        new = list({w for w in words if w not in self.known})
        if new:
            if self.table is None or len(self.known) + len(new) > self.memory:
                new, self.known, self.table = list(set(words)), {}, np.empty((0, len(self.labels)))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.table = np.concatenate([self.table, self.word_scores(new)])
        return self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def posteriors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Posteriors of all words of the texts, and how many words each text has.

        Every line of a text is a sequence of its own.
        """
        words, lengths, counts = [], [], []
        for text in texts:
            found = WORD_OR_BREAK.findall((text or "").lower())
            breaks = [i for i, w in enumerate(found) if w == "\n"]
            edges = [-1, *breaks, len(found)]
            lengths += [b - a - 1 for a, b in zip(edges, edges[1:]) if b - a > 1]
            counts.append(len(found) - len(breaks))
            words += [w for w in found if w != "\n"] if breaks else found
        if not words:
            return np.empty((0, len(self.labels))), np.array(counts, np.int64)
        posterior, _ = forward_backward(self.score(words), np.array(lengths), self.moves, self.opening)
        return posterior, np.array(counts, np.int64)


def learn(samples: list[tuple[str, list[str]]], sequences: int = 1200, sequence_words: int = 100,
          lexicon_words: int = 500, rounds: int = 60, seed: int = 7) -> WordTagger:
    """Fit a tagger to (language, words) samples by gradient ascent on the likelihood.

    Training sequences switch languages: runs of 5 to 40 words from samples of any
    language are put one after another, so transitions between languages are learned too.
    """
    rng = np.random.default_rng(seed)
    labels = sorted({lang for lang, _ in samples})
    frequent: dict[str, int] = {}
    for lang in labels:
        words, counts = np.unique([w for name, ws in samples if name == lang for w in ws], return_counts=True)
        for i in np.argsort(-counts, kind="stable")[:lexicon_words]:
            frequent.setdefault(str(words[i]), len(frequent))
    model = WordTagger(labels, frequent, np.zeros((BUCKETS + len(frequent), len(labels))),
                       np.zeros((len(labels), len(labels))), np.zeros(len(labels)))
    by_label = [[ws for name, ws in samples if name == lang and ws] for lang in labels]
    usable = [k for k, own in enumerate(by_label) if own]
    if not usable:
        return model
    words, truth = [], []
    for _ in range(sequences):
        room = sequence_words
        while room > 0:
            k = usable[rng.integers(len(usable))]
            source = by_label[k][rng.integers(len(by_label[k]))]
            start = rng.integers(len(source))
            run = source[start:start + min(room, int(rng.integers(5, 41)))]
            words += run
            truth += [k] * len(run)
            room -= len(run)
    truth = np.array(truth)
    distinct, place = np.unique(words, return_inverse=True)
    features, owners = model.features(distinct.tolist())
    lengths = np.full(sequences, sequence_words)
    target = np.eye(len(labels))[truth]
    inner = np.arange(len(truth) - 1) % sequence_words != sequence_words - 1
    seen_moves = np.zeros_like(model.moves)
    np.add.at(seen_moves, (truth[:-1][inner], truth[1:][inner]), 1)
    params = [model.weights, model.moves, model.opening]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, rounds + 1):
        scores = np.stack([np.bincount(owners, model.weights[features, k], len(distinct)) for k in range(len(labels))], axis=1)
        posterior, expected = forward_backward(scores[place], lengths, model.moves, model.opening)
        miss = target - posterior
        by_word = np.stack([np.bincount(place, miss[:, k], len(distinct)) for k in range(len(labels))], axis=1)
        by_feature = np.stack([np.bincount(features, by_word[owners, k], len(model.weights)) for k in range(len(labels))], axis=1)
        slopes = [by_feature - 0.5 * model.weights, seen_moves - expected, miss[::sequence_words].sum(axis=0)]
        for p, g, m, s in zip(params, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model
