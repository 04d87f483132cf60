"""Spelling variants against brute force over all pairs of small vocabularies."""

import tracemalloc

import numpy as np
import pytest

from tripcast.llm.fm_index import VocabularyIndex
from tripcast.llm.spelling import near_words, spelling_variants, vocabulary


def one_edit(a, b):
    """Whether one letter inserted, deleted or replaced turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(count, letters="abé", seed=3):
    """Words of few letters, so that many are near each other."""
    rng = np.random.default_rng(seed)
    return sorted({"".join(rng.choice(list(letters), n)) for n in rng.integers(7, 11, count)} | {"a" * 7, "a" * 8, "b" * 400, "b" * 401})


def test_index_finds_all_words_with_the_edit_outside_the_exact_end():
    words = made_up_words(300)
    exact = np.array([(len(w) + 1) // 2 for w in words])
    who, found = VocabularyIndex(words).one_edit_away(words, exact)
    got = {(words[i], words[j]) for i, j in zip(who, found)}
    ends = {(a, b) for a, e in zip(words, exact) for b in words if one_edit(a, b) and any(
        b == v for v in edits(a[:len(a) - e], a[len(a) - e:], "abé"))}
    assert got == ends


def test_search_memory_stays_small_when_many_words_share_an_end():
    rng = np.random.default_rng(5)
    words = sorted({"".join(rng.choice(list("abcdefgh"), 5)) + "tion" for _ in range(4000)})
    index = VocabularyIndex(words)
    tracemalloc.start()
    who, found = index.one_edit_away(words, np.full(len(words), 4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    wild = {}
    for i, w in enumerate(words):
        for at in range(5):
            wild.setdefault(w[:at] + "?" + w[at + 1:], set()).add(i)
    assert set(zip(who, found)) == {(i, j) for near in wild.values() for i in near for j in near if i != j}
    assert peak < 60e6


def edits(front, end, letters):
    """All texts one edit away from front + end with the edit in or right behind front."""
    for i in range(len(front) + 1):
        for c in letters:
            yield front[:i] + c + front[i:] + end
            if i < len(front):
                yield front[:i] + c + front[i + 1:] + end
        if i < len(front):
            yield front[:i] + front[i + 1:] + end


@pytest.mark.parametrize("words_per_part", [7, 100_000])
def test_near_words_equal_brute_force(spark, words_per_part):
    words = made_up_words(250)
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string"), words_per_part).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark):
    rows = [("letters", 1000), ("leters", 0), ("lettersx", 100), ("lettersxx", 10), ("lettersxxy", 2), ("ketters", 1000), ("zetters", 100), ("alone and apart", 5)]
    out = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame([r for r in rows if r[1]], "word string, n long")).collect()}
    assert out["lettersxx"] == ("lettersx", "letters", 10, 2, 100) and out["lettersx"][:2] == ("letters", "letters")
    assert out["lettersxxy"] == (None, "lettersxxy", 2, 1, None)
    # of two equally frequent forms the first in code-point order counts
    assert out["zetters"] == ("ketters", "ketters", 100, 2, 1000) and out["letters"] == (None, "letters", 1000, 3, None)
    assert out["alone and apart"] == (None, "alone and apart", 5, 0, None)


def test_words_of_odd_texts(spark):
    rows = [(1, "GARDENS gardens ÉTOILES étoiles short"), (2, None), (3, ""), (None, "gardens"), (4, "x" * 50_000), (4, "x" * 50_000)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, n string")
    found = {r.word: r.n for r in vocabulary(docs).collect()}
    assert found == {"gardens": 3, "x" * 50_000: 2}
    assert spelling_variants(vocabulary(docs.limit(0))).collect() == []
