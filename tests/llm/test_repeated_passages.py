"""Removal of repeated passages against a table of all passages seen so far."""

import numpy as np
import pytest

from tripcast.llm import repeated_passages as R
from tripcast.llm.suffix_sorting import seen_before


def plain_removal(rows, length):
    """(doc_id, n_bytes, n_removed, n_spans, kept) from a set of all passages in order."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        out.append((doc_id, len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("letters", [b"ab", b"\0a\xff"])
def test_sorted_suffixes_find_repeats(letters):
    rng = np.random.default_rng(len(letters))
    for size in range(12, 200, 3):
        text = bytes(rng.choice(list(letters), size).astype(np.uint8))
        wanted = rng.random(size) < 0.8
        wanted[size - 9:] = False
        seen, want = set(), []
        for i in range(size):
            want.append(bool(wanted[i]) and text[i:i + 10] in seen)
            if wanted[i]:
                seen.add(text[i:i + 10])
        assert seen_before(text, wanted, 10).tolist() == want


def made_up_texts():
    """Random prose with shared passages of many lengths, copies, runs of one letter and odd rows."""
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("abcdeé"), n)) for n in rng.integers(2, 9, 60)]
    shared = [" ".join(rng.choice(words, 40)) for _ in range(4)]
    rows = []
    for i in range(60):
        text = " ".join(rng.choice(words, rng.integers(5, 60)))
        for s in rng.choice(4, 2):
            cut = rng.integers(0, 60)
            text += shared[s][cut:cut + int(rng.integers(20, 200))] + " ".join(rng.choice(words, 10))
        rows.append((i, text))
    rows += [(60 + i, rows[3][1]) for i in range(15)] + [(80, None), (81, ""), (82, "z" * 900), (83, "z" * 300 + "y"), (None, rows[5][1]), (84, "y" + "z" * 99)]
    return rows


@pytest.mark.parametrize("block_bytes, sorted_bytes", [(4 << 20, 8 << 20), (3_000, 8 << 20), (3_000, 500)])
def test_equals_plain_removal(spark, monkeypatch, block_bytes, sorted_bytes):
    monkeypatch.setattr(R, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(R, "SORTED_BYTES", sorted_bytes)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string").repartition(5)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.remove_repeated_passages(docs, 64).collect()]
    assert sorted(got, key=str) == plain_removal(rows, 64)


@pytest.mark.parametrize("common_bytes", [2_000, 10])
def test_common_text_in_many_surroundings_is_sorted_in_small_parts(spark, monkeypatch, common_bytes):
    def sort(text, wanted, length):
        assert len(text) <= 3_000
        return seen_before(text, wanted, length)

    monkeypatch.setattr(R, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(R, "SORTED_BYTES", 1_000)
    monkeypatch.setattr(R, "COMMON_BYTES", common_bytes, raising=False)
    monkeypatch.setattr(R, "seen_before", sort)
    # made up for the test: one sentence between random letters, some of them shared, and a long run of one letter
    rng = np.random.default_rng(5)
    sides = ["".join(rng.choice(list("abcdefgh"), 60)) for _ in range(150)]
    rows = [(i, sides[i] + "This sentence stands in every document of the table." + sides[i * 7 % 90]) for i in range(150)]
    rows += [(200 + i, r[1]) for i, r in enumerate(rows[:20])] + [(300, "z" * 5_000), (301, "z" * 700), (None, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.remove_repeated_passages(docs, 64).collect()]
    assert sorted(got, key=str) == plain_removal(rows, 64)


def test_equal_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "abcdefgh" * 20), (1, "abcdefgh" * 20)], "doc_id long, text string")
    assert [r.n_removed for r in R.remove_repeated_passages(docs.limit(1)).collect()] == [152]
    assert sorted(r.n_removed for r in R.remove_repeated_passages(docs).collect()) == [152, 160]
    assert R.remove_repeated_passages(docs.limit(0)).collect() == []
