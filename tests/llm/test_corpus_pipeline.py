"""Every filtering and mixing stage of the corpus pipeline on rows with shared ids, repeats, nulls and clashing columns."""

import numpy as np
import pytest

import corpus_pipeline
from tripcast.plans.workspace import job_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, n_dropped string, toxicity_score string, copies string"
LINE = "This made-up line stands in several documents"


def words(seed, n=80):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), f"size {n}", "b", "c", "d") for n, (i, t, s) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [
        (1, words(1), "a"), (2, words(1) + " one more", "a"), (2, words(2), "a"),  # id 2: a copy and a text of its own
        (3, words(3), "b"), (3, words(3), "b"), (None, words(4), "b"), (None, words(5), None), (None, words(4), None),
        (4, LINE, "a"), (5, f"{LINE}\n \n", "a"), (6, f"{LINE}\n{words(6)}", "a"), (7, None, "a"), (8, "", "b"), (8, "", "b"), (9, "two words", None),
    ])


def test_near_duplicates_are_dropped_by_row(spark, docs):
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    texts = [r.text for r in out.collect()]
    assert out.columns == docs.columns
    assert sum(t in (words(1), words(1) + " one more") for t in texts if t) == 1
    assert all(texts.count(words(i)) == 1 for i in (2, 3, 4, 5))
    assert texts.count("") == 2 and texts.count(None) == 1 and texts.count("two words") == 1


def test_line_dedup_drops_documents_that_it_empties(spark, docs):
    out = corpus_pipeline.drop_lines(spark, docs, "")
    rows = out.collect()
    assert out.columns == docs.columns and len(rows) == docs.count() - 2
    assert not {4, 5} & {r.doc_id for r in rows} and {7, 8} <= {r.doc_id for r in rows}
    assert {r["size"] for r in rows} <= {r["size"] for r in docs.collect()}
    assert all(r.n_chars == len(r.text) for r in rows)


def test_toxic_documents_go_and_all_columns_stay(spark):
    # made-up insults mark the toxic rows
    rows = table(spark, [(i, words(i) + (" zorgle frimp" if i % 3 == 0 else ""), "a") for i in range(300)] + [(300, None, "a"), (None, "", None)])
    root = job_dir(spark, "tests")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    out = corpus_pipeline.drop_toxic(spark, rows, root)
    assert out.columns == rows.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted((tuple(r) for r in rows.collect() if r.doc_id is None or r.doc_id % 3 or r.text is None), key=str)


def test_mix_repeats_rows_unchanged(spark, docs):
    out = corpus_pipeline.mix(spark, docs, "")
    assert out.columns == docs.columns and {tuple(r) for r in out.collect()} <= {tuple(r) for r in docs.collect()}


def test_stages_take_an_empty_table(spark, docs):
    for stage in (corpus_pipeline.drop_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        out = stage(spark, docs.where("false"), "")
        assert out.count() == 0 and out.columns == docs.columns
