"""Language identification of whole texts by labelling every word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.common import fold, read_documents
from tripcast.llm.crf import WORD_OR_BREAK, WordTagger, learn

UNDETERMINED = "und"
CHARACTERS_AT_ONCE = 500_000


def train_tagger(labelled: DataFrame, documents_per_language: int = 200, words_per_document: int = 200) -> WordTagger:
    """Fit the word tagger to a bounded sample of (doc_id, text, lang) rows.

    About ``documents_per_language`` texts of each language are taken by a hash of their
    id, and a stretch of ``words_per_document`` words from a hashed place in each.
    Rows without text or language are not used.
    """
    rows = labelled.where("text is not null and lang is not null and doc_id is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return learn([])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    words = F.split(F.col("text"), r"\s+")
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.size(words) - words_per_document, F.lit(1)))
    sample = (rows.where(draw < share[F.col("lang")] * 1_000_003)
              .select("doc_id", "lang", F.array_join(F.slice(words, start.cast("int"), words_per_document), " ").alias("part"))
              .collect())
    sample.sort(key=lambda r: (r["doc_id"], r["lang"], r["part"]))
    return learn([(r["lang"], WORD_OR_BREAK.findall(r["part"].lower())) for r in sample])


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of bounded text; a longer text has a slice of its own."""
    lengths = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy().astype(np.int64)
    start = size = 0
    for row, length in enumerate(lengths.tolist()):
        if row > start and size + length > CHARACTERS_AT_ONCE:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    yield batch.slice(start)


def identify(texts: DataFrame, tagger: WordTagger, keep: list[str]) -> DataFrame:
    """The kept columns plus lang_pred, score and lang_shares of every whole text.

    ``lang_shares`` is the expected share of the text's words in each language,
    ``lang_pred`` the language with the largest share (ties: first by name) and ``score``
    that share. A null text, one without any letter, or a tagger that has learned no
    language gives ``und`` with score 0 and no shares.
    """
    fields = [texts.schema[c] for c in keep]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole)):
            column = batch.column("text").to_pylist()
            counts, shares = np.zeros(len(column), np.int64), np.zeros((len(column), max(len(tagger.labels), 1)))
            if tagger.labels and column:
                posterior, counts = tagger.posteriors(column)
                owner = np.repeat(np.arange(len(column)), counts)
                for k in range(len(tagger.labels)):
                    shares[:, k] = np.bincount(owner, posterior[:, k], len(column)) / np.maximum(counts, 1)
            best, found = shares.argmax(axis=1), counts > 0
            yield pa.RecordBatch.from_arrays([
                *[batch.column(c) for c in keep],
                pa.array([tagger.labels[k] if ok else UNDETERMINED for k, ok in zip(best, found)], pa.string()),
                pa.array(np.clip(np.where(found, shares.max(axis=1), 0.0), 0, 1)),
                pa.array([list(zip(tagger.labels, row)) if ok else [] for row, ok in zip(shares.tolist(), found)],
                         pa.map_(pa.string(), pa.float64())),
            ], names=[*keep, "lang_pred", "score", "lang_shares"])

    return (texts.select(*keep, *[c for c in ["text"] if c not in keep])
            .mapInArrow(label, f"{schema}, lang_pred string, score double, lang_shares map<string,double>"))


def language_spans(text: str | None, tagger: WordTagger) -> list[tuple[int, int, str]]:
    """Runs of words in one language as (start, end, language) character ranges of the text."""
    if not text or not tagger.labels:
        return []
    # lower-casing can lengthen a text, so words are located in the lower-cased form only when it keeps its length
    lowered = text.lower() if len(text.lower()) == len(text) else text
    places = [m.span() for m in WORD_OR_BREAK.finditer(lowered) if m.group() != "\n"]
    posterior, _ = tagger.posteriors([lowered])
    spans: list[tuple[int, int, str]] = []
    for (start, end), k in zip(places, posterior.argmax(axis=1)):
        if spans and spans[-1][2] == tagger.labels[k]:
            spans[-1] = (spans[-1][0], end, spans[-1][2])
        else:
            spans.append((start, end, tagger.labels[k]))
    return spans


def identify_languages(spark: SparkSession, data_root: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones.

    One row per document row. ``held_out`` marks the fold that training never sees; rows
    without an id are predicted but belong to no fold.
    """
    docs = read_documents(spark, data_root).select("doc_id", "text", "lang")
    tagger = train_tagger(docs.where(fold("doc_id", 3) != 1))
    return (identify(docs, tagger, ["doc_id"])
            .select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "lang_shares"))
