"""Toxicity of whole texts, learned from labelled documents with a factorization machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.common import fold, read_documents, stored, with_fields
from tripcast.llm.factorization_machine import TermModel, fit, hashed_terms
from tripcast.sources.tables import read_table


def informative_terms(labelled: DataFrame, min_documents: int, min_chi2: float) -> list[int]:
    """Terms whose presence in (toxic, terms) rows depends on the label by a chi-squared test.

    The others get no weight, so that long clean texts do not gather noise.
    """
    n, ones = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    found, found_in_ones = F.col("found").cast("double"), F.col("found_in_ones").cast("double")
    chi2 = float(n) * F.pow(n * found_in_ones - found * float(ones), 2) / F.greatest(found * (n - found) * float(ones * (n - ones)), F.lit(1.0))
    counts = (labelled.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count(F.lit(1)).alias("found"), F.sum("toxic").alias("found_in_ones")))
    return [r["term"] for r in counts.where((F.col("found") >= min_documents) & (chi2 >= min_chi2)).select("term").collect()]


def train_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 12_000, min_documents: int = 3, min_chi2: float = 15.0) -> TermModel:
    """Fit the model to at most ``max_labelled`` labelled documents, taken by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are not used, nor
    are documents without a label. Only the informative terms of these documents reach the
    driver (see informative_terms).
    """
    sample = F.broadcast(labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
                         .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed_terms(t).astype(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["doc_id", "toxic", "terms"])

    labelled = stored(documents.select("doc_id", "text").join(sample, "doc_id")
                      .select(F.col("doc_id").cast("string"), F.col("toxic").cast("int"), "text")
                      .mapInArrow(terms, "doc_id string, toxic int, terms array<bigint>"), "labelled_terms")
    known = informative_terms(labelled, min_documents, min_chi2)
    rows = labelled.select("doc_id", "toxic", F.array_sort(F.array_intersect("terms", F.lit(known).cast("array<bigint>"))).alias("terms")).collect()
    rows.sort()
    return fit([np.array(r["terms"], np.uint32) for r in rows], np.array([r["toxic"] for r in rows], float), np.array(known, np.uint32))


def score_toxicity(texts: DataFrame, model: TermModel) -> DataFrame:
    """All columns of texts plus ``toxicity_score`` (0 to 1) of the whole text.

    A null text or one without known terms gets the score of the model's bias alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = model.probabilities([hashed_terms(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances, pa.float64())],
                                             names=[*batch.schema.names, "toxicity_score"])

    kept = texts.drop("toxicity_score")
    return kept.mapInArrow(score, with_fields(kept, ("toxicity_score", "double")))


def toxicity_of_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity score of every document, learned from four of five folds of the labels.

    One row per document row. ``held_out`` marks the fold whose labels training never sees.
    """
    docs = read_documents(spark, data_root)
    labels = read_table(spark, data_root, "labels")
    model = train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity_score").alias("score"), (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))
