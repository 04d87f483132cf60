"""Training-corpus pipeline: toxicity, repeated lines, near duplicates, source mix, packing.

Every stage takes (spark, docs, data_root), works on all documents its predecessor kept,
and its result is written as Parquet and read back as the next stage's input. All stages
but the last return the columns they were given, also those whose names an operator uses
for its own results. Documents are judged by row: rows that share an id, or have none,
are each judged by their own text. Null and empty texts are neither toxic nor duplicates;
they pass all filters. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.common import read_documents, stored
from tripcast.llm.line_runs import drop_repeated_lines
from tripcast.llm.mixing import mix_sources
from tripcast.llm.near_duplicates import near_duplicate_groups
from tripcast.llm.packing import TOKENIZER_FILE, pack_documents
from tripcast.llm.toxicity import score_toxicity, train_toxicity
from tripcast.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_own_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """work(docs) with the columns of docs; further columns are renamed while it runs, so none is overwritten."""
    names = [c if c in DOCUMENT_COLUMNS else f"_further_{i}" for i, c in enumerate(docs.columns)]
    return work(docs.toDF(*names)).select(names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents whose toxicity score is below one half; learned from the labelled ones."""
    model = train_toxicity(docs, read_table(spark, data_root, "labels"))
    return with_own_columns(docs, lambda d: score_toxicity(d, model).where("toxicity_score < 0.5"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """The documents without the long lines that three or more of them share.

    A document that has nothing but such lines goes, since all it says stands elsewhere.
    """
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return with_own_columns(docs, lambda d: drop_repeated_lines(d).where(~emptied).withColumn("n_chars", F.length("text").cast("long")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """One document of each near-duplicate group.

    A row is known by a 64-bit hash of its id and text; the one with the smallest hash
    stays. Of rows equal in both, one stays.
    """
    marked = docs.withColumn("_row", F.xxhash64("doc_id", F.lit("text"), "text"))
    groups = near_duplicate_groups(marked.select(F.col("_row").alias("doc_id"), "text")).where("n_shingles > 0")
    rows = stored(groups.groupBy(F.col("doc_id").alias("_row")).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("repeats")), "near_duplicate_rows")
    single = marked.join(rows.where("not kept or repeats > 1"), "_row", "left_anti")
    repeated = marked.join(rows.where("kept and repeats > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(repeated).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Every document as many times as the mix takes it."""
    return with_own_columns(docs, lambda d: mix_sources(d).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def pack(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Token pieces with their training sequence; the tokenizer is in the folder that TOKENIZER_DIR names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each of them returns."""
    docs = read_documents(spark, data_root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_root), f"corpus/{name.replace(' ', '_')}")
    return docs
