"""What the corpus operators share: reading tables, storing intermediate rows, held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcast.plans.workspace import job_dir
from tripcast.sources.tables import read_table


# ASCII punctuation and control characters become spaces; all other bytes stay.
_NOT_WORD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def lower_words(text: str | None) -> list[bytes]:
    """The text's words in lower case, without ASCII punctuation, as UTF-8."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_NOT_WORD).split()


def read_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_root, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once to the cluster's shared folder and continue from the stored rows.

    Steps that read an intermediate table several times then neither recompute it nor
    depend on the executors that produced it.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold number of a row: CRC-32 of its id written as text, modulo the folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def with_fields(df: DataFrame, *fields: tuple[str, str]) -> StructType:
    """The schema of df followed by (name, type) fields."""
    added = StructType()
    for name, kind in fields:
        added = added.add(name, kind)
    return StructType([*df.schema.fields, *added.fields])


def stored_by_block(df: DataFrame, name: str, moved: bool = True) -> DataFrame:
    """Write df once, dealt by its column ``block``, and continue from the stored rows.

    Tables stored like this are joined on ``block`` where they lie, without moving rows.
    Unless rows are ``moved`` before, each task writes a file for every part that it has rows of;
    for a few large rows this saves a shuffle of the whole table.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    table = f"{name}_{path.rstrip('/').rsplit('/', 1)[-1]}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ((df.repartition(parts, "block") if moved else df).write.bucketBy(parts, "block").sortBy("block")
     .option("path", path).saveAsTable(table))
    return spark.table(table)
