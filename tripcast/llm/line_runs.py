"""Repeated lines across documents, found with levelled sorted runs of line hashes.

The store keeps one row per line key: its hash, in how many documents it was found and
the document that keeps it. Documents arrive in batches, largest ids first. A batch's
keys are anti-joined with the runs stored so far: keys that no run holds are new, and
their keeper is the largest document of the batch; for keys already held only the count
grows. The batch then becomes a sorted run of its own. Whenever a level has ``fan_out``
runs they are merged into one run of the next level, so the number of runs to look
through stays logarithmic in the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.common import read_documents, stored, with_fields

WHITE = b" \t\n\x0b\x0c\r"
KEY = ["key_high", "key_low"]


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip(WHITE).lower()


def key_hashes(text: str | None, min_chars: int) -> list[int | None]:
    """128-bit hash of each line's key; None for keys shorter than min_chars code points."""
    keys = [line_key(line) for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]
    return [xxhash.xxh3_128_intdigest(k) if len(k) >= min_chars and len(k.decode("utf-8", "surrogatepass")) >= min_chars else None for k in keys]


def halves(key: int) -> tuple[int, int]:
    """A 128-bit hash as two signed 64-bit numbers."""
    high, low = key >> 64, key & (1 << 64) - 1
    return high - (high >> 63 << 64), low - (low >> 63 << 64)


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """(key_high, key_low, doc_id): the distinct long lines of every document that has an id."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, high, low = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for key in sorted({k for k in key_hashes(text, min_chars) if k is not None}):
                    a, b = halves(key)
                    ids.append(doc)
                    high.append(a)
                    low.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(ids, pa.int64())],
                                             names=[*KEY, "doc_id"])

    return (documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(keys, "key_high long, key_low long, doc_id long"))


class LineRuns:
    """Sorted runs of (key_high, key_low, documents, keeper), by level."""

    def __init__(self, fan_out: int = 3):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = []

    def rows(self) -> DataFrame | None:
        """All runs together; a key may be in several of them."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (key_high, key_low, doc_id) whose ids are below those of earlier batches."""
        found = lines.distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        held = self.rows()
        if held is not None:
            found = stored(found, "line_batch")
            new = found.join(held, KEY, "left_anti")
            again = found.join(held.select(*KEY).distinct(), KEY, "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            found = new.unionByName(again)
        self._store(found, 0)

    def _store(self, rows: DataFrame, level: int) -> None:
        run = stored(rows.repartition(*KEY).sortWithinPartitions(*KEY), "line_run")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_out:
            merged = merge(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._store(merged, level + 1)


def merge(rows: DataFrame) -> DataFrame:
    """One row per key: documents added up, and the keeper that the key's first run named."""
    return rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4) -> DataFrame:
    """Documents without the long lines that at least ``min_documents`` documents share.

    Such a line stays in the document with the largest id that holds it, with all its
    repeats there. The result has all columns of ``documents`` with the new text, plus
    ``n_lines`` (before dropping) and ``n_dropped``. A null or empty text counts as one
    empty line and becomes empty; rows without an id keep all their lines and are not
    counted; rows that share an id count as one document.
    """
    keys = stored(line_keys(documents, min_chars), "line_keys")
    cuts = [c for c in keys.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []]
    cuts = sorted(set(cuts), reverse=True)
    runs = LineRuns()
    for above, up_to in zip([*cuts, None], [None, *cuts]):
        low = F.lit(True) if above is None else F.col("doc_id") > above
        high = F.lit(True) if up_to is None else F.col("doc_id") <= up_to
        runs.add(keys.where(low & high))
    repeated = merge(runs.rows()).where(F.col("documents") >= min_documents)
    dropped = (keys.join(repeated, KEY).where(F.col("doc_id") < F.col("keeper"))
               .groupBy(F.col("doc_id").alias("_dropped_from"))
               .agg(F.collect_set(F.struct(*KEY)).alias("_dropped")))
    base = documents.drop("n_lines", "n_dropped")
    joined = base.join(dropped, base["doc_id"] == dropped["_dropped_from"], "left").drop("_dropped_from")
    names = base.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, gone = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("_dropped").to_pylist()):
                parts = (text or "").split("\n")
                kept = parts
                if drop:
                    out = {(d["key_high"], d["key_low"]) for d in drop}
                    kept = [p for p, k in zip(parts, key_hashes(text, min_chars)) if k is None or halves(k) not in out]
                texts.append("\n".join(kept))
                lines.append(len(parts))
                gone.append(len(parts) - len(kept))
            columns = [pa.array(texts, batch.schema.field("text").type) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(gone, pa.int64())],
                                             names=[*names, "n_lines", "n_dropped"])

    return joined.mapInArrow(rebuild, with_fields(base, ("n_lines", "long"), ("n_dropped", "long")))


def documents_without_repeated_lines(spark: SparkSession, data_root: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the text that is left."""
    kept = drop_repeated_lines(read_documents(spark, data_root).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
