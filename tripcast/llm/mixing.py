"""Mixing sources to target weights by repeating and thinning their documents."""

from __future__ import annotations

from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.common import read_documents, stored

WORD = r"[^\x20\x09-\x0D]+"
CELL_BITS = 12  # a source's draws fall into 4096 cells, so its bar is set to 1/4096 of it or one document


def target_sizes(sizes: list[int], weights: list[float], total: float, max_rate: float) -> list[float]:
    """Share ``total`` among sources by weight, none above ``max_rate`` times its size.

    What a capped source cannot take is shared again among the others, until no source is
    above its cap. If every source is capped, the rest of the total stays unused.
    """
    targets = [0.0] * len(sizes)
    open_sources, left = list(range(len(sizes))), float(total)
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        shares = {i: left * weights[i] / weight if weight else 0.0 for i in open_sources}
        full = [i for i in open_sources if shares[i] > max_rate * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = shares[i]
            break
        for i in full:
            targets[i] = float(max_rate * sizes[i])
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def extra_copies(cells: DataFrame, plan: DataFrame) -> DataFrame:
    """plan plus last_cell: documents of a source whose cell is at most this one are taken once more.

    ``cells`` holds (source, cell, size) with the words of each cell, ``plan`` (_source,
    extra, ...) with the words wanted beyond whole copies. A source's cells are taken in order
    up to the point where their words come closest to the wanted ones; -1 takes none.
    """
    order = Window.partitionBy("source").orderBy("cell")
    sums = cells.select("source", "cell", F.sum("size").over(order).alias("words"))
    found = (plan.join(sums, F.col("_source").eqNullSafe(F.col("source")))
             .groupBy(*plan.columns)
             .agg(F.min(F.struct(F.abs(F.col("words") - F.col("extra")).alias("off"), "cell")).alias("best")))
    return found.withColumn("last_cell", F.when(F.col("best.off") < F.col("extra"), F.col("best.cell")).otherwise(-1)).drop("best", "extra")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), epochs: float = 1.5,
                max_rate: float = 2.0, seed: int = 0) -> DataFrame:
    """Documents with how often each is to be taken so that sources meet their targets.

    Adds size (words), source_size, target (words wanted from the source) and copies;
    columns of these names in ``documents`` are replaced.
    Sources in code-point order, null last, weigh ``weights``, repeating; together they
    are to give ``epochs`` times all words. A source's repetition rate is its target over
    its size; a document is taken floor(rate) times, and once more if its draw, a hash of
    its id and the seed, is low enough. The chance of that is the rate's fraction. The bar
    is set where the words drawn come closest to the target, so that a source of few
    documents meets it too, to about half a document. Rows that share an id are drawn
    alike; rows without an id are drawn by their text. Null texts have no words.
    One row per source (not per document) passes through the driver.
    """
    names = ["size", "source_size", "target", "copies"]
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    sized = (documents.drop(*names).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("_cell", F.shiftrightunsigned(key, 64 - CELL_BITS).cast("int")))
    cells = stored(sized.groupBy("source", F.col("_cell").alias("cell")).agg(F.sum("size").alias("size")), "mix_cells")
    rows = cells.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["size"] for r in rows]
    given = [float(w) for w, _ in zip(cycle(weights), rows)]
    targets = target_sizes(sizes, given, epochs * sum(sizes), max_rate)
    whole = [int(t // s) if s else 0 for s, t in zip(sizes, targets)]
    plan = documents.sparkSession.createDataFrame(pa.table({
        "_source": pa.array([r["source"] for r in rows], pa.string()), "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(targets, pa.float64()), "_whole": pa.array(whole, pa.int64()),
        "extra": pa.array([t - w * s for s, t, w in zip(sizes, targets, whole)], pa.float64())}))
    return (sized.join(extra_copies(cells, plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("_whole") + (F.col("_cell") <= F.col("last_cell")).cast("long"))
            .drop("_source", "_cell", "_whole", "last_cell"))


def source_mix(spark: SparkSession, data_root: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    mixed = mix_sources(read_documents(spark, data_root).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
