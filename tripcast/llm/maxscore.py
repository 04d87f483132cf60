"""Exact top-k search by inner product with MaxScore pruning.

The dimensions of a query are its terms. A vector's contribution in a dimension is at
most the dimension's best value in the shard, so terms with small bounds cannot lift a
vector into the result alone: they are non-essential. The essential terms are summed up
for every vector, and the others are only looked at for vectors that could still reach
the k-th best score found so far. Shards are searched side by side and their best
results merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.common import stored
from tripcast.sources.tables import read_table

BLOCK_ROWS = 512
PROBE_TERMS = 8


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """(score, id) of the k best vectors of a shard other than the query's own, ties to smaller ids.

    ``vectors`` has one column per vector; ids ascend.
    """
    low, high = vectors.min(axis=1), vectors.max(axis=1)
    most, least = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    terms = np.argsort(least - most, kind="stable")
    rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0)
    best: list[tuple[int, int]] = []
    for start in range(0, len(ids), BLOCK_ROWS):
        rows = np.arange(start, min(start + BLOCK_ROWS, len(ids)))
        rows = rows[ids[rows] != query_id]
        scores = np.zeros(len(rows), np.int64)
        enough = best[-1][0] if len(best) == k else None
        for at in range(0, len(terms), PROBE_TERMS):
            part = terms[at:at + PROBE_TERMS]
            scores += query[part] @ vectors[np.ix_(part, rows)]
            if enough is not None:
                open_rows = scores + rest[min(at + PROBE_TERMS, len(terms))] >= enough
                rows, scores = rows[open_rows], scores[open_rows]
                if not len(rows):
                    break
        if len(rows):
            top = np.lexsort([ids[rows], -scores])[:k]
            best = sorted([*best, *zip(scores[top].tolist(), ids[rows[top]].tolist())], key=lambda x: (-x[0], x[1]))[:k]
    return best


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, terms): floor(scale * component); rows with a null id, vector or component, or a non-finite one, are left out."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(F.col("vec_id").cast("long"), whole.alias("terms"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors, without itself.

    Both inputs are (vec_id, terms) with integer terms; vectors shorter than others count
    as padded with zeros. Vectors are dealt into shards of about ``shard_rows`` and
    queries into blocks of about ``query_rows``; every pair of a shard and a block is
    one unit of work. Fewer than k candidates give fewer rows.
    """
    shards = max(16, vectors.count() // shard_rows)
    blocks = max(1, queries.count() // query_rows)
    columns = ["_shard", "_block", "_query", "vec_id", "terms"]
    members = (vectors.withColumn("_shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
               .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("_query", F.lit(False)))
    asked = (queries.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("_shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("_query", F.lit(True)))

    def search(table: pa.Table) -> pa.Table:
        ids, is_query, terms = table["vec_id"].to_numpy(), table["_query"].to_numpy(), table["terms"].to_pylist()
        width = max(map(len, terms))
        matrix = np.array([t + [0] * (width - len(t)) for t in terms], np.int64).reshape(len(terms), width)
        order = np.flatnonzero(~is_query)
        order = order[np.argsort(ids[order], kind="stable")]
        own, grid = ids[order], np.ascontiguousarray(matrix[order].T)
        found = [(int(ids[q]), vec, score) for q in np.flatnonzero(is_query) if len(own)
                 for score, vec in search_shard(own, grid, int(ids[q]), matrix[q], k)]
        return pa.table([pa.array(c, pa.int64()) for c in (list(zip(*found)) or [[], [], []])], names=["query_id", "vec_id", "score"])

    best = (members.select(columns).unionByName(asked.select(columns)).groupBy("_shard", "_block")
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector of the embeddings table."""
    vectors = stored(quantised(read_table(spark, data_root, "embeddings"), 256), "quantised")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
