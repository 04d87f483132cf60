"""Centroid clustering of vectors in whole numbers, exact and the same in every run.

Vectors are stored once, in blocks. A round reads each block with its small state (every
vector's cluster and the heaps of drift_heaps), rescans what is due and stores the new
state. Only the clusters' sums and counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.common import stored, stored_by_block
from tripcast.llm.drift_heaps import distances, leads, reassign
from tripcast.sources.tables import read_table

VECTORS_PER_BLOCK = 4096
STATE = "block long, clusters array<int>, leads array<array<double>>, rows array<array<int>>, totals array<long>"


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component, for vectors of ``dimensions`` finite numbers.

    All other rows are left out. Squared distances must fit a long, so scaled components
    are expected to stay below 2**27.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            batch = batch.filter(pc.equal(pc.list_value_length(column), dimensions))
            values = batch.column("embedding").flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            good = np.isfinite(values).all(axis=1)
            whole = np.floor(values[good] * scale).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(good)), pa.FixedSizeListArray.from_arrays(whole.ravel(), dimensions).cast(pa.list_(pa.int64()))],
                                             names=["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(convert, "vec_id long, vector array<long>")


def in_blocks(vectors: DataFrame) -> DataFrame:
    """(block, ids, vectors): the rows of some thousand vectors each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, VECTORS_PER_BLOCK):
                part = batch.slice(first, VECTORS_PER_BLOCK)
                values = part.column("vector").flatten()
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.ListArray.from_arrays([0, part.num_rows], part.column("vec_id")),
                                                  pa.ListArray.from_arrays([0, len(values)], values)], names=["block", "ids", "vectors"])
                number += 1

    return stored_by_block(vectors.mapInArrow(pack, "block long, ids array<long>, vectors array<long>"), "vector_blocks")


def _assign(blocks: DataFrame, state: DataFrame | None, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The state of every block after assigning its vectors to the centroids."""
    k, dimensions = centroids.shape
    fresh = state is None

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select([c for c in batch.schema.names if c != "vectors"]).to_pylist():
                at = batch.column("block").index(row["block"]).as_py()
                vectors = batch.column("vectors")[at].values.to_numpy().reshape(-1, dimensions)
                totals = np.zeros((k, dimensions + 1), np.int64)
                counted = np.column_stack([vectors, np.ones(len(vectors), np.int64)])
                if fresh:
                    squared = distances(vectors, centroids)
                    clusters = squared.argmin(axis=1)
                    # sorted lists are heaps
                    lead = leads(squared, clusters)
                    heaps = [sorted(zip(lead[clusters == c].tolist(), np.flatnonzero(clusters == c).tolist())) for c in range(k)]
                    np.add.at(totals, clusters, counted)
                else:
                    clusters = np.array(row["clusters"])
                    heaps = [list(zip(*pair)) for pair in zip(row["leads"], row["rows"])]
                    totals += np.array(row["totals"]).reshape(totals.shape)
                    before = clusters.copy()
                    rows = reassign(vectors, clusters, heaps, centroids, drift)
                    np.subtract.at(totals, before[rows], counted[rows])
                    np.add.at(totals, clusters[rows], counted[rows])
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]]), pa.array([clusters], pa.list_(pa.int32())),
                    pa.array([[[lead for lead, _ in heap] for heap in heaps]], pa.list_(pa.list_(pa.float64()))),
                    pa.array([[[i for _, i in heap] for heap in heaps]], pa.list_(pa.list_(pa.int32()))),
                    pa.array([totals.ravel()], pa.list_(pa.int64())),
                ], names=["block", "clusters", "leads", "rows", "totals"])

    rows = blocks.select("block", "vectors")
    return stored_by_block((rows if fresh else rows.join(state, "block")).mapInArrow(step, STATE), "cluster_state")


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored means of the clusters; empty ones keep their centroid."""
    sums = state.select(F.posexplode("totals").alias("place", "total")).groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = [0] * (centroids.shape[0] * (centroids.shape[1] + 1))
    for r in sums.collect():
        totals[r["place"]] = int(r["total"])
    means = centroids.copy()
    for c in range(len(means)):
        *total, count = totals[c * (means.shape[1] + 1):(c + 1) * (means.shape[1] + 1)]
        if count:
            means[c] = [t // count for t in total]
    return means


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of rows (vec_id, embedding).

    Components are floored to whole numbers after scaling; vectors of another length or with
    a null or non-finite component are left out. The first centroids are the k vectors with
    the smallest SHA-256 of seed and id; fewer vectors give fewer clusters. Each round
    assigns every vector to its nearest centroid (ties: the smaller number) and moves the
    centroids to the floored means. Distances are squared. Rows that share an id are
    separate vectors, and an id may be null.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = whole.orderBy(order, "vector").limit(k).collect()
    result = "vec_id long, cluster int, distance long"
    if not first:
        return (spark.createDataFrame([], result).withColumns({"cluster_inertia": F.lit(0).cast("long"), "inertia": F.lit(0).cast("long")})
                .withColumn("centroid", F.array().cast("array<long>")))
    centroids = np.array([r["vector"] for r in first], np.int64)
    blocks = in_blocks(whole)
    drift = np.zeros(len(centroids))
    state = _assign(blocks, None, centroids, drift)
    for _ in range(rounds):
        means = _moved(state, centroids)
        moves = np.sqrt(((means - centroids).astype(float) ** 2).sum(axis=1))
        if not moves.any():
            break
        others = [np.delete(moves, c).max(initial=0) for c in range(len(moves))]
        centroids, drift = means, drift + moves + others
        state = _assign(blocks, state, centroids, drift)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, own, values in zip(batch.column("ids"), batch.column("clusters"), batch.column("vectors")):
                own = own.values.to_numpy()
                away = values.values.to_numpy().reshape(-1, dimensions) - centroids[own]
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(own, pa.int32()), pa.array((away**2).sum(axis=1))], names=["vec_id", "cluster", "distance"])

    rows = stored(blocks.join(state.select("block", "clusters"), "block").mapInArrow(measure, result), "clustered_vectors")
    inertia = {r["cluster"]: int(r["inertia"]) for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame([(c, inertia.get(c, 0), sum(inertia.values()), centroid.tolist()) for c, centroid in enumerate(centroids)],
                                     "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_root: str) -> DataFrame:
    """Eight clusters of the embeddings table, each row with a digest of its cluster's centroid."""
    rows = cluster_vectors(read_table(spark, data_root, "embeddings"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return rows.withColumn("centroid_sha256", digest).drop("centroid")
