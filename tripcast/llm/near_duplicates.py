"""Near-duplicate documents by SetSketch bands, likelihood estimates and exact checks.

1. Every text becomes its set of five-word shingles and the set's sketch; equal sets
   form one class that is represented by its smallest document.
2. Bands of registers are bucket keys. Each representative is first compared with the
   one smallest document that it shares most buckets with; those exact links already
   join the bulk of large groups.
3. Where a bucket still holds several groups, the sketches of documents outside the
   bucket's largest group are compared with all its other documents, and the joint
   likelihood estimate tells which groups a document must be held against.
4. It is then compared exactly with every document of those groups.

No step emits the pairs within a group, and buckets or groups of any size are cut into
blocks that are compared side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.common import read_documents, stored
from tripcast.llm.components import connected_components
from tripcast.llm.set_sketch import REGISTERS, SKETCH, estimate_jaccard, shingle_set, sketch

BAND_REGISTERS = 4
BANDS = REGISTERS // BAND_REGISTERS
BLOCK_ROWS = 1000

# from the members to a test of one probe against those of them that a mask selects
Matcher = Callable[[list[bytes]], Callable[[bytes, np.ndarray], np.ndarray]]


def sketched(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_hash, sketch) of every document row; no hash for an empty set."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [shingle_set(t) for t in part.column("text").to_pylist()]
                sketches = iter(sketch([s for s in sets if len(s)]))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(sketches).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], names=["doc_id", "n_shingles", "set_hash", "sketch"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(prints, "doc_id long, n_shingles long, set_hash binary, sketch binary"))


def band_keys(classes: DataFrame) -> DataFrame:
    """(bucket, doc_id): one row per band of each representative's registers."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                known = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), SKETCH)
                levels = np.ascontiguousarray(known["levels"]).view(np.uint64)
                buckets = (levels ^ (levels >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel().view(np.int64)), pa.array(np.repeat(batch.column("doc_id").to_numpy(), BANDS))],
                                                 names=["bucket", "doc_id"])

    return classes.select("doc_id", "sketch").mapInArrow(keys, "bucket long, doc_id long")


def similar_sets(min_jaccard: float) -> Matcher:
    """Which of the member sets reach min_jaccard with the probe's, by exact counts."""

    def match(members: list[bytes]) -> Callable[[bytes, np.ndarray], np.ndarray]:
        sets = [np.frombuffer(m, np.uint64) for m in members]
        sizes = np.array([len(s) for s in sets])
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        edges = np.cumsum(sizes) - sizes

        def probe(payload: bytes, wanted: np.ndarray) -> np.ndarray:
            own = np.frombuffer(payload, np.uint64)
            place = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
            shared = np.zeros(len(shingles), np.int32)
            shared[place[shingles[place] == own]] = 1
            common = np.add.reduceat(shared[codes], edges)
            return wanted & (100 * common >= round(100 * min_jaccard) * (sizes + len(own) - common))

        return probe

    return match


def similar_sketches(min_jaccard: float) -> Matcher:
    """Which members' estimated similarity to the probe is at least min_jaccard."""
    def match(members: list[bytes]) -> Callable[[bytes, np.ndarray], np.ndarray]:
        known = np.frombuffer(b"".join(members), SKETCH)

        def probe(payload: bytes, wanted: np.ndarray) -> np.ndarray:
            own = np.frombuffer(payload, SKETCH)
            # the estimate is close to the share of equal sketch, so clearly different sets need no likelihood
            maybe = wanted & ((known["levels"] == own["levels"]).sum(axis=1) >= (min_jaccard - 0.1) * REGISTERS)
            close = np.zeros(len(known), bool)
            if maybe.any():
                close[maybe] = estimate_jaccard(known[maybe], own) >= min_jaccard
            return close

        return probe

    return match


def compare_blocks(members: DataFrame, probes: DataFrame, matcher: Matcher) -> DataFrame:
    """Compare each probe with the members of its place that belong to other groups.

    Both have (place, doc_id, component, payload). If members also have ``probed``, those
    marked with it are probes of the same place themselves; such a pair is compared once,
    from the side of the smaller component. Members of a place are dealt into blocks
    of about BLOCK_ROWS, and every probe goes to all blocks of its place. The result has
    one row (doc_id, component, other, other_component) for each group that a probe
    matches in a block, however many of the group's documents match.
    """
    blocks = members.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("_blocks"))
    spread = members.join(blocks, "place").withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"))
    sent = probes.join(blocks, "place").withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    if "probed" not in members.columns:
        spread = spread.withColumn("probed", F.lit(False))
    columns = ["place", "_block", "probe", "doc_id", "component", "payload", "probed"]
    rows = (spread.withColumn("probe", F.lit(False)).select(columns).unionByName(sent.withColumn("probe", F.lit(True)).withColumn("probed", F.lit(True)).select(columns))
            .repartition("place", "_block").sortWithinPartitions("place", "_block", "probe", "doc_id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, ids, groups, payloads, both, match = None, [], [], [], [], None
        for batch in batches:
            found = []
            for place, block, probe, doc, group, payload, probed in zip(*(c.to_pylist() for c in batch.columns)):
                if (place, block) != here:
                    here, ids, groups, payloads, both, match = (place, block), [], [], [], [], None
                if not probe:
                    ids.append(doc)
                    groups.append(group)
                    payloads.append(payload)
                    both.append(probed)
                elif payloads:
                    if match is None:
                        match, all_groups, all_ids, once = matcher(payloads), np.array(groups), np.array(ids), np.array(both)
                    hits = np.flatnonzero(match(payload, np.where(once, all_groups > group, all_groups != group)))
                    other_groups, first = np.unique(all_groups[hits], return_index=True)
                    found += [(doc, group, int(all_ids[hits[i]]), int(g)) for g, i in zip(other_groups, first)]
            columns = list(zip(*found)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "component", "other", "other_component"])

    return rows.mapInArrow(compare, "doc_id long, component long, other long, other_component long")


def with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """rows plus the component of doc_id; a document without links is its own component."""
    return (rows.join(components.select(F.col("node").alias("doc_id"), F.col("component").alias("_found")), "doc_id", "left")
            .withColumn("component", F.coalesce("_found", "doc_id")).drop("_found"))


def shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, payload): the full shingle sets of the wanted documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([shingle_set(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())],
                                             names=["doc_id", "payload"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    return rows.mapInArrow(sets, "doc_id long, payload binary")


def class_links(documents: DataFrame, classes: DataFrame, min_jaccard: float, margin: float) -> DataFrame:
    """Exact links (a, b) that connect representatives whose sets reach min_jaccard."""
    keys = stored(band_keys(classes), "bands")
    hubs = keys.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shared = stored(keys.join(hubs.select("bucket", "hub"), "bucket"), "shared_bands")
    sets = stored(shingle_sets(documents, shared.select("doc_id").distinct()), "shingle_sets")
    exact = similar_sets(min_jaccard)

    # the smallest document that a document shares most buckets with
    best = (shared.where("hub <> doc_id").groupBy("doc_id", "hub").count()
            .groupBy("doc_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub")))
    blocks = best.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    hub_rows = (blocks.select("hub", "part").distinct().join(sets.withColumnRenamed("doc_id", "hub"), "hub")
                .select(F.struct("hub", "part").alias("place"), F.col("hub").alias("doc_id"), F.col("hub").alias("component"), "payload"))
    hub_probes = blocks.join(sets, "doc_id").select(F.struct("hub", "part").alias("place"), "doc_id", F.col("doc_id").alias("component"), "payload")
    first = stored(compare_blocks(hub_rows, hub_probes, exact).select(F.col("doc_id").alias("a"), F.col("other").alias("b")), "hub_links")
    components = stored(connected_components(first), "hub_components")

    # buckets that still hold several groups; the largest group there need not be probed
    grouped = with_components(shared.select("bucket", "doc_id"), components)
    sizes = grouped.groupBy("bucket", "component").count()
    mixed = (sizes.groupBy("bucket").agg(F.count(F.lit(1)).alias("groups"), F.max_by("component", F.struct("count", "component")).alias("largest"))
             .where("groups > 1").select("bucket", "largest"))
    sketches = classes.select("doc_id", F.col("sketch").alias("payload"))
    open_rows = grouped.join(mixed, "bucket").join(sketches, "doc_id").withColumnRenamed("bucket", "place")
    open_rows = open_rows.withColumn("probed", F.col("component") != F.col("largest")).drop("largest")
    suspects = stored(compare_blocks(open_rows, open_rows.where("probed").drop("probed"),
                                     similar_sketches(min_jaccard - margin)).select("doc_id", "component", "other_component").distinct(), "suspects")

    # exact comparison with all documents of the suspected groups
    owned = with_components(sets, components)
    probes = suspects.join(sets, "doc_id").select(F.col("other_component").alias("place"), "doc_id", "component", "payload")
    members = (owned.join(suspects.select(F.col("other_component").alias("component")).distinct(), "component", "left_semi")
               .select(F.col("component").alias("place"), "doc_id", "component", "payload"))
    second = compare_blocks(members, probes, exact).select(F.col("doc_id").alias("a"), F.col("other").alias("b"))
    return first.unionByName(second)


def near_duplicate_groups(documents: DataFrame, min_jaccard: float = 0.75, margin: float = 0.15) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document row.

    Documents are linked if the Jaccard similarity of their sets of five-word shingles is
    at least ``min_jaccard`` (to two decimals); ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that has it. Links are confirmed
    on the full sets. Two linked texts miss each other in all bands with a probability of
    at most (1 - min_jaccard^4)^40, below one in a million at 0.75, and ``margin`` is over
    four standard errors of the likelihood estimate. Documents without words are linked
    with nothing. Of rows that share an id, each is grouped by its own text; rows without
    an id are kept, without a component.
    """
    prints = stored(sketched(documents), "sketches")
    full = prints.where("set_hash is not null and doc_id is not null")
    classes = stored(full.groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")), "classes")
    components = stored(connected_components(class_links(documents, classes, min_jaccard, margin)), "components")
    found = with_components(classes.select("set_hash", "doc_id"), components).select("set_hash", F.col("component").alias("component_id"))
    return (prints.select("doc_id", "n_shingles", "set_hash").join(found, "set_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(spark: SparkSession, data_root: str) -> DataFrame:
    """Near-duplicate group of every document, and which document of each group stays."""
    return near_duplicate_groups(read_documents(spark, data_root))
