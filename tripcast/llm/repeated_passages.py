"""Removes every passage of a given length that the corpus has already shown before.

1. Documents are stored in blocks of some megabytes. Each passage (every stretch of
   ``length`` bytes) is named by the smallest hash among the short grams inside it, so
   equal passages have equal names, and neighbouring ones mostly share theirs.
2. Names that occur only once are dropped. For the others, the stretches that carry them
   are dealt by name; stretches equal in all bytes travel once per block.
3. Where stretches of one name meet, their suffixes are sorted, and neighbours whose
   common prefix is long enough show which passages an earlier document already holds.
   A short text that stands in very many documents, each time in other surroundings, gives
   one name more stretches than a task can hold. Passages of such names are dealt one by
   one, by a digest of all their bytes.
4. The findings go back to the blocks, which are cut in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.common import read_documents, stored_by_block
from tripcast.llm.suffix_sorting import seen_before

GRAM = 24
BLOCK_BYTES = 2 << 20
SORTED_BYTES = 1 << 20
COMMON_BYTES = 4 << 20
HASHED_AT_ONCE = 1 << 18
STRETCH = "name long, doc_id long, block long, at long, passages int, bytes binary"


def in_blocks(documents: DataFrame) -> DataFrame:
    """(block, ids, ends, text): documents in id order, their texts as UTF-8 end to end."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def block(rows: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
            rows.sort(key=lambda r: (r[0] is not None, r[0]))
            ends = np.cumsum([len(t) for _, t in rows])
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([[i for i, _ in rows]], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                                               pa.array([b"".join(t for _, t in rows)], pa.binary())], names=["block", "ids", "ends", "text"])

        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rows.append((doc_id, text.as_py() or b""))
                size += len(rows[-1][1])
                if size >= BLOCK_BYTES:
                    yield block(rows)
                    rows, size, number = [], 0, number + 1
        if rows:
            yield block(rows)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return stored_by_block(texts.mapInArrow(pack, "block long, ids array<long>, ends array<long>, text binary"), "text_blocks", moved=False)


def stretches(text: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(name, place, passages, twice): runs of neighbouring passages with the same name, none across documents.

    ``twice`` tells whether the gram that gives the name stands more than once in the run;
    only then can a run repeat a passage of its own.
    """
    begins = np.append(0, ends[:-1])
    long = ends - begins >= length
    inside = np.zeros(len(text) + 1, np.int8)
    np.add.at(inside, begins[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    padded = text + bytes(length + 8)
    grams, found = length - GRAM + 1, []
    for first in range(0, len(text), HASHED_AT_ONCE):
        count = min(HASHED_AT_ONCE, len(text) - first)
        hashes = np.zeros(count + grams - 1, np.uint64)
        for part in range(0, GRAM, 8):
            hashes ^= np.ndarray(len(hashes), "<u8", padded, first + part, 1)
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        smallest, width = hashes, 1
        while width < grams:
            step = min(width, grams - width)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            width += step
        here = inside[first:first + count]
        starts = np.append(0, np.flatnonzero((smallest[1:] != smallest[:-1]) | (here[1:] != here[:-1])) + 1)
        lengths = np.diff(starts, append=count)
        starts, lengths = starts[here[starts]], lengths[here[starts]]
        name, window = smallest[starts], np.arange(grams)
        leftmost = (hashes[starts[:, None] + window] == name[:, None]).argmax(axis=1)
        rightmost = grams - 1 - (hashes[(starts + lengths - 1)[:, None] + window[::-1]] == name[:, None]).argmax(axis=1)
        found.append((name.view(np.int64), starts + first, lengths, leftmost != rightmost + lengths - 1))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def first_of_kind(pieces: pa.Array) -> np.ndarray:
    """For every piece: whether no equal one stands before it."""
    kind = pieces.dictionary_encode().indices.to_numpy()
    first = np.zeros(len(kind), bool)
    first[np.unique(kind, return_index=True)[1]] = True
    return first


def bytes_of(text: bytes, at: np.ndarray, passages: np.ndarray, length: int) -> pa.Array:
    """The bytes of each run of passages."""
    return pa.array([text[a:b] for a, b in zip(at.tolist(), (at + passages + length - 1).tolist())], pa.binary())


def repeated_names(blocks: DataFrame, length: int) -> DataFrame:
    """(block, names, common): the names in each block that some passage elsewhere carries too.

    ``common`` has those whose distinct stretches are too many bytes for one task.
    """

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ends, text in zip(batch.column("block").to_pylist(), batch.column("ends"), batch.column("text")):
                text = text.as_py()
                name, at, passages, twice = stretches(text, ends.values.to_numpy(), length)
                own, place, times = np.unique(name, return_inverse=True, return_counts=True)
                times += np.bincount(place, twice, len(own)).astype(int)
                sizes = (passages + length - 1) * first_of_kind(bytes_of(text, at, passages, length))
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), number)), pa.array(times > 1), pa.array(np.bincount(place, sizes, len(own)).astype(int))],
                                                 names=["name", "block", "twice", "size"])

    rows = blocks.select("block", "ends", "text").mapInArrow(names, "name long, block long, twice boolean, size long")
    alike = Window.partitionBy("name")
    return (rows.withColumns({"elsewhere": F.count(F.lit(1)).over(alike) > 1, "common": F.sum("size").over(alike) > COMMON_BYTES})
            .where("elsewhere or twice")
            .groupBy("block").agg(F.collect_list("name").alias("names"), F.collect_list(F.when(F.col("common"), F.col("name"))).alias("common")))


def repeated_stretches(blocks: DataFrame, length: int) -> DataFrame:
    """The stretches with repeated names: their bytes, or null for one that its block holds earlier.

    Passages of common names have rows of their own, with half of a digest as name and the
    other half as bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids, ends, text, names, common in zip(batch.column("block").to_pylist(), *(batch.column(c) for c in ("ids", "ends", "text", "names", "common"))):
                text, ends = text.as_py(), ends.values.to_numpy()

                def rows(name: np.ndarray, at: np.ndarray, passages: np.ndarray, pieces: pa.Array) -> pa.RecordBatch:
                    owner = ids.values.take(pa.array(np.searchsorted(ends, at, side="right")))
                    return pa.RecordBatch.from_arrays([pa.array(name), owner, pa.array(np.full(len(at), number)), pa.array(at), pa.array(passages, pa.int32()), pieces],
                                                      names=["name", "doc_id", "block", "at", "passages", "bytes"])

                name, at, passages, _ = stretches(text, ends, length)
                single = np.isin(name, common.values.to_numpy())
                again = np.isin(name, names.values.to_numpy()) & ~single
                pieces = bytes_of(text, at[again], passages[again], length)
                yield rows(name[again], at[again], passages[again], pc.if_else(pa.array(first_of_kind(pieces)), pieces, pa.scalar(None, pa.binary())))
                if not single.any():
                    continue
                at, passages = at[single], passages[single]
                places = np.arange(passages.sum()) + np.repeat(at - np.cumsum(passages) + passages, passages)
                seen = np.zeros(len(text), bool)
                for part in range(0, len(places), HASHED_AT_ONCE):
                    here = places[part:part + HASHED_AT_ONCE]
                    digests = [blake2b(text[i:i + length], digest_size=16).digest() for i in here.tolist()]
                    first = first_of_kind(pa.array(digests, pa.binary()))
                    seen[here[~first]] = True
                    name = np.frombuffer(b"".join(digests), "<i8")[::2]
                    yield rows(name[first], here[first], np.ones(first.sum(), int), pa.array([d[8:] for d, f in zip(digests, first.tolist()) if f], pa.binary()))
                edge = np.flatnonzero(np.diff(seen, prepend=False, append=False))
                yield rows(edge[::2], edge[::2], edge[1::2] - edge[::2], pa.nulls(len(edge) // 2, pa.binary()))

    return (blocks.select("block", "ids", "ends", "text").join(repeated_names(blocks, length), "block")
            .mapInArrow(cut, STRETCH))


def shown_before(rows: DataFrame, length: int) -> DataFrame:
    """(block, at, passages): the runs of passages that start earlier too, from rows of repeated_stretches.

    Distinct stretches are sorted together until a name ends with SORTED_BYTES of them or
    more. No name has more than COMMON_BYTES, so a task never holds more than both.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        held: dict[bytes, tuple[int, int]] = {}

        def out() -> pa.RecordBatch:
            columns = zip(*found) if found else ((), (), ())
            rows = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))], names=["block", "at", "passages"])
            found.clear()
            return rows

        def sort() -> None:
            if not held:
                return
            text = b"".join(held)
            sizes = np.array([len(p) for p in held])
            begins = np.cumsum(sizes) - sizes
            edges = np.zeros(len(text) + 1, np.int8)
            edges[begins] = 1
            edges[begins + sizes - length + 1] = -1
            seen = seen_before(text, np.cumsum(edges[:-1], dtype=np.int8) > 0, length)
            edge = np.flatnonzero(np.diff(seen, prepend=False, append=False))
            places = list(held.values())
            piece = np.searchsorted(begins, edge[::2], side="right") - 1
            for p, inside, passages in zip(piece.tolist(), (edge[::2] - begins[piece]).tolist(), (edge[1::2] - edge[::2]).tolist()):
                found.append((places[p][0], places[p][1] + inside, passages))
            held.clear()

        current, size, digests = None, 0, set()
        for batch in batches:
            for name, block, at, passages, piece in zip(*(batch.column(c).to_pylist() for c in ("name", "block", "at", "passages", "bytes"))):
                if name != current:
                    current, digests = name, set()
                    if size >= SORTED_BYTES:
                        sort()
                        size = 0
                        yield out()
                if piece is None or piece in held or piece in digests:
                    found.append((block, at, passages))
                elif len(piece) < length:
                    digests.add(piece)
                else:
                    held[piece] = (block, at)
                    size += len(piece)
            yield out()
        sort()
        yield out()

    return (rows.repartition("name").sortWithinPartitions("name", "doc_id", "block", "at")
            .mapInArrow(compare, "block long, at long, passages int"))


def remove_repeated_passages(documents: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text without the passages shown before.

    Texts are UTF-8 bytes (null: none), and so is ``kept``, which may be cut inside a
    character. A byte goes if any ``length`` bytes around it also start earlier: in a
    document with a smaller id or further up in the same one, removed or not. ``n_spans``
    counts the maximal runs removed. Rows without an id come first; rows that share an id
    are told apart, in the order in which they were stored. ``length`` is at least 32.
    """
    blocks = in_blocks(documents)
    found = shown_before(repeated_stretches(blocks, length), length)
    runs = found.groupBy("block").agg(F.collect_list("at").alias("at"), F.collect_list("passages").alias("passages"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, ends, text, at, passages in zip(*(batch.column(c) for c in ("ids", "ends", "text", "at", "passages"))):
                text, ends = text.as_py(), ends.values.to_numpy()
                edges = np.zeros(len(text) + 1, np.int32)
                if at.is_valid:
                    np.add.at(edges, at.values.to_numpy(), 1)
                    np.add.at(edges, at.values.to_numpy() + passages.values.to_numpy() + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                begins = np.append(0, ends[:-1])
                starts = gone & ~np.append(False, gone[:-1])
                starts[begins[begins < ends]] = gone[begins[begins < ends]]
                removed, spans = (np.append(0, np.cumsum(marks)) for marks in (gone, starts))
                data = np.frombuffer(text, np.uint8)
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(ends - begins), pa.array(removed[ends] - removed[begins]), pa.array(spans[ends] - spans[begins]), pa.array(kept, pa.binary())],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return blocks.join(runs, "block", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_passages(spark: SparkSession, data_root: str) -> DataFrame:
    """Per document: what was removed because 100 bytes of it stand earlier, and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, data_root)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
