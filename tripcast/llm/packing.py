"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.common import read_documents, stored, with_fields
from tripcast.llm.configuration_lp import pack_histogram

TOKENIZER_FILE = "word_bpe_49k.json"
SEPARATOR = np.array([0], "<u4").tobytes()


class LetterBytes(dict):
    """How the tokenizer's byte-level alphabet writes a letter, by code point."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordIds(dict):
    """Token ids (as little-endian bytes) of words between spaces and line feeds.

    The tokenizer lower-cases and never joins text across white space or between a letter
    and a punctuation mark, so the ids of a text are those of its parts. Lower-case words
    pass its normaliser and splitter unchanged and go to the merge step directly; anything
    else goes through the whole tokenizer. Each part is worked out once and kept.
    """

    def __init__(self, path: str, memory: int = 700_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.letters, self.memory = Tokenizer.from_file(path), LetterBytes(), memory

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and word.lower() != word and "Σ" not in word:  # its lower case depends on the place in the word
            ids = self[word.lower()]
        elif word.isalpha() and word.lower() == word and is_normalized("NFC", word):
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word.translate(self.letters))], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        if len(self) > self.memory:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as token runs of at most capacity.

    A document is its text's ids and a closing 0. Only documents longer than capacity are
    cut, into full pieces and a rest. A null or empty text is the closing 0 alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = words.text_ids(text or "") + SEPARATOR
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def slots(packed: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as runs of consecutive ranks.

    Ranks ``first`` to the next run's first - 1 of ``length`` fill one place, at ``offset``,
    in sequences numbered from ``sequence``.
    """
    taken: dict[int, int] = {}
    runs, sequence = [], 0
    for configuration, bins in packed:
        offset = 0
        for length in configuration:
            rank = taken.get(length, 0)
            runs.append((length, rank, sequence, offset))
            taken[length] = rank + bins
            offset += length
        sequence += bins
    runs.sort()
    columns = np.array(runs, np.int64).reshape(-1, 4).T
    return dict(zip(("length", "first", "sequence", "offset"), columns))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, rows_per_group: int = 50_000) -> DataFrame:
    """Every piece of every document with its sequence_id and its offset there.

    The histogram of lengths (at most ``capacity`` rows) is packed on the driver; pieces
    then look up their place by length and rank among the pieces of that length. Ranks
    are counted in hashed groups, so a length that most pieces share is spread out.
    """
    pieces = stored(token_pieces(documents, tokenizer, capacity), "token_pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    plan = slots(pack_histogram(counts, capacity))
    groups = max(64, int(counts.sum()) // rows_per_group)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy("length", "_group").count()
              .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32", "start")
    ranked = (grouped.withColumn("_row", F.row_number().over(within)).join(starts, ["length", "_group"])
              .select(*pieces.columns, (F.col("_before") + F.col("_row") - 1).alias("_rank")))
    # one sortable number for (length, rank); lengths are at most capacity
    keys = plan["length"] * (1 << 48) + plan["first"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            run = np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(plan["sequence"][run] + rank - plan["first"][run]), pa.array(plan["offset"][run])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(place, with_fields(pieces, ("sequence_id", "long"), ("offset", "long")))


def packed_sequences(spark: SparkSession, data_root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    ``tokenizer_dir`` holds word_bpe_49k.json; by default the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_documents(spark, data_root), path)
