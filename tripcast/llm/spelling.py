"""Spelling variants: which words of a corpus are one edit away from a far more common one.

A word with one edit keeps its first or its second half. So each word meets the words that
share one of its halves exactly, and an index of those words is searched with one edit
allowed in the other half: from the end for the second half, and with all words reversed
for the first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.common import stored
from tripcast.llm.fm_index import VocabularyIndex

MIN_LETTERS = 7
RUNS = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
TEXTS_PER_COUNT = 2_000
WORDS_PER_PART = 30_000


def document_words(text: str | None) -> list[str]:
    """All words of at least seven letters in a text; only A-Z are lower-cased."""
    return RUNS.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def vocabulary(documents: DataFrame, min_count: int = 2) -> DataFrame:
    """(word, n) of all words that occur at least ``min_count`` times in the texts.

    Null texts hold no words; repeated rows count as often as they stand in the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_PER_COUNT):
                found = Counter()
                for text in batch.column("text").slice(start, TEXTS_PER_COUNT):
                    found.update(document_words(text.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def halves(words: DataFrame) -> DataFrame:
    """(reversed, half, text, exact, asks): every word once for each half that a near word may share.

    ``text`` ends in ``half``: it is the word, or the word reversed for the first half. A near
    word can be one letter shorter or longer and so be cut elsewhere, hence two rows a half;
    ``asks`` marks the one that is cut at the word's own middle.
    """
    length = F.char_length("word")
    cuts = [F.struct(F.lit(not end).alias("reversed"), F.floor((length + change + end) / 2).cast("int").alias("exact"),
                     F.floor((length + end) / 2).cast("int").alias("own"))
            for end in (0, 1) for change in (-1, 1)]
    text = F.when(F.col("cut.reversed"), F.reverse("word")).otherwise(F.col("word"))
    return (words.select("word", F.explode(F.array(*cuts)).alias("cut"))
            .select("cut.*", text.alias("text"))
            .select("reversed", F.right("text", F.col("exact")).alias("half"), "text", "exact", (F.col("exact") == F.col("own")).alias("asks")))


def near_words(words: DataFrame, words_per_part: int = WORDS_PER_PART) -> DataFrame:
    """(word, near): all pairs of distinct words that differ by one letter inserted, deleted or replaced.

    A pair comes in both directions. If many words share a half, their index is cut into
    parts of about ``words_per_part`` words, and each of them searches every part.
    """
    rows = halves(words)
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("reversed", "half")) / words_per_part).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("home", F.pmod(F.hash("text"), F.col("parts")))
    searched = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("home"))
    rows = rows.withColumn("part", F.explode(searched)).withColumn("held", F.col("part") == F.col("home"))
    dealt = (rows.repartition("reversed", "half", "part").sortWithinPartitions("reversed", "half", "part", F.col("held").desc())
             .select("reversed", "half", "part", "held", "asks", "text", "exact"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, asking, group = [], [], None

        def found() -> pa.RecordBatch:
            index = sorted(set(held))
            who, word = VocabularyIndex(index).one_edit_away([t for t, _ in asking], np.array([e for _, e in asking])) if asking else ((), ())
            turn = -1 if group and group[0] else 1
            return pa.RecordBatch.from_arrays([pa.array([asking[i][0][::turn] for i in who], pa.string()), pa.array([index[i][::turn] for i in word], pa.string())],
                                              names=["word", "near"])

        for batch in batches:
            for *key, is_held, asks, text, exact in zip(*(c.to_pylist() for c in batch.columns)):
                if key != group:
                    if group and (len(held) + len(asking) >= words_per_part or key[0] != group[0]):
                        yield found()
                        held, asking = [], []
                    group = key
                elif not is_held and len(asking) >= 2 * words_per_part:
                    yield found()
                    asking = []
                if is_held:
                    held.append(text)
                if asks:
                    asking.append((text, exact))
        if held:
            yield found()

    return dealt.mapInArrow(search, "word string, near string").distinct()


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of words (word, n).

    A word's form is its most frequent near word (ties: the first in code-point order), if
    that is at least ``times`` as frequent as the word. The root is where following the
    forms ends; a word without a form is its own root.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    common = -F.col("best.less") >= times * F.col("n")
    forms = stored(joined.select("word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(common, -F.col("best.less")).alias("form_n")), "spelling_forms")
    # frequencies grow from form to form, so chains are short; each step doubles what is followed
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "spelling_roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("end"))
        roots = roots.join(further, "root", "left")
        if roots.where("end is not null").isEmpty():
            break
        roots = roots.select("word", F.coalesce("end", "root").alias("root"))
    return (forms.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
