"""Document fingerprints from spot signatures.

Common function words are anchors. Each anchor together with the next content words
after it forms one signature, so menus, tables and other text without running prose
hardly count. A fingerprint is the set of a text's signatures.
"""

from __future__ import annotations

import math
from base64 import b64decode, b64encode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tripcast.llm.common import lower_words
from tripcast.llm.set_sketch import mix

# Frequent function words of English, German, French and Spanish.
ANCHORS = """a an and are as at be but by can do for from had has have he in is it not of on or that the they this to was were
will with auf aus das dem den der des die ein eine er es für im in ist mit nicht sich sie und von war zu au aux avec ce dans
de des du elle en est et il la le les mais ne pas pour que qui se sur un une al como con del el en es la las lo los no para
por se su una y""".split()
CHAIN_WORDS = 3

_ANCHOR_CODES = np.unique(np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in ANCHORS], np.uint64))
_ODD = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63], np.uint64)


def signatures(text: str | None) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a text; never empty.

    A text in which no anchor is followed by three content words has a single signature
    made from all of its words, or from its characters if it has no words.
    """
    words = lower_words(text)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    anchor = _ANCHOR_CODES[np.minimum(np.searchsorted(_ANCHOR_CODES, codes), len(_ANCHOR_CODES) - 1)] == codes
    content = codes[~anchor]
    # how many content words precede an anchor is where its chain starts among them
    start = np.cumsum(~anchor)[anchor]
    whole = start + CHAIN_WORDS <= len(content)
    start, found = start[whole], codes[anchor][whole] * _ODD[0]
    if not len(found):
        rest = b" ".join(words) or (text or "").encode("utf-8", "surrogatepass")
        return np.array([xxhash.xxh3_64_intdigest(rest) >> 32], np.uint32)
    for k in range(CHAIN_WORDS):
        found = found + content[start + k] * _ODD[k + 1]
    return np.unique((mix(found) >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, at_least: float) -> float:
    """Jaccard similarity of two signature sets; 0 where it is below at_least.

    Sets are partitioned by length so that those two or more partitions apart cannot
    reach at_least; they, and pairs whose lengths alone rule it out, are not compared.
    """
    small, large = sorted((len(a), len(b)))
    if at_least > 0:
        width = -math.log(at_least) or 1e-9
        if int(math.log(large) / width) - int(math.log(small) / width) > 1 or small < at_least * large:
            return 0.0
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    found = common / (small + large - common)
    return found if found >= at_least else 0.0


def as_text(found: np.ndarray) -> str:
    return b64encode(found.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), "<u4")


def fingerprint_texts(rows: DataFrame, keep: list[str], texts: dict[str, str], compare: dict[str, tuple[str, str]], at_least: float = 0.05) -> DataFrame:
    """Fingerprints of several text columns and the likeness of pairs of them.

    ``texts`` maps result columns to text columns, ``compare`` maps result columns to
    pairs of text columns. A fingerprint is the sorted signature set in Base64; equal
    texts have equal fingerprints, and null counts as the empty text. Other columns than
    ``keep`` are left out.
    """
    used = list(dict.fromkeys([*texts.values(), *(c for pair in compare.values() for c in pair)]))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a text often returns in the next row, as the neighbour of the one before
        known = lru_cache(maxsize=8)(signatures)
        for batch in batches:
            prints: dict[str, list[str]] = {name: [] for name in texts}
            alike: dict[str, list[float]] = {name: [] for name in compare}
            for row in zip(*(batch.column(f"_text_{i}").to_pylist() for i in range(len(used)))):
                found = {c: known(text or "") for c, text in zip(used, row)}
                for name, column in texts.items():
                    prints[name].append(as_text(found[column]))
                for name, (a, b) in compare.items():
                    alike[name].append(likeness(found[a], found[b], at_least))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *(pa.array(v, pa.string()) for v in prints.values()), *(pa.array(v, pa.float64()) for v in alike.values())],
                names=[*keep, *texts, *compare])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in (rows.schema[c] for c in keep)]
    fields += [f"`{name}` string" for name in texts] + [f"`{name}` double" for name in compare]
    return (rows.select(*keep, *[rows[c].alias(f"_text_{i}") for i, c in enumerate(used)])
            .mapInArrow(fingerprints, ", ".join(fields)))
