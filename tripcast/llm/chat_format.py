"""Chat formatting with turn spans found by rendering successive prefixes.

A template is any function from a list of turns to a string. It is treated as a black
box: the conversation is rendered one turn longer each time, and what a longer rendering
adds to the shorter one is the new turn's span. If a longer rendering changes what was
there before, the template rewrites history; its texts are then located one by one in
the full rendering.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Control strings of common chat formats; inside texts they are escaped by a backslash.
CONTROL = re.compile(r"\\*(?:<\|[A-Za-z0-9_]+\|>|</?s>|\[/?INST\]|<</?SYS>>)")
ESCAPED = re.compile(r"\\(\\*(?:<\|[A-Za-z0-9_]+\|>|</?s>|\[/?INST\]|<</?SYS>>))")
TURN = re.compile(r"(?<!\\)<\|im_start\|>([^\n]*)\n(.*?)\n<\|im_end\|>\n", re.DOTALL)
# A private-use character that stands for a text while its place is looked for.
PLACEHOLDER = "\uf8ff"


def escape(text: str) -> str:
    """Put one more backslash before every control string."""
    return CONTROL.sub(lambda m: "\\" + m.group(), text)


def unescape(text: str) -> str:
    """Undo escape."""
    return ESCAPED.sub(lambda m: m.group(1), text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: role and text of each turn between start and end marks."""
    return "".join(f"<|im_start|>{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n{escape(text)}\n<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that marked_turns was given."""
    plain = {"\\\\": "\\", "\\n": "\n"}
    return [(re.sub(r"\\[\\n]", lambda m: plain[m.group()], unescape(role)), unescape(text)) for role, text in TURN.findall(formatted)]


@dataclass
class Rendered:
    """A rendering, the character range of each turn and of its text, and whether history changed.

    A range is None where the template left the turn or its text out.
    """

    text: str
    turns: list[tuple[int, int] | None]
    texts: list[tuple[int, int] | None]
    rewrites_history: bool


def render(template: Template, turns: list[Turn]) -> Rendered:
    """Render a conversation and locate every turn in the output."""
    before, spans, texts = "", [], []
    for k, (role, _) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(before):
            return _located_one_by_one(template, turns)
        spans.append((len(before), len(now)))
        probe = template([*turns[:k], (role, PLACEHOLDER)])
        head = probe.find(PLACEHOLDER, len(before))
        texts.append((head, len(now) - (len(probe) - head - 1)) if head >= 0 else None)
        before = now
    return Rendered(before, spans, texts, False)


def _located_one_by_one(template: Template, turns: list[Turn]) -> Rendered:
    whole = template(turns)
    texts: list[tuple[int, int] | None] = []
    for k, (role, _) in enumerate(turns):
        probe = template([*turns[:k], (role, PLACEHOLDER), *turns[k + 1:]])
        earlier = sum(text.count(PLACEHOLDER) for _, text in turns[:k])
        head = -1
        for _ in range(earlier + 1):
            head = probe.find(PLACEHOLDER, head + 1)
        texts.append((head, len(whole) - (len(probe) - head - 1)) if head >= 0 else None)
    return Rendered(whole, [None] * len(turns), texts, True)


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation: conv_id, formatted, turns and rewrites_history.

    ``conversations`` has conv_id, turn, role and text. Turns are put in order of turn
    (null first; ties by role and text); null roles and texts count as empty. ``turns``
    has role, start, end, text_start and text_end of each turn in ``formatted``, counted
    in code points; all assistant texts together are what a loss is taken on.
    Rendering prefixes takes time quadratic in the number of turns of a conversation.
    """
    grouped = (conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text_start", pa.int64()), ("text_end", pa.int64())]))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for turns in batch.column("t").to_pylist():
                pairs = [(t["role"], t["text"]) for t in turns]
                r = render(template, pairs)
                places = [{"role": role, "start": (a or (None, None))[0], "end": (a or (None, None))[1], "text_start": (b or (None, None))[0], "text_end": (b or (None, None))[1]}
                          for (role, _), a, b in zip(pairs, r.turns, r.texts)]
                out.append((r.text, places, r.rewrites_history))
            texts, places, rewrites = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(places, span), pa.array(rewrites, pa.bool_())],
                                             names=["conv_id", "formatted", "turns", "rewrites_history"])

    return grouped.mapInArrow(formatted, f"conv_id {kind}, formatted string, turns array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>, rewrites_history boolean")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what the default template's output says when it is read back.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; the loss
    columns cover the assistant texts under their recorded ranges, without escapes.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("turns").to_pylist()):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                loss = "".join(unescape(text[s["text_start"]:s["text_end"]]) for s in spans if s["role"] == "assistant")
                rows.append((len(turns), hashlib.sha256(said.encode("utf-8", "surrogatepass")).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode("utf-8", "surrogatepass")).hexdigest(), len(text)))
            n, said, chars, loss, size = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(n, pa.int64()), pa.array(said, pa.string()), pa.array(chars, pa.int64()),
                                              pa.array(loss, pa.string()), pa.array(size, pa.int64())],
                                             names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "turns").mapInArrow(
        digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
