"""Chat formatting with a loss mask.

A template declares how turns are marked, which role may follow which, and whose
text is learned. A finite-state machine over the roles walks through each
conversation. It marks turns that come out of order and emits every turn as text
segments, each with its loss flag. Joined, the segments are the formatted text.

Texts and roles may contain strings that look like markers. They get a backslash
after the ``<``, which reading takes out again, so nothing in a text can open or
close a turn and every text comes back unchanged.

Turns are streamed in order and never gathered, so a conversation may be of any length.
They go by turn number, those without one last; turns with equal numbers go by role
and text, and repeated rows are all kept. A NULL text or role is empty. A turn out of
order is formatted like any other, with ``in_order`` false. Other columns are ignored.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


SEGMENT = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("in_order", pa.bool_()),
                   ("segments", pa.list_(SEGMENT))])
TURNS_DDL = ("conv_id long, position long, in_order boolean, "
             "segments array<struct<text: string, loss: boolean>>")
DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long, in_order boolean")


def format_turns(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, position, in_order, segments): each turn as segments of formatted text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), START, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    current, state, position = conv_id, START, 0
                role = role or ""
                rows.append({
                    "conv_id": conv_id, "position": position,
                    "in_order": role in template.follows.get(state, ()),
                    "segments": [
                        {"text": template.turn + escape(role) + template.text, "loss": False},
                        {"text": escape(text or ""), "loss": role in template.learned},
                        {"text": template.end, "loss": False}]})
                state, position = role, position + 1
            yield pa.RecordBatch.from_pylist(rows, schema=TURNS)

    ordered = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(run, TURNS_DDL)


def read_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of every conversation, taken from its formatted text alone.

    ``turns_sha256`` is over role, line end, text, line end of each turn, and
    ``loss_sha256`` over all text under the loss mask, both as they were before escaping.
    """
    shape = re.compile(re.escape(template.turn) + "(.*?)" + re.escape(template.text) + "(.*)"
                       + re.escape(template.end), re.DOTALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in DIGEST.split(", ")]
        current, seen = object(), None

        def result(done: list) -> dict:
            conv_id, n, turns_hash, chars, loss_hash, formatted, in_order = done
            return dict(zip(names, (conv_id, n, turns_hash.hexdigest(), chars,
                                    loss_hash.hexdigest(), formatted, in_order)))

        for batch in batches:
            rows = []
            for conv_id, in_order, segments in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    if seen:
                        rows.append(result(seen))
                    current = conv_id
                    seen = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                formatted = "".join(s["text"] for s in segments)
                role, text = map(unescape, shape.fullmatch(formatted).groups())
                loss = unescape("".join(s["text"] for s in segments if s["loss"]))
                seen[1] += 1
                seen[2].update(f"{role}\n{text}\n".encode())
                seen[3] += len(loss)
                seen[4].update(loss.encode())
                seen[5] += len(formatted)
                seen[6] &= in_order
            yield pa.RecordBatch.from_pylist(rows, schema=DIGESTS)
        if seen:
            yield pa.RecordBatch.from_pylist([result(seen)], schema=DIGESTS)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "in_order", "segments").mapInArrow(run, DIGEST)


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                     ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                     ("in_order", pa.bool_())])
