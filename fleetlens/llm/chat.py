"""Conversations as training text: turns with typed parts, control marks and a loss mask.

A formatted conversation is the concatenation of its segments, one for each turn:

    <|im_start|>ROLE, line feed, BODY<|im_end|>, line feed

The body holds the turn's parts in order. Text stands as it is, except that control marks in
it are escaped, so nobody can open or close a turn from inside one. An image, a sound or a
document stands as a numbered placeholder such as <|image_1|>; the attachment list says what it
refers to and how many tokens the model will see in its place.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Parts of a turn, for callers that have more than text.
PARTS_DDL = "array<struct<kind string, text string, ref string, width int, height int, seconds double, pages int>>"
_ATTACHMENT = pa.struct([("number", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("n_tokens", pa.int64())])
_SEGMENT = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Text without the two characters that open a control mark; `unescape` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


class PartVisitor:
    """Flattens the parts of a conversation's turns, numbering attachments through all of it.

    Token counts: an image has one for each square of `patch` pixels begun, a sound
    `per_second` for each second, a document `per_page` for each page; at least one each.
    """

    def __init__(self, patch: int = 28, per_second: float = 25, per_page: int = 1024):
        self.patch, self.per_second, self.per_page = patch, per_second, per_page
        self.numbers = 0
        self.attachments: list[dict] = []

    def visit(self, part: Mapping[str, Any]) -> str:
        return getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: Mapping[str, Any]) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: Mapping[str, Any]) -> str:
        across, down = (math.ceil((part[side] or 0) / self.patch) for side in ("width", "height"))
        return self.attach(part, across * down)

    def visit_audio(self, part: Mapping[str, Any]) -> str:
        return self.attach(part, math.ceil((part["seconds"] or 0) * self.per_second))

    def visit_document(self, part: Mapping[str, Any]) -> str:
        return self.attach(part, (part["pages"] or 0) * self.per_page)

    def visit_unknown(self, part: Mapping[str, Any]) -> str:
        raise ValueError(f"unknown kind of content part: {part['kind']}")

    def attach(self, part: Mapping[str, Any], tokens: int) -> str:
        self.numbers += 1
        self.attachments.append({"number": self.numbers, "kind": part["kind"], "ref": part["ref"],
                                 "n_tokens": max(1, tokens)})
        return f"<|{part['kind']}_{self.numbers}|>"

    def take_attachments(self) -> list[dict]:
        taken, self.attachments = self.attachments, []
        return taken


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """The segment of every turn, with its place in the conversation and what the loss covers.

    `turns` has conv_id, turn, role and text, and may have `parts` (see PARTS_DDL), which then
    stands in place of text. Returns, for each row, conv_id, turn, segment, start (characters of
    the conversation before it), loss_start and loss_end (place of the body in the segment if
    the turn's role is `loss_role`, else null) and attachments. Rows of a conversation follow
    each other in order of turn, null first; rows with the same turn are ordered by role and
    text, and repeated rows stay. Null texts and roles count as empty.

    A conversation is formatted by one task, a few turns at a time, so its length needs no memory.
    """
    has_parts = "parts" in turns.columns
    parts = F.col("parts") if has_parts else F.lit(None)
    rows = (turns.select("conv_id", "turn", "role", "text", parts.cast(PARTS_DDL).alias("parts"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, visitor, place = object(), PartVisitor(), 0
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("segment", "start", "loss_start", "loss_end", "attachments")}
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    current, visitor, place = row["conv_id"], PartVisitor(), 0
                content = row["parts"] if row["parts"] is not None else [{"kind": "text", "text": row["text"]}]
                head = f"{START}{_escape_role(row['role'] or '')}\n"
                body = "".join(map(visitor.visit, content))
                segment = f"{head}{body}{END}\n"
                under_loss = row["role"] == loss_role
                out["segment"].append(segment)
                out["start"].append(place)
                out["loss_start"].append(len(head) if under_loss else None)
                out["loss_end"].append(len(head) + len(body) if under_loss else None)
                out["attachments"].append(visitor.take_attachments())
                place += len(segment)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(out["segment"], pa.string()),
                 pa.array(out["start"], pa.int64()), pa.array(out["loss_start"], pa.int64()),
                 pa.array(out["loss_end"], pa.int64()), pa.array(out["attachments"], pa.list_(_ATTACHMENT))],
                ["conv_id", "turn", *out])

    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return rows.mapInArrow(run, (
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, segment string, start long, loss_start long, loss_end long, "
        "attachments array<struct<number int, kind string, ref string, n_tokens long>>"))


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_segment(segment: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    found = _SEGMENT.fullmatch(segment)
    if not found:
        raise ValueError("not a formatted turn")
    return _unescape_role(found[1]), unescape(found[2])


class _Summary:
    """Digests of one conversation, fed with its segments in order."""

    def __init__(self, conv_id: Any):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, loss_start: int | None, loss_end: int | None) -> None:
        role, text = read_segment(segment)
        self.turns.update(f"{role}\n{text}\n".encode())
        self.n_turns += 1
        self.formatted_chars += len(segment)
        if loss_start is not None:
            learned = unescape(segment[loss_start:loss_end])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars)


def summarize_chats(segments: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation says, read back from its segments.

    `segments` is the result of `format_chats` with its rows still in order. Returns a row for
    each conversation: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 (of the text under the loss) and formatted_chars.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch_of(rows: Iterable[_Summary], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*(s.row() for s in rows))
        return pa.RecordBatch.from_arrays([pa.array(c, t or kind) for c, t in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = kind = None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, *rest in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss_start", "loss_end"))):
                if current is None or conv_id != current.conv_id:
                    done += [current] if current else []
                    current = _Summary(conv_id)
                current.add(*rest)
            if done:
                yield batch_of(done, kind)
        if current:
            yield batch_of([current], kind)

    kind = segments.schema["conv_id"].dataType.simpleString()
    return segments.select("conv_id", "segment", "loss_start", "loss_end").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
