"""Formatting conversations as training text with a loss flag for every segment.

A template declares what stands around each role's text, which role may
follow which, and whose text is learned. Control strings that occur inside a
text are escaped, so the formatted text can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings and turn order of a chat format.

    ``around`` gives the strings before and after each role's text. Turns of
    any other role stand between ``other[0]`` and ``other[2]``, with the
    role's name before ``other[1]``. ``follows`` is the table of a state
    machine over roles, beginning at ``START``. The first character of a
    control string may not occur inside any of them, which keeps escaping
    reversible.
    """

    around: Mapping[str, tuple[str, str]]
    follows: Mapping[str, tuple[str, ...]]
    learned: tuple[str, ...] = ("assistant",)
    other: tuple[str, str, str] = ("[TURN]", "[TEXT]", "[/TURN]")
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        controls = tuple(dict.fromkeys([*(c for pair in self.around.values() for c in pair), *self.other]))
        starts = {c[:1] for c in controls}
        if "" in starts or "\\" in starts or any(s in c[1:] for s in starts for c in controls):
            raise ValueError("the first character of a control string occurs inside one")
        if len({before for before, _ in self.around.values()} | {self.other[0]}) <= len(self.around):
            raise ValueError("two roles begin alike")
        object.__setattr__(self, "controls", controls)

    @cached_property
    def _plain(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile("|".join(rf"({re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in self.controls))

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.controls)) + ")")

    def escape(self, text: str) -> str:
        """Put one more backslash after the first character of each control string."""
        return self._plain.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][:-1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as (text, learned) segments."""
        if role in self.around:
            before, after = self.around[role]
        else:
            before, after = f"{self.other[0]}{self.escape(role)}{self.other[1]}", self.other[2]
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The (role, text) turns of a formatted text."""
        roles = {before: role for role, (before, _) in self.around.items()}
        parts = iter(self._control.split(formatted)[1:])
        for control in parts:
            body = self.unescape(next(parts))
            if control == self.other[0]:
                role, _, body = body, next(parts), self.unescape(next(parts))
            else:
                role = roles[control]
            next(parts), next(parts)
            yield role, body


INSTRUCTIONS = ChatTemplate(
    around={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)

_SEGMENT = T.StructType([T.StructField("text", T.StringType()), T.StructField("learned", T.BooleanType())])


def format_conversations(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row per turn: ``conv_id, turn, in_order, segments``.

    ``segments`` holds the formatted text in pieces with their loss flags, and
    ``in_order`` tells whether the role may follow the one before it. Rows of
    a conversation stand together, by turn; equal turn numbers are ordered by
    role and text, so repeated rows all stay. NULL roles and texts count as
    empty, and rows without a conversation id form one conversation. Other
    columns are ignored. Rows stream through their task one by one, so a
    conversation may be of any length.
    """
    rows = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    schema = T.StructType([rows.schema["conv_id"], rows.schema["turn"], T.StructField("in_order", T.BooleanType()), T.StructField("segments", T.ArrayType(_SEGMENT))])
    kind = pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())]))

    def run(batches):
        conversation, state = object(), START
        for batch in batches:
            in_order, segments = [], []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != conversation:
                    conversation, state = conv_id, START
                in_order.append(role in template.follows.get(state, ()))
                state = role
                segments.append([{"text": part, "learned": learned} for part, learned in template.segments(role, text)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(in_order, pa.bool_()), pa.array(segments, kind)], schema.names
            )

    return rows.mapInArrow(run, schema)


class _Digest:
    """What has been read back of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.learned = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.in_order = True

    def add(self, segments: list[dict], in_order: bool, template: ChatTemplate) -> None:
        formatted = "".join(s["text"] for s in segments)
        self.formatted_chars += len(formatted)
        self.in_order &= in_order
        for role, text in template.read(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        for text in (template.unescape(s["text"]) for s in segments if s["learned"]):
            self.loss_chars += len(text)
            self.learned.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.formatted_chars, self.in_order)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Per conversation, what its formatted text gives when read back.

    Turns and learned text are digested as they stream by, right after
    ``format_conversations`` in the same tasks.
    """
    formatted = format_conversations(conversations, template)
    schema = T.StructType(
        [
            formatted.schema["conv_id"],
            T.StructField("n_turns", T.LongType()),
            T.StructField("turns_sha256", T.StringType()),
            T.StructField("loss_chars", T.LongType()),
            T.StructField("loss_sha256", T.StringType()),
            T.StructField("formatted_chars", T.LongType()),
            T.StructField("in_order", T.BooleanType()),
        ]
    )

    def run(batches):
        current, kinds = None, None
        for batch in batches:
            kinds = kinds or [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            done = []
            for conv_id, in_order, segments in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "in_order", "segments")), strict=True):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(segments, in_order, template)
            yield _record_batch(done, schema.names, kinds)
        if current:
            yield _record_batch([current.row()], schema.names, kinds)

    return formatted.mapInArrow(run, schema)


def _record_batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], names)
