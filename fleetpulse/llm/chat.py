r"""Training texts from conversations, by a declarative template.

A template gives each role an opening and a closing string and says whether its
text counts for the loss. A finite-state machine over the roles checks the order
of turns. Strings of the template inside a turn's text are escaped: ``\`` becomes
``\\`` and the n-th control string ``\n;``, so a text can't pose as a turn, and
the conversation can be read back exactly.

A training text is kept as rows of segments in order. Conversations are written and
read as streams of them, so no task holds more of one than a few turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import partitions


@dataclass(frozen=True)
class Turn:
    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """How turns are written, and which role may follow in which state.

    Control strings may hold ``[`` and ``<`` only as their first character, so
    no text can complete one together with its neighbour. ``other`` writes turns
    of roles that the template doesn't know, with the role in its own line.
    """

    turns: dict[str, Turn]
    other: Turn
    follows: dict[str, dict[str, str]]
    start: str = "start"
    controls: list[str] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "controls", [x for t in (*self.turns.values(), self.other) for x in (t.opening, t.closing)])


INSTRUCTION_TEMPLATE = Template(
    turns={"system": Turn("[SYS]", "[/SYS]"), "user": Turn("[INST]", "[/INST]"), "assistant": Turn("<s>", "</s>", loss=True)},
    other=Turn("[TURN]", "[/TURN]"),
    follows={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
)

_SEGMENTS = {"segment": pa.int64(), "text": pa.string(), "loss": pa.bool_(), "in_order": pa.bool_()}
_TURNS = {"turn": pa.int64(), "role": pa.string(), "text": pa.string(), "loss_text": pa.string(), "formatted_chars": pa.int64()}
_DIGESTS = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
_SQL = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean"}
#: Rows read at once, and rows and characters written at once.
_READ_ROWS = 100
_WRITTEN_ROWS = 2000
_WRITTEN_CHARS = 8 << 20


class Writer:
    """Writes and reads texts of one template."""

    def __init__(self, template: Template):
        self.template = template
        self.number = {c: k for k, c in enumerate(template.controls)}
        self.written = [*template.controls, "\n"]  # a line feed ends an unknown role
        any_control = "|".join(map(re.escape, sorted(template.controls, key=len, reverse=True)))
        self.special = re.compile(rf"\\|{any_control}")
        self.control = re.compile(any_control)
        self.by_opening = {t.opening: (role, t) for role, t in template.turns.items()} | {template.other.opening: (None, template.other)}

    def escape(self, text: str) -> str:
        return self.special.sub(lambda m: "\\\\" if m[0] == "\\" else f"\\{self.number[m[0]]};", text)

    def escape_role(self, role: str) -> str:
        return self.escape(role).replace("\n", f"\\{len(self.number)};")

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(?:\\|(\d+);)", lambda m: self.written[int(m[1])] if m[1] else "\\", text)

    def segments(self, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[int, str, bool, bool]]:
        """Pieces of the formatted text: number, text, loss flag, and whether all turns so far may come where they stand."""
        state, number = self.template.start, 0
        for role, text in turns:
            state = self.template.follows.get(state, {}).get(role)
            turn = self.template.turns.get(role, self.template.other)
            name = f"{self.escape_role(role)}\n" if turn is self.template.other else ""
            for piece, loss in ((turn.opening + name, False), (self.escape(text), turn.loss), (turn.closing, False)):
                yield number, piece, loss, state is not None
                number += 1

    def read(self, segments: Iterator[tuple[int, str, bool]]) -> Iterator[tuple[str, str, str, int]]:
        """Role, text, loss text and formatted length of each turn of a formatted text."""
        held, loss, controls = [], [], 0
        for expected, (number, piece, counts) in enumerate(segments):
            if number != expected:
                raise ValueError("segments of a conversation are missing or out of order")
            held.append(piece)
            if counts:
                loss.append(self.unescape(piece))
            controls += len(self.control.findall(piece))
            if controls == 2:
                text = "".join(held)
                opening, closing = self.control.finditer(text)
                role, _ = self.by_opening[opening[0]]
                body = text[opening.end() : closing.start()]
                if role is None:
                    role, body = body.split("\n", 1)
                    role = self.unescape(role)
                yield role, self.unescape(body), "".join(loss), len(text)
                held, loss, controls = [], [], 0
        if held:
            raise ValueError("a conversation ends within a turn")


def _by_conversation(rows: DataFrame, each: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, pa.DataType]) -> DataFrame:
    """``each`` of the rows of every conversation, as streams; the rows of one stand together, conv_id first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def given() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = pa.schema({"conv_id": batch.schema.field("conv_id").type} | columns)
                for k in range(0, batch.num_rows, _READ_ROWS):
                    yield from zip(*(c.to_pylist() for c in batch.slice(k, _READ_ROWS).columns), strict=True)

        def packed(made: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made, strict=True), schema, strict=True)], schema=schema)

        made, chars = [], 0
        for conv_id, own in groupby(given(), itemgetter(0)):
            for row in each(r[1:] for r in own):
                made.append((conv_id, *row))
                chars += sum(len(x) for x in row if isinstance(x, str))
                if len(made) == _WRITTEN_ROWS or chars > _WRITTEN_CHARS:
                    yield packed(made)
                    made, chars = [], 0
        if made:
            yield packed(made)

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"conv_id {kind}", *(f"{name} {_SQL[t]}" for name, t in columns.items())]))


def format_conversations(rows: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """The training text of each conversation, in segments.

    ``rows`` has conv_id, turn, role and text; other columns are not read.
    Returns conv_id, segment (number from 0, three for each turn), text, loss
    (whether it counts for the loss) and in_order (false from the first turn out of
    order on; such a conversation is still formatted). The segments of a conversation
    stand together and in order. Null roles and texts count as empty, a null turn
    comes first, and turns of one number go by role and text. Rows without conv_id form
    one conversation.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.repartition(partitions(rows.sparkSession), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    writer = Writer(template)
    return _by_conversation(ordered, lambda own: writer.segments((role, text) for _, role, text in own), _SEGMENTS)


def read_conversations(formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Turns read back from segments that stand as ``format_conversations`` returns them; others raise an error.

    Returns conv_id, turn (position from 0), role, text, loss_text (what of it
    counts for the loss) and formatted_chars.
    """
    writer = Writer(template)

    def turns(own: Iterator[tuple]) -> Iterator[tuple]:
        return ((k, *turn) for k, turn in enumerate(writer.read(own)))

    return _by_conversation(formatted.select("conv_id", "segment", "text", "loss"), turns, _TURNS)


def digest_conversations(formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row for each conversation, with digests of what ``read_conversations`` reads.

    Returns conv_id, n_turns, turns_sha256 (of each role and text, a line feed after
    both), loss_chars, loss_sha256 and formatted_chars.
    """
    writer = Writer(template)

    def digest(own: Iterator[tuple]) -> Iterator[tuple]:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for role, text, loss_text, chars in writer.read(own):
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(loss_text.encode())
            n_turns, loss_chars, formatted_chars = n_turns + 1, loss_chars + len(loss_text), formatted_chars + chars
        yield n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    return _by_conversation(formatted.select("conv_id", "segment", "text", "loss"), digest, _DIGESTS)
