"""Chat formatting: a finite-state machine over roles and a declarative template.

Conversations are streamed turn by turn from sorted partitions, so a
conversation may have any number of turns.  Formatting emits segments of text,
each flagged for the training loss; reading parses them back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class Template:
    """Markers around a turn, roles that are learned, allowed role changes and strings to escape.

    A turn is ``turn`` role ``text`` text ``end``.  ``reserved`` strings are
    control strings of other templates, escaped inside texts as well.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>")
    follows: dict[str | None, frozenset[str]] = field(default_factory=lambda: {
        None: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def controls(self) -> re.Pattern:
        known = {self.turn.strip(), self.text.strip(), self.end.strip(), *self.reserved}
        return re.compile("|".join(re.escape(x) for x in sorted(known, key=len, reverse=True)))


def escape(text: str, controls: re.Pattern) -> str:
    """Double every backslash and put one behind the first character of each control string."""
    return controls.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(\\?)", r"\1", text)


SEGMENTS = "conv_id long, turn_no long, segment_no int, segment string, loss boolean, valid boolean"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind.type) for column, kind in zip(zip(*rows), schema)], schema=schema)


_SEGMENT_SCHEMA = pa.schema([("conv_id", pa.int64()), ("turn_no", pa.int64()), ("segment_no", pa.int32()),
                             ("segment", pa.string()), ("loss", pa.bool_()), ("valid", pa.bool_())])


def _segments(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    controls, now, state, turn_no = template.controls(), ..., None, 0
    for batch in batches:
        out = []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv != now:
                now, state, turn_no = conv, None, 0
            valid = role in template.follows.get(state, ())
            learned = role in template.learned
            opening = template.turn + escape(role, controls) + template.text
            out += [(conv, turn_no, 0, opening, False, valid),
                    (conv, turn_no, 1, escape(text, controls), learned, valid),
                    (conv, turn_no, 2, template.end, False, valid)]
            state, turn_no = role, turn_no + 1
        if out:
            yield _batch(out, _SEGMENT_SCHEMA)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations as segments: conv_id, turn_no, segment_no, segment, loss and valid.

    Segments come in order within a conversation; joined, they are its text.
    ``loss`` marks what a model learns to write, the texts of learned roles.
    ``valid`` is false for a turn whose role may not follow the one before.

    Rows go by turn, null last, and equal turns by role and text.  A null role or text counts as
    empty, rows with a null conv_id form one conversation, and repeated rows are
    repeated turns.  An empty table has no segments; other columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
            .select("conv_id", "role", "text").mapInArrow(lambda x: _segments(x, template), SEGMENTS))


@dataclass
class _Digest:
    """Running digests of one conversation as it is read back."""

    conv_id: int | None
    turns: int = 0
    chars: int = 0
    loss_chars: int = 0
    valid: bool = True
    all_text: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    loss_text: "hashlib._Hash" = field(default_factory=hashlib.sha256)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all_text.hexdigest(), self.loss_chars, self.loss_text.hexdigest(),
                self.chars, self.valid)


_DIGEST_SCHEMA = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                            ("valid", pa.bool_())])


def _read_back(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    parse = re.compile(f"{re.escape(template.turn)}(.*?){re.escape(template.text)}(.*?){re.escape(template.end)}", re.S)
    now, pending = None, ""
    for batch in batches:
        done = []
        for conv, segment, loss, valid in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss", "valid"))):
            if now is None or conv != now.conv_id:
                done += [now.row()] if now else []
                now, pending = _Digest(conv), ""
            now.chars += len(segment)
            now.valid &= valid
            pending += segment
            if loss:
                learned = unescape(segment)
                now.loss_chars += len(learned)
                now.loss_text.update(learned.encode())
            if segment == template.end:
                role, text = parse.fullmatch(pending).groups()
                now.all_text.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                now.turns, pending = now.turns + 1, ""
        if done:
            yield _batch(done, _DIGEST_SCHEMA)
    if now:
        yield _batch([now.row()], _DIGEST_SCHEMA)


def digest_formatted(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted conversations and digest what they say.

    Takes the rows of ``format_conversations`` in their order.  Returns conv_id,
    n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars and
    loss_sha256 (the text under the loss mask), formatted_chars, and valid, which
    is false if any turn is out of order.
    """
    return segments.mapInArrow(lambda x: _read_back(x, template),
                               "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                               "formatted_chars long, valid boolean")
