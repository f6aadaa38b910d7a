"""Chat formatting with a finite-state machine over roles.

A template states what stands around a turn, which roles may follow each other, and whose
texts a model is to learn. The formatter walks through each conversation once, checks the
order of turns, and emits segments: pieces of the training text, each with a loss flag.
Conversations are sorted by Spark and read as a stream, so memory does not depend on the
length of a conversation."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are written. ``before`` holds ``{role}``. Both marks begin with ``<|``, which
    an escaped text never contains."""

    before: str = "<|im_start|>{role}\n"
    after: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })


CHATML = Template()


def escape(text: str) -> str:
    """Puts a backslash between ``<`` and ``|``, one more where some stand already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def segments(turns: Iterable[tuple], template: Template) -> Iterator[tuple]:
    """(conversation, segment number, text, loss, in order) for turns sorted by conversation.

    ``in order`` is false for a turn whose role may not follow the one before it."""
    current, state, n = object(), START, 0
    for conversation, role, text in turns:
        if conversation != current:
            current, state, n = conversation, START, 0
        allowed = role in template.follows.get(state, ())
        state = role
        for piece, loss in ((template.before.format(role=_escape_role(role)), False),
                            (escape(text), role in template.learned), (template.after, False)):
            yield conversation, n, piece, loss, allowed
            n += 1


SEGMENTS = pa.schema([("conv_id", pa.int64()), ("segment", pa.int32()), ("text", pa.string()), ("loss", pa.bool_()),
                      ("in_order", pa.bool_())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                     ("valid_order", pa.bool_())])


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def format_conversations(conversations: DataFrame, template: Template = CHATML, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The segments of every conversation, in order within its partition.

    Turns are sorted by turn, role and text, so ties and repeated rows have a fixed order; a
    null turn comes first, and a null role or text is empty. Turns out of order are written
    like the others and marked. Very long texts are one segment each, and an empty table gives
    an empty result. Columns other than those named are not read."""
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = conversations.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                                 empty(role_col).alias("role"), empty(text_col).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(lambda batches: _batched(segments(_rows(batches), template), SEGMENTS),
                              from_arrow_schema(SEGMENTS))


def _read_back(rows: Iterable[tuple], template: Template) -> Iterator[tuple]:
    """Digests of each conversation, from its formatted segments alone."""
    head, tail = template.before.split("{role}")
    current = turns = None
    for conversation, number, text, loss, in_order in rows:
        if number == 0:
            if turns is not None:
                yield current, n, turns.hexdigest(), learned_chars, learned.hexdigest(), chars, valid
            current, turns, learned = conversation, hashlib.sha256(), hashlib.sha256()
            n, chars, learned_chars, valid = 0, 0, 0, True
        chars += len(text)
        valid &= in_order
        if number % 3 == 0:
            turns.update((_unescape_role(text[len(head):len(text) - len(tail)]) + "\n").encode())
            n += 1
        elif number % 3 == 1:
            turns.update((unescape(text) + "\n").encode())
        if loss:
            plain = unescape(text)
            learned.update(plain.encode())
            learned_chars += len(plain)
    if turns is not None:
        yield current, n, turns.hexdigest(), learned_chars, learned.hexdigest(), chars, valid


def conversation_digests(formatted: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation, read back from what :func:`format_conversations` returns:
    turns and their digest, characters and digest of the learned text, and the whole length."""
    return formatted.mapInArrow(lambda batches: _batched(_read_back(_rows(batches), template), DIGESTS),
                                from_arrow_schema(DIGESTS))
