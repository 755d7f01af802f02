"""Rebuild conversations from an event log and render them for training, with a loss mask.

Each event has a ``conv_id``, a sequence number ``seq``, the ``turn`` and ``message_id`` of its target
message, an optional ``role`` and ``text``, and one of these ``kind`` values:

==============  =====================================================================================
``message``     starts the message with the given text
``delta``       appends the text to the message
``edit``        replaces the message's text
``regenerate``  discards all earlier messages in the turn and starts this one with the given text
``delete``      discards the message
==============  =====================================================================================

A message is rendered as ``<turn>role<text>text</turn>`` followed by a newline. To prevent delimiter
injection, backslashes in roles and texts are doubled and delimiters are backslash-escaped (``<\\/turn>``).
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ESCAPE_PATTERN = re.compile(r"\\|(?<=<)(?:t(?=urn>|ext>)|/(?=turn>))")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_CHARS_PER_BATCH = 2**22


class Event(NamedTuple):
    """An event log row with its derived ``segment``. Fields are declared in sort key order."""

    conv_id: Any
    segment: int | None
    turn: int | None
    seq: int | None
    message_id: Any
    kind: str | None
    role: str | None
    text: str | None


@dataclass
class Message:
    """The current state of a message during event replay."""

    role: str = ""
    pieces: list[str] = field(default_factory=list)


def escape(text: str) -> str:
    """Escape backslashes and chat template delimiters."""
    return _ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation, or one part of it, into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def replay_turn_events(events: Iterable[Event]) -> list[Message]:
    """Replay one turn's sorted events and return the active messages in creation order.

    A discarded message's text is freed immediately, so repeated regenerations do not accumulate text in memory.
    """
    messages: dict[Any, Message] = {}
    active_ids = set()
    for event, _ in groupby(events):
        if event.kind not in ("message", "delta", "edit", "regenerate", "delete"):
            continue
        while event.kind == "regenerate" and active_ids:
            messages[active_ids.pop()].pieces.clear()
        if event.kind == "delete":
            active_ids.discard(event.message_id)
        elif (
            event.kind in ("message", "regenerate") or event.message_id not in messages
        ):
            active_ids.add(event.message_id)
        message = messages.setdefault(event.message_id, Message())
        message.role = event.role or message.role
        if event.message_id not in active_ids:
            message.pieces.clear()
        elif event.kind == "delta":
            message.pieces.append(event.text or "")
        else:
            message.pieces = [event.text or ""]
    return [
        message for message_id, message in messages.items() if message_id in active_ids
    ]


def format_conversations(
    events: DataFrame,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_segment: int = 256,
    chars_per_part: int = 2**20,
) -> DataFrame:
    """Replay each conversation's events and render the final messages in turn order.

    Returns ``conv_id``, ``segment``, ``part``, ``n_turns``, the ``formatted`` text, and ``loss_spans``: the
    zero-based, end-exclusive code point offsets of the message texts from ``trained_roles``. Most
    conversations produce one row. Longer ones are partitioned across tasks by segments of turns and split
    into parts at message boundaries. To reassemble one, order its rows by segment (nulls last) and part.

    Null roles and texts are treated as empty strings, a null turn sorts last, a null ``seq`` sorts first,
    and null is a valid conversation or message ID. Ties on ``seq`` are broken by message ID, kind, role
    and text. Identical events are treated as redeliveries and deduplicated. Events of unknown kinds are
    skipped, as are late deltas and edits to a discarded message. Empty input and conversations without
    messages produce no rows. Extra columns are ignored.
    """
    segment = F.floor(F.col("turn") / turns_per_segment).alias("segment")
    event_log = events.select("conv_id", segment, *Event._fields[2:])
    sort_keys = (
        "conv_id",
        F.asc_nulls_last("segment"),
        F.asc_nulls_last("turn"),
        *Event._fields[3:],
    )
    schema = StructType.fromDDL(
        f"conv_id {event_log.schema[0].dataType.simpleString()}, segment long, part int, n_turns long, formatted string, "
        "loss_spans array<struct<start long, end long>>"
    )
    render_fn = partial(
        _render_partition, trained_roles, chars_per_part, to_arrow_schema(schema)
    )
    return (
        event_log.repartition("conv_id", "segment")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(render_fn, schema)
    )


def _render_partition(
    trained_roles: Collection[str],
    chars_per_part: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    events = (
        event for batch in batches for event in map(Event, *batch.to_pydict().values())
    )
    rows, buffered_chars = [], 0
    for (conv_id, segment), segment_events in groupby(
        events, attrgetter("conv_id", "segment")
    ):
        messages = (
            message
            for _, turn in groupby(segment_events, attrgetter("turn"))
            for message in replay_turn_events(turn)
        )
        for part_index, part in enumerate(
            _render(messages, trained_roles, chars_per_part)
        ):
            rows.append(
                {"conv_id": conv_id, "segment": segment, "part": part_index} | part
            )
            buffered_chars += len(part["formatted"])
            if buffered_chars >= _CHARS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _render(
    messages: Iterable[Message], trained_roles: Collection[str], chars_per_part: int
) -> Iterator[dict]:
    turns, loss_spans, offset = [], [], 0
    for message in messages:
        header = f"<turn>{escape(message.role)}<text>"
        body = escape("".join(message.pieces))
        if message.role in trained_roles:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        turns.append(f"{header}{body}</turn>\n")
        offset += len(turns[-1])
        if offset >= chars_per_part:
            yield {
                "n_turns": len(turns),
                "formatted": "".join(turns),
                "loss_spans": loss_spans,
            }
            turns, loss_spans, offset = [], [], 0
    if turns:
        yield {
            "n_turns": len(turns),
            "formatted": "".join(turns),
            "loss_spans": loss_spans,
        }
