"""Tests for chat formatting. All chat turns are synthetic."""

import random
import tracemalloc
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from buzztape.llm.chat import (
    Event,
    escape,
    replay_turn_events,
    format_conversations,
    parse_turns,
    unescape,
)
from tests.llm.samples import table, with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id string, kind string, role string, text string"
SPECIAL_TOKENS = ["<turn>", "<text>", "</turn>"]


def decode_conversations(spark, events, **options):
    """Format shuffled events and return each conversation's parsed turns, loss span texts and output row count."""
    events_df = with_conflicting_columns(
        table(spark, EVENTS_SCHEMA, random.Random(0).sample(events, len(events))),
        "segment",
        "formatted",
    )
    rows_by_conversation = defaultdict(list)
    for row in format_conversations(events_df, **options).collect():
        rows_by_conversation[row.conv_id].append(row)
    for rows in rows_by_conversation.values():
        rows.sort(key=lambda row: (row.segment is None, row.segment, row.part))
    return {
        conv_id: (
            parse_turns("".join(row.formatted for row in rows)),
            [
                unescape(row.formatted[start:end])
                for row in rows
                for start, end in row.loss_spans
            ],
            len(rows),
        )
        for conv_id, rows in rows_by_conversation.items()
    }


@given(
    st.lists(
        st.sampled_from(
            [*SPECIAL_TOKENS, "\\", "<", "t", "/", "turn>", "\n", "😀", "<\\turn>"]
        )
    ).map("".join)
)
def test_escaping_removes_special_tokens_and_round_trips(text):
    assert not any(token in escape(text) for token in SPECIAL_TOKENS)
    assert unescape(escape(text)) == text
    assert parse_turns(f"<turn>{escape(text)}<text>{escape(text)}</turn>\n") == [
        (text, text)
    ]


def test_event_replay_produces_final_messages(spark):
    events = [
        (1, 1, 0, "q", "message", "user", "Helo"),
        (1, 2, 1, "a", "message", "assistant", "Bad "),
        (1, 3, 1, "a", "delta", None, "answer"),
        (1, 4, 0, "q", "edit", None, "Hello 😀"),
        (1, 5, 1, "b", "regenerate", "assistant", None),
        (1, 6, 1, "b", "delta", None, "ha"),
        (1, 6, 1, "b", "delta", None, "ha"),
        (1, 7, 1, "a", "delta", None, " too late"),
        (1, 8, 1, "b", "delta", None, "ha"),
        (1, 9, 1, "b", "delta", None, " </tu"),
        (1, 10, 1, "b", "delta", None, "rn> \\"),
        (1, 11, 2, "c", "message", "user", "Never mind"),
        (1, 12, 2, "c", "delete", None, None),
        (1, 13, 3, "d", "typing", "user", "..."),
        (2, 1, 0, "e", "delete", None, None),
    ]
    answer = "haha </turn> \\"
    assert decode_conversations(spark, events) == {
        1: ([("user", "Hello 😀"), ("assistant", answer)], [answer], 1)
    }


def test_repeatedly_regenerated_turn_keeps_latest_attempt():
    attempts = (
        Event(1, 0, 0, seq, seq, "regenerate", "assistant", str(seq))
        for seq in range(200_000)
    )
    assert [message.pieces for message in replay_turn_events(attempts)] == [["199999"]]


def test_discarded_attempts_and_their_late_deltas_are_not_retained_in_memory():
    def generate_events():
        for attempt in range(200):
            yield Event(
                1,
                0,
                0,
                2 * attempt,
                attempt,
                "regenerate",
                "assistant",
                str(attempt % 10) * 100_000,
            )
            yield Event(
                1, 0, 0, 2 * attempt + 1, 0, "delta", None, str(attempt % 10) * 100_000
            )

    tracemalloc.start()
    (message,) = replay_turn_events(generate_events())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert message.pieces == ["9" * 100_000] and peak_bytes < 2_000_000


def test_nulls_and_ties_are_ordered_deterministically(spark):
    events = [
        (None, 1, None, None, "message", "assistant", None),
        (None, 5, 0, "b", "message", "user", "second"),
        (None, 5, 0, "a", "message", "user", "first"),
        (None, None, 0, "z", "delta", None, "earliest"),
        (None, None, None, None, None, None, None),
    ]
    turns = [("", "earliest"), ("user", "first"), ("user", "second"), ("assistant", "")]
    assert decode_conversations(spark, events) == {None: (turns, [""], 2)}


def test_long_conversation_is_split_without_data_loss(spark):
    turns = [
        ("assistant" if turn % 2 else "user", f"text {turn}") for turn in range(1000)
    ] + [("user", "x" * 10**6)]
    events = [
        (7, turn, turn, "m", "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]
    actual, loss_texts, n_rows = decode_conversations(
        spark, events, turns_per_segment=100, chars_per_part=2000
    )[7]
    assert actual == turns and loss_texts == [
        text for role, text in turns if role == "assistant"
    ]
    assert n_rows > 11


def test_empty_event_log_returns_no_rows(spark):
    assert decode_conversations(spark, []) == {}
