"""Tests for chat log compaction and formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from citeloom.llm.chat import (
    ChatTemplate,
    events_from_turns,
    compact_events,
    format_chats,
)
from citeloom.llm.queries import chat_digests, chat_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    records,
)
from tests.support import assert_rows, get_final_plan, make_df, read_rows

EVENTS_SCHEMA = (
    "conv_id LONG, turn LONG, seq LONG, kind STRING, role STRING, text STRING"
)
TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
TEXT_FRAGMENTS = [
    "\\",
    "#",
    "### Assistant:",
    "<turn>",
    "</turn>",
    "</turn",
    ">",
    "<",
    "\n",
    "<|im_end|>",
    "é😀",
    "$1",
    " ",
]


def replay_events(events: list[tuple]) -> list[tuple]:
    messages, last_turn = [], None
    for conv_id, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[:3]
    ):
        if kind == "message" or (conv_id, turn) != last_turn:
            messages.append(
                {"conv_id": conv_id, "role": role or "", "text": "", "gone": False}
            )
        if kind != "delta":
            messages[-1] |= {"text": "", "gone": kind == "delete"}
        messages[-1]["text"] += text or ""
        last_turn = conv_id, turn
    return [
        (message["conv_id"], message["role"], message["text"])
        for message in messages
        if not message["gone"]
    ]


def test_compaction_matches_sequential_event_replay(spark):
    rng = random.Random(0)
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 5]
    events = [
        (
            conv_id,
            turn,
            seq,
            rng.choice(kinds),
            rng.choice(["user", "assistant", None]),
            rng.choice([*TEXT_FRAGMENTS, None]),
        )
        for conv_id in range(30)
        for turn in range(-1, 6)
        for seq in range(rng.randrange(12))
    ]
    shuffled_events = rng.sample(events + events[::5], len(events) + len(events[::5]))
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [
            *shuffled_events,
            (0, 0, 99, "typing", "user", "x"),
            (0, 0, 98, None, "user", "x"),
        ],
    )
    compacted = records(
        compact_events(events_df, turns_per_part=2), "conv_id", "part", "position"
    )
    assert [
        (row["conv_id"], row["role"], row["text"]) for row in compacted
    ] == replay_events(events)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>", reserved=())],
)
def test_template_round_trip_preserves_text_and_roles(spark, template):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(8))) for _ in range(400)),
    ]
    roles = [
        rng.choice(["user", "assistant", "assistant", None, "a\n</turn>\n\\"])
        for _ in texts
    ]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, role, text) for turn, (role, text) in enumerate(zip(roles, texts))],
    )
    formatted_df = format_chats(
        events_from_turns(turns_df), template, turns_per_part=50
    )
    loss_text = template.trained_text(F.col("text"), F.col("loss_spans"))
    parts = records(
        formatted_df.withColumns(
            {"turns": template.parse(F.col("text")), "trained": loss_text}
        ),
        "part",
    )
    expected = [(role or "", text or "") for role, text in zip(roles, texts)]
    assert [
        tuple(turn.values()) for part in parts for turn in part["turns"]
    ] == expected
    assert "".join(part["trained"] for part in parts) == "".join(
        text for role, text in expected if role == "assistant"
    )
    full_text = "".join(part["text"] for part in parts)
    assert (
        full_text.count(template.opening)
        == full_text.count(template.closing)
        == len(texts)
    )
    assert not any(token in full_text for token in template.reserved)


def test_handles_ties_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
    ]
    rows += [(None, 1, "assistant", "é")] * 2
    events_df = events_from_turns(make_df(spark, TURNS_SCHEMA, rows)).withColumns(
        {"part": F.lit("x"), "position": F.lit("y")}
    )
    formatted_df = format_chats(events_df)
    first, last = records(formatted_df, "part")
    assert (
        first["text"]
        == "<turn>user\na</turn>\n<turn>user\nb</turn>\n"
        + "<turn>assistant\né</turn>\n" * 2
    )
    assert [
        first["text"][span["start"] : span["end"]] for span in first["loss_spans"]
    ] == ["é", "é"]
    assert (last["text"], last["loss_spans"]) == ("<turn>user\nlast</turn>\n", [])
    assert get_final_plan(formatted_df).count("Exchange") == 1
    assert_no_python_udfs(formatted_df)


def test_digests_concatenate_parts_of_long_conversation(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"text {turn}")
        for turn in range(2500)
    ]
    events_df = events_from_turns(make_df(spark, TURNS_SCHEMA, rows))
    formatted_df = format_chats(events_df)
    (digests,) = records(chat_digests(events_df, formatted_df))
    assert (formatted_df.count(), digests["n_turns"]) == (3, 2500)
    assert (
        digests["loss_sha256"]
        == hashlib.sha256("".join(row[3] for row in rows[1::2]).encode()).hexdigest()
    )


def test_sample_conversation_digests_match_source_rows(spark, corpus_dir):
    rows = read_rows(corpus_dir, "conversations")
    turns_by_conv = defaultdict(list)
    expected = []
    for row in sorted(
        rows,
        key=lambda r: (r["turn"] is None, r["turn"], r["role"] or "", r["text"] or ""),
    ):
        turns_by_conv[row["conv_id"]].append((row["role"] or "", row["text"] or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    events_df = events_from_turns(make_df(spark, TURNS_SCHEMA, rows))
    assert_rows(
        chat_digests(events_df, chat_texts(spark, corpus_dir)).drop("formatted_chars"),
        expected,
    )


def test_empty_log_returns_no_rows_and_invalid_template_raises(spark):
    assert format_chats(make_df(spark, EVENTS_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError):
        ChatTemplate(closing="\\end")
