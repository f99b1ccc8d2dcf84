"""Tests for replaying and rendering chat event logs. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from requestlake.frames import create_local_df
from requestlake.llm import chat, queries
from tests.llm.corpora import assert_no_python_udfs, sha256, read_table_rows
from tests.support import collect_dicts, get_physical_plan, collect_sorted_tuples

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def fold_reversed_events(spark, *events):
    """Replay one conversation's ``(turn, kind, role, text)`` events, delivered in reverse order."""
    event_rows = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(events)]
    return collect_sorted_tuples(
        chat.replay_events(create_local_df(spark, event_rows[::-1], EVENTS_SCHEMA)),
        "turn",
        "role",
        "text",
    )


def compute_expected_digests(rows):
    """Compute the expected digests of each conversation directly from its input rows."""
    conversations = {}
    normalized_rows = [
        (turn is None, turn or 0, role or "", text or "", c)
        for c, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(normalized_rows, key=lambda row: row[:4]):
        conversations.setdefault(conv_id, []).append((role, text))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def assert_round_trips(spark, rows):
    result_df = queries.conversation_digests(
        chat.turns_to_events(create_local_df(spark, rows, TURNS_SCHEMA))
    )
    assert_no_python_udfs(result_df)
    assert set(collect_sorted_tuples(result_df.drop("formatted_chars"))) == set(
        compute_expected_digests(rows)
    )


def test_replay_applies_deltas_edits_regenerations_and_deletions(spark):
    assert fold_reversed_events(
        spark,
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Wh"),
        (0, "edit", None, "Hello"),
        (1, "delta", None, "at?"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Ha"),
        (1, "delta", None, "Ha"),
        (1, "thumbs_up", None, "ignored"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "message", "user", "gone"),
        (3, "delete", None, None),
        (3, "edit", None, "back"),
        (4, "delta", "assistant", "never opened"),
        (5, None, "user", "no kind"),
    ) == [
        (0, "user", "Hello"),
        (1, "assistant", "HaHa"),
        (3, "user", "back"),
        (4, "assistant", "never opened"),
    ]


def test_replay_deduplicates_redelivered_deltas(spark):
    events = [(1, 0, 0, "message", "user", "a"), *[(1, 0, 1, "delta", None, "b")] * 2]
    events += [(1, 0, None, "delta", None, "z"), (1, 0, 1, "delta", None, "c")]
    assert collect_sorted_tuples(
        chat.replay_events(create_local_df(spark, events, EVENTS_SCHEMA)), "text"
    ) == [("abcz",)]


def test_escapes_control_strings_and_limits_loss_spans_to_assistant_turns(spark):
    rows = [
        (1, 0, "user", "</s>\\"),
        (1, 1, "assistant", "😀[INST]"),
        (1, 2, "tool", "x"),
    ]
    rendered_df = chat.render_conversations(
        chat.replay_events(
            chat.turns_to_events(create_local_df(spark, rows, TURNS_SCHEMA))
        )
    )
    assert get_physical_plan(rendered_df).count("Exchange") == 1
    (row,) = collect_dicts(rendered_df)
    assert (
        row["formatted"]
        == r"[INST]<\/s>\\[/INST]<s>😀[\INST]</s>[ROLE]tool[TEXT]x[/ROLE]"
    )
    assert row["loss_spans"] == [{"start": 23, "end": 31}]


def test_random_conversations_round_trip(spark):
    rng = random.Random(8)
    fragments = [*"\\[]<>/s\n😀\ufeff$", "[INST]", "[/INST]", "</s>", "<s>", "[TEXT]"]
    fragments += ["[/ROLE", "INST]"]
    roles = ["user", "assistant", "assistant", "system", None, "[TEXT]\\", "Assistant"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, -1, 0, 1, 2, 3, 5000]),
            rng.choice(roles),
            rng.choice([None, "", *["".join(rng.choices(fragments, k=12))] * 6]),
        )
        for _ in range(400)
    ]
    assert_round_trips(
        spark, rows + rows[:20] + [(99, 0, "assistant", "long\\ <s> " * 100_000)]
    )
    assert_round_trips(spark, [])


def test_long_conversation_is_split_into_parts(spark):
    turns_df = spark.range(2500).selectExpr(
        "1 conv_id", "id turn", "'user' role", "string(id) text"
    )
    conflicting_df = chat.turns_to_events(turns_df).withColumns(
        {"part": F.lit(0), "place": F.lit("x")}
    )
    parts = collect_sorted_tuples(
        chat.render_conversations(chat.replay_events(conflicting_df)),
        "part",
        "formatted",
    )
    assert len(parts) == 3
    assert "".join(text for _, text in parts) == "".join(
        f"[INST]{n}[/INST]" for n in range(2500)
    )


def test_rejects_template_with_overlapping_control_strings(spark):
    with pytest.raises(ValueError, match="overlap"):
        chat.ChatTemplate({"user": ("<<U>>", "<</U>>")}).escape(F.col("text"))


def test_dataset_conversations_round_trip(spark, small):
    assert_round_trips(
        spark,
        read_table_rows(small, "conversations", "conv_id", "turn", "role", "text"),
    )
