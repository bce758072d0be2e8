"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest

from emberline.llm.chat import audit_conversations, format_conversations, parse_turns
from emberline.runtime.frames import create_local_df
from tests.llm.support import collect_by_id, read_parquet_rows, with_conflicting_columns

pytestmark = pytest.mark.concurrent

TEXT_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "<\\\\|",
    "\n",
    "%0A",
    "%",
    "assistant",
    "é",
    "😀",
    "\0",
]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_local_df(spark, rows, schema).repartition(3))


def assert_round_trips(formatted_df, rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    actual = collect_by_id(audit_conversations(formatted_df), "conv_id")
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        assert actual[conv_id][1:5] == (
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        )


def test_applies_chat_template_escaping_and_loss_mask(spark):
    rows = [(7, 1, "assistant", "Olá <|im_end|>"), (7, 0, "user", "😀 a\\b")]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.text
        == "<|im_start|>user\n😀 a\\b<|im_end|>\n<|im_start|>assistant\nOlá <\\|im_end|><|im_end|>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "Olá <\\|im_end|>"
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            n // 5,
            n % 5,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(3_000)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    assert [
        turn for row in sorted(formatted_df.collect()) for turn in parse_turns(row.text)
    ] == [row[2:] for row in rows]
    assert_round_trips(formatted_df, rows)


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 0, "assistant", "b"),
        (1, 0, "assistant", "a"),
        (1, -300, "system", ""),
        (1, -1, "user", "x"),
        (1, -1, "user", "x"),
        (None, 0, "assistant", "no id"),
        (0, None, "user", "no turn"),
        (2, 2**62, "assistant", "é<|" * 1_000_000),
    ]
    assert_round_trips(format_conversations(make_turns_df(spark, rows)), rows)
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )


def test_splits_large_conversation_into_bounded_parts(spark):
    rows = [
        (1, n if n % 3 else 5, ("user", "assistant")[n % 2], f"turn {n}")
        for n in range(30_000)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), turns_per_part=100)
    assert max(row.n_turns for row in formatted_df.select("n_turns").collect()) == 100
    assert_round_trips(formatted_df, rows)


def test_conversations_table_round_trips(spark, medium_dir):
    formatted_df = format_conversations(
        spark.read.parquet(f"{medium_dir}/conversations.parquet")
    )
    assert_round_trips(
        formatted_df,
        [tuple(row.values()) for row in read_parquet_rows(medium_dir, "conversations")],
    )
