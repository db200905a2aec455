"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, posexplode, size

from stallworks.llm.chat import (
    ChatTemplate,
    audit_formatted,
    format_conversations,
    parse_turns,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connect_to_corpus,
    prose,
    uses_python_udf,
    with_extra_columns,
)
from tests.support import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def expected_audit_rows(rows: list[tuple]) -> list[tuple]:
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    return expected


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    messages = [
        "user:Hi",
        "user:a < b",
        "assistant:é😀",
        "assistant:</s>",
        "user:[INST]",
    ]
    rows = [(1, turn, *message.split(":")) for turn, message in enumerate(messages)]
    formatted = format_conversations(spark.createDataFrame(rows[::-1], SCHEMA))
    assert not uses_python_udf(formatted)
    (row,) = formatted.collect()
    assert row.formatted == (
        r"<s>user[TEXT]Hi[MORE]a < b</s><s>assistant[TEXT]é😀[MORE]<\/s></s><s>user[TEXT][\INST]</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["é😀", r"<\/s>"]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|start|>", "<|text|>", "<|more|>", "<|end|>\n", ()),
    ],
)
def test_text_with_control_strings_round_trips(spark, template):
    rng = random.Random(0)
    markers = template.control_strings
    fragments = [
        *markers,
        *(marker[0] for marker in markers),
        *(marker[1:] for marker in markers),
        *"\\\\\\$\n",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    roles = ["user", "assistant", "assistant", make_random_text(), make_random_text()]
    rows = [(n // 6, n % 6, rng.choice(roles), make_random_text()) for n in range(3000)]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    turns = formatted.select(
        "conv_id", posexplode(parse_turns(col("formatted"), template))
    )
    assert_same_rows(turns.select("conv_id", "pos", "col.*"), rows)
    assert_same_rows(
        audit_formatted(formatted, template).drop("formatted_chars"),
        expected_audit_rows(rows),
    )


def test_splits_long_conversations_into_bounded_segments(either_session):
    rows = [
        (1, turn, ("user", "assistant")[turn % 3 > 0], f"t{turn}") for turn in range(95)
    ]
    rows += [(None, 0, "assistant", "copy")] * 25 + [(2, 0, "user", "short")]
    turns = either_session.createDataFrame(rows, SCHEMA)
    formatted = format_conversations(turns, turns_per_segment=10)
    assert_same_rows(
        formatted.select(*formatted.columns[:3], size(parse_turns(col("formatted")))),
        [(1, n, 10, 10) for n in range(9)]
        + [
            (1, 9, 10, 5),
            (None, 0, 3, 10),
            (None, 1, 3, 10),
            (None, 2, 3, 5),
            (2, 0, 1, 1),
        ],
    )
    assert_same_rows(
        audit_formatted(formatted).drop("formatted_chars"), expected_audit_rows(rows)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, turn // 2, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, "no role"),
        (None, None, None, None),
    ]
    rows += [(3, 0, "user", "twice")] * 2 + [(3, -1, "assistant", prose(1, 200_000))]
    turns = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "key", "segment", "turns", "formatted"
    )
    actual = audit_formatted(format_conversations(turns))
    assert_same_rows(actual.drop("formatted_chars"), expected_audit_rows(rows))


def test_handles_empty_input(spark):
    assert audit_formatted(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    expected = expected_audit_rows(
        connect_to_corpus(sample_dir).sql("FROM conversations").fetchall()
    )
    assert_same_rows(
        audit_formatted(format_conversations(turns)).drop("formatted_chars"), expected
    )
