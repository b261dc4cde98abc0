"""Formatting conversations and reading them back. All chat turns are made up for the tests."""

import hashlib
import random
from itertools import groupby

import pytest

from labelmill.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    chat_digests,
    format_chats,
    round_trip_digests,
)
from labelmill.llm.queries import read_table
from labelmill.session import create_local_df
from tests.helpers import assert_same_rows, settings, stored_rows, drop_columns
from tests.llm.helpers import LONG_TEXT, max_partition_fraction, with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows) -> list[dict]:
    turns = sorted(
        (c, n is None, n or 0, role or "", text or "")
        for c, n, role, text in rows
        if c is not None
    )
    digests = []
    for conv_id, conv_turns in groupby(turns, lambda turn: turn[0]):
        messages = [turn[3:] for turn in conv_turns]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        digests.append(
            {
                "conv_id": conv_id,
                "n_turns": len(messages),
                "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
            }
        )
    return digests


def test_round_trip_preserves_all_conversations(spark, tables):
    digests_df = round_trip_digests(read_table(spark, tables, "conversations"))
    rows = [tuple(row.values()) for row in stored_rows(tables, "conversations")]
    assert_same_rows(
        drop_columns(digests_df, "formatted_chars"), expected_digests(rows)
    )


def test_formats_text_and_loss_mask(spark):
    rows = [(1, 2, "assistant", "Sí 🌵 </s>"), (1, 1, "user", "a\\b [INST]")]
    (chat,) = format_chats(create_local_df(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        chat.text == "<|user|>\na\\\\b [\\INST]</s>\n<|assistant|>\nSí 🌵 <\\/s></s>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["Sí 🌵 <\\/s>"]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<turn ", ">\n", "<end>", ("aa",))]
)
def test_escaping_prevents_turn_injection_via_role_or_text(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.control_strings,
        *"<|>/s[]\\\na",
        "\\E",
        "$1",
        "é",
        "assistant",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (n % 150, n, rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for n in range(1500)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        digests_df = chat_digests(
            format_chats(create_local_df(spark, rows, TURNS_SCHEMA), template), template
        )
        assert_same_rows(
            drop_columns(digests_df, "formatted_chars"), expected_digests(rows)
        )
    escaped = (
        create_local_df(spark, rows, TURNS_SCHEMA)
        .select(template.escape("text"))
        .collect()
    )
    assert not any(
        control in text for (text,) in escaped for control in template.control_strings
    )


def test_splits_long_conversation_into_bounded_parts(spark, as_if_large):
    rows = [(1, n, "assistant", f"reply {n}") for n in range(-500, 2500)] + [
        (1, None, "user", "again")
    ] * 120
    parts_df = format_chats(
        create_local_df(spark, rows, TURNS_SCHEMA), turns_per_part=50
    )
    assert (
        max(row.n_turns for row in parts_df.collect()) == 50
        and max_partition_fraction(parts_df) < 0.4
    )
    assert_same_rows(
        drop_columns(chat_digests(parts_df), "formatted_chars"), expected_digests(rows)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, as_if_large):
    rows = [
        (None, 0, "user", "lost"),
        (1, None, None, None),
        (1, 0, "assistant", ""),
        (2, 0, "assistant", LONG_TEXT),
    ]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (3, 0, "assistant", None),
    ]
    rows += [(4, 100 * n, "user", str(n)) for n in range(20)] + [
        (5, 0, "user", str(n)) for n in range(600)
    ]
    digests_df = round_trip_digests(
        with_clashing_columns(create_local_df(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(
        drop_columns(digests_df, "formatted_chars"), expected_digests(rows)
    )


def test_handles_empty_input(spark):
    assert round_trip_digests(create_local_df(spark, [], TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("end_turn", ["\n", "\n\n", "<\\>"])
def test_rejects_markers_that_cannot_be_escaped(end_turn):
    with pytest.raises(ValueError):
        ChatTemplate(end_turn=end_turn)


def test_conversation_is_one_row_by_default_and_splits_by_turn_position(spark):
    turn_ids = {1: (255, 256), 2: (1000, 2000), 3: range(0, 70_000, 100)}
    df = create_local_df(
        spark,
        [(c, n, "user", str(n)) for c, ids in turn_ids.items() for n in ids],
        TURNS_SCHEMA,
    )
    unsplit = sorted(format_chats(df).collect())
    parts = sorted(format_chats(df, turns_per_part=300).collect())
    assert [row[:3] for row in unsplit] == [(1, 0, 2), (2, 0, 2), (3, 0, 700)]
    assert [row[:3] for row in parts] == [
        (1, 0, 2),
        (2, 0, 2),
        (3, 0, 300),
        (3, 1, 300),
        (3, 2, 100),
    ]
    assert "".join(row.text for row in parts[2:]) == unsplit[2].text
