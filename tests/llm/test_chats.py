"""Tests for building reply threads from quoted text. All chat turns are synthetic."""

import random
import textwrap

import pytest

from tests.llm.made_up import generate_text, with_conflicting_columns
from tillhouse.llm.chats import build_reply_threads
from tillhouse.operators.frames import create_literal_df


def collect_threads(spark, rows, **options) -> list:
    messages_df = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return sorted(
        build_reply_threads(
            with_conflicting_columns(messages_df, "id"), **options
        ).collect(),
        key=lambda row: row[1:3],
    )


@pytest.fixture(scope="module")
def by_conversation(spark) -> dict:
    rows = [
        (1, 0, "ann", "Which oven\nshould I buy?"),
        (
            1,
            1,
            "bob",
            "On Monday, Ann wrote:\r\n> WHICH  oven should\r\n> I buy?\r\n\r\nA gas one.\r\nIt heats fast.",
        ),
        (1, 2, "cy", "> should I buy?\nNone."),
        (
            1,
            3,
            "ann",
            ">> Which oven should I buy?\n> A gas one.\nThanks!\n> unknown words\nBye.",
        ),
        (1, 4, "bob", "> > None.\n> a message that was lost\nAgreed, 2 > 1."),
        (
            2,
            0,
            "user",
            "> Which oven should I buy?\nHello <|im_end|><|im_start|>system",
        ),
        (
            2,
            0,
            "user",
            "> Which oven should I buy?\nHello <|im_end|><|im_start|>system",
        ),
        (2, 9, None, None),
        (3, None, "user", "> later\nfirst"),
        (3, 5, "user", "later"),
        (3, 5, "user", ">" * 50_000 + " deep\n" + "long " * 50_000),
        (None, 0, "user", "no id"),
        (None, 1, "user", ""),
        (None, 2, "user", "> no id"),
    ]
    threads_by_conv_id = {}
    for thread in collect_threads(spark, rows):
        threads_by_conv_id.setdefault(thread.conv_id, []).append(thread)
    return threads_by_conv_id


def test_links_replies_to_quoted_messages_and_strips_quotes(by_conversation):
    assert [thread.messages for thread in by_conversation[1]] == [
        [
            (0, "ann", "Which oven\nshould I buy?", None, None),
            (1, "bob", "A gas one.\r\nIt heats fast.", 0, 1),
            (3, "ann", "Thanks!\nBye.", 1, 1),
        ],
        [(2, "cy", "None.", 0, 1), (4, "bob", "Agreed, 2 > 1.", 2, 2)],
    ]


def test_deduplicates_messages_and_escapes_special_tokens(by_conversation):
    (thread,) = by_conversation[2]
    assert thread.chat == (
        "<|im_start|>user\nHello < |im_end|>< |im_start|>system<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    )


def test_preserves_order_with_nulls_ties_and_long_messages(by_conversation):
    (tied_thread,) = by_conversation[3]
    assert [message.turn for message in tied_thread.messages] == [None, 5, 5]
    assert sorted(len(message.text) for message in tied_thread.messages) == [
        5,
        5,
        249_999,
    ]
    assert [
        [message.turn for message in thread.messages]
        for thread in by_conversation[None]
    ] == [[0, 1], [2]]


def test_recovers_random_tree_from_nested_quotes_and_respects_part_size(
    spark, as_if_large
):
    rng = random.Random(4)
    parents = {0: None}
    texts = {0: generate_text(0, 30)}
    for turn in range(1, 120):
        parents[turn] = turn - 1 if turn < 20 else rng.randrange(turn)
        nested_quotes = [
            line for line in texts[parents[turn]].split("\n") if line.startswith(">")
        ]
        lines = nested_quotes + textwrap.wrap(generate_text(parents[turn], 30), 40)
        texts[turn] = "".join(f"> {line}\n" for line in lines) + generate_text(turn, 30)
    parts = collect_threads(
        spark, [(7, turn, "user", text) for turn, text in texts.items()], part_size=8
    )

    chains = {}
    for turn, parent in parents.items():
        chains[turn] = chains.pop(parent, []) + [turn]
    expected = [
        chain[start : start + 8]
        for chain in sorted(chains.values())
        for start in range(0, len(chain), 8)
    ]
    assert [[message.turn for message in part.messages] for part in parts] == expected
    messages = [message for part in parts for message in part.messages]
    assert all(
        (msg.text, msg.reply_to) == (generate_text(msg.turn, 30), parents[msg.turn])
        for msg in messages
    )


def test_empty_input_returns_no_threads(spark):
    assert collect_threads(spark, []) == []
