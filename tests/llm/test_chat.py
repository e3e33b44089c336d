"""Tests for chat training examples. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tallywind.llm.chat import (
    audit_examples,
    expand_conversations,
    parse_turns,
    extract_target_text,
)
from tests.llm.texts import create_test_df, collect_rows_by_key
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def test_creates_one_example_per_reply_with_only_that_reply_as_target(spark):
    roles = ["user", "assistant", "user", "assistant", "user"]
    rows = [
        (1, *turn)
        for turn in zip(
            range(5), roles, ["Hé", "###", "Why?", "So", "Bye"], strict=True
        )
    ]
    examples_df = expand_conversations(create_test_df(spark, rows, SCHEMA))
    first_text = "### user: Hé</turn>### assistant: \\h</turn>"
    second_text = first_text + "### user: Why?</turn>### assistant: So</turn>"
    assert collect_sorted_rows(examples_df) == [
        (1, 2, first_text, 34, 36),
        (1, 4, second_text, 79, 81),
    ]
    assert (first_text[34:36], second_text[79:81]) == ("\\h", "So")


def make_edge_case_conversations():
    rng = random.Random(1)
    fragments = [
        "\\",
        "b",
        "h",
        "e",
        "c",
        "#",
        "### ",
        "</turn>",
        "</",
        "turn>",
        ": ",
        "\n",
        "😀",
        " ",
    ]
    rows = [
        (
            rng.randrange(40),
            rng.choice([None, *range(6)]),
            rng.choice(
                ["user", "assistant", "assistant", "Assistant", None, "a: b</turn>#"]
            ),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9]
            ),
        )
        for _ in range(200)
    ]
    rows += [*rows[:20], (50, 0, "user", "alone"), (51, 0, "assistant", "é#" * 500_000)]
    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    conversations = {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }
    return [*rows, (None, 0, "assistant", "lost")], conversations


def test_examples_round_trip_to_turns_up_to_target_reply(spark):
    rows, conversations = make_edge_case_conversations()
    examples_df = expand_conversations(create_test_df(spark, rows, SCHEMA))
    parsed_df = examples_df.select(
        "conv_id", "n_turns", parse_turns(F.col("text")), extract_target_text()
    )
    actual = [
        (c, n, list(map(tuple, turns)), text)
        for c, n, turns, text in parsed_df.collect()
    ]
    assert sorted(actual) == [
        (conv_id, n_turns, turns[:n_turns], text)
        for conv_id, turns in sorted(conversations.items())
        for n_turns, (role, text) in enumerate(turns, 1)
        if role == "assistant"
    ]


def test_audit_recovers_all_turns_and_each_reply_once(spark):
    rows, conversations = make_edge_case_conversations()
    audit_df = audit_examples(
        expand_conversations(create_test_df(spark, rows, SCHEMA), keep_unanswered=True)
    )
    plan = get_physical_plan(audit_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan
    actual = collect_rows_by_key(audit_df, "conv_id")
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        ]
        assert list(actual[conv_id].values())[1:5] == [
            len(turns),
            digests[0],
            len(target_text),
            digests[1],
        ]
