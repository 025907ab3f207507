"""Test prefix-target expansion against a pure Python reference. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from ordermart.llm import chat
from ordermart.llm.__main__ import main
from ordermart.llm.chat import (
    TURN_END,
    TURN_START,
    compute_conversation_digests,
    build_prefix_examples,
)
from ordermart.operators.ordering import MAX_GROUP_ROWS_SETTING
from ordermart.session import session_settings, create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, read_supplied_table
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    require_supplied_data_dir,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "assistant",
        "$1",
        "é😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "system", None, f"a b\n{TURN_END}%"]
    turns = [(50, 0, "user", "never answered"), (51, 0, "assistant", "long " * 100_000)]
    for _ in range(300):
        random_text = "".join(rng.choices(fragments, k=rng.randint(1, 6)))
        conv_id = rng.choice([0] * 12 + [None, *range(1, 25)])
        turn = rng.choice([None, *range(40)])
        text = rng.choice([random_text, random_text, rng.choice(EDGE_CASE_TEXTS[:-1])])
        turns.append((conv_id, turn, rng.choice(roles), text))
    return turns + turns[-10:]


def group_conversations(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def compute_expected_digests(rows):
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        trainable_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, trainable_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, trainable_text)
        )
        yield conv_id, len(turns), transcript_hash, len(trainable_text), trainable_hash


def test_single_conversation_produces_expected_example(spark):
    turns = [
        (1, 1, "assistant", "a<|b"),
        (1, 0, "user", "hi"),
        (1, 2, "user", "unanswered"),
    ]
    text = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\na<\\|b<|im_end|>\n"
    start = text.index("a<\\")
    expected = [(1, 1, True, 0, text, start, start + 5)]
    assert (
        collect_rows(
            build_prefix_examples(create_small_dataframe(spark, turns, TURNS_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("turns_per_part", "max_group_rows"), [(256, "100000"), (3, "5")]
)
def test_builds_one_example_per_reply_with_history(
    spark, rows, turns_per_part, max_group_rows
):
    settings = {
        MAX_GROUP_ROWS_SETTING: max_group_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        examples = build_prefix_examples(
            create_small_dataframe(spark, rows, TURNS_SCHEMA),
            turns_per_part=turns_per_part,
        )
        parsed_columns = {
            "turns": chat.parse_turns(col("text")),
            "trained": chat.trainable_text(),
        }
        parts = examples.withColumns(parsed_columns).orderBy("part").collect()
    actual = defaultdict(lambda: ([], []))
    for part in parts:
        assert part.text.count("<|") == 2 * len(part.turns) <= 2 * turns_per_part
        actual[part.conv_id, part.example][0].extend(map(tuple, part.turns))
        actual[part.conv_id, part.example][1].extend({part.trained} - {None})

    expected = {}
    for conv_id, turns in group_conversations(rows).items():
        reply_indices = [
            index for index, (role, _) in enumerate(turns) if role == "assistant"
        ]
        for example_number, index in enumerate(reply_indices, 1):
            expected[conv_id, example_number] = (turns[: index + 1], [turns[index][1]])
    assert actual == expected


def test_conversations_round_trip_with_conflicting_column_names(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["place", "part", "example", "is_reply", "turns"], lit("mine")
    )
    turns = create_small_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    digests = compute_conversation_digests(
        build_prefix_examples(turns, keep_unanswered=True)
    )
    assert_rows_equal(digests.drop("formatted_chars"), compute_expected_digests(rows))
    assert not re.search("Python|Arrow|Join", get_executed_plan(digests))


def test_supplied_conversations_round_trip(spark):
    turns = read_supplied_table(spark, "conversations", "sf0.01")
    digests = compute_conversation_digests(
        build_prefix_examples(turns, keep_unanswered=True)
    )
    assert_rows_equal(
        digests.drop("formatted_chars"), compute_expected_digests(collect_rows(turns))
    )


def test_empty_input_produces_no_examples(spark):
    assert (
        compute_conversation_digests(
            build_prefix_examples(create_small_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_cli_writes_one_example_per_reply(spark, dest):
    main(["chat_examples", require_supplied_data_dir("sf0.001"), dest])
    replies = read_supplied_table(spark, "conversations").where("role = 'assistant'")
    assert spark.read.parquet(dest).count() == replies.count()
