"""Tests for prefix-target chat training examples. All turns are synthetic."""

import hashlib
import re
from collections import defaultdict
from itertools import product

from pyspark.sql.functions import col

from curbcast.llm import chat, jobs
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, get_executed_plan, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_examples(examples):
    parsed = examples.select(
        "conv_id", chat.parse_turns(col("text")), chat.trainable_text()
    )
    return [
        (conv_id, [(turn["role"], turn["text"]) for turn in turns], target)
        for conv_id, turns, target in sorted(rows(parsed), key=lambda row: len(row[1]))
    ]


def test_builds_one_example_per_reply_with_only_that_reply_trainable(spark):
    messages = [
        ("user", "hi 🙂"),
        ("assistant", "yes"),
        ("user", "?"),
        ("assistant", "</turn>"),
    ]
    turns = table(
        spark, [(1, 10 * n, *turn) for n, turn in enumerate(messages)], TURN_SCHEMA
    )
    first = "<turn>user<say>hi 🙂</turn>\n<turn>assistant<say>yes</turn>\n"
    second = first + "<turn>user<say>?</turn>\n<turn>assistant<say><\\/turn></turn>\n"
    examples = sorted(rows(chat.build_training_examples(turns)))
    assert [
        (n, text, text[start:end], is_complete)
        for _, n, text, start, end, is_complete in examples
    ] == [
        (2, first, "yes", False),
        (4, second, "<\\/turn>", True),
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    parts = ["<", "\\", "turn>", "/turn>\n", "say>", "$1"]
    texts = ["".join(combination) for combination in product(parts, repeat=3)] + [
        "<\\\\say>",
        *EDGE_CASE_TEXTS,
    ]
    records = [(n, 0, text, text) for n, text in enumerate(texts)]
    records += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    actual = sorted(
        parse_examples(chat.build_training_examples(table(spark, records, TURN_SCHEMA)))
    )
    texts = [text or "" for text in texts]
    assert actual == [(n, [(t, t), ("assistant", t)], t) for n, t in enumerate(texts)]


def test_splits_long_conversation_across_tasks_without_data_loss(spark):
    messages = [(["user", "assistant"][n % 2], f"text {n}") for n in range(60)]
    turns = table(
        spark, [(7, n, *turn) for n, turn in enumerate(messages)], TURN_SCHEMA
    )
    actual = parse_examples(chat.build_training_examples(turns, examples_per_task=4))
    assert actual == [(7, messages[: n + 1], f"text {n}") for n in range(1, 60, 2)]


def test_handles_ties_duplicates_nulls_and_unanswered_turns(spark):
    messages = [("assistant", "a"), ("assistant", "a"), ("user", "a"), ("user", "last")]
    turns = table(
        spark,
        [(None, n, *turn) for n, turn in zip([3, 3, 3, None], messages)],
        TURN_SCHEMA,
    )
    expected = [
        (None, messages[:1], "a"),
        (None, messages[:2], "a"),
        (None, messages, ""),
    ]
    assert parse_examples(chat.build_training_examples(turns)) == expected
    assert (
        parse_examples(chat.build_training_examples(turns, keep_unanswered=False))
        == expected[:2]
    )
    assert rows(jobs.chat_digests(table(spark, [], TURN_SCHEMA))) == []


def test_digests_match_input_and_use_no_python_udfs(spark, sample_data):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = jobs.read_table(spark, sample_data, "conversations")
    lines_by_conv = defaultdict(list)
    replies = defaultdict(str)
    for conv_id, _, role, text in sorted(rows(turns)):
        lines_by_conv[conv_id].append(f"{role}\n{text}\n")
        replies[conv_id] += text if role == "assistant" else ""
    expected = [
        (
            conv_id,
            len(lines),
            sha256("".join(lines)),
            len(replies[conv_id]),
            sha256(replies[conv_id]),
        )
        for conv_id, lines in lines_by_conv.items()
    ]
    digests = jobs.chat_digests(turns)
    assert_same_rows([row[:5] for row in rows(digests)], expected)
    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(digests))
