"""Tests that each reply yields one parseable training example. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from tailrace.llm.chat import (
    audit_examples,
    parse_turns,
    build_prefix_examples,
    trainable_text,
)
from tailrace.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import get_final_plan, uses_python
from tests.support.compare import assert_same_rows


def make_turns(spark, rows):
    return spark.createDataFrame(list(rows), SCHEMAS["conversations"])


def parse_examples(examples):
    df = examples.select(
        "conv_id", "n_turns", parse_turns(F.col("text")), trainable_text()
    )
    return {
        (conv_id, n): (list(map(tuple, turns)), loss_text)
        for conv_id, n, turns, loss_text in df.collect()
    }


def test_template_and_loss_span(spark):
    rows = [
        (1, 1, "assistant", "Hé 😀"),
        (1, 0, "user", r"<|x \d"),
        (1, 2, "user", "Bye"),
    ]
    (example,) = build_prefix_examples(make_turns(spark, rows)).collect()
    assert example.text == (
        "<|im_start|>user<|im_sep|><\\|x \\d<|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>Hé 😀<|im_end|>\n"
    )
    assert (
        example.text[example.loss_start : example.loss_end] == "Hé 😀"
        and example.is_last
    )
    (example,) = build_prefix_examples(
        make_turns(spark, rows), train_on_end=True
    ).collect()
    assert example.text[example.loss_start : example.loss_end] == "Hé 😀<|im_end|>\n"


def test_adversarial_text_round_trips_in_short_and_long_conversations(
    spark, uncoalesced
):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "$1",
        "\n",
        "é",
        " ",
    ]
    roles = ["assistant", "assistant", "user", "to\nol<|im_sep|>"]
    conversations = {
        n_turns: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=6)))
            for _ in range(n_turns)
        ]
        for n_turns in (1, 2, 5, 9, 150)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    expected = {
        (conv_id, i + 1): (conversations[conv_id][: i + 1], text)
        for conv_id, i, role, text in rows
        if role == "assistant"
    }
    examples = build_prefix_examples(make_turns(spark, reversed(rows)))
    assert parse_examples(examples) == expected and examples.count() == len(expected)


def test_edge_cases(spark):
    long_text = "<" + "\\" * 1_000_000
    rows = [(1, None, "user", "last"), (1, 0, None, None), (1, 1, "assistant", None)]
    rows += [
        (None, 0, "assistant", "b"),
        (None, 0, "assistant", "a"),
        (None, 0, "assistant", "a"),
    ]
    rows += [(2, 0, "system", long_text)]
    input_df = make_turns(spark, rows).withColumns(
        {name: F.lit(0) for name in ("turns", "ends", "first")}
    )
    a, b = ("assistant", "a"), ("assistant", "b")
    assert parse_examples(build_prefix_examples(input_df, keep_unanswered=True)) == {
        (1, 2): ([("", ""), ("assistant", "")], ""),
        (1, 3): ([("", ""), ("assistant", ""), ("user", "last")], ""),
        (None, 1): ([a], "a"),
        (None, 2): ([a, a], "a"),
        (None, 3): ([a, a, b], "b"),
        (2, 1): ([("system", long_text)], ""),
    }
    assert audit_examples(build_prefix_examples(input_df.limit(0))).count() == 0


def test_stored_conversations_are_audited_without_python(spark, corpus_dir, stored):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, expected = {}, []
    for row in sorted(stored("conversations"), key=lambda row: row["turn"]):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    input_df = read_corpus(spark, corpus_dir, "conversations")
    audit_df = audit_examples(build_prefix_examples(input_df, keep_unanswered=True))
    assert_same_rows(audit_df.drop("formatted_chars"), expected)
    assert not uses_python(get_final_plan(audit_df))
