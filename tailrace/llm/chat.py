"""Expand conversations into training examples, one per assistant turn, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chat template: each turn is rendered as START role SEPARATOR text END.
START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

EXAMPLES_PER_ROW = 16


def escape(text: Column) -> Column:
    r"""Escape special tokens by inserting an extra backslash between ``<`` and ``|``.

    ``<|`` becomes ``<\|`` and ``<\|`` becomes ``<\\|``. All other backslashes are unchanged.
    """
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_prefix_examples(
    turns_df: DataFrame, keep_unanswered: bool = False, train_on_end: bool = False
) -> DataFrame:
    """Build one training example per assistant turn from ``conv_id, turn, role, text`` rows.

    The output columns are ``conv_id, n_turns, text, loss_start, loss_end, is_last``. ``text`` holds
    the first ``n_turns`` turns, and only the last is trainable. The loss span is the zero-based
    code point range ``[loss_start, loss_end)``. It covers the reply text, plus the end marker if
    ``train_on_end`` is set. With ``keep_unanswered``, a conversation that doesn't end in a reply
    gets an extra example with all its turns and an empty loss span, so no turn is dropped.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or
    text is treated as empty, duplicate rows are separate turns, and all rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives empty output.

    Each conversation, like its last example, must fit in one row. The total size of its examples
    is quadratic in its length, so long conversations are split across tasks.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn = F.struct(F.isnull("turn"), "turn", role.alias("role"), text.alias("text"))
    ordered_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        text = escape(turn["text"])
        rendered = F.concat(
            F.lit(START), escape(turn["role"]), F.lit(SEPARATOR), text, F.lit(END)
        )
        reply_chars = F.when(turn["role"] == "assistant", F.length(text))
        return F.struct(rendered.alias("rendered"), reply_chars.alias("reply_chars"))

    def is_example_end(position: Column) -> Column:
        is_reply = F.element_at("turns", position)["role"] == "assistant"
        return is_reply | (F.lit(keep_unanswered) & (position == F.size("turns")))

    end_positions = F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end)
    conversations_df = ordered_df.withColumn("ends", end_positions).withColumns(
        {"turns": F.transform("turns", render_turn), "last_end": F.array_max("ends")}
    )

    is_long = F.size("ends") > EXAMPLES_PER_ROW
    chunked_df = (
        conversations_df.filter(is_long)
        .withColumn(
            "first", F.explode(F.expr(f"sequence(1, size(ends), {EXAMPLES_PER_ROW})"))
        )
        .repartition("conv_id", "first")
        .withColumn("ends", F.slice("ends", "first", EXAMPLES_PER_ROW))
        .drop("first")
    )
    examples_df = (
        conversations_df.filter(~is_long)
        .unionByName(chunked_df)
        .withColumn("n_turns", F.explode("ends"))
        .selectExpr(
            "conv_id",
            "n_turns",
            "array_join(slice(turns, 1, n_turns).rendered, '') AS text",
            "element_at(turns, n_turns).reply_chars AS reply_chars",
            "n_turns = last_end AS is_last",
        )
    )
    text_end = F.length("text") - len(END)
    marker_loss_chars = F.when(
        F.col("reply_chars").isNotNull(), train_on_end * len(END)
    ).otherwise(0)
    return examples_df.select(
        "conv_id",
        "n_turns",
        "text",
        (text_end - F.coalesce("reply_chars", F.lit(0))).alias("loss_start"),
        (text_end + marker_loss_chars).alias("loss_end"),
        "is_last",
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = (unescape(F.substring_index(turn, SEPARATOR, side)) for side in (1, -1))
        return F.struct(
            *(part.alias(name) for part, name in zip(parts, ("role", "text")))
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(rf"(?s)\Q{START}\E(.*?)\Q{END}\E")), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text in an example's loss span."""
    return unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile examples with their source.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) are parsed from the
    last example. ``loss_chars`` and ``loss_sha256`` cover the trainable text of all examples, in
    order, and ``formatted_chars`` is the total length of the examples.
    """
    parsed_df = examples_df.withColumn(
        "turns", F.when(F.col("is_last"), parse_turns(F.col("text")))
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    example_stats_df = parsed_df.select(
        "conv_id",
        F.array_size("turns").cast("bigint").alias("turns_read"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.struct("n_turns", trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return example_stats_df.groupBy("conv_id").agg(
        F.max("turns_read").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
