"""Find all pairs of names within edit distance 2, without a cross join.

Two such names become equal after deleting at most two characters from each, so these deletion
variants serve as blocking keys. A variant spans nearly the whole name, so common words such as
"Trading PLC" don't generate candidate pairs on their own.

A long name has too many deletion variants. However, two edits leave at least one of its three
segments intact, so long names are blocked by segment. Small blocks are compared pairwise. In large
blocks the shared segment is removed, which preserves similarity, and the remainder is blocked
again. Neither strategy produces false negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.operators.groups import with_group_aggregates
from tailrace.session import materialize, shuffle_partitions

MAX_EDIT_DISTANCE = 2

LONG_NAME_THRESHOLD = 16
PAIRS_PER_SMALL_BLOCK = 1_000


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Fuzzy-join two single-column DataFrames into distinct ``left_name, right_name, distance``."""
    combined = left.select("*", F.lit(True)).union(right.select("*", F.lit(False)))
    names = materialize(combined.toDF("name", "is_left").distinct())
    # Expand each left name to every length that a matching right name could have.
    tolerance = f"IF(is_left, {MAX_EDIT_DISTANCE}, 0)"
    unblocked = names.selectExpr("name", "is_left", "0L AS block", "name AS rest")
    lengths = F.expr(
        f"explode(sequence(length(name) - {tolerance}, length(name) + {tolerance}))"
    )
    short_df = unblocked.filter(f"length(name) - {tolerance} <= {LONG_NAME_THRESHOLD}")
    long_df = unblocked.withColumn("size", lengths).filter(
        f"size > {LONG_NAME_THRESHOLD}"
    )

    candidates = []
    while not long_df.isEmpty():
        blocks = materialize(_split_blocks_by_segment(long_df))
        candidates.append(
            _pairs_in_blocks(blocks.filter(f"pairs <= {PAIRS_PER_SMALL_BLOCK}"))
        )
        large_blocks = blocks.filter(f"pairs > {PAIRS_PER_SMALL_BLOCK}").drop("pairs")
        short_df = short_df.union(
            large_blocks.filter(f"size <= {LONG_NAME_THRESHOLD}").drop("size")
        )
        long_df = large_blocks.filter(f"size > {LONG_NAME_THRESHOLD}")
    candidates.append(_pairs_in_blocks(_block_by_deletion_variants(short_df)))
    return (
        reduce(DataFrame.union, candidates)
        .distinct()
        .withColumn(
            "distance", F.levenshtein("left_name", "right_name", MAX_EDIT_DISTANCE)
        )
        .filter("distance >= 0")
    )


def _block_by_deletion_variants(names: DataFrame) -> DataFrame:
    """Block on ``rest`` with its i-th and j-th characters deleted; position 0 deletes nothing."""
    return (
        # Pin the partition count, since each name is about to explode into many rows.
        names.repartition(shuffle_partitions(names.sparkSession), "name")
        .selectExpr("*", "explode(sequence(0, length(rest))) AS i")
        .withColumn("rest", F.expr("left(rest, i - 1) || substr(rest, i + 1)"))
        .selectExpr("*", "explode(sequence(0, greatest(i - 1, 0))) AS j")
        .withColumn(
            "block", F.expr("xxhash64(block, left(rest, j - 1) || substr(rest, j + 1))")
        )
        # Repeated characters produce identical variants; deduplicate to avoid join fan-out.
        .select("name", "is_left", "block")
        .distinct()
    )


def _split_blocks_by_segment(names: DataFrame) -> DataFrame:
    """Move each third of ``rest`` into the blocking key, and count each new block's ``pairs``.

    The first and last segments are the prefix and suffix. If neither matches, each contains one
    edit, so the middle segment is intact and has shifted by at most one character.
    """
    segment_offsets = """stack(5,
        0, 0,
        1, IF(is_left, width - 1, NULL), 1, width, 1, IF(is_left, width + 1, NULL),
        2, length(rest) - width
    ) AS (third, start)"""
    blocked = (
        names.withColumn("width", F.expr("int(size div 3)"))
        .selectExpr("*", segment_offsets)
        .filter("start IS NOT NULL")
        .selectExpr(
            "name",
            "is_left",
            "xxhash64(block, size, third, substr(rest, start + 1, width)) AS block",
            "left(rest, start) || substr(rest, start + width + 1) AS rest",
            "size - width AS size",
        )
        .distinct()
    )
    side_flags = {
        "lefts": F.expr("double(is_left)"),
        "rights": F.expr("double(NOT is_left)"),
    }
    # The optimizer estimates the aggregate's size from the pre-explode rows and would broadcast it.
    with_counts = with_group_aggregates(
        blocked.hint("merge"), ["block"], ["name"], sums=side_flags
    )
    return with_counts.selectExpr(*blocked.columns, "lefts * rights AS pairs").filter(
        "pairs > 0"
    )


def _pairs_in_blocks(names: DataFrame) -> DataFrame:
    left = names.filter("is_left").selectExpr("block", "name AS left_name")
    right = names.filter("NOT is_left").selectExpr("block", "name AS right_name")
    # Force a sort-merge join: the optimizer ignores explode's fan-out and might broadcast a side.
    return left.join(right.hint("merge"), "block").drop("block")
