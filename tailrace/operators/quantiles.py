"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.operators.groups import with_group_aggregates
from tailrace.operators.timeline import Timeline, running_sum


def exact_median(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's ``median`` of a double column: the mean of the one or two middle values.

    Spark's ``median`` collects a group's distinct values in one task. This counts and ranks them
    across range partitions instead. Null values and null keys are ignored.
    """
    non_null = (
        df.select(*key_cols, value_col)
        .dropna()
        .withColumn("coarse", F.floor(F.col(value_col) * 2**20))
    )
    order_cols = ["coarse", value_col]
    counts = non_null.groupBy(*key_cols, *order_cols).agg(F.count("*").alias("copies"))
    sized = with_group_aggregates(
        counts, key_cols, [value_col], sums={"size": "copies"}
    )
    ranked = Timeline(non_null, key_cols, order_cols).scan(
        sized, last_rank=running_sum("copies")
    )
    middle_values = ranked.filter(
        "2 * last_rank >= size AND 2 * (last_rank - copies) <= size"
    )
    return middle_values.groupBy(*key_cols).agg(F.avg(value_col).alias("median"))
