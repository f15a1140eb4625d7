"""Per-key deduplication and aggregation that tolerate data skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.session import shuffle_partitions


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order_cols``, with nulls sorted lowest.

    Uses an aggregate rather than a window, so partial aggregation reduces each key to one row per
    task before the shuffle. Select the needed columns first: Catalyst cannot prune them afterwards.
    """
    return _deduplicate_by_key(df, key_cols, order_cols, F.max_by)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order_cols``. See ``latest_per_key`` for caveats."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.min_by)


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order_cols)).alias("_picked")
    return df.groupBy(*key_cols).agg(selected_row).select(*key_cols, "_picked.*")


def with_group_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    salt_cols: Sequence[str],
    sums: Mapping[str, Column | str] | None = None,
    minima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add the named group-level sums and minima to every row.

    A window would put each group in one task. Instead, groups are salted by ``salt_cols``; only
    the partial aggregates are combined, and the results are joined back on key and salt. Rows
    with a null key are dropped.
    """
    measures = [(name, F.sum, value) for name, value in (sums or {}).items()]
    measures += [(name, F.min, value) for name, value in (minima or {}).items()]
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    window = Window.partitionBy(*key_cols)
    aggregates = (
        salted.groupBy(*key_cols, "_salt")
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in measures))
        .withColumns({name: agg_fn(name).over(window) for name, agg_fn, _ in measures})
    )
    return salted.join(aggregates, [*key_cols, "_salt"]).drop("_salt")


def cube_with_distinct_count(
    df: DataFrame, dimensions: Sequence[str], distinct_col: str, measures: Sequence[str]
) -> DataFrame:
    """Cube non-null dimensions, summing measures and adding a distinct count as ``members``.

    ``cube`` with a distinct count would shuffle each value once per grouping set. Instead, rows
    are pre-aggregated, repartitioned by ``distinct_col`` and expanded within each partition.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    grouping_sets = product(*((name, f"NULL AS {name}") for name in dimensions))
    cells_sql = ", ".join(
        f"struct({', '.join(grouping_set)})" for grouping_set in grouping_sets
    )
    return (
        df.groupBy(distinct_col, *dimensions)
        .agg(*sums)
        .repartition(shuffle_partitions(df.sparkSession), distinct_col)
        .selectExpr(distinct_col, *measures, f"inline(array({cells_sql}))")
        .groupBy(distinct_col, *dimensions)
        .agg(*sums)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("members"), *sums)
    )
