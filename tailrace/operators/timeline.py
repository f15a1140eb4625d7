"""Skew-resistant window functions per key (lag, lead, running totals).

``Window.partitionBy(key)`` sorts all rows of a key in one task. A ``Timeline`` samples the rows,
splits each hot key's history into slices of typical size, and partitions windows by key and slice.
Values carried over between slices come from a small aggregate over the hot keys, which reuses the
window's shuffle files. Slice boundaries affect only how work is distributed: results are identical
to those of a plain window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tailrace.functions.text import quote_identifier
from tailrace.session import shuffle_partitions

SLICE = "_slice"

MAX_SLICE_BOUNDARIES = 16_384
SLICES_PER_PARTITION = 4
ROWS_PER_SLICE = 50_000
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated per slice.

    ``within`` evaluates it inside a slice, ``summarize`` aggregates a slice to one value given the
    sort key, ``inherit`` computes the carry-over from other slices' summaries, and ``combine``
    merges the slice-local result with the carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _preceding_frame(window: WindowSpec, with_current: bool = False) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)


def previous_row(*columns: Column | str) -> SlicedWindowFunction:
    """A struct of the columns in the key's previous row; null in its first row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: F.lag(row).over(window),
        summarize=lambda sort_key: F.max_by(row, sort_key),
        inherit=lambda summary, window: F.lag(summary).over(window),
    )


def next_row(*columns: Column | str) -> SlicedWindowFunction:
    """A struct of the columns in the key's next row; null in its last row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: F.lead(row).over(window),
        summarize=lambda sort_key: F.min_by(row, sort_key),
        inherit=lambda summary, window: F.lead(summary).over(window),
    )


def last_non_null(value: Column | str) -> SlicedWindowFunction:
    """The last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, True).over(
            _preceding_frame(window, with_current=True)
        ),
        summarize=lambda sort_key: F.max_by(
            value, F.when(F.isnotnull(value), sort_key)
        ),
        inherit=lambda summary, window: F.last(summary, True).over(
            _preceding_frame(window)
        ),
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """The cumulative sum up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(
            _preceding_frame(window, with_current=True)
        ),
        summarize=lambda _: F.sum(value),
        inherit=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carryover: F.coalesce(
            local + carryover, local, carryover
        ),
    )


def preceding_max(value: Column | str) -> SlicedWindowFunction:
    """The maximum value over the key's preceding rows."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summarize=lambda _: F.max(value),
        inherit=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


class Timeline:
    """Slice boundaries for each key, estimated from a sample of ``rows``.

    ``order`` lists the sort columns within a key, nulls first. Boundaries use its leading integer
    columns, which should distinguish the rows: ties on them stay in one slice. Only those columns
    and the key are read, so a cheap DataFrame with the same distribution can be sampled instead of
    one that is expensive to compute.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], order: Sequence[str]):
        self._key, self._order = list(key), list(order)
        self._key_hash = f"xxhash64({', '.join(key)})"
        int_cols = takewhile(
            lambda c: isinstance(rows.schema[c].dataType, IntegralType), order
        )
        self._position = f"array({', '.join([self._key_hash, *int_cols])}) AS _position"
        self._cuts = _sample_slice_boundaries(rows.selectExpr(self._position))

    def scan(self, rows: DataFrame, **functions: SlicedWindowFunction) -> DataFrame:
        """Add a column for each named window function. Rescanning the result needs no new shuffle.

        The input is computed and shuffled once. Select the required columns first: Catalyst cannot
        prune them afterwards.
        """
        if SLICE not in rows.columns:
            rows = self._sliced(rows)
            rows = (
                _repartition_for_exchange_reuse(rows, SLICE, *self._key)
                if self._cuts
                else rows
            )
        slice_window = Window.partitionBy(SLICE, *self._key).orderBy(*self._order)
        result = rows.withColumns(
            {name: fn.within(slice_window) for name, fn in functions.items()}
        )
        if not self._cuts:
            return result

        hot_key_hashes = ", ".join(
            sorted({f"{boundary[0]}L" for boundary in self._cuts})
        )
        sort_key = F.struct(*self._order)
        slice_key = F.struct(SLICE, *self._key)
        key_window = Window.partitionBy(*self._key).orderBy(SLICE)
        carried = [
            fn.inherit(F.col(name), key_window).alias(name)
            for name, fn in functions.items()
        ]
        carryover_df = (
            rows.filter(f"{self._key_hash} IN ({hot_key_hashes})")
            .groupBy(SLICE, *self._key)
            .agg(
                *(fn.summarize(sort_key).alias(name) for name, fn in functions.items())
            )
            .select(slice_key.alias("_heir"), F.struct(*carried).alias("_inherited"))
        )
        combined_columns = {
            name: fn.combine(F.col(name), F.col(f"_inherited.{name}"))
            for name, fn in functions.items()
        }
        # One row per slice of a hot key, so at most 2 * MAX_SLICE_BOUNDARIES rows are broadcast.
        return (
            result.join(F.broadcast(carryover_df), slice_key == F.col("_heir"), "left")
            .withColumns(combined_columns)
            .drop("_heir", "_inherited")
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign slice IDs: the key hash in the high bits and the boundary index in the low bits.

        The index counts the boundaries at or before the row. It is found by binary search, with one
        projection per level of the search tree so that it stays in whole-stage codegen.
        """
        tree_depth = len(self._cuts).bit_length()
        search_df = rows.selectExpr("*", self._position, "0 AS _passed")
        for height in reversed(range(tree_depth)):
            level_json = json.dumps(self._cuts[2**height - 1 :: 2 ** (height + 1)])
            boundary = (
                f"get(from_json('{level_json}', 'array<array<bigint>>'), _passed)"
            )
            next_index = F.expr(f"2 * _passed + IF({boundary} <= _position, 1, 0)")
            search_df = search_df.withColumn("_passed", next_index)
        slice_id = F.expr(f"shiftleft({self._key_hash}, {tree_depth}) + _passed")
        return search_df.withColumn(SLICE, slice_id).drop("_position", "_passed")


def _repartition_for_exchange_reuse(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition so that all branches of a plan read the same shuffle files.

    Spark reuses only identical exchanges, and Catalyst would push each branch's filters and
    projections below this one. A non-deterministic filter that references every column blocks both
    predicate pushdown and column pruning. It short-circuits on its always-true first term.
    """
    terms = [
        "spark_partition_id() >= 0",
        *(f"{quote_identifier(c)} IS NULL" for c in rows.columns),
    ]
    return rows.repartition(*key).filter(" OR ".join(terms))


def _sample_slice_boundaries(positions: DataFrame) -> list[tuple]:
    """Pick a boundary every ``SAMPLES_PER_SLICE`` rows of each key in a bounded-size sample."""
    row_count = positions.count()
    min_slices = SLICES_PER_PARTITION * shuffle_partitions(positions.sparkSession)
    sample_size = SAMPLES_PER_SLICE * min(
        max(min_slices, row_count // ROWS_PER_SLICE), MAX_SLICE_BOUNDARIES
    )
    # PySpark ignores the seed keyword unless fraction is also passed by keyword.
    rows = positions.sample(
        fraction=min(1.0, sample_size / max(row_count, 1)), seed=0
    ).collect()
    sample = [tuple(position) for (position,) in rows]
    sample.sort(key=lambda position: [(value is not None, value) for value in position])
    boundaries = []
    for _, key_positions in groupby(sample, lambda position: position[0]):
        boundaries += list(key_positions)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    return list(
        dict.fromkeys(boundaries[:: len(boundaries) // MAX_SLICE_BOUNDARIES + 1])
    )
