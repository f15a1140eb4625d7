"""Compare results as multisets of rows."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def canonical_json(value) -> str:
    return json.dumps(value, ensure_ascii=True, allow_nan=False)


def assert_same_rows(actual, expected, json_columns=()) -> None:
    """Assert that two results contain the same rows, ignoring row order.

    Floats are compared to nine significant digits. ``json_columns`` in ``actual`` are normalized
    with ``canonical_json`` first, so key order still matters.
    """
    json_indices = {actual.columns.index(name) for name in json_columns}
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    actual = [
        tuple(
            canonical_json(json.loads(v)) if i in json_indices and v else v
            for i, v in enumerate(row)
        )
        for row in actual
    ]

    def sort_key(row):
        return [(v is not None, f"{v:.6g}" if isinstance(v, float) else v) for v in row]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)
