"""Unit tests for DataFrame operators on small inputs."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrace.operators.days import MAX_RANGES, AffectedDays
from tailrace.operators.envelopes import to_silver_rows
from tailrace.operators.quantiles import exact_median
from tailrace.operators.schemas import SchemaConflict, merge_schemas
from tailrace.operators.timeline import (
    SLICE,
    Timeline,
    preceding_max,
    last_non_null,
    next_row,
    previous_row,
    running_sum,
)
from tailrace.session import broadcast_if_small, collect_bounded
from tests.support.compare import assert_same_rows, collect_rows

IMAGE_SCHEMA = "struct<ID int>"


@pytest.mark.parametrize(
    ("schema", "row", "ids"),
    [
        (f"after {IMAGE_SCHEMA}, op string", ((1,), "d"), [1]),
        (f"after {IMAGE_SCHEMA}", ((None,),), [None]),
        (f"after {IMAGE_SCHEMA}", (None,), []),
        ("after string", ("text",), []),
        ("op string", ("c",), []),
        (f"payload struct<after {IMAGE_SCHEMA}>", (((2,),),), [2]),
        (
            f"after {IMAGE_SCHEMA}, payload struct<after {IMAGE_SCHEMA}>",
            ((1,), None),
            [1],
        ),
        (
            f"after {IMAGE_SCHEMA}, payload struct<after {IMAGE_SCHEMA}>",
            ((1,), (None,)),
            [],
        ),
        (f"after {IMAGE_SCHEMA}, payload struct<op string>", ((1,), ("c",)), []),
        (f"after {IMAGE_SCHEMA}, payload string", ((1,), "text"), [1]),
    ],
)
def test_to_silver_rows_selects_top_level_or_payload_after_image(
    spark, schema, row, ids
):
    silver_df = to_silver_rows(spark.createDataFrame([row], schema), "silver.t")
    assert [silver_row.asDict() for silver_row in silver_df.collect()] == [
        {"__iceberg_table": "silver.t", "id": i} for i in ids
    ]


@pytest.mark.parametrize(
    "image", ["struct<ID int, id int>", "struct<__ICEBERG_TABLE string>"]
)
def test_to_silver_rows_rejects_case_insensitive_name_collisions(spark, image):
    with pytest.raises(SchemaConflict, match="collide"):
        to_silver_rows(spark.createDataFrame([], f"after {image}"), "silver.t")


def test_merge_schemas_adds_columns_and_widens_types(spark):
    versions = [
        "a int, b double, s struct<x float>",
        "B float, A bigint, c string, s struct<x double, y int>",
    ]
    merged = merge_schemas(map(StructType.fromDDL, versions))
    assert merged == StructType.fromDDL(
        "a bigint, b double, s struct<x double, y int>, c string"
    )


@pytest.mark.parametrize("changed", ["string", "double", "decimal(10,0)", "array<int>"])
def test_merge_schemas_rejects_incompatible_type_changes(spark, changed):
    with pytest.raises(SchemaConflict, match="column a cannot change"):
        merge_schemas(map(StructType.fromDDL, ["a int", f"a {changed}"]))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: half have a hot key, a quarter a null key, and most share a timestamp."""
    rng = random.Random(0)
    keys = ["hot", "hot", None]
    times = [5, 5, 5, None]
    rows = [
        (
            rng.choice([*keys, str(rng.randrange(200))]),
            rng.choice([*times, rng.randrange(10)]),
            row_number,
            rng.randrange(-50, 50) if rng.random() < 0.01 else None,
        )
        for row_number in range(4000)
    ]
    return spark.createDataFrame(rows, "key string, time bigint, number int, value int")


def test_sliced_scans_match_native_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("time", "number")
    expected_df = skewed.select(
        "*",
        F.lag(F.struct("number")).over(window),
        F.lead(F.struct("number")).over(window),
        F.last("value", True).over(window),
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    result_df = Timeline(skewed, ["key"], ["time", "number"]).scan(
        skewed,
        previous=previous_row("number"),
        following=next_row("number"),
        known=last_non_null("value"),
        total=running_sum("value"),
        record=preceding_max("value"),
    )
    assert_same_rows(result_df.drop(SLICE), expected_df)


def test_chained_scans_compute_input_once(spark, skewed):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    timeline = Timeline(skewed, ["key"], ["time", "number"])
    first_df = timeline.scan(
        skewed.mapInArrow(count_rows, skewed.schema), known=last_non_null("value")
    )
    second_df = timeline.scan(first_df.filter("known > 0"), total=running_sum("number"))
    assert second_df.select("key", "total").collect()
    assert rows_computed.value == 4000


def test_slice_assignment_is_deterministic(skewed):
    first, second = (Timeline(skewed, ["key"], ["time", "number"]) for _ in range(2))
    total = running_sum("value")
    assert_same_rows(first.scan(skewed, total=total), second.scan(skewed, total=total))


def test_hot_keys_are_split_into_small_slices(skewed):
    result_df = Timeline(skewed, ["key"], ["time", "number"]).scan(
        skewed, total=running_sum("value")
    )
    assert (
        result_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 4000 / 8
    )


def test_median_is_exact_across_slices(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(300) / 7 for _ in range(size)]
        for size in (1, 2, 3, 4, 1000, 1001)
    }
    groups[0] = [1.0, 1.0, 2.0, 2.0]
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in [None, *groups[k]]], "k int, v double"
    )
    assert_same_rows(
        exact_median(df, ["k"], "v"),
        [(k, statistics.median(groups[k])) for k in groups],
    )


def test_affected_days_cover_batch_within_max_ranges(spark):
    start = date(2025, 1, 1)
    days = [start + timedelta(i**2) for i in range(60)]
    affected_days = AffectedDays.of(
        spark.createDataFrame(days, "date"), "value", before=1
    )
    calendar_df = spark.range(-5, 4000).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )
    covered_days = {
        day for (day,) in collect_rows(calendar_df.filter(affected_days.overlap("day")))
    }
    assert len(affected_days.ranges) == MAX_RANGES
    assert covered_days >= {
        day - timedelta(lookback) for day in days for lookback in (0, 1)
    }
    assert len(covered_days) < 1000


def test_collect_and_broadcast_respect_row_limits(spark):
    df = spark.range(5)
    with pytest.raises(ValueError, match="more than 4 topics"):
        collect_bounded(df, 4, "topics")
    assert broadcast_if_small(df, limit=4) is df
    assert_same_rows(broadcast_if_small(df, limit=5), df)
