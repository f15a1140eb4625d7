"""Approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
_LG_CONFIG_K = 14

_NUM_TASK_GROUPS = 1_024


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would ignore empty strings and empty binary values.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), _LG_CONFIG_K)


def task_group_key() -> Column:
    """Return a pre-aggregation key, so that no single task has to merge every task's sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(_NUM_TASK_GROUPS)).alias("task_group")
