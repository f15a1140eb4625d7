"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tailrace.operators import timeline
from tailrace.plans import (
    accounts,
    agencies,
    bronze,
    events,
    log_health,
    permits,
    replicas,
    topics,
    transactions,
)
from tailrace.streaming import deployed


def get_executed_plan(spark, tables, job) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return job(spark, tables.folder)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        events.unify_events,
        permits.unwrap_after_images,
        permits.before_images_readable,
        topics.wire_unframe,
    ],
)
def test_row_transforms_avoid_shuffles_and_python_udfs(spark, sample_tables, job):
    assert not re.search(
        "Exchange|Python", get_executed_plan(spark, sample_tables, job)
    )


@pytest.mark.parametrize(
    "job",
    [
        log_health.row_conservation_audit,
        replicas.permit_orphan_children,
        topics.avro_decode,
    ],
)
def test_log_is_scanned_and_decoded_once(spark, sample_tables, job):
    plan = get_executed_plan(spark, sample_tables, job)
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)


@pytest.mark.parametrize(
    "job",
    [topics.avro_decode, topics.topic_pattern_scan, log_health.row_conservation_audit],
)
def test_topic_filter_is_pushed_down(spark, sample_tables, job):
    assert re.search(
        r"PushedFilters: \[.*(EqualTo|StringStartsWith)\(topic",
        get_executed_plan(spark, sample_tables, job),
    )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (log_health.offset_gap_audit, "record_value"),
        (log_health.capture_lag_quantiles, "AMDT_RSN_CN"),
        (permits.before_images_readable, "AMDT_RSN_CN"),
        (permits.permits_in_force, "AMDT_RSN_CN"),
        (transactions.txn_account_state_join, "before"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_tables, job, unread):
    schemas = re.findall(
        "ReadSchema: (.*)", get_executed_plan(spark, sample_tables, job)
    )
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "job",
    [
        accounts.change_chain_breaks,
        agencies.tax_revenue_converted,
        log_health.offset_gap_audit,
        transactions.txn_account_state_join,
        transactions.txn_rolling_activity,
    ],
)
def test_ordered_scans_use_sliced_windows_without_cross_joins(
    spark, awkward_tables, job
):
    plan = get_executed_plan(spark, awkward_tables, job)
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("_slice" in window for window in windows)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("job", "tables_read"),
    [
        (accounts.change_chain_breaks, 1),
        (log_health.offset_gap_audit, 1),
        (transactions.txn_account_state_join, 2),
        (transactions.txn_rolling_activity, 1),
    ],
)
def test_slice_summaries_reuse_shuffle_exchange(
    spark, sample_tables, monkeypatch, job, tables_read
):
    # Use a slice size small enough that every sample table has keys spanning multiple slices.
    monkeypatch.setattr(timeline, "ROWS_PER_SLICE", 20)
    result_df = job(spark, sample_tables.folder)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert (
        "ReusedExchange" in final_plan and final_plan.count("FileScan") == tables_read
    )


@pytest.mark.parametrize(
    "job", [deployed.cdc_to_typed_tables, deployed.route_by_patterns_stream]
)
def test_typed_sinks_decode_each_batch_once(spark, sample_tables, monkeypatch, job):
    calls, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F, "arrow_udf", lambda *args: calls.append(args) or arrow_udf(*args)
    )
    job(spark, sample_tables.folder)
    assert len(calls) == 1


def test_bronze_schema_profiling_avoids_python_udfs(spark, sample_tables):
    assert "Python" not in get_executed_plan(
        spark, sample_tables, bronze.bronze_json_schema_profile
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_tables):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(spark, sample_tables, agencies.trade_top_companies),
    )
