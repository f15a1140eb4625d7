"""Tests that unexpected messages are retained without failing jobs. All test data is synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from tailrace.operators.routing import DynamicRouting
from tailrace.session import default_settings
from tailrace.sinks.landing import QUARANTINE_TABLE
from tailrace.sources.logs import Subscription
from tailrace.streaming.archive import OTHER_TOPICS, ArchiveSettings, start_archive
from tailrace.streaming.runner import DRAIN
from tailrace.streaming.table_sink import TableSink
from tests.support.awkward import write_table
from tests.support.plain_avro import frame_message
from tests.support.small_log import ROUTED

AMOUNT_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2}
RECURSIVE_SCHEMA = {
    "type": "record",
    "name": "N",
    "fields": [{"name": "next", "type": ["null", "N"]}],
}


def test_reserved_and_long_routes_create_tables_after_target_limit_is_raised(
    spark, source, warehouse
):
    routes = [
        "quarantine.messages",
        "global_temp.t",
        "a." + "b" * 300,
        "a." + "b" * 301,
    ]
    source.add_schema(2, ROUTED)
    source.send(
        *(("t", source.encode(2, {"__iceberg_table": r, "id": 1})) for r in routes)
    )
    sink = TableSink(source.registry(), warehouse, DynamicRouting())
    start_args = source.log, Subscription(("t",)), warehouse.checkpoint("sink"), DRAIN
    with default_settings(spark, {"spark.tailrace.limit.targets": "3"}):
        limited_query = sink.start(*start_args)
    with pytest.raises(
        StreamingQueryException, match="raise spark.tailrace.limit.targets"
    ):
        limited_query.awaitTermination()
    sink.start(*start_args).awaitTermination()
    stored_df = warehouse.read_together(
        warehouse.table_names(), "__iceberg_table string"
    )
    route_by_table = dict(stored_df.collect())
    assert (
        sorted(route_by_table.values()) == sorted(routes)
        and QUARANTINE_TABLE not in route_by_table
    )
    assert warehouse.sql("SELECT * FROM messages", "0quarantine").count() == 1


def test_topics_beyond_report_limit_are_still_archived(spark, source, warehouse):
    source.send(("silver.a", b"1"), ("silver.b", b"2"), ("silver.c", b"3"))
    settings = ArchiveSettings(expected_tables=())
    checkpoint = warehouse.checkpoint("archive")
    reports = []
    with default_settings(spark, {"spark.tailrace.limit.reportedTopics": "1"}):
        job = start_archive(
            source.log, warehouse, settings, checkpoint, DRAIN, reports.append
        )
    job.awaitTermination()
    assert reports[0].written[OTHER_TOPICS] == 2 and len(warehouse.table_names()) == 3
