"""Tests for streaming jobs across restarts, mid-batch failures, replays and schema evolution."""

import os
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tailrace.operators.capture import CaptureRules
from tailrace.operators.events import FEEDS
from tailrace.operators.routing import StaticRouting
from tailrace.operators.schemas import SchemaConflict
from tailrace.plans.bronze import append_cleansed_customers
from tailrace.plans.capture import (
    CUSTOMERS,
    TRANSACTIONS,
    publish_changes,
    publish_snapshot,
)
from tailrace.plans.compaction import compact_archive
from tailrace.plans.curation import curate_archive
from tailrace.plans.database_capture import CaptureSettings, DatabaseCapture
from tailrace.plans.events import read_feed_events
from tailrace.sinks.landing import QUARANTINE_TABLE
from tailrace.sinks.warehouse import Table, Warehouse
from tailrace.sources.logs import FileLog, Subscription
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import read_table
from tailrace.streaming import account_state, rates, sessions, traffic, unify
from tailrace.streaming.archive import ArchiveSettings, read_archive, start_archive
from tailrace.streaming.customers import CurrentCustomers
from tailrace.streaming.runner import DRAIN, BatchReport
from tailrace.streaming.silver import SilverFlow, SilverSettings, SourceTask
from tailrace.streaming.state_tables import StateTable
from tailrace.streaming.table_sink import TableSink
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.deliveries import deliver, replay_batches
from tests.support.small_log import ROUTED, make_envelope_schema

SILVER_SETTINGS = SilverSettings(
    " raw-A, raw-B ",
    (SourceTask("db", {"raw-A": "A", "raw-B": "B"}),),
    "yes",
    strip_prefix="raw-",
)


@contextmanager
def crash_after_first_call(owner, method):
    """Patch a method to run once and then raise, and assert that the enclosed query fails."""
    original, calls = getattr(owner, method), []

    def call_once_and_raise(*args):
        calls.append(args)
        if len(calls) == 1:
            original(*args)
        raise OSError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged crash"
    ):
        patch.setattr(owner, method, call_once_and_raise)
        yield


def run_silver_flow(source, warehouse, settings=SILVER_SETTINGS, application="first"):
    flow = SilverFlow(source.log, source.registry(), warehouse, settings)
    flow.start_tables(warehouse.checkpoint(application), DRAIN).awaitTermination()


def run_archive(source, warehouse, settings=ArchiveSettings(), application="first"):
    reports = []
    checkpoint = warehouse.checkpoint(application)
    start_archive(
        source.log, warehouse, settings, checkpoint, DRAIN, reports.append
    ).awaitTermination()
    return reports


def ids(warehouse, table_name):
    return sorted(row.id for row in warehouse.table(table_name).read().collect())


@pytest.mark.parametrize(
    ("setting", "approved"),
    [
        (True, True),
        ("TRUE", True),
        ("Yes", True),
        ("1", True),
        (None, False),
        ("on", False),
        (" 1", False),
    ],
)
def test_approval_requires_explicit_true_value(setting, approved):
    assert replace(SILVER_SETTINGS, approved=setting).approved is approved


def test_nothing_is_created_without_approval(spark, source, tmp_path):
    source.send(("raw-A", source.insert(1)))
    output_dir = tmp_path / "out"
    warehouse = Warehouse(spark, str(output_dir), "unapproved_")
    target_log = FileLog(spark, str(output_dir / "log"))
    flow = SilverFlow(
        source.log,
        source.registry(),
        warehouse,
        SilverSettings(SILVER_SETTINGS.topics, SILVER_SETTINGS.tasks),
    )
    assert flow.start_tables(warehouse.checkpoint("tables")) is None
    assert flow.start_topics(target_log, warehouse.checkpoint("topics")) is None
    assert not output_dir.exists() and not spark.catalog.databaseExists(
        "unapproved_silver"
    )


def test_topic_without_source_task_is_rejected(source, warehouse):
    with pytest.raises(ValueError, match="raw-C needs exactly one source task"):
        run_silver_flow(
            source, warehouse, replace(SILVER_SETTINGS, topics="raw-A,raw-C")
        )


def test_flow_fails_on_case_insensitive_name_collision(source, warehouse):
    source.add_schema(
        2,
        make_envelope_schema(
            {"name": "ID", "type": "int"}, {"name": "id", "type": "int"}
        ),
    )
    source.send(("raw-A", source.encode(2, {"after": {"ID": 1, "id": 2}})))
    with pytest.raises(StreamingQueryException, match="collide once lower-cased: id"):
        run_silver_flow(source, warehouse)


def test_typed_table_writes_are_exactly_once_after_crash(source, warehouse):
    source.send(
        ("raw-A", source.insert(1)), ("raw-B", source.insert(2)), ("raw-B", b"damaged")
    )
    with crash_after_first_call(Table, "append"):
        run_silver_flow(source, warehouse)
    source.send(("raw-A", source.insert(1)))
    for _ in range(2):
        run_silver_flow(source, warehouse)
        assert (ids(warehouse, "silver.a"), ids(warehouse, "silver.b")) == ([1, 1], [2])
    quarantined_df = (
        warehouse.table(QUARANTINE_TABLE)
        .read()
        .select("record_key", "record_value", "reason")
    )
    assert collect_rows(quarantined_df) == [(b"key", b"damaged", "bad_magic")]

    run_silver_flow(source, warehouse, application="replay")
    assert ids(warehouse, "silver.b") == [2, 2]


def test_newly_enabled_topic_is_backfilled_exactly_once_despite_crashes(
    source, warehouse
):
    topic_a_settings = replace(SILVER_SETTINGS, topics="raw-A")

    def send_inserts(record_id):
        source.send(
            ("raw-A", source.insert(record_id)), ("raw-B", source.insert(record_id))
        )

    send_inserts(1)
    run_silver_flow(source, warehouse, topic_a_settings)
    send_inserts(2)
    with crash_after_first_call(Table, "append"):
        run_silver_flow(source, warehouse, topic_a_settings)
    send_inserts(3)
    with crash_after_first_call(Table, "append"):
        run_silver_flow(source, warehouse)
    run_silver_flow(source, warehouse)
    assert ids(warehouse, "silver.a") == ids(warehouse, "silver.b") == [1, 2, 3]

    send_inserts(4)
    for settings in (topic_a_settings, SILVER_SETTINGS, SILVER_SETTINGS):
        run_silver_flow(source, warehouse, settings)
    assert ids(warehouse, "silver.a") == ids(warehouse, "silver.b") == [1, 2, 3, 4]


def test_archive_backfills_topics_matched_by_broadened_pattern(source, warehouse):
    source.send(("silver.a", b"1"), ("silver.b", b"2"))
    run_archive(source, warehouse, ArchiveSettings(r"silver\.a", expected_tables=()))
    with pytest.raises(RuntimeError, match="topics have changed"):
        source.log.stream(Subscription(("silver.b",)), warehouse.checkpoint("first"))
    run_archive(source, warehouse, ArchiveSettings(expected_tables=()))
    assert_same_rows(read_archive(warehouse).select("payload"), [(b"1",), (b"2",)])


def test_running_flow_handles_schema_evolution(spark, source, warehouse):
    target_log = FileLog.for_new_run(spark)
    registry = source.registry()
    timestamp_type = {"type": "long", "connect.name": "io.debezium.time.MicroTimestamp"}
    new_field = {
        "name": "SEEN",
        "type": [timestamp_type, "null"],
        "default": 0,
        "doc": "When it was seen.",
    }
    checkpoint = warehouse.checkpoint("silver")
    flow = SilverFlow(source.log, registry, warehouse, SILVER_SETTINGS)
    query = flow.start_topics(target_log, checkpoint, "100 milliseconds")
    try:
        source.send(("raw-A", source.insert(1)))
        query.processAllAvailable()
        source.add_schema(
            2, make_envelope_schema({"name": "ID", "type": "long"}, new_field)
        )
        source.send(("raw-A", source.encode(2, {"after": {"ID": 2**40, "SEEN": 5}})))
        query.processAllAvailable()
    finally:
        query.stop()

    schema = source.registry().latest("silver.A-value")
    seen_field = schema.parsed.fields[-1]
    assert (schema.artifact_version, schema.parsed.name, seen_field.name) == (
        2,
        "silver.A",
        "seen",
    )
    assert (seen_field.attributes["default"], seen_field.type.branches[0].tag) == (
        0,
        "micros",
    )
    sink = TableSink(source.registry(), warehouse, StaticRouting.by_name(["silver.a"]))
    checkpoint = checkpoint + "2"
    sink.start(
        target_log, Subscription(("silver.A",)), checkpoint, DRAIN
    ).awaitTermination()
    assert_same_rows(warehouse.sql("SELECT id, seen FROM a"), [(1, None), (2**40, 5)])


def test_sink_fans_out_reports_rejected_records_and_recovers_from_crash(
    source, warehouse
):
    source.add_schema(2, ROUTED)
    routes = ["x.one", "x.two", "other"]
    source.send(
        ("t", b""),
        ("t", None),
        *(
            ("t", source.encode(2, {"__iceberg_table": r, "id": n}))
            for n, r in enumerate(routes)
        ),
    )
    reports = []
    checkpoint = warehouse.checkpoint("sink")
    routing = StaticRouting({"silver.one": r"x\.one", "silver.every": r"x\..*"})
    sink = TableSink(source.registry(), warehouse, routing, report=reports.append)
    with crash_after_first_call(Table, "append"):
        sink.start(
            source.log, Subscription(("t",)), checkpoint, DRAIN
        ).awaitTermination()
    sink.start(source.log, Subscription(("t",)), checkpoint, DRAIN).awaitTermination()
    assert (ids(warehouse, "silver.one"), ids(warehouse, "silver.every")) == (
        [0],
        [0, 1],
    )
    assert reports == [
        BatchReport(
            0,
            {"silver.one": 1, "silver.every": 2},
            {"refused_route": 1, "too_short": 1},
        )
    ]
    assert warehouse.table(QUARANTINE_TABLE).read().count() == 2


def test_archive_resumes_partially_written_batch(source, warehouse):
    source.send(
        ("silver.a", b"1"), ("silver.b", b""), ("silver.", b"3"), ("other", b"4")
    )
    with crash_after_first_call(Table, "append_files"):
        run_archive(source, warehouse)
    assert read_archive(warehouse).count() == 1
    source.send(("silver.a", None))
    counts = {"silver.": 1, "silver.a": 1, "silver.b": 1}
    assert run_archive(source, warehouse) == [
        BatchReport(0, counts),
        BatchReport(1, {}),
    ]
    assert run_archive(source, warehouse) == []
    assert_same_rows(
        read_archive(warehouse).select("payload"), [(b"1",), (b"",), (b"3",)]
    )
    assert warehouse.sql("SELECT * FROM banks").count() == 0


def test_archive_and_typed_rows_cannot_share_a_table(source, warehouse):
    source.send(("raw-A", source.insert(1)))
    run_silver_flow(source, warehouse)
    with pytest.raises(
        SchemaConflict, match="silver.a has the columns __iceberg_table, id"
    ):
        run_archive(source, warehouse, ArchiveSettings(expected_tables=("b", "a")))
    source.send(("raw-B", source.insert(1)))
    with pytest.raises(
        StreamingQueryException, match="silver.b has the columns kafka_topic"
    ):
        run_silver_flow(source, warehouse)


def test_archive_started_from_latest_resumes_from_checkpoint(source, warehouse):
    settings = ArchiveSettings(start="latest", expected_tables=())
    source.send(("silver.a", b"backlog"))
    run_archive(source, warehouse, settings)
    source.send(("silver.a", b"later"), ("silver.new", b"first"))
    run_archive(source, warehouse, settings)
    assert_same_rows(
        read_archive(warehouse).select("payload"), [(b"later",), (b"first",)]
    )


def test_compaction_deduplicates_backfill_and_curation_is_idempotent(source, warehouse):
    def curate():
        curate_archive(warehouse, "silver.a", "curated.a", source.registry())
        return (
            ids(warehouse, "curated.a"),
            warehouse.table("quarantine.curated_a").read().count(),
        )

    source.add_schema(2, ROUTED)
    record = source.encode(2, {"__iceberg_table": "", "id": 7})
    source.send(("silver.a", record), ("silver.a", b"damaged"))
    run_archive(source, warehouse)
    table = warehouse.table("silver.a")
    initial_rows = collect_rows(table.read())
    assert curate() == curate() == ([7], 1)

    source.send(("silver.a", record))
    run_archive(source, warehouse, application="backfill")
    assert table.read().select("ingested_at").distinct().count() == 2
    assert curate() == ([7, 7], 1)

    report = compact_archive(table)
    assert (report.rows_before, report.rows_after) == (5, 3)
    assert report.files_after < report.files_before
    assert set(initial_rows) < set(collect_rows(table.read()))
    assert curate() == ([7, 7], 1)


def test_completed_snapshot_is_not_republished(spark, awkward_tables):
    log = FileLog.for_new_run(spark)
    registry = SchemaRegistry.stored(spark, awkward_tables.folder)
    txns_df = read_table(spark, awkward_tables.folder, "bank_txns")
    incompatible_df = txns_df.withColumnRenamed("status", "state").withColumn(
        "amount", F.lit(1.5)
    )
    with pytest.raises(
        SchemaConflict, match="amount is double.*status is missing; state is not in"
    ):
        publish_snapshot(incompatible_df, TRANSACTIONS, log, registry)
    for _ in range(2):
        publish_snapshot(txns_df, TRANSACTIONS, log, registry)
    assert log.read().count() == txns_df.count()


def test_interrupted_capture_completes_before_next_capture(
    spark, tmp_path, monkeypatch
):
    log = FileLog.for_new_run(spark)
    settings = CaptureSettings(
        "db", {"app.t": ["id"], "audit.t": ["id"]}, CaptureRules(("app",))
    )
    capture = DatabaseCapture(settings, log, str(tmp_path))
    capture.run({"app.t": spark.range(2)}.get)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileLog, "publish", lambda *_: 1 / 0)
        capture.run({"app.t": spark.range(1)}.get)
    for _ in range(2):
        capture.run({"app.t": spark.range(2)}.get)
    op_expr = "get_json_object(string(record_value), '$.op')"
    published_df = (
        log.read()
        .orderBy("log_offset")
        .selectExpr("topic", "string(record_key)", op_expr)
    )
    expected = [("db.app.t", f'{{"id":{key}}}', op) for key, op in zip("0111", "rrdc")]
    assert collect_rows(published_df) == expected


def test_snapshot_offsets_are_deterministic(spark, tmp_path):
    def capture_snapshot(state_dir):
        log = FileLog.for_new_run(spark)
        capture = DatabaseCapture(
            CaptureSettings("db", {"app.t": ["id"]}), log, str(state_dir)
        )
        capture.run({"app.t": spark.range(12, numPartitions=12)}.get)
        return collect_rows(
            log.read().orderBy("log_offset").select("log_offset", "record_key")
        )

    first_snapshot = capture_snapshot(tmp_path / "first")
    assert len(first_snapshot) == 12
    assert capture_snapshot(tmp_path / "second") == first_snapshot


@pytest.mark.usefixtures("uncoalesced")
def test_changes_are_published_in_timestamp_order_per_key(spark):
    snapshots_df = (
        spark.range(600)
        .filter("id % 7 != 0")
        .repartition(5)
        .selectExpr(
            "id % 100 AS customer_id", "id div 100 AS taken_ms", "id AS balance"
        )
    )
    log = FileLog.for_new_run(spark)
    publish_changes(snapshots_df, range(6), CUSTOMERS, log)
    commit_ts = F.expr("int(get_json_object(string(record_value), '$.source.ts_ms'))")
    messages = collect_rows(
        log.read().select("record_key", "log_partition", "log_offset", commit_ts)
    )
    assert sorted(messages) == sorted(
        messages, key=lambda message: (message[0], message[3])
    )
    assert len({message[:2] for message in messages}) == 100


def test_unify_resumes_each_feed_regardless_of_input_order(
    spark, awkward_tables, warehouse
):
    output_dir = str(warehouse.root)
    checkpoint = warehouse.checkpoint("unify")
    batch_split = "log_offset % 2", 2
    deliveries = [
        deliver(read_table(spark, awkward_tables.folder, f.name), *batch_split)
        for f in FEEDS[:2]
    ]
    inputs = {feed: next(delivery) for feed, delivery in zip(FEEDS, deliveries)}
    for delivery in (*deliveries, *deliveries):
        unify.start_unify(
            spark, inputs, output_dir, checkpoint, DRAIN
        ).awaitTermination()
        inputs = dict(reversed(inputs.items()))
        next(delivery, None)
    events = collect_rows(
        unify.read_events(spark, output_dir).select("sourceSystem", "log_offset")
    )
    assert len(events) == len(set(events)) == 400


@pytest.mark.parametrize(
    ("job_type", "source_table", "result", "sql"),
    [
        (
            account_state.BalanceTotals,
            "account_changes",
            "totals",
            account_state.BALANCE_TOTALS_SQL,
        ),
        (
            account_state.CurrentAccounts,
            "account_changes",
            "accounts",
            account_state.CURRENT_ACCOUNTS_SQL,
        ),
        (rates.DailyBars, "fx_rates", "bars", rates.DAILY_BARS_SQL),
        (
            sessions.ActivitySessions,
            "bank_txns",
            "sessions",
            sessions.ACTIVITY_SESSIONS_SQL,
        ),
        (traffic.ThroughputAggregator, "topic_log", "metrics", traffic.THROUGHPUT_SQL),
        (unify.LatestEvents, None, "events", unify.LATEST_EVENTS_SQL),
    ],
    ids=["totals", "accounts", "bars", "sessions", "throughput", "latest events"],
)
def test_state_recovers_from_crash_in_every_batch(
    spark, awkward_tables, warehouse, job_type, source_table, result, sql
):
    data_dir = awkward_tables.folder
    df = (
        read_table(spark, data_dir, source_table)
        if source_table
        else read_feed_events(spark, data_dir)
    )
    for stream in replay_batches(df, f"pmod(hash({', '.join(df.columns)}), 3)", 3):
        job = job_type(warehouse)
        with crash_after_first_call(StateTable, "merge"):
            job.start(stream, warehouse.checkpoint("job"), DRAIN).awaitTermination()
        job.start(stream, warehouse.checkpoint("job"), DRAIN).awaitTermination()
    expected = awkward_tables.sql(sql)
    column_renames = {
        "sourceSystem": "source_system",
        "key": "event_key",
        "eventTime": "event_time",
    }
    state_df = getattr(job, result).read().withColumnsRenamed(column_renames)
    assert_same_rows(state_df.select(*expected.column_names), expected)


def test_balance_totals_update_state_only_for_accounts_in_batch(spark, warehouse):
    changes_df = spark.range(301).selectExpr(
        "id % 300 AS account_id",
        "id AS log_offset",
        "struct(id AS lsn) AS source",
        "struct(1 branch_id, 'ETB' currency, string(id < 300) status, 2.5 balance) AS after",
    )
    job = account_state.BalanceTotals(warehouse)
    streams = replay_batches(changes_df, "log_offset DIV 300", 2)
    chain = job.start(next(streams), warehouse.checkpoint("job"), "100 milliseconds")
    try:
        chain.processAllAvailable()
        next(streams)
        chain.processAllAvailable()
    finally:
        chain.stop()
    *_, last_progress = (
        batch for batch in chain.queries[-1].recentProgress if batch.numInputRows
    )
    assert [state.numRowsUpdated for state in last_progress.stateOperators] == [2, 1]
    assert_same_rows(
        job.totals.read().select("status", "accounts"), [("true", 299), ("false", 1)]
    )


def test_permit_valuation_is_independent_of_arrival_order(
    spark, awkward_tables, warehouse
):
    permits_df, quotes_df = (
        read_table(spark, awkward_tables.folder, n)
        for n in ("trade_permits", "fx_rates")
    )
    job = rates.PermitValuation(warehouse)
    replays = replay_batches(permits_df, "2 * (log_offset % 2)", 4), replay_batches(
        quotes_df, "1 + log_offset % 3", 4
    )
    for streams in zip(*replays):
        job.start(*streams, warehouse.checkpoint("valuation"), DRAIN).awaitTermination()
    expected = awkward_tables.sql(rates.VALUED_PERMITS_SQL)
    assert_same_rows(job.valued.read(), expected)


def test_redelivered_messages_are_deduplicated_across_batches(
    spark, awkward_tables, warehouse
):
    job = traffic.MessageDeduplicator(warehouse)
    messages_df = read_table(spark, awkward_tables.folder, "topic_log")
    for stream in replay_batches(messages_df, "log_offset % 2", 2):
        job.start(stream, warehouse.checkpoint("job"), DRAIN).awaitTermination()
    dedup_keys = "topic", "log_time", "hex(record_key)", "sha2(record_value, 256)"
    expected = awkward_tables.sql(traffic.FIRST_DELIVERIES_SQL).select(
        range(len(dedup_keys))
    )
    assert_same_rows(job.messages.read().selectExpr(*dedup_keys), expected)


def write_lines(base_dir: Path, relative_path: str, *lines: str) -> None:
    (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / relative_path).write_text("\n".join(lines))


def test_customer_loads_ingest_each_file_once_and_preserve_line_order_across_tasks(
    spark, warehouse, tmp_path
):
    # Synthetic customer records.
    name_updates = [f'{{"after":{{"id":1,"name":"v{n}"}}}}' for n in range(400)]
    write_lines(
        tmp_path, "2025/01/02/a.json", *name_updates, '{"before":{"id":"2"},"ts_ms":9}'
    )
    job = CurrentCustomers(warehouse)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        job.start(str(tmp_path), warehouse.checkpoint("loads")).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    write_lines(
        tmp_path,
        "2025/01/01/late.json",
        '{"after":{"id":2},"ts_ms":8}',
        name_updates[0],
    )
    os.utime(tmp_path / "2025/01/01/late.json", (1, 1))
    for _ in range(2):
        job.start(str(tmp_path), warehouse.checkpoint("loads")).awaitTermination()
    assert collect_rows(job.customers.read()) == [("1", "v399", None, None)]
    assert (warehouse.root / "checkpoints/loads/second/commits").names() == ["0", "1"]


def test_cleansing_appends_on_every_run_and_returns_row_count(warehouse, tmp_path):
    # Synthetic input lines.
    line = '{"after":{"id":7,"name":" N ","new":[1]},"ts_ms":1700000000000}'
    write_lines(
        tmp_path, "2025/01/01/a.json", line, line[:-1], line + "x", "", '{"after":null}'
    )
    assert [append_cleansed_customers(str(tmp_path), warehouse) for _ in range(2)] == [
        1,
        1,
    ]
    assert (
        collect_rows(warehouse.sql("SELECT * FROM customers"))
        == [("7", " N ", None, 1700000000000000)] * 2
    )
