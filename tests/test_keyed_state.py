"""Tests for streaming jobs that update per-account state in Python. All test data is synthetic."""

from decimal import Decimal

from pyspark.sql import functions as F

from tailrace.functions.times import MICROS_PER_MINUTE
from tailrace.sinks.warehouse import Warehouse
from tailrace.streaming.account_state import BalanceTotals
from tailrace.streaming.runner import DRAIN
from tailrace.streaming.sessions import ActivitySessions
from tests.support.compare import assert_same_rows
from tests.support.deliveries import replay_batches

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE
MAX_AMOUNT = Decimal("9999999999999999.99")


def drain_job(job, stream, warehouse):
    """Run a job on all available input and return its stateful query."""
    query_chain = job.start(stream, warehouse.checkpoint("job"), DRAIN)
    query_chain.awaitTermination()
    return query_chain.queries[-1]


def replay_txn_batches(spark, rows, num_batches):
    schema = "batch int, account_id bigint, micros bigint, amount_etb decimal(18,2)"
    txns_df = spark.createDataFrame(rows, schema).withColumn(
        "txn_date", F.timestamp_micros("micros")
    )
    return replay_batches(txns_df, "batch", num_batches)


def replay_change_batches(spark, rows, num_batches):
    schema = """batch int, account_id bigint, lsn bigint, log_offset bigint,
        after struct<branch_id int, currency string, status string, balance decimal(18,2)>"""
    changes_df = spark.createDataFrame(rows, schema).withColumn(
        "source", F.struct("lsn")
    )
    return replay_batches(changes_df, "batch", num_batches)


def test_sessions_update_only_accounts_in_batch_without_pandas(
    spark, warehouse, capsys
):
    rows = [(i // 50, i % 50, 0, Decimal(1)) for i in range(51)]
    job = ActivitySessions(warehouse)
    *_, last_query = [
        drain_job(job, stream, warehouse)
        for stream in replay_txn_batches(spark, rows, 2)
    ]
    assert [
        state.numRowsUpdated for state in last_query.recentProgress[0].stateOperators
    ] == [1]
    job.sessions.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    last_query.explain()
    plan = capsys.readouterr().out
    assert "Pandas" not in plan and plan.count("Exchange") == 1


def test_sessions_handle_late_duplicate_and_null_values(spark, warehouse):
    cent, large_int = Decimal("0.01"), 2**62 + 1
    rows = [
        (1, 1, -SESSION_GAP_MICROS, MAX_AMOUNT),
        (1, 1, SESSION_GAP_MICROS, MAX_AMOUNT),
        (1, 1, 2 * SESSION_GAP_MICROS + 1, cent),
        (2, 1, 0, cent),
        (2, 1, 2 * SESSION_GAP_MICROS + 1, -cent),
        *[(batch, None, 5, cent) for batch in (1, 1, 2)],
        (1, large_int, large_int, cent),
        (2, large_int, -large_int, None),
        (2, 2, None, cent),
    ]
    job = ActivitySessions(warehouse)
    streams = replay_txn_batches(spark, rows, 3)
    drain_job(job, next(streams), warehouse)
    assert job.sessions.read().collect() == []
    for stream in streams:
        drain_job(job, stream, warehouse)
    expected = [
        (1, -SESSION_GAP_MICROS, SESSION_GAP_MICROS, 3, 2 * MAX_AMOUNT + cent),
        (1, 2 * SESSION_GAP_MICROS + 1, 2 * SESSION_GAP_MICROS + 1, 2, 0),
        (None, 5, 5, 3, 3 * cent),
        (large_int, large_int, large_int, 1, cent),
        (large_int, -large_int, -large_int, 1, None),
        (2, None, None, 1, cent),
    ]
    reopened = Warehouse(
        spark, str(warehouse.root), f"other_{warehouse.catalog_prefix}"
    )
    assert_same_rows(reopened.sql("SELECT * FROM sessions", "gold"), expected)


def test_sessions_rebuild_state_after_stateful_operator_change(spark, warehouse):
    class LegacySessions(ActivitySessions):
        def _keep(self, spans, checkpoint, interval):
            return self.sessions.keep(
                spans.groupBy("account_id").count(), checkpoint, interval
            )

    streams = replay_txn_batches(
        spark, [(0, 1, 0, Decimal(1)), (1, 1, SESSION_GAP_MICROS, Decimal(2))], 2
    )
    job = ActivitySessions(warehouse)
    drain_job(LegacySessions(warehouse), next(streams), warehouse)
    drain_job(job, next(streams), warehouse)
    assert_same_rows(job.sessions.read(), [(1, 0, SESSION_GAP_MICROS, 2, 3)])


def test_balance_totals_plan_has_two_shuffles_and_no_pandas(spark, warehouse, capsys):
    (stream,) = replay_change_batches(
        spark, [(0, 1, 1, 1, (1, "ETB", "open", Decimal(1)))], 1
    )
    drain_job(BalanceTotals(warehouse), stream, warehouse).explain()
    plan = capsys.readouterr().out
    assert "Pandas" not in plan and plan.count("Exchange") == 2


def test_balance_totals_handle_late_duplicate_and_null_values(spark, warehouse):
    normal_key = (1, "ETB", "open")
    null_key = (None, None, None)
    special_key = (1, "", ' "ክፍት"\\\n')
    one, large_lsn = Decimal(1), 2**62
    rows = [
        *[(batch, 1, 5, 1, (*normal_key, MAX_AMOUNT)) for batch in (1, 1, 2)],
        (1, None, large_lsn, 3, (*normal_key, MAX_AMOUNT)),
        (2, None, large_lsn + 1, 2, (*special_key, one)),
        (1, 2, -1, 4, (*null_key, None)),
        (2, 2, None, 5, (*normal_key, one)),
        (1, 3, 9, 6, None),
        (2, 3, 8, 7, (*normal_key, one)),
        (1, 4, None, 8, (2, "USD", "open", one)),
        (2, 4, None, 9, None),
    ]
    expected_per_batch = [
        [],
        [
            (*normal_key, 2, 2 * MAX_AMOUNT),
            (*null_key, 1, 0),
            (2, "USD", "open", 1, one),
        ],
        [(*normal_key, 1, MAX_AMOUNT), (*null_key, 1, 0), (*special_key, 1, one)],
    ]
    job = BalanceTotals(warehouse)
    for stream, expected in zip(
        replay_change_batches(spark, rows, 3), expected_per_batch
    ):
        drain_job(job, stream, warehouse)
        assert_same_rows(job.totals.read(), expected)


def test_balance_totals_rebuild_state_after_stateful_operator_change(spark, warehouse):
    class LegacyBalanceTotals(BalanceTotals):
        def _count(self, changes, checkpoint, interval):
            return self.totals.keep(
                changes.groupBy("account_id").count(), checkpoint, interval
            )

    rows = [(i, i, 1, i, (1, "ETB", "open", Decimal(2))) for i in range(2)]
    job = BalanceTotals(warehouse)
    streams = replay_change_batches(spark, rows, 2)
    drain_job(LegacyBalanceTotals(warehouse), next(streams), warehouse)
    drain_job(job, next(streams), warehouse)
    assert_same_rows(job.totals.read(), [(1, "ETB", "open", 2, 4)])
