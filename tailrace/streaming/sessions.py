"""Streaming sessionization of transactions by account."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from decimal import Context, Decimal
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import ValueState

from tailrace.functions.times import MICROS_PER_MINUTE, period_number
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Warehouse
from tailrace.streaming.keyed_state import (
    STATE_VARIABLE,
    get_keyed_checkpoint_path,
    update_by_key,
)
from tailrace.streaming.runner import QueryChain, start_two_stage_query
from tailrace.streaming.state_tables import StateTable

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPANS_SCHEMA = "spans array<struct<first bigint, last bigint, txns bigint, total_etb decimal(38,2)>>"
# Spans are passed to Python and stored as JSON, with one array per field. Spark would convert
# nested rows value by value, which is slow for an account with many sessions.
_SPAN_ARRAYS_SCHEMA = "first array<bigint>, last array<bigint>, txns array<bigint>, total_etb array<decimal(38,2)>"


class ActivitySessions:
    """Maintains ``<namespace>.sessions``, grouping transactions at most ``gap_minutes`` apart.

    A backdated transaction can extend or merge sessions no matter how late it arrives, which a
    watermark would not allow. All of an account's sessions are therefore kept in state. The number
    of sessions is bounded by the time range covered, regardless of transaction volume.
    """

    def __init__(
        self, warehouse: Warehouse, namespace: str = "gold", gap_minutes: int = 30
    ):
        self._gap = gap_minutes * MICROS_PER_MINUTE
        self.sessions = StateTable(
            warehouse,
            f"{namespace}.sessions",
            """account_id bigint, session_start timestamp, session_end timestamp, txns bigint,
               total_etb decimal(38,2)""",
            f"""SELECT account_id, timestamp_micros(first) AS session_start,
                       timestamp_micros(last) AS session_end, txns, total_etb
                FROM (SELECT key.account_id, from_json(value.spans, '{_SPAN_ARRAYS_SCHEMA}') s FROM state)
                LATERAL VIEW inline(arrays_zip(s.first, s.last, s.txns, s.total_etb)) spans
                    AS first, last, txns, total_etb""",
            STATE_VARIABLE,
        )

    def start(
        self, txns: DataFrame, checkpoint: str, interval: str = "60 seconds"
    ) -> QueryChain:
        input_df = txns.select("account_id", "txn_date", "amount_etb")
        schema = f"account_id bigint, {_SPANS_SCHEMA}"
        return start_two_stage_query(
            input_df, self._spans, schema, self._keep, checkpoint, interval
        )

    def _spans(self, txns: DataFrame, _: Commit) -> DataFrame:
        """Pre-aggregate each account's transactions into one span per tumbling window.

        The window length equals the session gap, so transactions in a window always share a session.
        """
        span = F.struct(
            F.unix_micros(F.min("txn_date")).alias("first"),
            F.unix_micros(F.max("txn_date")).alias("last"),
            F.count("*").alias("txns"),
            F.sum("amount_etb").alias("total_etb"),
        )
        by_window = txns.groupBy("account_id", period_number("txn_date", self._gap))
        by_account = by_window.agg(span.alias("span")).groupBy("account_id")
        return by_account.agg(F.collect_list("span").alias("spans"))

    def _keep(self, spans: DataFrame, checkpoint: str, interval: str) -> StreamingQuery:
        json_df = spans.selectExpr(
            "account_id",
            "to_json(struct(spans.first, spans.last, spans.txns, spans.total_etb)) AS spans",
        )
        merge_fn = partial(_merge_sessions, gap=self._gap)
        merged_df = update_by_key(
            json_df, "account_id", merge_fn, "account_id bigint", "spans string"
        )
        return self.sessions.keep(
            merged_df, get_keyed_checkpoint_path(checkpoint), interval
        )


def _merge_sessions(
    rows: Iterable[Row], state: ValueState, *, gap: int
) -> Iterator[Row]:
    """Merge an account's new spans and stored sessions that are at most ``gap`` apart."""
    state_json = state.get() or ()
    new_json = (row.spans for row in rows)
    parsed = (json.loads(text, parse_float=str) for text in (*state_json, *new_json))
    spans = (span for arrays in parsed for span in zip(*arrays.values()))
    sessions, decimal_context = [], Context(prec=38)
    for start, end, txn_count, total in sorted(spans):
        if sessions and start - sessions[-1][1] <= gap:
            start, prev_end, prev_txn_count, prev_total = sessions.pop()
            end = max(end, prev_end)
            txn_count = txn_count + prev_txn_count
            total = str(decimal_context.add(Decimal(total), Decimal(prev_total)))
        sessions.append((start, end, txn_count, total))
    arrays = dict(zip(("first", "last", "txns", "total_etb"), zip(*sessions)))
    state.update((json.dumps(arrays),))
    return iter(())


ACTIVITY_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(txn_date) - lag(epoch_us(txn_date)) OVER (
        PARTITION BY account_id ORDER BY txn_date) > 1800000000 AS opens
    FROM bank_txns
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY txn_date) AS burst
    FROM gaps
)
SELECT account_id, min(txn_date) AS session_start, max(txn_date) AS session_end,
       count(*) AS txns, sum(amount_etb) AS total_etb
FROM numbered GROUP BY account_id, burst
"""
