"""Sink that routes records from silver topics and appends them to typed tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailrace.avro.schema import to_spark_type
from tailrace.deployment import ROUTE_FIELD
from tailrace.functions.text import quote_identifier, quote_literal
from tailrace.operators.decoding import (
    decode_by_schema,
    record_sql,
    with_oversized_rejects,
)
from tailrace.operators.routing import Routing
from tailrace.session import collect_bounded, run_concurrently
from tailrace.sinks.commits import Commit
from tailrace.sinks.landing import QUARANTINE_TABLE, append_records, quarantine
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.logs import MessageLog, Subscription
from tailrace.sources.registry import RegisteredSchema, SchemaRegistry
from tailrace.streaming.runner import (
    BatchReport,
    BatchReporter,
    cache_batch,
    log_report,
    start_consumer,
)

# Default limit on (table, schema) pairs per batch. Exceeding it fails the job to protect the catalog.
MAX_TARGETS = 10_000


@dataclass(frozen=True)
class TableSink:
    """Writes framed records to typed tables, creating tables and evolving schemas as needed.

    Records are not deduplicated. Undecodable messages and unroutable records are quarantined and
    counted in the report. ``keep`` lists the log columns to store with each record, and
    ``transform`` is applied to the rows before they are written. ``by_day`` is a date expression
    used to partition the output.
    """

    registry: SchemaRegistry
    warehouse: Warehouse
    routing: Routing
    route_field: str = ROUTE_FIELD
    keep: Sequence[str] = ()
    transform: Callable[[DataFrame], DataFrame] | None = None
    by_day: Column | None = None
    quarantine_table: str = QUARANTINE_TABLE
    report: BatchReporter = log_report

    def start(
        self,
        log: MessageLog,
        topics: Subscription,
        checkpoint: str,
        interval: str = "60 seconds",
    ) -> StreamingQuery:
        """Stream the topics to their target tables, committing once per table per ``interval``."""
        return start_consumer(log, topics, self.write, checkpoint, interval)

    def write(self, messages: DataFrame, commit: Commit) -> None:
        """Write one batch of messages. The write is idempotent for a given commit."""
        self.registry.refresh()
        schemas_by_table = defaultdict(list)
        written = Counter()
        rejected = Counter()
        with cache_batch(self._routed(messages), clustered_by=["target"]) as routed_df:
            counts_df = routed_df.groupBy("target", "schema_id", "reason").count()
            for table, schema_id, reason, count in collect_bounded(
                counts_df, MAX_TARGETS, "targets"
            ):
                if reason:
                    rejected[reason] += count
                else:
                    schemas_by_table[table].append(self.registry[schema_id])
                    written[table] += count
            actions = [
                partial(self._land, routed_df, table, schemas_by_table[table], commit)
                for table, _ in written.most_common()
            ]
            if rejected:
                actions.append(
                    partial(
                        quarantine,
                        routed_df,
                        self.warehouse,
                        commit,
                        self.quarantine_table,
                    )
                )
            run_concurrently(messages.sparkSession, actions)
        self.report(BatchReport(commit.number, written, rejected))

    def _routed(self, messages: DataFrame) -> DataFrame:
        """Assign each message either a ``target`` and ``schema_id``, or a rejection ``reason``."""
        non_null_df = messages.filter("record_value IS NOT NULL")
        decoded_df, record_types = decode_by_schema(
            non_null_df, self.registry, to_spark_type
        )
        route_exprs = [
            F.expr(f"string({record_sql(schema_id)}.{quote_identifier(name)})")
            for schema_id, record_type in record_types.items()
            for name in record_type.names
            if name.lower() == self.route_field.lower()
        ]
        target_tables = F.when(
            F.isnull("reason"), self.routing.tables(F.col("route"), F.col("topic"))
        )
        column_updates = {
            "reason": F.expr("IF(target IS NULL, nvl(reason, 'refused_route'), NULL)"),
            "schema_id": F.expr("IF(target IS NULL, NULL, schema_id)"),
        }
        if "record_value" not in self.keep:
            column_updates["record_value"] = F.expr(
                "IF(target IS NULL, record_value, NULL)"
            )
        return (
            with_oversized_rejects(decoded_df)
            .withColumn("route", F.coalesce(*route_exprs, F.lit(None).cast("string")))
            .withColumn("target", F.explode_outer(target_tables))
            .withColumns(column_updates)
        )

    def _land(
        self,
        routed_df: DataFrame,
        table: str,
        schemas: list[RegisteredSchema],
        commit: Commit,
    ) -> None:
        def select_records(schema_id: int) -> DataFrame:
            filtered_df = routed_df.filter(
                f"target = {quote_literal(table)} AND schema_id = {schema_id}"
            )
            return filtered_df.selectExpr(
                *self.keep, f"{record_sql(schema_id)} AS record"
            )

        record_groups = [
            (select_records(schema.schema_id), schema) for schema in schemas
        ]
        append_records(
            record_groups,
            self.warehouse.table(table),
            commit,
            self.transform,
            self.by_day,
        )
