"""Command-line interface: ``python -m tailrace <job>``."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailrace.deployment import (
    BANK_TABLES,
    PERMIT_SILVER_TOPICS_PATTERN,
    ROUTE_FIELD,
    SILVER_TOPICS_PATTERN,
    UNIFIED_TOPIC,
)
from tailrace.operators.capture import CaptureRules, SourceTable
from tailrace.operators.envelopes import IMAGES
from tailrace.operators.routing import DynamicRouting, StaticRouting
from tailrace.plans.bronze import append_cleansed_customers
from tailrace.plans.capture import publish_snapshot
from tailrace.plans.compaction import compact_archive, compact_table
from tailrace.plans.curation import curate_archive
from tailrace.plans.database_capture import CaptureSettings, DatabaseCapture
from tailrace.plans.erasure import get_deleted_keys, erase
from tailrace.plans.inspection import peek, to_json_lines
from tailrace.plans.schema_groups import count_decodable_by_group
from tailrace.session import build_session, logger
from tailrace.sinks.user_catalog import UserCatalog
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.jdbc import read_database_table
from tailrace.sources.kafka import KafkaLog
from tailrace.sources.logs import FileLog, MessageLog, Subscription, parse_topics
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import stream_table
from tailrace.streaming.account_state import BalanceTotals, CurrentAccounts
from tailrace.streaming.archive import ArchiveSettings, is_archive, start_archive
from tailrace.streaming.customers import CurrentCustomers
from tailrace.streaming.deployed import (
    BANK_TASK,
    PERMIT_FLOW,
    PERMIT_HISTORY_TABLES,
    PERMIT_TASK,
)
from tailrace.streaming.rates import DailyBars, PermitValuation
from tailrace.streaming.runner import DRAIN
from tailrace.streaming.sessions import ActivitySessions
from tailrace.streaming.silver import SilverFlow, SilverSettings, preview_routes
from tailrace.streaming.table_sink import TableSink
from tailrace.streaming.traffic import MessageDeduplicator, ThroughputAggregator
from tailrace.streaming.unify import start_unify_topics

_KAFKA_SCHEME = "kafka://"
_NAMING_OPTIONS = (
    "topic_prefix",
    "strip_prefix",
    "name_style",
    "namespace",
    "record_namespace",
    "schema_group",
)

# Incrementally maintained tables: the job class for each, followed by its input tables.
_MAINTAINED_TABLES = {
    "accounts": (CurrentAccounts, "account_changes"),
    "balance-totals": (BalanceTotals, "account_changes"),
    "sessions": (ActivitySessions, "bank_txns"),
    "fx-bars": (DailyBars, "fx_rates"),
    "valued-permits": (PermitValuation, "trade_permits", "fx_rates"),
    "throughput": (ThroughputAggregator, "topic_log"),
    "distinct-messages": (MessageDeduplicator, "topic_log"),
}


def _parse_start_position(text: str) -> str | datetime:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_KWARGS = dict(type=_parse_key_value, action="append")

_OPTIONS = {
    "log": dict(
        required=True, help="log to read: a Parquet path, or kafka://host:port"
    ),
    "target_log": dict(
        required=True, help="log to publish to: a folder, or kafka://host:port"
    ),
    "registry": dict(
        required=True, help="Parquet table of the registered Avro schemas"
    ),
    "warehouse": dict(
        required=True, help="root folder of tables, checkpoints and added schemas"
    ),
    "application_id": dict(
        help="name of the checkpoint; a new name replays from the start"
    ),
    "progress": dict(
        help="folder that remembers what Kafka got, if not spark.checkpoint.dir"
    ),
    "checkpoint": dict(help="checkpoint folder, if it is not to lie in the warehouse"),
    "interval": dict(
        help=f"time between batches, such as '10 seconds', or '{DRAIN}' to finish"
    ),
    "start": dict(
        type=_parse_start_position,
        default="earliest",
        help="earliest, latest or an instant",
    ),
    "topics": dict(type=parse_topics, required=True, help="comma-separated topics"),
    "pattern": dict(help="regular expression that whole topic names must match"),
    "approved": dict(
        default="false", help="true, yes or 1; anything else only shows a preview"
    ),
    "task": dict(
        type=pkgutil.resolve_name,
        action="append",
        default=[],
        help="module:SOURCE_TASK",
    ),
    "tables": dict(
        type=_parse_names,
        default=PERMIT_HISTORY_TABLES,
        help="tables that routes may name",
    ),
    "route_field": dict(default=ROUTE_FIELD, help="field by which records are routed"),
    "route": dict(
        **_KEY_VALUE_KWARGS,
        help="namespace.table=PATTERN of its routes; may be repeated",
    ),
    "catalog": dict(
        help="append to ordinary tables of this Spark catalog, not to the warehouse's"
    ),
    "into": dict(default="silver.customers", help="namespace.table"),
    "database": dict(
        required=True, help="JDBC URL, or a folder of schema/table.parquet"
    ),
    "server": dict(required=True, help="first part of the topics' names"),
    "table_key": dict(
        **_KEY_VALUE_KWARGS, required=True, help="schema.table=KEY,KEY; may be repeated"
    ),
    "include_schemas": dict(
        type=_parse_names, default=(), help="comma-separated; all if left out"
    ),
    "include_table": dict(
        action="append", default=[], help="pattern of schema.table to capture"
    ),
    "reroute": dict(
        nargs=2, metavar=("PATTERN", "REPLACEMENT"), help="rule that renames topics"
    ),
    "decimals": dict(choices=("number", "text"), default="number"),
    "avro_registry": dict(
        help="publish Avro by the schemas in this Parquet table, and not JSON"
    ),
    "group": dict(help="registry group to look the artifact up in, if not in all"),
    "groups": dict(
        type=_parse_names,
        default=(),
        help="registry groups to look at; all if left out",
    ),
    "only_topics": dict(
        type=_parse_names, default=(), help="topics that each group must have"
    ),
    "day": dict(type=date.fromisoformat, help="compact only this past day's folder"),
    "dynamic": dict(
        action="store_true", help="let records name any table with a safe name"
    ),
    "expected_tables": dict(
        type=_parse_names, default=BANK_TABLES, help="tables to create up front"
    ),
    "subject": dict(required=True, choices=_MAINTAINED_TABLES),
    "added_schemas": dict(
        help="folder of the schemas that jobs registered: <warehouse>/schemas"
    ),
    "output_topic": dict(default=UNIFIED_TOPIC),
    "bronze": dict(required=True, help="folder with JSON-lines files in yyyy/mm/dd"),
    "source": dict(required=True, help="Parquet path or JDBC URL of the rows"),
    "topic": dict(required=True),
    "key": dict(type=_parse_names, required=True, help="comma-separated primary key"),
    "artifact": dict(help="schema artifact, if not <topic>-value"),
    "version": dict(type=int, help="version of the artifact, if not the highest"),
    "count": dict(type=int, default=5, help="number of messages"),
    "image": dict(choices=IMAGES, default="after"),
    "table": dict(required=True, help="namespace.table"),
    "target_table": dict(required=True, help="namespace.table"),
    "statement": dict(required=True, help="Spark SQL"),
    "name": dict(required=True, help="such as plans.permits:permits_in_force"),
    "data_dir": dict(required=True, help="folder of the stored input tables"),
    "folder": dict(required=True, help="new folder to write to"),
    "output": dict(
        help="new folder for the result as Parquet; else its first rows are shown"
    ),
    **{name: dict(default=getattr(PERMIT_FLOW, name)) for name in _NAMING_OPTIONS},
}

_STREAMING_OPTIONS = ("warehouse", "application_id", "checkpoint", "interval")
_CAPTURE_OPTIONS = (
    "database",
    "server",
    "table_key",
    "include_schemas",
    "include_table",
    "reroute",
    "decimals",
    "avro_registry",
)
_PEEK_OPTIONS = ("artifact", "group", "version", "count", "image")
_ROUTING_OPTIONS = ("tables", "dynamic", "route_field", "route")
_SILVER_OPTIONS = (
    "log",
    "registry",
    "topics",
    "start",
    "approved",
    "task",
    *_NAMING_OPTIONS,
    *_STREAMING_OPTIONS,
)


@dataclass
class JobContext:
    """Parsed command-line options and the resources they configure."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def destination(self) -> Warehouse | UserCatalog:
        if self.options.catalog:
            return UserCatalog(self.spark, self.options.catalog, self.options.warehouse)
        return self.warehouse

    @cached_property
    def registry(self) -> SchemaRegistry:
        if "warehouse" in self.options:
            added_schemas_dir = f"{self.options.warehouse}/schemas"
        else:
            added_schemas_dir = self.options.added_schemas
        return SchemaRegistry(self.spark, self.options.registry, added_schemas_dir)

    @property
    def source(self) -> MessageLog:
        return self._open(self.options.log, FileLog)

    @property
    def target(self) -> MessageLog:
        return self._open(self.options.target_log, FileLog.create)

    @property
    def checkpoint(self) -> str:
        application_id = self.options.application_id or vars(self.options).get(
            "subject"
        )
        return self.options.checkpoint or self.warehouse.checkpoint(
            application_id or self.options.job
        )

    def stream(self, start: Callable[..., StreamingQuery], *args) -> None:
        """Start a query with the configured checkpoint and trigger interval; await termination."""
        trigger_kwargs = (
            {"interval": self.options.interval} if self.options.interval else {}
        )
        start(*args, checkpoint=self.checkpoint, **trigger_kwargs).awaitTermination()

    def approved_flow(self) -> SilverFlow | None:
        """Return the silver flow if approved. Otherwise preview its routes and return None."""
        options = self.options
        tasks = (PERMIT_TASK, BANK_TASK, *options.task)
        naming_kwargs = {name: getattr(options, name) for name in _NAMING_OPTIONS}
        settings = SilverSettings(
            options.topics, tasks, options.approved, options.start, **naming_kwargs
        )
        if settings.approved:
            return SilverFlow(self.source, self.registry, self.warehouse, settings)
        preview_routes(self.source, settings).show(len(settings.topics), truncate=False)
        return None

    def deliver(self, result_df: DataFrame) -> None:
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(truncate=False)

    def _open(
        self, address: str, file_log_factory: Callable[..., FileLog]
    ) -> MessageLog:
        if address.startswith(_KAFKA_SCHEME):
            progress_dir = vars(self.options).get("progress") or vars(self.options).get(
                "warehouse"
            )
            return KafkaLog(
                self.spark, address.removeprefix(_KAFKA_SCHEME), progress=progress_dir
            )
        return file_log_factory(self.spark, address)


_JOBS: dict[str, tuple[Callable[[JobContext], None], Sequence[str]]] = {}


def _register_job(name: str, *option_names: str) -> Callable:
    def register(handler: Callable[[JobContext], None]) -> Callable:
        _JOBS[name] = handler, option_names
        return handler

    return register


@_register_job(
    "snapshot",
    "source",
    "topic",
    "key",
    "target_log",
    "registry",
    "added_schemas",
    "progress",
)
def _snapshot(run: JobContext) -> None:
    """Publish every row of a table to its topic, server.schema.table, as a snapshot envelope."""
    source_uri = run.options.source
    table = SourceTable(*run.options.topic.split(".", 2), key=run.options.key)
    if source_uri.startswith("jdbc:"):
        table_name = f"{table.schema}.{table.table}"
        source_df = read_database_table(
            run.spark, source_uri, table_name, split_column=table.key[0]
        )
    else:
        source_df = run.spark.read.parquet(source_uri)
    publish_snapshot(source_df, table, run.target, run.registry)


@_register_job(
    "capture",
    *_CAPTURE_OPTIONS,
    "target_log",
    "warehouse",
    "application_id",
    "checkpoint",
)
def _capture(run: JobContext) -> None:
    """Publish an initial snapshot of a database's tables, then their changes on later runs."""
    options = run.options
    primary_keys = {name: _parse_names(key) for name, key in options.table_key}
    rules = CaptureRules(
        options.include_schemas, (), tuple(options.include_table), options.reroute
    )
    settings = CaptureSettings(
        options.server, primary_keys, rules, options.decimals == "text"
    )
    registry = options.avro_registry and SchemaRegistry(
        run.spark, options.avro_registry
    )

    def read_table(name: str) -> DataFrame:
        if options.database.startswith("jdbc:"):
            return read_database_table(
                run.spark, options.database, name, primary_keys[name][0]
            )
        return run.spark.read.parquet(
            f"{options.database}/{name.replace('.', '/', 1)}.parquet"
        )

    DatabaseCapture(settings, run.target, run.checkpoint, registry).run(read_table)


@_register_job("silver-topics", *_SILVER_OPTIONS, "target_log")
def _stream_silver_topics(run: JobContext) -> None:
    """Stream CDC topics to silver topics as flattened after images."""
    if flow := run.approved_flow():
        run.stream(flow.start_topics, run.target)


@_register_job("typed-tables", *_SILVER_OPTIONS)
def _stream_typed_tables(run: JobContext) -> None:
    """Stream CDC topics directly to typed history tables."""
    if flow := run.approved_flow():
        run.stream(flow.start_tables)


@_register_job(
    "table-sink",
    "log",
    "registry",
    "pattern",
    "start",
    *_ROUTING_OPTIONS,
    *_STREAMING_OPTIONS,
)
def _run_table_sink(run: JobContext) -> None:
    """Stream silver topics to tables based on each record's routing field."""
    options = run.options
    static_routing = StaticRouting.by_name(options.tables)
    static_routing = (
        StaticRouting(dict(options.route)) if options.route else static_routing
    )
    routing = DynamicRouting() if options.dynamic else static_routing
    pattern = options.pattern or PERMIT_SILVER_TOPICS_PATTERN
    sink = TableSink(run.registry, run.warehouse, routing, options.route_field)
    run.stream(
        sink.start, run.source, Subscription(pattern=pattern, start=options.start)
    )


@_register_job(
    "archive",
    "log",
    "pattern",
    "start",
    "expected_tables",
    "namespace",
    "catalog",
    *_STREAMING_OPTIONS,
)
def _archive(run: JobContext) -> None:
    """Archive raw messages, one table per topic."""
    options = run.options
    pattern = options.pattern or SILVER_TOPICS_PATTERN
    settings = ArchiveSettings(
        pattern, options.start, options.expected_tables, options.namespace
    )
    run.stream(start_archive, run.source, run.destination, settings)


@_register_job(
    "unify", "log", "registry", "target_log", "output_topic", *_STREAMING_OPTIONS
)
def _unify(run: JobContext) -> None:
    """Merge the agency feed topics into one topic with a common event schema."""
    start_query = partial(start_unify_topics, output_topic=run.options.output_topic)
    run.stream(start_query, run.source, run.registry, run.target, run.warehouse)


@_register_job("maintain", "subject", "data_dir", *_STREAMING_OPTIONS)
def _maintain(run: JobContext) -> None:
    """Incrementally update a table as files are added to the input tables."""
    job_class, *input_tables = _MAINTAINED_TABLES[run.options.subject]
    streams = [
        stream_table(run.spark, run.options.data_dir, name) for name in input_tables
    ]
    run.stream(job_class(run.warehouse).start, *streams)


@_register_job("cleanse-customers", "bronze", "warehouse", "catalog", "into")
def _cleanse_customers(run: JobContext) -> None:
    """Cleanse customer records from bronze JSON files and append them to a table."""
    append_cleansed_customers(run.options.bronze, run.destination, run.options.into)


@_register_job("load-customers", "bronze", *_STREAMING_OPTIONS)
def _load_customers(run: JobContext) -> None:
    """Incrementally merge bronze JSON files into gold.customers."""
    run.stream(CurrentCustomers(run.warehouse).start, run.options.bronze)


@_register_job("curate", "warehouse", "registry", "table", "target_table")
def _curate(run: JobContext) -> None:
    """Decode an archive table into a typed table."""
    curate_archive(
        run.warehouse, run.options.table, run.options.target_table, run.registry
    )


@_register_job("erase", "log", "registry", "topic", "key", "warehouse", "table")
def _erase(run: JobContext) -> None:
    """Erase all row versions from a history table for keys deleted in its CDC topic."""
    deleted_keys = get_deleted_keys(
        run.source, run.registry, run.options.topic, *run.options.key
    )
    print(erase(run.warehouse.table(run.options.table), deleted_keys))


@_register_job("compact", "warehouse", "table", "day")
def _compact(run: JobContext) -> None:
    """Compact a table into fewer files. Archive tables are also deduplicated by log position."""
    table = run.warehouse.table(run.options.table)
    compact = compact_archive if is_archive(table) else compact_table
    compact(table, run.options.day)


@_register_job("peek", "log", "registry", "added_schemas", "topic", *_PEEK_OPTIONS)
def _peek(run: JobContext) -> None:
    """Show a topic's first messages in readable form."""
    peek_kwargs = {name: getattr(run.options, name) for name in _PEEK_OPTIONS}
    preview_df = peek(run.source, run.registry, run.options.topic, **peek_kwargs)
    preview_df.show(run.options.count, truncate=False, vertical=True)


@_register_job(
    "decodable", "log", "registry", "added_schemas", "groups", "only_topics", "output"
)
def _report_decodability(run: JobContext) -> None:
    """Report how many messages per topic each registry group's latest schema can decode."""
    filters = run.options.groups, run.options.only_topics
    run.deliver(count_decodable_by_group(run.source, run.registry, *filters))


@_register_job("dump", "log", "registry", "added_schemas", "topics", "folder")
def _dump(run: JobContext) -> None:
    """Export whole topics as JSON lines."""
    messages_df = run.source.read(Subscription(run.options.topics))
    to_json_lines(messages_df, run.registry).write.text(run.options.folder)


@_register_job("sql", "warehouse", "statement", "namespace", "output")
def _sql(run: JobContext) -> None:
    """Run a SQL statement against the warehouse tables."""
    run.deliver(run.warehouse.sql(run.options.statement, run.options.namespace))


@_register_job("report", "name", "data_dir", "output")
def _report(run: JobContext) -> None:
    """Run a built-in report function that takes (spark, data_dir)."""
    report_fn = pkgutil.resolve_name(f"tailrace.{run.options.name}")
    run.deliver(report_fn(run.spark, run.options.data_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tailrace")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (handler, option_names) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(function=handler)
        for option in option_names:
            job_parser.add_argument("--" + option.replace("_", "-"), **_OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tailrace {options.job}")
    options.function(JobContext(spark, options))
