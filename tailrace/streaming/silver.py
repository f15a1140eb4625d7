"""Bronze-to-silver pipeline that streams CDC topics to silver topics or typed history tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailrace.deployment import ROUTE_FIELD
from tailrace.functions.naming import (
    silver_topic_name,
    source_table_name,
    target_table_name,
)
from tailrace.functions.text import lookup, quote_literal
from tailrace.operators.silver import (
    ImageKind,
    SilverLayout,
    decode_images,
    extract_images,
    get_image_expr,
    get_image_schema,
    derive_silver_schema,
    to_silver_messages,
)
from tailrace.session import logger, run_concurrently
from tailrace.sinks.commits import Commit
from tailrace.sinks.landing import append_records, quarantine
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.logs import MessageLog, Subscription, parse_topics
from tailrace.sources.registry import SchemaRegistry
from tailrace.streaming.runner import (
    BatchReport,
    BatchReporter,
    cache_batch,
    log_report,
    start_consumer,
)

Layouts = Mapping[ImageKind, SilverLayout]
WriteBuilder = Callable[[DataFrame, Layouts, Commit], list[Callable]]


@dataclass(frozen=True)
class SourceTask:
    """A named source system with a topic-to-table mapping and an optional transform.

    The transform takes one table's silver rows for a batch and returns the rows to write. It only
    applies to typed tables; silver topics always contain the images as captured.
    """

    name: str
    tables: Mapping[str, str]
    transform: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class SilverSettings:
    """Pipeline settings. ``topics`` (comma-separated) and ``approved`` also accept strings."""

    topics: str | Iterable[str]
    tasks: tuple[SourceTask, ...]
    approved: bool | str | None = False
    start: str | datetime = "earliest"
    topic_prefix: str = "silver."
    strip_prefix: str = ""
    name_style: str = "full"
    namespace: str = "silver"
    record_namespace: str = "silver"
    schema_group: str = "silver"

    def __post_init__(self):
        object.__setattr__(self, "topics", parse_topics(self.topics))
        object.__setattr__(
            self, "approved", str(self.approved).lower() in ("true", "yes", "1")
        )

    def task_of(self, topic: str) -> SourceTask:
        """Return the task for a topic, raising ``ValueError`` unless exactly one matches."""
        matching_tasks = [task for task in self.tasks if topic in task.tables]
        if len(matching_tasks) != 1:
            raise ValueError(
                f"topic {topic} needs exactly one source task, but has {len(matching_tasks)}"
            )
        return matching_tasks[0]


def list_routes(spark: SparkSession, settings: SilverSettings) -> DataFrame:
    """Return the source table, silver topic and target table for each configured topic."""
    topic = F.col("input_topic")
    table_by_topic = {
        name: table for task in settings.tasks for name, table in task.tables.items()
    }
    table = F.coalesce(
        lookup(topic, table_by_topic), source_table_name(topic, settings.strip_prefix)
    )
    naming_args = settings.topic_prefix, settings.strip_prefix, settings.name_style
    topics_df = spark.sql("SELECT 1").select(
        F.explode(F.lit(list(settings.topics))).alias("input_topic")
    )
    return topics_df.select(
        topic,
        table.alias("source_table"),
        silver_topic_name(topic, *naming_args).alias("silver_topic"),
        target_table_name(table, settings.namespace).alias("target_table"),
    )


def preview_routes(source: MessageLog, settings: SilverSettings) -> DataFrame:
    """Return each topic's route and backlog size as a dry run, without writing anything."""
    backlog_df = (
        source.read(Subscription(settings.topics))
        .groupBy(F.col("topic").alias("input_topic"))
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(record_value IS NULL) AS null_values"),
        )
    )
    routes_df = list_routes(source.spark, settings).drop("source_table")
    return routes_df.join(backlog_df, "input_topic", "left").fillna(0)


class SilverFlow:
    """Streams CDC after images to silver topics or directly to typed history tables.

    Deletes and tombstones are dropped, and undecodable messages are quarantined in the warehouse.
    Each message is read with its writer schema, and a silver schema is registered the first time
    a schema version is seen. Unless ``settings.approved`` is true, starting only logs the routes.
    """

    def __init__(
        self,
        source: MessageLog,
        registry: SchemaRegistry,
        warehouse: Warehouse,
        settings: SilverSettings,
        report: BatchReporter = log_report,
    ):
        self.source = source
        self.registry = registry
        self.warehouse = warehouse
        self.settings = settings
        self._report = report
        self._routes = {
            row.input_topic: row
            for row in list_routes(source.spark, settings).collect()
        }

    def start_topics(
        self, target: MessageLog, checkpoint: str, interval: str = "5 seconds"
    ) -> StreamingQuery | None:
        """Publish each after image to its silver topic in the target log."""
        process_batch = partial(
            self._handle, extract_images, partial(self._topic_writes, target)
        )
        return self._start(process_batch, checkpoint, interval)

    def start_tables(
        self, checkpoint: str, interval: str = "60 seconds"
    ) -> StreamingQuery | None:
        """Append each after image to its source table's history table, bypassing silver topics."""
        process_batch = partial(self._handle, decode_images, self._table_writes)
        return self._start(process_batch, checkpoint, interval)

    def _start(
        self, process_batch: Callable, checkpoint: str, interval: str
    ) -> StreamingQuery | None:
        if not self.settings.approved:
            for topic, _, silver_topic, table in self._routes.values():
                logger.warning(
                    "not approved: %s -> %s -> %s", topic, silver_topic, table
                )
            return None
        self._check_tasks()
        subscription = Subscription(self.settings.topics, start=self.settings.start)
        return start_consumer(
            self.source, subscription, process_batch, checkpoint, interval
        )

    def _check_tasks(self) -> None:
        """Validate that each topic and each target table maps to exactly one task."""
        task_by_table = {}
        for topic, route in self._routes.items():
            task = self.settings.task_of(topic)
            if task_by_table.setdefault(route.target_table, task) is not task:
                raise ValueError(
                    f"several source tasks would write to {route.target_table}"
                )

    def _handle(
        self,
        extract: Callable,
        build_writes: WriteBuilder,
        batch: DataFrame,
        commit: Commit,
    ) -> None:
        self.registry.refresh()
        layouts = {}
        written = Counter()
        rejected = Counter()
        with cache_batch(extract(batch, self.registry)) as images:
            # Safe to collect: at most two rows per configured topic and registered schema,
            # plus one per rejection reason.
            counts = images.groupBy(*ImageKind._fields, "reason").count().collect()
            for *fields, reason, count in sorted(
                counts, key=lambda row: row.schema_id or 0
            ):
                kind = ImageKind(*fields)
                if reason:
                    rejected[reason] += count
                elif layout := self._layout(kind):
                    layouts[kind] = layout
                    written[layout.target_table] += count
            actions = build_writes(images, layouts, commit) if layouts else []
            if rejected:
                actions.append(partial(quarantine, images, self.warehouse, commit))
            run_concurrently(batch.sparkSession, actions)
        self._report(BatchReport(commit.number, written, rejected))

    def _layout(self, kind: ImageKind) -> SilverLayout | None:
        image_schema = get_image_schema(
            self.registry[kind.schema_id].parsed, kind.wrapped
        )
        if image_schema is None:
            return None
        route = self._routes[kind.topic]
        schema = derive_silver_schema(
            image_schema, f"{self.settings.record_namespace}.{route.source_table}"
        )
        artifact = f"{route.silver_topic}-value"
        registered_schema = self.registry.register(
            self.settings.schema_group, artifact, schema
        )
        return SilverLayout(route.silver_topic, route.target_table, registered_schema)

    def _topic_writes(
        self, target: MessageLog, images: DataFrame, layouts: Layouts, commit: Commit
    ) -> list[Callable]:
        return [partial(target.publish, to_silver_messages(images, layouts), commit)]

    def _table_writes(
        self, images: DataFrame, layouts: Layouts, commit: Commit
    ) -> list[Callable]:
        by_table = defaultdict(dict)
        for kind, layout in layouts.items():
            by_table[layout.target_table][kind] = layout
        return [
            partial(self._land, images, group, table, commit)
            for table, group in by_table.items()
        ]

    def _land(
        self, images: DataFrame, layouts: Layouts, table: str, commit: Commit
    ) -> None:
        def select_records(topic: str, schema_id: int, wrapped: bool) -> DataFrame:
            predicate = f"topic = {quote_literal(topic)} AND schema_id = {schema_id} AND wrapped = {wrapped}"
            route_expr = f"{quote_literal(table)} AS {ROUTE_FIELD}"
            return images.filter(predicate).selectExpr(
                route_expr, f"{get_image_expr(schema_id, wrapped)} AS record"
            )

        record_groups = [
            (select_records(*kind), layout.schema) for kind, layout in layouts.items()
        ]
        transform = self.settings.task_of(next(iter(layouts)).topic).transform
        append_records(record_groups, self.warehouse.table(table), commit, transform)
