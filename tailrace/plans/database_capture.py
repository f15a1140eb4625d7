"""Database-wide CDC: an initial snapshot of each included table, then incremental changes."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.files import StoragePath, VersionedDocument
from tailrace.operators.capture import (
    CaptureRules,
    SourceTable,
    change_envelopes,
    filter_and_route,
    snapshot_envelopes,
    to_messages,
)
from tailrace.sinks.commits import Commit
from tailrace.sources.logs import MessageLog
from tailrace.sources.registry import SchemaRegistry


@dataclass(frozen=True)
class CaptureSettings:
    """Source tables (``schema.table``), their primary keys, and the filtering and routing rules.

    A table's topic is ``<topic_prefix>.<schema>.<table>``, unless the rules route it elsewhere.
    """

    topic_prefix: str
    keys: Mapping[str, Sequence[str]]
    rules: CaptureRules = CaptureRules()
    decimals_as_text: bool = False


@dataclass(frozen=True)
class _CaptureRun:
    """State of one capture run: a table snapshot and the previous snapshot to diff against."""

    writer: str
    number: int
    taken_ms: int
    copy: str
    earlier_copy: str | None = None
    published: bool = False


@dataclass(frozen=True)
class DatabaseCapture:
    """Publishes keyed CDC envelopes, as Avro if a registry is given and JSON otherwise.

    Each run saves a snapshot of every included table in ``state_folder`` before publishing it, so
    the next run can complete an interrupted one from the same data. Only a table's two latest
    snapshots are ever read again.
    """

    settings: CaptureSettings
    log: MessageLog
    state_folder: str
    registry: SchemaRegistry | None = None

    def run(
        self, read_source: Callable[[str], DataFrame], snapshot_ms: int | None = None
    ) -> None:
        """Capture each table using ``read_source(schema.table)``. Excluded tables are not read."""
        snapshot_ms = (
            time.time_ns() // 1_000_000 if snapshot_ms is None else snapshot_ms
        )
        for table, topic in self._included_tables():
            table_name = f"{table.schema}.{table.table}"
            state_dir = StoragePath(self.log.spark, self.state_folder) / table_name
            run_history = VersionedDocument(state_dir / "runs")
            last_run = (saved_state := run_history.latest()) and _CaptureRun(
                **saved_state
            )
            if last_run and not last_run.published:
                self._publish(last_run, table, topic)

            snapshot_path = str(state_dir / f"copy-{snapshot_ms}-{uuid.uuid4().hex}")
            if last_run:
                run = _CaptureRun(
                    last_run.writer,
                    last_run.number + 1,
                    snapshot_ms,
                    snapshot_path,
                    last_run.copy,
                )
            else:
                run = _CaptureRun(
                    f"capture-{uuid.uuid4().hex}", 0, snapshot_ms, snapshot_path
                )
            read_source(table_name).write.parquet(run.copy)
            run_history.add(asdict(run))
            self._publish(run, table, topic)
            run_history.add(asdict(replace(run, published=True)))

    def _included_tables(self) -> list[tuple[SourceTable, str]]:
        tables = [
            SourceTable(self.settings.topic_prefix, *name.split(".", 1), key=tuple(key))
            for name, key in self.settings.keys.items()
        ]
        identifiers = F.lit(
            [[table.topic, table.schema, table.table] for table in tables]
        )
        tables_df = self.log.spark.sql("SELECT 1").select(F.posexplode(identifiers))
        tables_df = tables_df.selectExpr(
            "pos",
            "col[0] AS topic",
            "named_struct('schema', col[1], 'table', col[2]) AS source",
        )
        included = filter_and_route(tables_df, self.settings.rules).collect()
        return [(tables[row.pos], row.routed_topic) for row in included]

    def _read_copy(self, snapshot_path: str) -> DataFrame:
        """Read a snapshot's files in sorted order so offsets don't depend on listing order."""
        snapshot_dir = StoragePath(self.log.spark, snapshot_path)
        paths = [str(snapshot_dir / name) for name in snapshot_dir.names()] or [
            snapshot_path
        ]
        return self.log.spark.read.parquet(*paths)

    def _publish(self, run: _CaptureRun, table: SourceTable, topic: str) -> None:
        current_df = self._read_copy(run.copy)
        decimals_as_text = self.settings.decimals_as_text
        if run.earlier_copy is None:
            envelopes = snapshot_envelopes(
                current_df, table, run.taken_ms, decimals_as_text
            )
        else:
            snapshot_times_ms = run.taken_ms - 1, run.taken_ms
            previous_df = self.log.spark.read.parquet(run.earlier_copy)
            snapshots = current_df.withColumn(
                "taken_ms", F.lit(snapshot_times_ms[1])
            ).unionByName(
                previous_df.withColumn("taken_ms", F.lit(snapshot_times_ms[0])),
                allowMissingColumns=True,
            )
            envelopes = change_envelopes(
                snapshots, table, snapshot_times_ms, decimals_as_text
            )
        schema = self.registry and self.registry.latest(f"{topic}-value")
        messages = to_messages(envelopes, table, schema).withColumn(
            "topic", F.lit(topic)
        )
        self.log.publish(messages, Commit(run.writer, run.number))
