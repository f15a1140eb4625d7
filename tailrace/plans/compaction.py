"""Compact the small files that streaming jobs write to tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tailrace.operators.groups import first_per_key
from tailrace.session import logger
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Table
from tailrace.streaming.archive import ARCHIVE_POSITION_COLUMNS


@dataclass(frozen=True)
class CompactionReport:
    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


def compact_table(table: Table, day: date | None = None) -> CompactionReport:
    """Compact a table or one of its daily partitions. On failure, the table is unchanged."""
    return _compact(table, lambda df: df.hint("rebalance"), day)


def compact_archive(table: Table, day: date | None = None) -> CompactionReport:
    """Compact an archive table and deduplicate by log position, keeping the first ingested row.

    Rewrite the full table to remove duplicates after a backfill. A past ingestion ``day`` (UTC) can
    be compacted while the archive job is running. Identical messages at different offsets are kept.
    """
    return _compact(
        table,
        lambda df: first_per_key(df, ARCHIVE_POSITION_COLUMNS, ["ingested_at"]),
        day,
    )


def _compact(
    table: Table, transform: Callable[[DataFrame], DataFrame], day: date | None
) -> CompactionReport:
    def count_files_and_rows() -> tuple[int, int]:
        df = table.read_day(day) if day else table.read()
        return len(df.inputFiles()), df.count()

    files_before, rows_before = count_files_and_rows()
    if day:
        table.rewrite_day(day, transform)
    else:
        table.rewrite(transform, Commit.once())
    files_after, rows_after = count_files_and_rows()
    report = CompactionReport(files_before, files_after, rows_before, rows_after)
    logger.info("compacted %s: %s", table.name, report)
    return report
