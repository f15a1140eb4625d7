"""Atomic, idempotent appends.

Rows are written to a hidden staging folder, which is then renamed to the commit name. If that
path already exists, the write is skipped. Like Spark's streaming checkpoints, this relies
on a file system with atomic renames.

Commits can be partitioned by epoch day, so that readers can prune partitions without listing
their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrace.files import StoragePath

_DAY_PARTITION_COLUMN = "epoch-day"
DAY_PARTITION_PREFIX = f"{_DAY_PARTITION_COLUMN}="
# Commits with more distinct days are backlogs. These are rare and large, and stay unpartitioned.
DAY_SPLIT_THRESHOLD = 31


@dataclass(frozen=True)
class Commit:
    """A write identified by writer and sequence number, such as a streaming query's micro-batch."""

    writer: str
    number: int = 0

    @classmethod
    def once(cls) -> Commit:
        """Return a commit with a unique writer ID, for jobs that append on every run."""
        return cls(uuid.uuid4().hex)

    @classmethod
    def from_name(cls, name: str) -> Commit:
        writer, _, number = name.removeprefix("commit-").rpartition(".")
        return cls(writer, int(number))

    @property
    def name(self) -> str:
        return f"commit-{self.writer}.{self.number}"


def commit_rows(rows: DataFrame, folder: StoragePath, commit: Commit) -> None:
    """Append rows to a folder as a Parquet commit, unless the commit already exists."""
    if not (folder / commit.name).exists():
        with folder.staging_area() as staging_dir:
            rows.write.parquet(str(staging_dir))
            staging_dir.move_to(folder / commit.name)


def commit_by_day(
    rows: DataFrame, partition_date: Column | str, folder: StoragePath, commit: Commit
) -> None:
    """Append rows to daily partitions. ``partition_date`` must not be null.

    The commit is atomic and idempotent per partition, and a retry adds any missing partitions.
    """
    if (folder / commit.name).exists():
        return
    dated_df = rows.withColumn(
        _DAY_PARTITION_COLUMN, F.unix_date(partition_date)
    ).persist()
    try:
        if (
            dated_df.select(_DAY_PARTITION_COLUMN).distinct().count()
            > DAY_SPLIT_THRESHOLD
        ):
            return commit_rows(
                dated_df.sortWithinPartitions(_DAY_PARTITION_COLUMN).drop(
                    _DAY_PARTITION_COLUMN
                ),
                folder,
                commit,
            )
        with folder.staging_area() as staging_dir:
            dated_df.write.partitionBy(_DAY_PARTITION_COLUMN).parquet(str(staging_dir))
            for partition in staging_dir.names():
                if not (folder / partition / commit.name).exists():
                    (staging_dir / partition).move_to(folder / partition / commit.name)
    finally:
        dated_df.unpersist()


def read_days(
    spark: SparkSession,
    folder: StoragePath,
    schema: StructType | str,
    epoch_days: Container[int],
) -> DataFrame:
    """Read the partitions for the given epoch days, plus all unpartitioned commits."""
    names = [
        name
        for name in folder.names()
        if not name.startswith(DAY_PARTITION_PREFIX)
        or int(name.removeprefix(DAY_PARTITION_PREFIX)) in epoch_days
    ]
    paths = [str(folder / name) for name in names]
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def list_commits(folder: StoragePath) -> list[Commit]:
    """List a folder's commits, including those in daily partitions."""
    commits = []
    for name in folder.names():
        is_partition = name.startswith(DAY_PARTITION_PREFIX)
        commits += (
            list_commits(folder / name) if is_partition else [Commit.from_name(name)]
        )
    return commits
