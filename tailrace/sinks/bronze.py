"""Write JSON Lines files to date-partitioned folders in the bronze layer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from tailrace.files import StoragePath
from tailrace.functions.json_text import KEEP_NULLS_OPTIONS


def write_dated_json(df: DataFrame, partition_date: Column, folder: str) -> None:
    """Append rows as new JSON Lines files under ``folder/yyyy/mm/dd``, preserving null fields.

    Rows are rebalanced by day: small partitions get one file and large ones are split across tasks.
    """
    root = StoragePath(df.sparkSession, folder)
    rebalanced = df.withColumn("day", partition_date).hint("rebalance", "day")
    with root.staging_area() as staging_dir:
        rebalanced.write.partitionBy("day").options(**KEEP_NULLS_OPTIONS).json(
            str(staging_dir)
        )
        move_to_dated_folders(staging_dir, staging_dir.names(), root)


def move_to_dated_folders(
    staging_dir: StoragePath, partitions: Iterable[str], root: StoragePath
) -> None:
    """Move files from Spark's ``day=yyyy-mm-dd`` partition folders to ``root/yyyy/mm/dd``."""
    root.make_folder()
    for partition in partitions:
        target = root / partition.removeprefix("day=").replace("-", "/")
        if target.exists():
            for file in (staging_dir / partition).names():
                (staging_dir / partition / file).move_to(target / file)
        else:
            (staging_dir / partition).move_to(target)
