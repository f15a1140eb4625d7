"""Write rows to a directory incrementally, so that a stream reads multiple micro-batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tailrace.files import StoragePath
from tailrace.session import new_run_folder
from tailrace.sinks.commits import Commit, commit_rows
from tailrace.sources.tables import stream_files


def deliver(df: DataFrame, batch_expr: str, num_batches: int) -> Iterator[str]:
    """Commit rows where ``batch_expr`` is 0, 1, and so on, yielding the directory after each."""
    directory = StoragePath(df.sparkSession, new_run_folder(df.sparkSession))
    for batch_id in range(num_batches):
        commit_rows(
            df.filter(f"{batch_expr} = {batch_id}"),
            directory,
            Commit("delivery", batch_id),
        )
        yield str(directory)


def replay_batches(
    df: DataFrame, batch_expr: str, num_batches: int
) -> Iterator[DataFrame]:
    """Yield a streaming DataFrame over the committed rows after each batch."""
    for directory in deliver(df, batch_expr, num_batches):
        yield stream_files(df.sparkSession, directory, df.schema)
