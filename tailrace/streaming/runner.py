"""Run streaming jobs as idempotent micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tailrace.files import StoragePath
from tailrace.operators.schemas import conform_to_schema
from tailrace.session import default_settings, logger
from tailrace.sinks.commits import Commit, commit_rows
from tailrace.sources.logs import MessageLog, Subscription
from tailrace.sources.tables import stream_files

# Pass as a job's interval to process all available data and then stop (the availableNow trigger).
DRAIN = "drain"

# Store keyed state in RocksDB on executor disks, with bounded memory usage. Each batch uploads
# only its changelog to the checkpoint, from which another executor can restore the state.
STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class BatchReport:
    """Row counts for one batch: written rows by topic or table, and rejected rows by reason."""

    batch_id: int
    written: Mapping[str, int]
    rejected: Mapping[str, int] = field(default_factory=dict)


BatchReporter = Callable[[BatchReport], None]
BatchHandler = Callable[[DataFrame, Commit], None]


def log_report(report: BatchReport) -> None:
    """Log a one-line summary of a batch. This is the default reporter."""
    if report.written or report.rejected:
        counts = dict(report.written), dict(report.rejected)
        logger.info("batch %d wrote %s and set aside %s", report.batch_id, *counts)
    else:
        logger.info("batch %d was empty", report.batch_id)


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch, commit)`` for each micro-batch, every ``interval`` or until drained.

    The commit consists of the query ID, which Spark stores in the checkpoint, and the batch ID.
    A batch retried after a failure has the same commit, so sinks skip writes that already
    completed. A new checkpoint has a new query ID, so a deliberate replay is written again.
    """
    metadata = StoragePath(stream.sparkSession, checkpoint) / "metadata"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch, Commit(metadata.read_json()["id"], batch_id))

    trigger = (
        {"availableNow": True} if interval == DRAIN else {"processingTime": interval}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.outputMode(mode).trigger(**trigger).start()


def start_consumer(
    log: MessageLog,
    subscription: Subscription,
    handler: BatchHandler,
    checkpoint: str,
    interval: str,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on a topic subscription, which may change between restarts.

    The backlog of newly added topics is processed first, under separate commits.
    """
    for backlog, backlog_checkpoint in log.backlogs(subscription, checkpoint):
        start_foreach_batch(
            backlog, handler, backlog_checkpoint, DRAIN
        ).awaitTermination()
    return start_foreach_batch(
        log.stream(subscription, checkpoint), handler, checkpoint, interval
    )


def start_stateful_updates(
    aggregate: DataFrame, handler: BatchHandler, checkpoint: str, interval: str
) -> StreamingQuery:
    """Run a streaming aggregation with RocksDB state, passing updated rows to ``handler``.

    The state never expires. It is updated as the batch is evaluated, so ``handler`` must consume
    the entire batch, even on a retry whose output has already been written.
    """
    with default_settings(aggregate.sparkSession, ROCKSDB_STATE_CONFIG):
        return start_foreach_batch(
            aggregate, handler, checkpoint, interval, mode="update"
        )


@dataclass(frozen=True)
class QueryChain:
    """A pipeline of streaming queries that are stopped together."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_two_stage_query(
    stream: DataFrame,
    transform: Callable[[DataFrame, Commit], DataFrame],
    schema: StructType | str,
    start_second_stage: Callable[[DataFrame, str, str], StreamingQuery],
    checkpoint: str,
    interval: str,
) -> QueryChain:
    """Transform each micro-batch into rows of ``schema``, and stream them to a second query.

    A query cannot have a stateful operator after ``foreachBatch``, so the rows are staged in files.
    """
    base_dir = StoragePath(stream.sparkSession, checkpoint)
    (base_dir / "reduced").make_folder()

    def write_intermediate(batch: DataFrame, commit: Commit) -> None:
        commit_rows(
            conform_to_schema(transform(batch, commit), schema),
            base_dir / "reduced",
            commit,
        )

    queries = [
        start_foreach_batch(
            stream, write_intermediate, str(base_dir / "first"), interval
        )
    ]
    if interval == DRAIN:
        queries.pop().awaitTermination()
    staged = stream_files(stream.sparkSession, str(base_dir / "reduced"), schema)
    return QueryChain(
        [*queries, start_second_stage(staged, str(base_dir / "second"), interval)]
    )


@contextmanager
def cache_batch(
    batch: DataFrame, clustered_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Cache a batch for reuse across writes. Lost blocks are recomputed from the source.

    Rows are clustered within each partition by the ``clustered_by`` columns, so a write that
    filters on those columns can skip non-matching cached blocks.
    """
    if clustered_by:
        batch = batch.sortWithinPartitions(F.xxhash64(*clustered_by))
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield batch
    finally:
        batch.unpersist()
