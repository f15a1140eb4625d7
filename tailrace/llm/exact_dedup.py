"""Incremental exact deduplication of a corpus using stateful streaming."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailrace.files import StoragePath
from tailrace.functions.text import quote_identifier
from tailrace.llm.batches import map_text_batches, text_or_empty, temp_column_name
from tailrace.session import broadcast_if_small, materialize, new_run_folder
from tailrace.sinks.commits import Commit, commit_rows
from tailrace.sources.tables import file_stream, read_files
from tailrace.streaming.runner import DRAIN, start_stateful_updates

INPUT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
LEDGER_SCHEMA = f"""
    doc_id bigint, digest binary, locator {_LOCATOR_TYPE},
    first_id bigint, first_locator {_LOCATOR_TYPE}, other_text binary
"""


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


class ExactDeduplicator:
    """Finds duplicate texts in Parquet files arriving in ``source`` or its subdirectories.

    Texts are duplicates if they are identical after ASCII lowercasing. For each digest, Spark's
    RocksDB state store keeps the id and locator (file and row) of the first occurrence. State never
    expires and holds no text, so source files must not be modified or moved. When a digest recurs,
    in the same or any later batch, the first text is fetched by its locator and compared byte for
    byte. Duplicates are partially aggregated before the shuffle, so no digest becomes a hot key.

    Each row is recorded once in a ledger under ``folder``, which also holds the checkpoint. Null
    text is treated as empty. Repeated rows count as ordinary duplicates, null ids sort before all
    other ids, and extra columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[bytes], bytes] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._digest = digest
        self._folder = StoragePath(spark, folder)
        (self._folder / "ledger").make_folder()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Ingest new files every ``interval``, or only those available now with ``DRAIN``."""
        docs = file_stream(self._spark).schema(INPUT_SCHEMA).parquet(self._source)
        hashed = self._digested(docs).withColumn("file", F.col("locator.file"))
        occurrence_expr = (
            "struct(now() AS batch_time, locator AS first_locator, doc_id AS first_id)"
        )
        # The file grouping set identifies the input files of each micro-batch.
        state = hashed.groupingSets([["digest"], ["file"]], "digest", "file").agg(
            F.count("*").alias("copies"), F.min(F.expr(occurrence_expr)).alias("first")
        )
        return start_stateful_updates(
            state, self._enter, str(self._folder / "checkpoint"), interval
        )

    def ledger(self) -> DataFrame:
        """Return every row ingested so far, along with the first occurrence of its digest.

        ``other_text`` is null if the texts match. On a hash collision it holds the row's own text.
        """
        return read_files(self._spark, str(self._folder / "ledger"), LEDGER_SCHEMA)

    def decisions(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, digest, locator`` for every ingested row.

        Each duplicate group keeps the one row with the largest id; ties go to the largest locator.
        """
        ledger = self.ledger().withColumn(
            "text_class", F.struct("digest", "other_text")
        )
        groups = ledger.groupBy("text_class").agg(
            F.count("*").alias("copies"),
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
        )
        # Materialize this side of the join so AQE can split skewed partitions.
        groups = materialize(groups.filter("copies > 1"))
        return ledger.join(groups, "text_class", "left").selectExpr(
            "doc_id",
            "IF(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(copies, 1) AS group_size",
            "keeper IS NULL OR keeper.locator = locator AS kept",
            "digest",
            "locator",
        )

    def _enter(self, updates: DataFrame, commit: Commit) -> None:
        with self._folder.staging_area() as staging_dir:

            def stage(rows: DataFrame, name: str) -> DataFrame:
                rows.write.parquet(str(staging_dir / name))
                return read_files(
                    rows.sparkSession, str(staging_dir / name), rows.schema
                )

            updates = stage(updates.filter("file IS NOT NULL OR copies > 1"), "updates")
            new_files = _distinct_values(updates, "file")
            if not new_files:
                return
            hits = updates.filter("file IS NULL").select("digest", "first.*")
            # Digests alone are small enough to broadcast, so most texts are never shuffled.
            flags = broadcast_if_small(hits.selectExpr("digest", "true AS is_hit"))
            new_rows = self._digested(self._read(updates, new_files)).join(
                flags, "digest", "left"
            )
            new_rows = stage(
                new_rows.withColumn("text", F.expr("IF(is_hit, text, NULL)")), "rows"
            )

            lookup = new_rows.filter("is_hit").select("locator", "text")
            if old_files := _distinct_values(hits, "first_locator.file") - new_files:
                old_rows = self._read(updates, old_files).select(
                    _locator(), text_or_empty()
                )
                keys = broadcast_if_small(
                    hits.selectExpr("xxhash64(first_locator) AS wanted")
                )
                lookup = lookup.union(
                    old_rows.join(keys, F.expr("xxhash64(locator) = wanted"), "semi")
                )
            lookup = lookup.toDF("first_locator", "first_text")
            first_seen = stage(hits.join(lookup, "first_locator"), "firsts")
            commit_rows(
                _build_ledger_rows(new_rows, first_seen),
                self._folder / "ledger",
                commit,
            )

    def _digested(self, docs: DataFrame) -> DataFrame:
        hash_fn = self._digest

        def hash_texts(texts: pa.Array) -> tuple:
            return ([hash_fn(text.lower()) for text in texts.to_pylist()],)

        df = docs.select("doc_id", _locator(), text_or_empty().alias("text"))
        digests = map_text_batches(
            hash_texts, "digest binary", F.col("text").cast("binary")
        )
        return df.withColumn("digest", digests["digest"])

    @staticmethod
    def _read(batch: DataFrame, files: Iterable[str]) -> DataFrame:
        return batch.sparkSession.read.schema(INPUT_SCHEMA).parquet(
            *map(_uri_to_path, files)
        )


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Stream all files at ``source`` through a new ``ExactDeduplicator``; return its decisions."""
    deduplicator = ExactDeduplicator(spark, source, new_run_folder(spark))
    deduplicator.start(DRAIN).awaitTermination()
    return deduplicator.decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by text using ``ExactDeduplicator``, preserving all columns.

    Locators reference files, so the rows are first staged in shared storage.
    """
    spark = docs.sparkSession
    row_col = temp_column_name()
    source = new_run_folder(spark)
    other_cols = F.struct(
        *(quote_identifier(name) for name in docs.columns if name != "text")
    )
    staged = docs.select(
        F.col("doc_id").cast("bigint"), "text", other_cols.alias(row_col)
    )
    staged.write.parquet(source, compression="zstd")
    duplicates = (
        find_exact_duplicates(spark, source).filter("NOT kept").select("locator")
    )
    df = read_files(spark, source, staged.schema).select("text", row_col, _locator())
    deduped = df.join(duplicates, "locator", "left_anti")
    return deduped.select(
        *(
            deduped["text"] if c == "text" else deduped[row_col][c].alias(c)
            for c in docs.columns
        )
    )


def _locator() -> Column:
    return F.expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )


def _uri_to_path(file_uri: str) -> str:
    """Decode a URI and escape glob characters: Spark reports encoded URIs but reads glob paths."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_uri))


def _distinct_values(rows: DataFrame, file_column: str) -> set[str]:
    """Collect distinct file names. The stream already tracks at least this many in memory."""
    return {name for (name,) in rows.select(file_column).dropna().distinct().collect()}


def _build_ledger_rows(new_rows: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Build ledger rows, verifying each digest match against the first text with that digest."""

    def null_if_equal(texts: pa.Array, first_texts: pa.Array) -> pa.Array:
        texts = pc.ascii_lower(texts)
        return pc.if_else(
            pc.equal(texts, pc.ascii_lower(first_texts)), None, texts
        ).cast("binary")

    other_text = F.arrow_udf(null_if_equal, "binary")("text", "first_text").alias(
        "other_text"
    )
    hits = new_rows.filter("is_hit").join(first_seen, "digest")
    hits = hits.select(
        "doc_id", "digest", "locator", "first_id", "first_locator", other_text
    )
    unique = new_rows.filter("is_hit IS NULL")
    return hits.union(
        unique.select("doc_id", "digest", "locator", "doc_id", "locator", F.lit(None))
    )
