"""Schemas and readers for the corpus tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.files import StoragePath
from tailrace.sources.tables import read_files, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A table of up to this size is usually one row group, which only one task can read.
ROW_GROUP_BYTES = 16 << 20
MIN_BYTES_PER_TASK = 1 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return read_files(spark, table_path(data_dir, name), SCHEMAS[name])


def read_corpus_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a corpus table, repartitioning a small one to parallelize expensive per-row work."""
    df = read_corpus(spark, data_dir, name)
    size_bytes = StoragePath(spark, table_path(data_dir, name)).size()
    num_partitions = min(
        size_bytes // MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= ROW_GROUP_BYTES
        else df
    )
