"""Read bronze-layer JSON Lines files, partitioned into ``yyyy/mm/dd`` folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrace.files import StoragePath
from tailrace.sources.tables import file_stream

_FILE_DEPTH = 4


def _filter_by_file_depth(df: DataFrame, folder: str) -> DataFrame:
    """Prune files at other depths before reading. A single listing is cheaper than a glob."""
    base_depth = str(StoragePath(df.sparkSession, folder)).count("/")
    path_expr = "replace(_metadata.file_path, ':///', ':/')"
    depth_expr = f"octet_length({path_expr}) - octet_length(replace({path_expr}, '/'))"
    return df.filter(f"{depth_expr} = {base_depth + _FILE_DEPTH}")


def read_json(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the files as records. Without a schema, Spark makes an extra pass to infer one."""
    if schema is None:
        return spark.read.json(folder + "/*" * _FILE_DEPTH)
    return _filter_by_file_depth(
        spark.read.json(folder, schema, recursiveFileLookup=True), folder
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines as ``line_text``, so that malformed lines can be detected and preserved."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    return _filter_by_file_depth(lines_df, folder).toDF("line_text")


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from unprocessed files. Pass each micro-batch to ``with_line_order``."""
    lines_df = _filter_by_file_depth(file_stream(spark).text(folder), folder)
    return lines_df.selectExpr(
        "value AS line_text", "_metadata.file_path", "_metadata.file_block_start"
    )


def with_line_order(batch_df: DataFrame) -> DataFrame:
    """Add ``line_no``, a sort key that orders a file's lines even if it is split across tasks."""
    order_in_block = F.monotonically_increasing_id().alias("in_block")
    return batch_df.select(
        "file_path",
        F.struct("file_block_start", order_in_block).alias("line_no"),
        "line_text",
    )
