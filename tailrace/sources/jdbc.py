"""Read a database table in parallel over JDBC, as the source of a snapshot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    connections: int = 16,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all rows over parallel connections, range-partitioned on a numeric column.

    Identifiers use the database's SQL dialect. The connections don't share a transaction, so read
    from a standby or a point-in-time view if the table may change during the read.
    """

    def read_jdbc(**source_options) -> DataFrame:
        jdbc_options = {
            "url": url,
            "fetchsize": 10_000,
            **(options or {}),
            **source_options,
        }
        return spark.read.format("jdbc").options(**jdbc_options).load()

    bounds_query = f"SELECT MIN({split_column}) AS lowest, MAX({split_column}) AS highest FROM {table}"
    min_value, max_value = read_jdbc(query=bounds_query).first()
    if min_value is None:
        return read_jdbc(dbtable=table)
    partition_options = {
        "lowerBound": int(min_value),
        "upperBound": int(max_value) + 1,
        "numPartitions": connections,
    }
    return read_jdbc(dbtable=table, partitionColumn=split_column, **partition_options)
