"""Load bronze JSON files incrementally into a table with one current row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailrace.operators.customer_lines import customer_changes
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.bronze import stream_lines, with_line_order
from tailrace.streaming.runner import DRAIN, QueryChain, start_two_stage_query
from tailrace.streaming.state_tables import KeyedTable


class CurrentCustomers:
    """Applies upserts and deletes to ``<namespace>.customers``.

    The latest record per customer is chosen by ``ts_ms``, then file path, then line position.
    A late, older record therefore never restores a deleted customer, and the result does not
    depend on how files are batched.
    """

    def __init__(self, warehouse: Warehouse, namespace: str = "gold"):
        self._spark = warehouse.spark
        self.customers = KeyedTable(
            warehouse,
            f"{namespace}.customers",
            """id string, name string, email string, updated_at timestamp, ts_ms bigint,
               file_path string, line_no struct<file_block_start bigint, in_block bigint>,
               deleted boolean""",
            key=["id"],
            order=["ts_ms", "file_path", "line_no"],
            visible="NOT deleted",
            internal=["ts_ms", "file_path", "line_no", "deleted"],
        )

    def start(
        self, bronze_dir: str, checkpoint: str, interval: str = DRAIN
    ) -> QueryChain:
        """Merge the files that have not yet been processed with this checkpoint."""
        lines = stream_lines(self._spark, bronze_dir)
        table = self.customers
        return start_two_stage_query(
            lines, _parse_changes, table.schema, table.follow, checkpoint, interval
        )


def _parse_changes(lines: DataFrame, _: Commit) -> DataFrame:
    return customer_changes(with_line_order(lines))
