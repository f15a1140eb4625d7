"""Tables with one current row per key, backed by Spark's streaming state store.

Spark updates only the keys in each batch, commits them together with the stream's progress, and
compacts the state files. Readers see the state as of the last committed batch, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType
from pyspark.sql.streaming import StreamingQuery

from tailrace.functions.text import quote_identifier
from tailrace.operators.schemas import as_struct
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Warehouse
from tailrace.streaming.runner import start_stateful_updates


class StateTable:
    """A view over a stream's state store, with the schema given by ``columns``.

    ``query`` selects from the ``key`` and ``value`` columns of ``state``. If a stateful processor
    manages the state, ``variable`` is the name of its state variable.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        query: str,
        variable: str | None = None,
    ):
        self._warehouse, self._name = warehouse, name
        self._definition = {"columns": columns, "query": query, "variable": variable}

    def keep(
        self, stateful_df: DataFrame, checkpoint: str, interval: str
    ) -> StreamingQuery:
        """Start a stateful query and expose its state as a view. A new checkpoint resets the table."""
        self._warehouse.define_view(self._name, checkpoint, **self._definition)
        return start_stateful_updates(stateful_df, self.merge, checkpoint, interval)

    def merge(self, updates: DataFrame, commit: Commit) -> None:
        """Force evaluation of the batch with a no-op write, which merges it into the state."""
        updates.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self._warehouse.view(self._name)


class KeyedTable(StateTable):
    """Implements upserts, deletes and running totals as a streaming aggregation.

    For each key, the ``totals`` columns are summed and the other columns come from the latest row
    by ``order``. Neither depends on arrival order, so late changes need no watermark. The view
    returns the aggregated rows that match the ``visible`` predicate, excluding the ``internal``
    columns. A deleted key stays in the state as a hidden tombstone, so that an older change cannot
    reinsert it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        key: Sequence[str],
        order: Sequence[str] = (),
        totals: Sequence[str] = (),
        visible: str = "true",
        internal: Sequence[str] = (),
    ):
        self.schema, self._key = as_struct(columns), key
        value_cols = [
            column
            for column in self.schema.names
            if column not in (*key, *order, *totals)
        ]
        latest_schema = StructType(
            [self.schema[column] for column in (*order, *value_cols)]
        )

        # The state value holds the aggregation buffers in order. A decimal sum adds an "empty" flag.
        self._aggregates = [F.sum(sum_col) for sum_col in totals]
        buffer_schema = StructType()
        for sum_col in totals:
            buffer_schema.add(self.schema[sum_col])
            if isinstance(self.schema[sum_col].dataType, DecimalType):
                buffer_schema.add(f"_no_{sum_col}", "boolean")
        subquery = "SELECT key.*, value.*"
        if latest_schema:
            self._aggregates.append(F.max(F.struct(*latest_schema.names)))
            buffer_schema.add("_latest", latest_schema)
            subquery += ", value._latest.*"
        subquery += f" FROM (SELECT key, CAST(value AS struct<{buffer_schema.toDDL()}>) AS value FROM state)"

        view_schema = StructType(
            [field for field in self.schema if field.name not in internal]
        )
        query = f"SELECT {', '.join(map(quote_identifier, view_schema.names))} FROM ({subquery}) WHERE {visible}"
        super().__init__(warehouse, name, view_schema.toDDL(), query)

    def follow(
        self, changes: DataFrame, checkpoint: str, interval: str
    ) -> StreamingQuery:
        """Merge a change stream into the table, partially aggregating by key before the shuffle."""
        aggregated_df = (
            changes.to(self.schema).groupBy(*self._key).agg(*self._aggregates)
        )
        return self.keep(aggregated_df, checkpoint, interval)
