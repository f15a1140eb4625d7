"""Per-key streaming state for updates that built-in aggregates cannot express."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
    ValueState,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# State variable name, used to read the values through Spark's state data source.
STATE_VARIABLE = "stored"

StateUpdateFunction = Callable[[Iterator[Row], ValueState], Iterator[Row]]


def update_by_key(
    df: DataFrame,
    key: str,
    update_fn: StateUpdateFunction,
    output_schema: str,
    state_schema: str,
) -> DataFrame:
    """Call ``update_fn(rows, state)`` for each key in a batch, and emit the rows it returns.

    ``output_schema`` and ``state_schema`` are DDL strings. The function receives ``Row`` objects,
    because building pandas DataFrames for every key costs far more than a small update.
    """
    return df.groupBy(key).transformWithState(
        _KeyedStateProcessor(update_fn, state_schema), output_schema, "append", "none"
    )


def get_keyed_checkpoint_path(checkpoint: str) -> str:
    """Return the checkpoint path for a stream that uses ``update_by_key``.

    Spark cannot restore state that earlier releases wrote with a different operator. A separate
    checkpoint lets a job's second stage rebuild the state from the first stage's output.
    """
    return f"{checkpoint}-keyed"


class _KeyedStateProcessor(StatefulProcessor):
    def __init__(self, update_fn: StateUpdateFunction, state_schema: str):
        self._update = update_fn
        self._stored = state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState(STATE_VARIABLE, self._stored)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        return self._update(rows, self._state)
