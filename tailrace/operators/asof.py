"""As-of join: match each event to the latest state of its key at the event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.operators.timeline import Timeline, last_non_null


def asof_join(
    events: DataFrame,
    states: DataFrame,
    *,
    key: Sequence[str],
    event_time: Column,
    event_id: str,
    state_time: Column,
    state_order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add ``state``: the ``values`` of the key's latest state at or before the event, or null.

    Both timestamps must be integers in the same unit, and states with a null timestamp are
    ignored. If several states share a timestamp, the last by ``state_order`` is used. ``event_id``
    is an integer column used to distribute events with the same timestamp across tasks.

    Events and states are interleaved in one ordered scan, so the work is linear in both. A range
    join would instead pair each event with every earlier state of its key.
    """
    timed_states = states.withColumn("_time", state_time).filter("_time IS NOT NULL")
    # States have a null _event and nulls sort first, so a state precedes events with its timestamp.
    timed_events = events.withColumns({"_time": event_time, "_event": F.col(event_id)})
    sort_columns = ["_time", "_event"]
    # Use the unfiltered states so that Parquet row counts can be read from the footers alone.
    positions = timed_events.select(*key, *sort_columns).unionByName(
        states.select(*key, state_time.alias("_time")), allowMissingColumns=True
    )
    deduplicated_states = timed_states.groupBy(*key, "_time").agg(
        F.max_by(F.struct(*values), F.struct(*state_order)).alias("_state")
    )
    interleaved = timed_events.unionByName(
        deduplicated_states, allowMissingColumns=True
    )
    scanned = Timeline(positions, key, sort_columns).scan(
        interleaved, state=last_non_null("_state")
    )
    return scanned.filter("_state IS NULL").select(*events.columns, "state")
