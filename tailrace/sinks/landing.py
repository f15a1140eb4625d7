"""Write decoded records to typed tables and rejected messages to the quarantine table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from tailrace.avro.schema import to_spark_type
from tailrace.deployment import QUARANTINE_NAMESPACE
from tailrace.operators.decoding import rejected_messages
from tailrace.operators.schemas import conform_to_schema, merge_schemas
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Table, Warehouse
from tailrace.sources.registry import RegisteredSchema

QUARANTINE_TABLE = f"{QUARANTINE_NAMESPACE}.messages"


def build_table_schema(schemas: Iterable[RegisteredSchema]) -> StructType:
    """Merge schemas into one table schema with lowercase column names, older columns first."""
    sorted_schemas = sorted(
        schemas, key=lambda schema: (schema.artifact_version, schema.schema_id)
    )
    merged_schema = merge_schemas(
        to_spark_type(schema.parsed) for schema in sorted_schemas
    )
    return StructType(
        [
            StructField(f.name.lower(), f.dataType, True, f.metadata)
            for f in merged_schema
        ]
    )


def append_records(
    batches: Sequence[tuple[DataFrame, RegisteredSchema]],
    table: Table,
    commit: Commit,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    partition_date: Column | None = None,
) -> None:
    """Flatten each batch's ``record`` and append with a merged schema, record fields last."""
    dfs, schemas = zip(*batches)
    record_schema = build_table_schema(schemas)
    extra_fields = [
        field
        for field in dfs[0].schema
        if field.name not in ("record", *record_schema.names)
    ]
    flattened_dfs = (df.select(*df.drop("record").columns, "record.*") for df in dfs)
    target_schema = StructType([*extra_fields, *record_schema])
    df = reduce(
        DataFrame.union, (conform_to_schema(df, target_schema) for df in flattened_dfs)
    )
    df = df.transform(transform) if transform else df
    if partition_date is None:
        table.append(df, commit)
    else:
        table.append_by_day(df, partition_date, commit)


def quarantine(
    decoded: DataFrame,
    warehouse: Warehouse,
    commit: Commit,
    table: str = QUARANTINE_TABLE,
) -> None:
    """Quarantine messages that have a rejection ``reason``, preserving raw keys and values."""
    warehouse.table(table).append(rejected_messages(decoded), commit)
