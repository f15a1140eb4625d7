"""Build CDC envelopes from source tables and serialize them as topic messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tailrace import __version__
from tailrace.avro.schema import AvroType, to_spark_type
from tailrace.functions.avro import to_framed_avro
from tailrace.functions.json_text import KEEP_NULLS_OPTIONS
from tailrace.functions.naming import rerouted_topic
from tailrace.functions.text import full_match, quote_identifier
from tailrace.operators.schemas import SchemaConflict
from tailrace.sources.registry import RegisteredSchema


@dataclass(frozen=True)
class SourceTable:
    """A CDC source table, with its primary key and the metadata for its envelopes and topic."""

    server: str
    schema: str
    table: str
    key: tuple[str, ...]
    database: str = "default"
    connector: str = "postgresql"
    partitions: int = 8

    @property
    def topic(self) -> str:
        return f"{self.server}.{self.schema}.{self.table}"


def row_image(schema: StructType, decimals_as_text: bool = False) -> Column:
    """Build a CDC row image, with dates as epoch days and timestamps as epoch microseconds."""

    def encode_field(field: StructField) -> str:
        name = quote_identifier(field.name)
        if isinstance(field.dataType, TimestampType):
            return f"unix_micros({name}) AS {name}"
        if isinstance(field.dataType, TimestampNTZType):
            return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {name}) AS {name}"
        if isinstance(field.dataType, DateType):
            return f"unix_date({name}) AS {name}"
        if isinstance(field.dataType, DecimalType) and decimals_as_text:
            return f"try_cast({name} AS string) AS {name}"
        return name

    return F.expr(f"struct({', '.join(map(encode_field, schema))})")


def _build_envelopes(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Build envelopes from ``before, after, op, committed_ms`` rows by adding source metadata."""
    source = F.struct(
        F.lit(__version__).alias("version"),
        F.lit(table.connector).alias("connector"),
        F.lit(table.server).alias("name"),
        F.col("committed_ms").alias("ts_ms"),
        F.expr("string(op = 'r') AS snapshot"),
        F.lit(table.database).alias("db"),
        F.lit(table.schema).alias("schema"),
        F.lit(table.table).alias("table"),
    )
    captured_ms = F.unix_millis(F.current_timestamp()).alias("ts_ms")
    return changes.select("before", "after", source.alias("source"), "op", captured_ms)


def snapshot_envelopes(
    df: DataFrame,
    table: SourceTable,
    snapshot_ms: int | None = None,
    decimals_as_text: bool = False,
) -> DataFrame:
    """Wrap each row in a snapshot envelope: op ``r``, null ``before``, the row as ``after``."""
    image = row_image(df.schema, decimals_as_text)
    ts_ms = (
        F.unix_millis(F.current_timestamp())
        if snapshot_ms is None
        else F.lit(snapshot_ms)
    )
    changes = df.select(
        F.when(F.lit(False), image).alias("before"),
        image.alias("after"),
        F.lit("r").alias("op"),
        ts_ms.cast("bigint").alias("committed_ms"),
    )
    return _build_envelopes(changes, table)


def change_envelopes(
    df: DataFrame,
    table: SourceTable,
    snapshot_times: Sequence[int],
    decimals_as_text: bool = False,
) -> DataFrame:
    """Diff consecutive full snapshots of a table into insert, update and delete envelopes.

    ``df`` has the table's columns plus ``taken_ms``, the snapshot time in epoch milliseconds.
    ``snapshot_times`` lists the snapshots to compare. The earliest is the baseline and emits no
    rows. Only net changes between snapshots are detected, and no tombstone follows a delete.

    All snapshots are compared in one shuffle. Each key has one row per snapshot, so its window
    is small, and a single task emits its changes in time order.
    """
    sorted_times = sorted(snapshot_times)
    times_array = F.lit(sorted_times).cast("array<bigint>")
    images = df.select(
        *table.key,
        F.array_position(times_array, F.col("taken_ms")).cast("int").alias("_copy"),
        row_image(df.drop("taken_ms").schema, decimals_as_text).alias("_image"),
    ).filter("_copy > 0")
    window = Window.partitionBy(*table.key).orderBy("_copy")
    index, image = F.col("_copy"), F.col("_image")
    compared = images.select(
        index,
        image,
        F.when(F.lag(index).over(window) == index - 1, F.lag(image).over(window)).alias(
            "_before"
        ),
        F.lead(index).over(window).eqNullSafe(index + 1).alias("_stays"),
    )
    changes = compared.selectExpr(f"""inline(array(
            struct(
                _before AS before, _image AS after, _copy AS copy,
                CASE WHEN _copy = 1 OR _before <=> _image THEN NULL
                     WHEN _before IS NULL THEN 'c' ELSE 'u' END AS op
            ),
            struct(
                _image AS before, NULL AS after, _copy + 1 AS copy,
                IF(_stays OR _copy = {len(sorted_times)}, NULL, 'd') AS op
            )
        ))""").filter("op IS NOT NULL")
    committed_ms = F.try_element_at(times_array, F.col("copy"))
    return _build_envelopes(changes.withColumn("committed_ms", committed_ms), table)


def validate_image_schema(image_type: StructType, schema: AvroType) -> None:
    """Raise ``SchemaConflict`` unless ``image_type`` is writable as the envelope's after image."""
    record = schema.child_record("after")
    if record is None:
        raise SchemaConflict(f"{schema.name} is not a change envelope")
    actual_types = {field.name.lower(): field.dataType for field in image_type}
    errors = []
    for avro_field in record.fields:
        actual = actual_types.pop(avro_field.name.lower(), None)
        expected = to_spark_type(avro_field.type)
        if actual is None and "default" not in avro_field.attributes:
            errors.append(f"{avro_field.name} is missing")
        elif actual not in (None, expected) and (actual, expected) != (
            IntegerType(),
            LongType(),
        ):
            errors.append(
                f"{avro_field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    errors += [f"{name} is not in the schema" for name in actual_types]
    if errors:
        raise SchemaConflict(
            f"the table does not fit {schema.name}: {'; '.join(errors)}"
        )


def to_messages(
    envelopes: DataFrame, table: SourceTable, schema: RegisteredSchema | None = None
) -> DataFrame:
    """Serialize envelopes for the table's topic: framed Avro if a schema is given, else JSON.

    The message key is the primary key as compact JSON. Messages are hash-partitioned by key to
    preserve the order of each row's changes.
    """
    envelope = F.struct(*envelopes.columns)
    if schema is None:
        value = F.to_json(envelope, KEEP_NULLS_OPTIONS).cast("binary")
    else:
        validate_image_schema(envelopes.schema["after"].dataType, schema.parsed)
        value = to_framed_avro(envelope, schema.schema_id, schema.schema_json)
    key_fields = [
        F.coalesce(F.col("after")[name], F.col("before")[name]).alias(name)
        for name in table.key
    ]
    keyed = envelopes.select(
        F.lit(table.topic).alias("topic"),
        F.timestamp_millis("ts_ms").alias("log_time"),
        F.to_json(F.struct(*key_fields), KEEP_NULLS_OPTIONS)
        .cast("binary")
        .alias("record_key"),
        value.alias("record_value"),
    )
    return keyed.withColumn(
        "log_partition", F.pmod(F.hash("record_key"), F.lit(table.partitions))
    )


@dataclass(frozen=True)
class CaptureRules:
    """Include lists for captured tables, and an optional topic routing rule.

    A table is captured if ``schema.table`` is in ``tables`` or fully matches one of
    ``table_patterns``, and if its schema is in ``schemas``. An empty filter allows everything.
    ``route`` is a ``(pattern, replacement)`` pair for renaming topics.
    """

    schemas: tuple[str, ...] = ()
    tables: tuple[str, ...] = ()
    table_patterns: tuple[str, ...] = ()
    route: tuple[str, str] | None = None


def filter_and_route(envelopes: DataFrame, rules: CaptureRules) -> DataFrame:
    """Keep envelopes whose ``source`` is a captured table, and add their ``routed_topic``."""
    qualified_name = F.expr("concat(source.schema, '.', source.table)")
    if rules.schemas:
        envelopes = envelopes.filter(F.col("source.schema").isin(*rules.schemas))
    if rules.tables or rules.table_patterns:
        is_included = qualified_name.isin(list(rules.tables))
        for pattern in rules.table_patterns:
            is_included |= full_match(qualified_name, pattern)
        envelopes = envelopes.filter(is_included)
    topic = F.col("topic")
    return envelopes.withColumn(
        "routed_topic", rerouted_topic(topic, *rules.route) if rules.route else topic
    )
