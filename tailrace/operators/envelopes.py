"""CDC envelopes: ``before`` and ``after`` row images, ``source``, ``op`` and ``ts_ms``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrace.deployment import ROUTE_FIELD
from tailrace.functions.avro import struct_projection
from tailrace.functions.records import TIME_SUFFIXES, readable
from tailrace.functions.text import quote_identifier
from tailrace.operators.decoding import decode
from tailrace.operators.schemas import lower_case_names
from tailrace.sources.registry import SchemaRegistry

IMAGES = ("after", "before", "envelope")


def _get_record_type(schema: StructType, name: str) -> StructType | None:
    """Return a field's type, or ``None`` if the field is missing or is not a struct."""
    data_type = schema[name].dataType if name in schema.names else None
    return data_type if isinstance(data_type, StructType) else None


def unwrap_payload(envelopes: DataFrame) -> DataFrame:
    """Promote envelope fields nested in a ``payload`` struct to top-level columns.

    A non-null payload takes precedence: even its null ``after`` overrides a stale top-level one.
    """
    payload_type = _get_record_type(envelopes.schema, "payload")
    if payload_type is None:
        return envelopes
    unwrapped_cols = {}
    for name in dict.fromkeys(
        [*payload_type.names, *({"before", "after"} & set(envelopes.columns))]
    ):
        nested_sql = (
            f"payload.{quote_identifier(name)}"
            if name in payload_type.names
            else "NULL"
        )
        top_level_sql = quote_identifier(name) if name in envelopes.columns else "NULL"
        unwrapped_cols[name] = F.expr(
            f"IF(payload IS NULL, {top_level_sql}, {nested_sql})"
        )
    return envelopes.withColumns(unwrapped_cols).drop("payload")


def decode_envelopes(
    log: DataFrame, registry: SchemaRegistry, fields: str
) -> DataFrame:
    """Decode the given fields from wrapped or bare envelopes and append them to the log columns.

    ``fields`` is DDL such as ``after struct<id bigint>, op string``. The added ``readable`` flag
    is false for tombstones and corrupt values, whose envelope fields are all null.
    """
    decoded = decode(
        log, registry, struct_projection(f"{fields}, payload struct<{fields}>")
    )
    return unwrap_payload(
        decoded.selectExpr(*log.columns, "record IS NOT NULL AS readable", "record.*")
    )


def filter_has_after_image(envelopes: DataFrame) -> DataFrame:
    """Keep envelopes with an ``after`` struct, even if its fields are all null. Ignores ``op``."""
    unwrapped = unwrap_payload(envelopes)
    is_record = _get_record_type(unwrapped.schema, "after") is not None
    return unwrapped.filter("after IS NOT NULL" if is_record else "false")


def to_silver_rows(
    envelopes: DataFrame, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten after images into the ``keep`` columns, the routing field and lowercased fields.

    The result is a change history: one row per insert, update or duplicate. Deletes are dropped.
    """
    changes = filter_has_after_image(envelopes)
    fields = [] if _get_record_type(changes.schema, "after") is None else ["after.*"]
    flattened = changes.select(*keep, F.lit(table).alias(ROUTE_FIELD), *fields)
    return flattened.toDF(*keep, *lower_case_names(flattened.columns[len(keep) :]))


def with_readable_image(
    df: DataFrame, envelope_col: str, image: str = "after"
) -> DataFrame:
    """Add ``image``: the selected part of an envelope column, formatted for display.

    Decimals become lossless strings. In a row image, fields ending in ``_DTTM`` or ``_TS`` also
    become ISO timestamps. Rows without the selected image are kept with a null ``image``.
    """
    if image not in IMAGES:
        raise ValueError(f"image must be one of {', '.join(IMAGES)}")
    envelope = F.col(envelope_col)
    envelope_type = df.schema[envelope_col].dataType
    if image == "envelope":
        return df.withColumn("image", readable(envelope, envelope_type))
    image_col = envelope[image] if image in envelope_type.names else F.lit(None)
    payload_type = _get_record_type(envelope_type, "payload")
    if payload_type is not None:
        payload_image = (
            envelope["payload"][image] if image in payload_type.names else F.lit(None)
        )
        image_col = F.when(envelope["payload"].isNull(), image_col).otherwise(
            payload_image
        )
    with_image = df.withColumn("image", image_col)
    image_type = _get_record_type(with_image.schema, "image")
    if image_type is None:
        return df.withColumn("image", F.lit(None).cast(StructType()))
    return with_image.withColumn(
        "image", readable(F.col("image"), image_type, TIME_SUFFIXES)
    )
