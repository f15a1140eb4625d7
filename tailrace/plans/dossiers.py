"""Denormalize the separately captured permit tables into one nested record per current permit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tailrace.avro.schema import to_spark_type
from tailrace.operators.envelopes import decode_envelopes
from tailrace.operators.groups import latest_per_key
from tailrace.operators.schemas import as_struct, merge_schemas
from tailrace.operators.silver import get_image_schema
from tailrace.plans.replicas import PERMIT_TOPIC
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.logs import FileLog, MessageLog, Subscription
from tailrace.sources.registry import SchemaRegistry

_PERMIT_KEY_DDL = "lpco_no string, lpco_sn bigint"
_APPLICATION_KEY_DDL = "apfm_refno string, apfm_refno_sn bigint"
_COMMIT_TIME_DDL = "source struct<ts_ms bigint>"


def replay_current_rows(
    log: MessageLog, registry: SchemaRegistry, topic: str, key_ddl: str
) -> DataFrame:
    """Replay a permit topic, returning the ``key_ddl`` columns and ``row`` of each current record.

    ``row`` merges the fields of all the topic's schema versions, with lowercase names. The latest
    change per key is used, by commit time and then log position. Null and deleted keys are dropped.
    """
    key_schema = as_struct(key_ddl)
    schemas = [
        version.parsed
        for version in registry.versions(f"{topic}-value")
        if version.has_columns
    ]
    image_schemas = (
        get_image_schema(schema, wrapped)
        for schema in schemas
        for wrapped in (False, True)
    )
    merged_schema = merge_schemas(
        [*map(to_spark_type, filter(None, image_schemas)), key_schema]
    )
    row_schema = StructType(
        [StructField(field.name.lower(), field.dataType) for field in merged_schema]
    )

    envelope_ddl = f"before struct<{key_ddl}>, after struct<{row_schema.toDDL()}>, {_COMMIT_TIME_DDL}"
    order_columns = ("ts_ms", "log_partition", "log_offset")
    changes = decode_envelopes(
        log.read(Subscription((topic,))), registry, envelope_ddl
    ).selectExpr(
        *(
            f"IF(after IS NULL, before.{name}, after.{name}) AS {name}"
            for name in key_schema.names
        ),
        "after AS row",
        "source.ts_ms",
        *order_columns[1:],
    )
    latest = latest_per_key(
        changes.dropna(subset=key_schema.names), key_schema.names, order_columns
    )
    return latest.filter("row IS NOT NULL").drop(*order_columns)


def assemble_dossiers(log: MessageLog, registry: SchemaRegistry) -> DataFrame:
    """Return each current permit with its nested ``goods``, ``comments`` and ``customs``.

    Child rows are aggregated by parent key before joining to avoid join fan-out.
    """

    def aggregate_children(
        topic_suffix: str, parent_key_ddl: str, sequence_column: str, alias: str
    ) -> DataFrame:
        child_df = replay_current_rows(
            log,
            registry,
            PERMIT_TOPIC + topic_suffix,
            f"{parent_key_ddl}, {sequence_column} bigint",
        )
        sorted_rows = F.sort_array(F.collect_list(F.struct(sequence_column, "row")))[
            "row"
        ]
        return child_df.groupBy(*as_struct(parent_key_ddl).names).agg(
            sorted_rows.alias(alias)
        )

    permit_keys = as_struct(_PERMIT_KEY_DDL).names
    application_keys = as_struct(_APPLICATION_KEY_DDL).names
    permits = replay_current_rows(log, registry, PERMIT_TOPIC, _PERMIT_KEY_DDL).select(
        "row.*"
    )
    customs = replay_current_rows(
        log, registry, f"{PERMIT_TOPIC}_CSTMS", _PERMIT_KEY_DDL
    )
    return (
        permits.join(
            aggregate_children("_CMNT", _APPLICATION_KEY_DDL, "cmnt_sn", "comments"),
            application_keys,
            "left",
        )
        .join(
            aggregate_children("_CMDT", _PERMIT_KEY_DDL, "lpco_cmdt_sn", "goods"),
            permit_keys,
            "left",
        )
        .join(customs.withColumnRenamed("row", "customs"), permit_keys, "left")
        .select(*permits.columns, "goods", "comments", "customs")
    )


def permit_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested permits table, then read it back and return one summary row per permit."""
    log = FileLog.stored(spark, data_dir)
    registry = SchemaRegistry.stored(spark, data_dir)
    table = Warehouse.for_new_run(spark).table("gold.permit_dossiers")
    table.replace(assemble_dossiers(log, registry))
    return table.read().selectExpr(
        "lpco_no",
        "lpco_sn",
        "isagc_cd AS agency",
        "concat_ws(',', CAST(goods.lpco_cmdt_sn AS array<string>)) AS goods_lines",
        "concat_ws(',', CAST(comments.cmnt_sn AS array<string>)) AS comment_numbers",
        "customs.used_yn",
        """greatest(last_mod_dttm, customs.last_mod_dttm, array_max(goods.last_mod_dttm),
                    array_max(comments.last_mod_dttm)) AS last_modified""",
    )
