"""Tests for topic-to-topic and topic-to-table ingestion jobs against a per-message reference."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tailrace.deployment import PERMIT_TABLES
from tailrace.plans import capture, curation, events, silver_sql, topics
from tailrace.streaming import deployed, unify
from tests.support import plain_avro
from tests.support.compare import (
    assert_same_rows,
    canonical_json,
    to_epoch_micros,
    collect_rows,
)
from tests.support.plain_values import (
    to_display_value,
    format_decimal,
    calendar_micros_or_none,
    timestamp_micros_or_none,
    instant,
    probe_header,
)

RAW_TOPICS = [f"raw-{table}" for table in PERMIT_TABLES]

# Per feed: table, topic, source system, event type, time field, key field and payload field map.
FEEDS = [
    (
        "tax_payments",
        "mor.tax.payments",
        "MoR",
        "tax_payment",
        "paidAt",
        "paymentId",
        {"tin": "tin", "amount": "amount", "currency": "currency"},
    ),
    (
        "trade_permits",
        "ecc.trade.permits",
        "ECC",
        "trade_permit",
        "issuedAt",
        "permitId",
        {"company": "companyName", "commodity": "commodity", "valueUsd": "valueUsd"},
    ),
    (
        "transport_permits",
        "motri.transport.permits",
        "MoTRI",
        "transport_permit",
        "validUntil",
        "permitNo",
        {"plate": "vehiclePlate", "route": "route"},
    ),
    ("fx_rates", "nbe.fx.rates", "NBE", "fx_rate", "asOf", "pair", {"rate": "rate"}),
    (
        "education_stats",
        "moe.education.stats",
        "MoE",
        "education_stat",
        "reportedAt",
        "schoolId",
        {"region": "region", "students": "students", "teachers": "teachers"},
    ),
]


def lowercase_keys(record):
    return {name.lower(): value for name, value in record.items()}


def get_messages_with_after_image(tables, *topics):
    return [
        message for message in tables.readable(*topics) if message.after is not None
    ]


def get_target_table(message):
    return "silver." + message.topic.removeprefix("raw-").lower()


def to_rows(records, columns):
    return [tuple(map(record.get, columns)) for record in records]


def decode_decimal(unscaled, scale):
    return Decimal(format_decimal(unscaled or b"", scale))


def payload(field_map, record):
    values = {
        target: to_display_value({"type": "any"}, record[source])
        for target, source in field_map.items()
    }
    return canonical_json(values)


def test_approval_preview_counts_pending_messages(spark, tables):
    expected = []
    for table in PERMIT_TABLES:
        values = [m.value for m in tables.log if m.topic == f"raw-{table}"]
        names = f"raw-{table}", f"silver.oracle_esw.{table}", f"silver.{table.lower()}"
        expected.append((*names, len(values), values.count(None)))
    assert_same_rows(deployed.approval_preview(spark, tables.folder), expected)


def test_silver_messages_contain_route_and_after_image(spark, tables):
    expected = []
    for m in get_messages_with_after_image(tables, *RAW_TOPICS):
        body = plain_avro.encode({"type": "string"}, get_target_table(m))
        body += plain_avro.encode(m.after_schema, m.after)
        key = None if m.key is None else m.key.hex().upper()
        columns = ",".join(["__iceberg_table", *lowercase_keys(m.after)])
        topic = m.topic.replace("raw-", "silver.oracle_esw.")
        expected.append((*m.position, topic, key, columns, body.hex().upper()))
    assert_same_rows(deployed.bronze_to_silver_stream(spark, tables.folder), expected)


def test_history_table_has_one_row_per_after_image(spark, tables):
    result = deployed.cdc_to_typed_tables(spark, tables.folder)
    messages = get_messages_with_after_image(tables, "raw-TB_CB_LPCO")
    records = [
        {"__iceberg_table": get_target_table(m), **lowercase_keys(m.after)}
        for m in messages
    ]
    assert_same_rows(result, to_rows(records, result.columns))


def test_bank_task_outputs_typed_timestamps(spark, tables):
    result = deployed.bank_source_task_stream(spark, tables.folder)
    records = [
        m.after
        | {"__iceberg_table": "silver.transactions"}
        | {name: decode_decimal(m.after[name], 2) for name in ("amount", "amount_etb")}
        for m in get_messages_with_after_image(tables, "pg1.nbe_mock.transactions")
    ]
    assert_same_rows(result, to_rows(records, result.columns))


def test_sink_writes_only_records_with_exact_route_match(spark, tables):
    result = deployed.silver_table_sink_stream(spark, tables.folder)
    routes = {f"silver.{table.lower()}" for table in PERMIT_TABLES}
    records = [
        lowercase_keys(m.record)
        | {"table_name": m.record["__iceberg_table"]}
        | {"filled_columns": sum(value is not None for value in m.record.values())}
        for m in tables.starting_with("silver.oracle_esw.")
        if m.record and m.record["__iceberg_table"] in routes
    ]
    assert_same_rows(result, to_rows(records, result.columns))


def test_dynamic_routing_rejects_unsafe_table_names(spark, tables):
    def resolve_table(route):
        parts = route.lower().split(".")
        is_safe = len(parts) == 2 and all(
            part.isascii() and part.isidentifier() for part in parts
        )
        return route.lower() if is_safe else None

    routes = [
        m.record["__iceberg_table"] for m in tables.starting_with("silver.") if m.record
    ]
    row_counts = Counter(filter(None, map(resolve_table, routes)))
    expected = [
        (r, resolve_table(r), n, row_counts[resolve_table(r)])
        for r, n in Counter(routes).items()
    ]
    assert_same_rows(deployed.dynamic_table_routing(spark, tables.folder), expected)


def test_pattern_routing_fans_out_to_all_matching_tables(spark, tables):
    channels_by_table = {
        "remote": "MOBILE INTERNET",
        "self_service": "MOBILE ATM POS",
        "counter": "BRANCH",
    }
    records = [
        m.record
        | {"table_name": f"silver.txn_{table}"}
        | {name: decode_decimal(m.record[name], 2) for name in ("amount", "amount_etb")}
        for m in tables.readable("silver.transactions")
        for table, channels in channels_by_table.items()
        if m.record.get("channel") in channels.split()
    ]
    result = deployed.route_by_patterns_stream(spark, tables.folder)
    assert_same_rows(result, to_rows(records, result.columns))


def test_row_counts_reconcile_across_pipeline_stages(spark, tables):
    expected = []
    for table, topic in zip(PERMIT_TABLES, RAW_TOPICS):
        names = table, f"silver.{table.lower()}", f"silver.oracle_esw_{table.lower()}"
        raw_count = sum(m.topic == topic for m in tables.log)
        image_count = len(get_messages_with_after_image(tables, topic))
        expected.append((*names, raw_count, image_count, image_count, image_count))
    assert_same_rows(deployed.silver_dual_landing(spark, tables.folder), expected)


def test_curated_archive_preserves_kafka_metadata(spark, tables):
    result = curation.archive_curate_typed(spark, tables.folder)
    records = [
        m.record
        | {
            "kafka_partition": m.partition,
            "kafka_offset": m.offset,
            "kafka_timestamp": m.time,
        }
        | {"opened_date": instant(m.record["opened_date"] * 86_400_000_000).date()}
        | {"balance": decode_decimal(m.record["balance"], 2)}
        for m in tables.readable("silver.accounts")
    ]
    assert_same_rows(result, to_rows(records, result.columns))


def test_catalog_describes_columns_of_ingested_records(spark, tables):
    sql_types = {
        "long": "bigint",
        "bytes": "decimal(18,10)",
        "record": "struct<scale:int,value:binary>",
    }
    row_counts = Counter()
    column_types = defaultdict(set)
    for message in get_messages_with_after_image(tables, *RAW_TOPICS):
        table = get_target_table(message).removeprefix("silver.")
        row_counts[table] += 1
        column_types[table, "__iceberg_table"].add("string")
        for name in message.after:
            avro_type = plain_avro.get_field_type(message.after_schema, name)["type"]
            column_types[table, name.lower()].add(sql_types.get(avro_type, avro_type))
    expected = [
        (table, name, min(types), row_counts[table])
        for (table, name), types in column_types.items()
    ]
    assert_same_rows(silver_sql.silver_catalog_describe(spark, tables.folder), expected)


def test_sql_reads_all_silver_tables(spark, tables):
    monthly_images = defaultdict(list)
    for message in get_messages_with_after_image(tables, *RAW_TOPICS):
        modified_at = message.after["LAST_MOD_DTTM"]
        modified_at = (
            instant(modified_at)
            if modified_at is not None and modified_at >= 0
            else None
        )
        monthly_images[
            get_target_table(message), modified_at and modified_at.date().replace(day=1)
        ].append(message.after)
    expected = [
        (
            *group,
            len(images),
            len({image["LAST_MODFR_ID"] for image in images} - {None}),
            sum(image["DEL_YN"] == "Y" for image in images),
        )
        for group, images in monthly_images.items()
    ]
    assert_same_rows(silver_sql.silver_adhoc_sql(spark, tables.folder), expected)


def test_goods_totals_use_latest_version_of_each_line_item(spark, tables):
    def get_current_records(table, *key_columns):
        messages = tables.readable(f"silver.oracle_esw.{table}")
        sorted_messages = sorted(
            messages, key=lambda m: (m.time, m.partition, m.offset)
        )
        latest_by_key = {
            tuple(map(m.record.get, key_columns)): m.record for m in sorted_messages
        }
        return {
            k: row
            for k, row in latest_by_key.items()
            if None not in k and row["del_yn"] != "Y"
        }

    permits = get_current_records("TB_CB_LPCO", "lpco_no", "lpco_sn")
    groups = defaultdict(list)
    for key, line in get_current_records(
        "TB_CB_LPCO_CMDT", "lpco_no", "lpco_sn", "lpco_cmdt_sn"
    ).items():
        if key[:2] in permits:
            groups[permits[key[:2]]["isagc_cd"], line["um_tp_cd"]].append(line)
    expected = [
        (
            *group,
            len({(line["lpco_no"], line["lpco_sn"]) for line in lines}),
            len(lines),
            sum(decode_decimal(line["apv_unit_val"], 10) for line in lines),
            sum(decode_decimal(line["rjct_unit_val"], 10) for line in lines),
        )
        for group, lines in groups.items()
    ]
    assert expected
    assert_same_rows(silver_sql.permit_goods_by_agency(spark, tables.folder), expected)


def test_snapshot_round_trips_every_transaction(spark, tables):
    result = capture.capture_initial_snapshot(spark, tables.folder)
    constant_fields = {
        "topic": "pg1.nbe_mock.transactions",
        "op": "r",
        "has_before": False,
    }
    records = [
        txn
        | constant_fields
        | {
            "record_key": f'{{"txn_id":{txn["txn_id"]}}}',
            "txn_date": to_epoch_micros(txn["txn_date"]),
        }
        for txn in tables.rows("bank_txns")
    ]
    content_df = result.drop("log_partition", "log_offset", "schema_id")
    assert_same_rows(content_df, to_rows(records, content_df.columns))
    assert len(
        set(collect_rows(result.select("log_partition", "log_offset").dropna()))
    ) == len(records)


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (unify.unify_feeds_stream, FEEDS),
        (events.unify_events, FEEDS),
        (events.normalize_tax_payment, FEEDS[0:1]),
        (events.normalize_trade_permit, FEEDS[1:2]),
        (events.normalize_transport_permit, FEEDS[2:3]),
        (events.normalize_fx_rate, FEEDS[3:4]),
        (events.normalize_education_stat, FEEDS[4:5]),
    ],
)
def test_every_feed_record_becomes_one_event(spark, tables, job, feeds):
    expected = []
    for table, _, system, event_type, time_field, key_field, field_map in feeds:
        for row in tables.rows(table):
            record = {
                name[0] + name.title().replace("_", "")[1:]: row[name] for name in row
            }
            event = (
                event_type,
                to_epoch_micros(record[time_field]),
                record[key_field],
                payload(field_map, record),
            )
            expected.append((system, row["log_offset"], *event, row["record_key"]))
    assert_same_rows(job(spark, tables.folder), expected, ["payload"])


def test_every_decodable_feed_message_becomes_one_event(spark, tables):
    expected = []
    for _, topic, system, event_type, time_field, key_field, field_map in FEEDS:
        schema = tables.latest_schema(topic)
        for message in tables.log:
            if message.topic == topic and (
                record := probe_header(schema, message.value)[1]
            ):
                event = (
                    calendar_micros_or_none(record[time_field] * 1000),
                    record[key_field],
                    payload(field_map, record),
                )
                expected.append((*message.position, system, event_type, *event))
    assert_same_rows(
        unify.unify_feeds_from_wire(spark, tables.folder), expected, ["payload"]
    )


def test_table_preview_returns_ten_stored_rows(spark, awkward_tables):
    result = silver_sql.table_preview(spark, awkward_tables.folder)
    messages = get_messages_with_after_image(awkward_tables, "raw-TB_CB_LPCO")
    records = [
        {"__iceberg_table": get_target_table(m), **lowercase_keys(m.after)}
        for m in messages
    ]
    preview_counts = Counter(collect_rows(result))
    assert preview_counts.total() == 10 and preview_counts <= Counter(
        to_rows(records, result.columns)
    )


def test_schema_versions_decode_to_merged_schema(spark, tables):
    result = topics.avro_decode(spark, tables.folder)
    records = [
        dict(zip(result.columns, (*m.position, m.schema_id, m.record["op"])))
        | lowercase_keys(m.after or m.record["before"] or {})
        for m in tables.readable("raw-TB_CB_LPCO_CMNT")
    ]
    assert_same_rows(result, to_rows(records, result.columns))


def test_header_probing_decodes_fx_quotes_to_typed_columns(spark, tables):
    expected = []
    schema = tables.latest_schema("nbe.fx.rates")
    for message in tables.log:
        if message.topic == "nbe.fx.rates":
            header, quote = probe_header(schema, message.value)
            values = (
                (
                    timestamp_micros_or_none(quote["asOf"] * 1000),
                    quote["pair"],
                    quote["rate"],
                )
                if quote
                else [None] * 3
            )
            expected.append((*message.position, header, *values))
    assert_same_rows(topics.avro_probe_decode(spark, tables.folder), expected)


def test_encoded_payments_match_reference_avro_codec(spark, tables):
    (entry,) = (
        e
        for e in tables.rows("schema_registry")
        if e["artifact_id"] == "mor.tax.payments-value"
    )
    expected = []
    for row in tables.rows("tax_payments"):
        record = row | {
            "paymentId": row["payment_id"],
            "paidAt": to_epoch_micros(row["paid_at"]) // 1000,
        }
        body = plain_avro.encode(plain_avro.load(entry["schema_json"]), record)
        expected.append(
            (
                row["log_offset"],
                plain_avro.frame_message(int(entry["content_id"]), body).hex().upper(),
            )
        )
    assert_same_rows(topics.avro_encode(spark, tables.folder), expected)


def test_before_and_after_images_render_with_exact_decimals(spark, tables):
    expected = []
    for m in tables.readable("raw-TB_CB_LPCO_MPNG"):
        rendered = to_display_value(m.schema, m.record)
        expected.append(
            (
                *m.position,
                canonical_json(
                    {image: rendered[image] for image in ("before", "after")}
                ),
            )
        )
    assert_same_rows(
        topics.coerce_nested(spark, tables.folder), expected, ["images_json"]
    )
