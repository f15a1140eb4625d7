"""Small edge-case tables. All names, keys, lines and corrupt bytes are synthetic.

Values are drawn from short lists, so ties, duplicates and boundary cases are common. The data is
skewed: one key accounts for about a third of each table.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailrace.sources.tables import SCHEMAS
from tests.support import plain_avro
from tests.support.compare import to_epoch_micros

BASE_TIMESTAMPS = [
    datetime(2024, 12, 31, 23, 30, tzinfo=UTC),
    *(datetime(2025, month, 1, tzinfo=UTC) for month in (2, 4, 4, 4, 5, 6, 7)),
    datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
]
MINUTE_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 15, 30, 60, 90, -1440, 1440, 43_200)
]
MICROSECOND_OFFSETS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 1000, -1000)
]

TEXTS = [
    "",
    "  ",
    "A",
    "a",
    " A ",
    "a  b",
    "Y",
    "N",
    'say "hi"\\',
    "line\nbreak\t",
    "né ሀ 📦",
]
NAMES = [
    "Zorva Mills PLC",
    "zorva  mills plc ",
    "Zorva Mils PLC",
    "Zorv Mils PC",
    "Kél 📦",
    "K",
    "",
]
NAMES += [
    "Long " * 12 + "name",
    "Long " * 12 + "nme!",
    "Lng " + "Long " * 11 + "n",
    "Long " * 12 + "n",
]
TINS = ["0000000001", " 0000000001", "0000000002", "0000000003\n", "12345", "", "  "]
CURRENCIES = ["ETB", "ETB", " etb", "USD", "usd ", "EUR", "XXX", ""]
AMOUNTS = [
    0.0,
    -1.5,
    0.25,
    10.0,
    10.0,
    1e7,
    123456.78,
    float("nan"),
    float("inf"),
    float("-inf"),
]
DATE_STRINGS = [
    "20250101",
    "20250630",
    "20250701",
    "20250105",
    "20250230",
    "2025-01-01",
    "20250101\n",
    "",
]
EPOCH_MICROS = [
    0,
    -1,
    1741487400000000,
    1735787045250000,
    253402300799999999,
    253402300800000000,
]
EPOCH_MICROS += [-62135596800000000, -62135596800000001, 2**63 - 1]
UNSCALED_VALUES = [
    0,
    1,
    -1,
    5,
    128,
    -12345,
    2**63,
    -(2**63),
    10**38 - 1,
    -(10**38),
    7**70,
    -(256**9),
]
ROUTES = [
    "silver.tb_cb_lpco",
    "silver.tb_cb_lpco_cmnt",
    "silver.tb_cb_lpco_mpng",
    "silver.tb_cb_lpco\n",
]
ROUTES += [
    "SILVER.TB_CB_LPCO",
    " silver.x",
    "_gold._x",
    "a.b.c",
    "../x",
    "x.`y`; DROP",
    "",
]
KEYS = [b'{"account_id":1}'] * 8 + [
    None,
    None,
    b"",
    b"plain",
    b"\xff" * 70,
    b"\xed\xa0\x80",
    b" 42 ",
]
KEYS += [
    b"NaN",
    b'{"a":1} x',
    b'{"a":01}',
    b"null",
    b'"q\\"\\ud800"',
    b'[1.50, {"b" : "\xc3\xa9"}]',
]
KEYS += [
    b'{"scale":2,"value":"z8c="}',
    b'{"k":[{"value":"BQ\\u003d=","scale":-2}]}',
    b"[text]",
]
KEYS += [
    b'{"scale":0,"value":"AQ"}',
    b'{"scale":1.0,"value":"AQ=="}',
    b'{"scale":3,"value":""}',
]


def write_table(directory: Path, table_name: str, rows: list) -> None:
    """Write rows (dicts, or tuples in column order) to an input table's Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), directory / f"{table_name}.parquet"
    )


def to_signed_bytes(number: int) -> bytes:
    return number.to_bytes(number.bit_length() // 8 + 1, "big", signed=True)


class EdgeCaseTables:
    """Generates every input table. ``registry`` provides the writer schemas for messages."""

    def __init__(self, registry: list[dict], seed: int = 0):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.registry = registry

    def write(self, directory: Path) -> None:
        for table_name in SCHEMAS:
            rows = getattr(self, table_name)()
            write_table(directory, table_name, self.random.sample(rows, len(rows)))

    def maybe(self, value, probability=0.85):
        return value if self.random.random() < probability else None

    def instant(self):
        return (
            self.pick(BASE_TIMESTAMPS)
            + self.pick(MINUTE_OFFSETS)
            + self.pick(MICROSECOND_OFFSETS)
        )

    def millis(self):
        return to_epoch_micros(self.instant()) // 1000

    def id(self, max_id=12):
        return self.pick(
            [1, self.random.randint(2, max_id), self.random.randint(2, max_id)]
        )

    def money(self):
        return Decimal(
            self.pick(["0.00", "-0.50", "1200.00", "7.07", "9999999999999999.99"])
        )

    def avro_value(self, node, field_name=""):
        if isinstance(node, list):
            return self.maybe(
                self.avro_value(plain_avro.unwrap_nullable(node), field_name), 0.75
            )
        logical_type = node.get("connect.name", "") + node.get("logicalType", "")
        match node["type"]:
            case "record":
                return {
                    f["name"]: self.avro_value(f["type"], f["name"])
                    for f in node["fields"]
                }
            case "array":
                return [
                    self.avro_value(node["items"]) for _ in range(self.pick([0, 1, 3]))
                ]
            case "string" if field_name == "__iceberg_table":
                return self.pick(ROUTES)
            case "string" if field_name == "schema":
                return self.pick(["ESW", "nbe_mock", "esw"])
            case "string" if field_name == "table":
                return self.pick(["TB_CB_LPCO", "banks"]) + self.pick(
                    ["", "", "X", "_CMDT", "_CMDT\n"]
                )
            case "string":
                return self.pick(
                    TEXTS[2:5] if field_name.lower() == "lpco_no" else TEXTS
                )
            case "bytes" if logical_type == "decimal":
                return to_signed_bytes(
                    self.pick([0, 1, -129, 10 ** node["precision"] - 1])
                )
            case "bytes":
                return self.pick(
                    [
                        b"",
                        to_signed_bytes(self.pick(UNSCALED_VALUES)),
                        to_signed_bytes(self.pick(UNSCALED_VALUES)),
                    ]
                )
            case "int" if field_name == "scale":
                return self.pick([0, 0, 2, -2, 11, 12, 40])
            case "int" if logical_type and field_name != "opened_date":
                return self.pick([0, 20_000, 2_932_897])
            case "long" if logical_type:
                return self.pick(EPOCH_MICROS) // (
                    1 if "Micro" in logical_type else 1000
                )
            case "long" if field_name == "ts_ms":
                return self.millis()
            case "int" | "long":
                return self.id(9)
            case "double":
                return self.pick(AMOUNTS)
            case "boolean":
                return self.pick([True, False])

    def damaged(self, value):
        return self.pick(
            [
                None,
                b"",
                value[:4],
                value[:5],
                value[:-1],
                value + b"\0",
                b"\1" + value[1:],
                b"\0\xff\xff\xff\xff" + value[5:],
                value.replace("é".encode(), b"\xc3("),
            ]
        )

    def schema_registry(self):
        return list(self.registry)

    def topic_log(self):
        messages = []
        for entry in self.registry:
            schema = plain_avro.load(entry["schema_json"])
            topic = entry["artifact_id"][: -len("-value")]
            similar_topic = topic.replace(
                "raw-", self.pick(["oracle_esw.ESW.", "raw-raw-", "RAW-"])
            )
            for _ in range(0 if "CNCL" in topic else 24):
                value = plain_avro.frame_message(int(entry["content_id"]), b"")
                if entry["group_id"] == "feeds":
                    value = self.random.randbytes(self.pick([0, 5, 9, 10, 13, 7]))
                value += plain_avro.encode(schema, self.avro_value(schema))
                topic_name = self.pick(
                    [topic] * 6 + [similar_topic, topic + self.pick([".", "--X", "_x"])]
                )
                value = self.damaged(value) if self.random.random() < 0.15 else value
                messages.append((topic_name, self.instant(), self.pick(KEYS), value))
        messages += self.random.choices(messages, k=100)
        messages += [("surge", BASE_TIMESTAMPS[1], None, b"x")] * 9 + [
            ("surge", BASE_TIMESTAMPS[2], None, None)
        ]
        rows, next_offsets = [], {}
        for topic, *rest in messages:
            topic_partition = (topic, self.pick([0, 0, 1]))
            offset = next_offsets.get(topic_partition, 0) + self.pick(
                [0] * 8 + [1, 2**40]
            )
            next_offsets[topic_partition] = offset + 1
            rows.append((*topic_partition, offset, *rest))
        return rows

    def bronze_customer_lines(self):
        def make_row_image():
            customer = {
                "id": self.pick([self.id(), str(self.id()), None]),
                "name": self.maybe(self.pick(TEXTS)),
            }
            extra_fields = self.pick(
                [
                    {"email": " X@mail.example"},
                    {"address": {"a.b": [1], "ok": True}},
                    {},
                ]
            )
            return self.pick(
                [customer | extra_fields] * 5
                + [None, None, {}, {"ID": 1}, "text", [customer]]
            )

        def make_line():
            fields = {
                "before": make_row_image(),
                "after": make_row_image(),
                "ts_ms": self.maybe(self.millis()),
            }
            envelope = {
                name: value for name, value in fields.items() if self.maybe(True, 0.9)
            }
            text = json.dumps(envelope, ensure_ascii=self.pick([True, False]))
            invalid_lines = [
                "",
                " \t",
                text[:-1],
                text + "x",
                text + text,
                f"[{text}]",
                "7",
                f'{{"payload":{text}}}',
            ]
            return self.pick(
                [
                    text,
                    text,
                    f" {text} ",
                    self.pick([*invalid_lines, f"{text},1", f"{text}]"]),
                ]
            )

        files = [
            "2025/01/01/a.json",
            "2025/01/01/b.json",
            "2025/01/02/a.json",
            "2025/03/01/z.json",
        ]
        return [
            (self.pick(files), line_number, make_line()) for line_number in range(300)
        ]

    def _feed(self, make_record):
        offsets = self.random.sample(range(1000), 200)
        return [
            (offset, self.instant(), self.maybe("key"), *make_record())
            for offset in offsets
        ]

    def tax_payments(self):
        pick = self.pick
        return self._feed(
            lambda: (
                f"P{self.id(150)}",
                pick(TINS),
                pick(AMOUNTS),
                pick(CURRENCIES),
                self.instant(),
            )
        )

    def trade_permits(self):
        pick = self.pick
        return self._feed(
            lambda: (
                f"T{self.id(150)}",
                pick(NAMES),
                pick(TEXTS[:5]),
                pick(AMOUNTS),
                self.instant(),
            )
        )

    def transport_permits(self):
        return self._feed(
            lambda: (
                f"M{self.id(30)}",
                self.pick(TEXTS + NAMES),
                self.pick(TEXTS),
                self.instant(),
            )
        )

    def fx_rates(self):
        pairs = ["USD/ETB", " usd/etb ", "EUR/ETB", "ETB/ETB", "USDETB"]
        return self._feed(
            lambda: (self.instant(), self.pick(pairs), self.pick(AMOUNTS))
        )

    def education_stats(self):
        counts = [-1, 0, 1, 2, 3, 40, 2**31 - 1]
        pick = self.pick
        return self._feed(
            lambda: (
                f"S{self.id(60)}",
                pick(TEXTS),
                pick(counts),
                pick(counts),
                self.instant(),
            )
        )

    def account_changes(self):
        def make_row_image(account_id):
            id_fields = {
                "account_id": account_id,
                "account_no": f"N{account_id % 11}",
                "customer_id": account_id // 2,
            }
            attributes = {
                "currency": self.maybe(self.pick(CURRENCIES[:4])),
                "balance": self.maybe(self.money()),
            }
            attributes |= {
                "branch_id": self.maybe(1),
                "status": self.maybe("OPEN"),
                "opened_date": 20_000,
            }
            return self.pick(
                [
                    None,
                    {},
                    id_fields,
                    id_fields,
                    id_fields | attributes,
                    id_fields | attributes,
                ]
            )

        rows = []
        for offset in range(400):
            account_id = self.id(40)
            lsn = self.maybe(self.pick([5, self.random.randrange(2**60)]))
            source = {
                "lsn": lsn,
                "ts_ms": self.maybe(self.millis()),
                "txId": self.maybe(self.id()),
            }
            images = make_row_image(account_id), make_row_image(account_id)
            rows.append(
                (
                    account_id,
                    offset,
                    *images,
                    source,
                    self.pick("rcuuudU"),
                    self.maybe(self.millis()),
                )
            )
        return rows + self.random.choices(rows, k=60)

    def permit_changes(self):
        image_schema = StructType.fromDDL(SCHEMAS["permit_changes"])["after"].dataType

        def make_value(field):
            if field.name.endswith("_DTTM"):
                return self.pick(EPOCH_MICROS)
            if field.dataType.typeName() != "string":
                return self.id()
            values_by_suffix = {
                "DT": DATE_STRINGS[:4] * 2 + DATE_STRINGS,
                "YN": ["Y", "Y", "N", "y"],
                "CD": TEXTS[2:4],
            }
            return self.pick(values_by_suffix.get(field.name[-2:], TEXTS))

        def make_row_image():
            image = {
                field.name: self.maybe(make_value(field)) for field in image_schema
            }
            return self.pick(
                [None, {}] + [image | {"DEL_YN": self.pick(["Y", "N", "N", None])}] * 6
            )

        def make_envelope():
            timestamps = {
                "source": self.maybe({"ts_ms": self.maybe(self.millis())}),
                "ts_ms": self.millis(),
            }
            return {
                "before": make_row_image(),
                "after": make_row_image(),
                "op": self.maybe(self.pick("rcud")),
            } | timestamps

        rows = [
            {
                "log_offset": offset,
                "record_key": f"K{self.id(150)}",
                "payload": self.maybe(make_envelope(), 0.3),
            }
            | make_envelope()
            for offset in range(300)
        ]
        return rows + self.random.choices(rows, k=40)

    def bank_txns(self):
        return [
            {
                "txn_id": i * 3 - 50,
                "txn_date": self.instant(),
                "account_id": self.id(40),
                "txn_type": self.pick(["TRANSFER", "DEPOSIT", " deposit", "FEE"]),
                "channel": self.pick(TEXTS[:5]),
                "counterparty": self.maybe(self.pick([f"N{self.id()}", *TEXTS[-3:]])),
                "amount": self.money(),
                "currency": self.pick(CURRENCIES),
                "amount_etb": self.money(),
                "status": self.pick(["POSTED", "POSTED", "POSTED", "FAILED", "posted"]),
            }
            for i in range(500)
        ]

    def customer_extracts(self):
        def make_attributes():
            tin = self.maybe(self.pick([*TINS, *map(str, range(40))]))
            customer_type = self.pick(["CORPORATE", "CORPORATE", "INDIVIDUAL"])
            return (
                "C",
                self.pick(NAMES),
                customer_type,
                tin,
                self.maybe(self.pick(TEXTS)),
                self.instant(),
            )

        rows = []
        for customer_id in range(1, 60):
            versions = [make_attributes(), make_attributes()]
            extract_dates = [
                date(2025, month, 1) for month in (2, 4, 6) if self.maybe(True, 0.8)
            ]
            rows += [(customer_id, day, *self.pick(versions)) for day in extract_dates]
        return rows
