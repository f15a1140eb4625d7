"""Test the Kafka and JDBC adapters against mocked connectors, without a broker or database."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tailrace.sinks.commits import Commit
from tailrace.sources.jdbc import read_database_table
from tailrace.sources.kafka import KafkaLog
from tailrace.sources.logs import LOG_COLUMNS, Subscription

# The addresses in these tests are placeholders.
BROKER = "broker.example:9092"
DATABASE = "jdbc:postgresql://db.example/bank"

KAFKA_ROW_SQL = """
SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset,
       timestamp_millis(0) AS timestamp, 0 AS timestampType
"""


@pytest.fixture
def requests(spark, monkeypatch):
    """Record read and write options and saved rows, and stub reads to return a single row."""
    calls = []

    def fake_options(self, **options):
        calls.append(options)
        return self

    def fake_load(_):
        return spark.sql("SELECT 5, 90" if "query" in calls[-1] else KAFKA_ROW_SQL)

    for cls in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(cls, "options", fake_options)
    for cls in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(cls, "load", fake_load)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: calls.append(self._df.collect())
    )
    return calls


def test_kafka_read_maps_rows_to_log_schema(spark, requests):
    log = KafkaLog(spark, BROKER, {"kafka.security.protocol": "SSL"})
    row = log.read(Subscription(("a", "b"))).first().asDict()
    assert tuple(row) == LOG_COLUMNS
    assert (row["log_partition"], row["log_offset"], row["record_key"]) == (3, 4, b"\1")
    expected_options = {
        "subscribe": "a,b",
        "kafka.bootstrap.servers": BROKER,
        "kafka.security.protocol": "SSL",
    }
    assert requests[0].items() >= expected_options.items()


@pytest.mark.parametrize(
    ("start", "option"),
    [
        ("latest", {"startingOffsets": "latest"}),
        (datetime(1970, 1, 2, tzinfo=UTC), {"startingTimestamp": 86_400_000}),
    ],
)
def test_kafka_stream_uses_subscription_start_position(spark, requests, start, option):
    KafkaLog(spark, BROKER).stream(Subscription(pattern="s.*", start=start), "unused")
    assert requests[0].items() >= {"subscribePattern": "s.*", **option}.items()


def test_kafka_publish_preserves_per_key_order(spark, requests):
    messages_df = (
        spark.range(20)
        .repartition(4)
        .selectExpr(
            "'t' AS topic",
            "X'01' AS record_key",
            "id AS record_value",
            "struct(id AS log_offset) AS origin",
        )
    )
    KafkaLog(spark, BROKER).publish(messages_df, Commit.once())
    assert [row.asDict() for row in requests[1]] == [
        {"topic": "t", "key": b"\1", "value": n} for n in range(20)
    ]


def test_kafka_publish_skips_completed_commits(spark, requests, tmp_path):
    messages_df = spark.sql(
        "SELECT 't' AS topic, X'01' AS record_key, X'02' AS record_value"
    )
    for batch_id in (0, 0, 1):
        KafkaLog(spark, BROKER, progress=str(tmp_path)).publish(
            messages_df, Commit("job", batch_id)
        )
    assert sum(isinstance(request, list) for request in requests) == 2


def test_jdbc_read_is_partitioned_by_key_range(spark, requests):
    read_database_table(spark, DATABASE, "bank.accounts", "id", connections=4)
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 5,
        "upperBound": 91,
        "numPartitions": 4,
    }
    assert (
        requests[1].items()
        >= {"url": DATABASE, "dbtable": "bank.accounts", **partition_options}.items()
    )
