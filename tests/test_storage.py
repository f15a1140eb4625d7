"""Tests for table, keyed table, log and registry guarantees under retried or failed writes."""

import json
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tailrace.avro.schema import parse_schema
from tailrace.files import VersionedDocument
from tailrace.operators.schemas import SchemaConflict
from tailrace.plans.compaction import compact_table
from tailrace.session import default_settings
from tailrace.sinks.bronze import write_dated_json
from tailrace.sinks.commits import Commit
from tailrace.sinks.user_catalog import UserCatalog
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources import bronze
from tailrace.sources.logs import FileLog, Subscription, parse_topics
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import stream_files
from tailrace.streaming.runner import DRAIN
from tailrace.streaming.state_tables import KeyedTable
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.deliveries import replay_batches


def inject_failure(rows):
    return rows.filter(F.raise_error("staged failure").isNull())


def test_append_is_idempotent_per_commit(spark, warehouse):
    table = warehouse.table("silver.numbers")
    for commit in (Commit("a", 0), Commit("a", 0), Commit("a", 1), Commit("b", 0)):
        table.append(spark.range(2), commit)
    assert warehouse.sql("SELECT * FROM numbers").count() == 6


def test_failed_append_commits_no_rows_and_can_be_retried(spark, warehouse):
    table = warehouse.table("silver.numbers")
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.append(spark.range(5).union(inject_failure(spark.range(1))), Commit("a"))
    assert table.read().count() == 0
    table.append(spark.range(5), Commit("a"))
    assert table.read().count() == 5


def test_existing_rows_remain_queryable_after_schema_evolution(spark, warehouse):
    table = warehouse.table("silver.things")
    steps = [
        ("1 AS id, float(0.5) AS size", [(1, 0.5)]),
        ("'x' AS note, 2 AS ID", [(1, 0.5, None), (2, None, "x")]),
        (
            "3000000000 AS id, 0.1d AS Size",
            [(1, 0.5, None), (2, None, "x"), (3 * 10**9, 0.1, None)],
        ),
    ]
    for columns, expected in steps:
        table.append(spark.sql(f"SELECT {columns}"), Commit.once())
        assert_same_rows(spark.table(table.sql_name), expected)
    with pytest.raises(SchemaConflict):
        table.append(spark.sql("SELECT 'text' AS id"), Commit.once())
    assert spark.table(table.sql_name).dtypes == [
        ("id", "bigint"),
        ("size", "double"),
        ("note", "string"),
    ]


def test_rewrite_is_atomic_and_preserves_commit_idempotency(spark, warehouse):
    table = warehouse.table("silver.numbers")
    table.append(spark.range(4), Commit("stream", 7))
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.rewrite(inject_failure, Commit.once())
    snapshot_df = table.read()
    old_location = table.location
    assert spark.table(table.sql_name).count() == 4

    table.rewrite(lambda rows: rows.filter("id < 2"), Commit.once())
    table.append(spark.range(4), Commit("stream", 7))
    assert (spark.table(table.sql_name).count(), snapshot_df.count()) == (2, 4)
    assert table.superseded_folders() == [old_location]


def test_replace_overwrites_data_and_schema(spark, warehouse):
    table = warehouse.table("gold.report")
    table.replace(spark.range(3), folder_per="id")
    assert spark.table(table.sql_name).count() == 3
    table.replace(spark.sql("SELECT 'x' AS name"))
    assert collect_rows(spark.table(table.sql_name)) == [("x",)]


def test_rewrite_aborts_on_concurrent_append(spark, warehouse):
    table = warehouse.table("silver.numbers")
    table.append(spark.range(4), Commit.once())

    def append_during_rewrite(rows):
        table.append(spark.range(1), Commit.once())
        return rows

    with pytest.raises(RuntimeError, match="written to"):
        table.rewrite(append_during_rewrite, Commit.once())
    assert table.read().count() == 5


def test_append_rejects_name_collision_with_existing_catalog_table(spark, warehouse):
    table = warehouse.table("silver.taken")
    warehouse.create_namespace("silver")
    spark.range(3).write.saveAsTable(table.sql_name)
    with pytest.raises(ValueError, match="another table"):
        table.append(spark.sql("SELECT 'x' AS id"), Commit.once())
    assert spark.table(table.sql_name).count() == 3


@pytest.mark.parametrize("name", ["plain", "a.b.c", "../a.b", "a.`b`", "a.b\n"])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table(name)


def test_keyed_table_merges_late_and_deleted_rows(spark, warehouse, tmp_path):
    schema = "id int, version int, gone boolean, seen bigint"
    table = KeyedTable(
        warehouse, "gold.things", schema, ["id"], ["version"], ["seen"], "NOT gone"
    )
    stream = stream_files(spark, str(tmp_path), schema)
    checkpoint = warehouse.checkpoint("job")
    table.follow(stream, checkpoint, DRAIN).awaitTermination()
    assert table.read().collect() == []
    steps = [
        ([(1, 2, False, 1), (2, 1, False, 1)], [(1, 2, False, 1), (2, 1, False, 1)]),
        ([(1, 1, False, 1), (2, 5, True, 1)], [(1, 2, False, 2)]),
        ([(None, 1, False, 1)], [(1, 2, False, 2), (None, 1, False, 1)]),
        ([(2, 4, False, 1)], [(1, 2, False, 2), (None, 1, False, 1)]),
    ]
    for changes, expected in steps:
        spark.createDataFrame(changes, schema).write.parquet(
            str(tmp_path), mode="append"
        )
        table.follow(stream, checkpoint, DRAIN).awaitTermination()
        assert_same_rows(table.read(), expected)

    reopened = Warehouse(
        spark, str(warehouse.root), f"other_{warehouse.catalog_prefix}"
    )
    assert_same_rows(reopened.sql("SELECT * FROM things", "gold"), expected)


def test_merge_updates_only_changed_keys_and_read_avoids_shuffle(spark, warehouse):
    table = KeyedTable(
        warehouse, "gold.counts", "id bigint, n bigint", ["id"], totals=["n"]
    )
    input_df = spark.range(50_002).selectExpr(
        "id AS place", "id % 50000 AS id", "1 AS n"
    )
    updated_counts = []
    for stream in replay_batches(input_df, "greatest(place - 49999, 0)", 3):
        query = table.follow(stream, warehouse.checkpoint("job"), DRAIN)
        query.awaitTermination()
        updated_counts.append(query.recentProgress[0].stateOperators[0].numRowsUpdated)
    assert updated_counts == [50_000, 1, 1]
    assert tuple(table.read().agg(F.count("*"), F.sum("n")).first()) == (50_000, 50_002)
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_read_days_prunes_files_from_other_days(spark, warehouse):
    table = warehouse.table("silver.numbers")
    day = F.expr("date_from_unix_date(int(id))")
    for _ in range(2):
        table.append_by_day(spark.range(5), day, Commit("stream", 0))
    assert len(table.read_days({1, 3}, "id bigint").inputFiles()) == 2
    table.append_by_day(spark.range(100), day, Commit("backlog"))
    assert table.read_days({1, 3}, "id bigint").filter("id IN (1, 3)").count() == 4
    assert collect_rows(warehouse.sql("SELECT * FROM numbers WHERE id = 4")) == [
        (4,),
        (4,),
    ]


def test_rewriting_closed_day_allows_concurrent_append_to_another_day(spark, warehouse):
    table = warehouse.table("silver.numbers")
    closed_day = date(2025, 1, 1)

    def append_batch(batch_id, day):
        with warehouse.root.staging_area() as staging_dir:
            spark.range(1).write.parquet(str(staging_dir))
            table.append_files(
                staging_dir, spark.range(1).schema, Commit("stream", batch_id), day
            )

    for batch_id in (0, 1, 1):
        append_batch(batch_id, closed_day)
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.rewrite_day(closed_day, inject_failure)
    table.rewrite_day(
        closed_day, lambda rows: append_batch(2, date(2025, 1, 2)) or rows
    )
    append_batch(1, date(2025, 1, 2))
    report = compact_table(table, closed_day)
    assert (report.files_after, report.rows_after) == (1, 2)
    assert warehouse.sql("SELECT * FROM numbers").count() == 3


def test_user_table_preserves_schema_and_skips_completed_commits(spark, warehouse):
    catalog = UserCatalog(spark, "spark_catalog", str(warehouse.root))
    warehouse.create_namespace("own")
    table = catalog.table(f"{warehouse.catalog_prefix}own.numbers")
    spark.sql("SELECT 7L AS id, 'x' AS note").write.partitionBy("note").saveAsTable(
        table.sql_name
    )
    for _ in range(2):
        table.append(spark.range(1), Commit("stream"))
    with pytest.raises(SchemaConflict, match="lacks the columns other"):
        table.append(spark.range(1).toDF("other"), Commit.once())
    assert_same_rows(spark.table(table.sql_name), [(7, "x"), (0, None)])


def test_versioned_document_finds_latest_version_and_rejects_stale_writes(warehouse):
    writer = VersionedDocument(warehouse.root / "versions")
    stale_writer = VersionedDocument(warehouse.root / "versions")
    for version in range(11):
        writer.add(version)
        assert VersionedDocument(warehouse.root / "versions").latest() == version
    with pytest.raises(FileExistsError):
        stale_writer.add("late")


def test_published_offsets_are_unique_and_preserve_source_order(spark):
    log = FileLog.for_new_run(spark)
    for batch_id in (0, 1, 1):
        messages = (
            spark.range(100 * batch_id, 100 * batch_id + 100)
            .repartition(5)
            .selectExpr(
                "'out' AS topic",
                "0 AS log_partition",
                "struct(string(id % 3) topic, 0 log_partition, shiftleft(id, 55) log_offset) AS origin",
            )
        )
        log.publish(messages, Commit("stream", batch_id))
    published = sorted(
        collect_rows(
            log.read_published().select(
                "log_offset", "origin.topic", "origin.log_offset"
            )
        )
    )
    assert len({offset for offset, _, _ in published}) == len(published) == 200
    for topic in "012":
        source_offsets = [
            offset for _, source_topic, offset in published if source_topic == topic
        ]
        assert source_offsets == sorted(source_offsets)


def test_topic_lists_are_normalized_and_validated():
    assert parse_topics(" a, ,b,a ") == ("a", "b")
    with pytest.raises(ValueError, match="no topics"):
        parse_topics(" , ")
    with pytest.raises(ValueError, match="either"):
        Subscription(("a",), pattern="a")


def test_schema_ids_are_stable_across_registry_instances(
    spark, awkward_tables, tmp_path
):
    def make_schema(*names):
        fields = [{"name": name, "type": "int"} for name in names]
        return parse_schema(
            json.dumps({"type": "record", "name": "t", "fields": fields})
        )

    writer, reader = (
        SchemaRegistry.stored(spark, awkward_tables.folder, str(tmp_path))
        for _ in range(2)
    )
    first, second, duplicate = (
        writer.register("g", "t-value", make_schema(*names))
        for names in ("a", "ab", "a")
    )
    assert (duplicate, second.artifact_version) == (first, 2)
    reader.refresh()
    assert reader.versions("t-value") == [first, second]


def test_bronze_uses_date_partitions_and_ignores_files_outside_them(spark, tmp_path):
    (tmp_path / "stray.json").write_text('{"id": 99}')
    for _ in range(2):
        write_dated_json(spark.range(2), F.lit(date(2025, 3, 7)), str(tmp_path))
    assert len(list(tmp_path.glob("2025/03/07/*.json"))) == 2
    for schema in (None, "id bigint"):
        assert_same_rows(
            bronze.read_json(spark, str(tmp_path), schema), [(0,), (1,)] * 2
        )
    assert bronze.read_lines(spark, f"{tmp_path}/").count() == 4


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        day = F.expr("date_from_unix_date(int(id < 9))")
        write_dated_json(spark.range(0, 100_000, numPartitions=4), day, str(tmp_path))
    assert len(list(tmp_path.glob("1970/01/01/*.json"))) > 1
