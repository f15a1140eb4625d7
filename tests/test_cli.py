"""End-to-end tests that chain jobs through the CLI."""

from functools import partial

import pytest

from tailrace import cli
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.tables import read_table


@pytest.fixture
def run(spark, awkward_tables, warehouse, monkeypatch, capsys):
    """Provide a CLI runner that expands {data} and {out} to directories and returns stdout."""
    monkeypatch.setattr(
        cli, "Warehouse", partial(Warehouse, catalog_prefix=warehouse.catalog_prefix)
    )
    directories = {"data": awkward_tables.folder, "out": warehouse.root}

    def run_command(command, *extra_args):
        cli.main(
            [arg.format(**directories) for arg in command.split()] + list(extra_args)
        )
        return capsys.readouterr().out

    return run_command


REGISTRY_ARGS = "--registry {data}/schema_registry.parquet"
LOG_ARGS = "--log {data}/topic_log.parquet"
DRAIN_ARGS = "--warehouse {out} --interval drain"


def test_snapshot_pipeline_produces_queryable_tables(run):
    topic = "pg1.nbe_mock.transactions"
    run(
        f"snapshot {REGISTRY_ARGS} --source {{data}}/bank_txns.parquet"
        f" --topic {topic} --key txn_id --target-log {{out}}/raw"
    )
    flow_args = f"--topics {topic} --topic-prefix silver. --name-style last-segment --approved yes"
    run(
        f"silver-topics {REGISTRY_ARGS} {DRAIN_ARGS} {flow_args} --log {{out}}/raw --target-log {{out}}/silver"
    )
    run(
        f"table-sink {REGISTRY_ARGS} {DRAIN_ARGS} --log {{out}}/silver --pattern .* --dynamic"
    )
    run(f"archive {DRAIN_ARGS} --log {{out}}/silver --namespace archive")
    run(
        f"archive {DRAIN_ARGS} --log {{out}}/silver --namespace archive --application-id backfill"
    )
    run("compact --warehouse {out} --table archive.transactions")
    run(
        f"curate {REGISTRY_ARGS} --warehouse {{out}}"
        " --table archive.transactions --target-table silver.curated"
    )
    join_query = "SELECT count(*) FROM transactions JOIN curated USING (txn_id)"
    assert "|500 " in run("sql --warehouse {out} --statement", join_query)


def test_unapproved_flow_only_prints_preview(run, warehouse):
    output = run(
        f"typed-tables {LOG_ARGS} {REGISTRY_ARGS} {DRAIN_ARGS} --topics raw-TB_CB_LPCO"
    )
    assert "silver.oracle_esw.TB_CB_LPCO|silver.tb_cb_lpco" in output
    assert not warehouse.root.exists()


def test_inspection_and_reports(run, spark, warehouse):
    peek_command = f"peek {LOG_ARGS} {REGISTRY_ARGS} --topic raw-TB_CB_LPCO_CMNT"
    assert run(f"{peek_command} --count 2").count("-RECORD") == 2
    assert "CMNT_TP_CD" not in run(f"{peek_command} --count 100")
    assert "CMNT_TP_CD" in run(f"{peek_command} --count 100 --version 1")
    run(f"dump {LOG_ARGS} {REGISTRY_ARGS} --topics oracle_esw --folder {{out}}/dump")
    assert spark.read.json(f"{warehouse.root}/dump").first().topic == "oracle_esw"
    run(
        f"unify {LOG_ARGS} {REGISTRY_ARGS} {DRAIN_ARGS} --target-log {{out}}/topic_log.parquet"
    )
    assert "gov.aggregates.enriched" in run(
        "report --name plans.topics:topic_counts --data-dir {out}"
    )


def test_maintained_table_can_be_compacted_and_resumed(run):
    maintain_command = (
        f"maintain {DRAIN_ARGS} --subject distinct-messages --data-dir {{data}}"
    )
    sql_command = "sql --warehouse {out} --namespace bronze --statement"
    run(maintain_command)
    initial_output = run(sql_command, "SELECT count(*) FROM distinct_messages")
    run("compact --warehouse {out} --table bronze.distinct_messages")
    run(f"{maintain_command} --application-id replay")
    assert run(sql_command, "SELECT count(*) FROM distinct_messages") == initial_output
    assert "|0 " not in initial_output


def test_captured_snapshot_and_incremental_changes_are_queryable(
    run, spark, awkward_tables, warehouse
):
    txns_df = read_table(spark, awkward_tables.folder, "bank_txns")
    for snapshot_df in (txns_df.filter("txn_id < 0"), txns_df):
        snapshot_df.write.parquet(
            f"{warehouse.root}/db/nbe_mock/transactions.parquet", mode="overwrite"
        )
        run(
            "capture --database {out}/db --server pg1 --include-schemas nbe_mock --warehouse {out}"
            " --table-key nbe_mock.transactions=txn_id --table-key audit.missing=id"
            " --avro-registry {data}/schema_registry.parquet --target-log {out}/raw"
        )
    flow_args = "--topics pg1.nbe_mock.transactions --approved yes"
    run(
        f"silver-topics {REGISTRY_ARGS} {DRAIN_ARGS} {flow_args} --log {{out}}/raw --target-log {{out}}/silver"
    )
    route_args = (
        "--route-field status --route silver.every=.* --route silver.failed=FAILED"
    )
    run(
        f"table-sink {REGISTRY_ARGS} {DRAIN_ARGS} --log {{out}}/silver --pattern .* {route_args}"
    )
    query = "SELECT count(*) || (SELECT max(status) FROM failed) FROM every"
    assert "|500FAILED" in run("sql --warehouse {out} --statement", query)


def test_archive_and_cleanse_share_a_warehouse(run, tmp_path):
    (tmp_path / "2025/01/01").mkdir(parents=True)
    (tmp_path / "2025/01/01/a.json").write_text('{"after":{"id":7}}')
    run(f"archive {LOG_ARGS} {DRAIN_ARGS} --pattern silver.customers")
    run(
        f"cleanse-customers --bronze {tmp_path} --warehouse {{out}} --into silver.app_customers"
    )
    assert "|7 " in run(
        "sql --warehouse {out} --statement", "SELECT id FROM app_customers"
    )


def test_schema_lookup_is_scoped_to_group(run):
    assert "nbe.fx.rates" in run(f"decodable {LOG_ARGS} {REGISTRY_ARGS} --groups feeds")
    for command in ("peek --group pg1 --topic", "decodable --groups pg1 --only-topics"):
        with pytest.raises(LookupError, match="nbe.fx.rates-value is not in group pg1"):
            run(f"{command} nbe.fx.rates {LOG_ARGS} {REGISTRY_ARGS}")


def test_erase_is_idempotent(run):
    topic = "pg1.nbe_mock.customers"
    run(
        f"typed-tables {LOG_ARGS} {REGISTRY_ARGS} {DRAIN_ARGS} --topics {topic} --approved yes"
    )
    erase_command = f"erase {LOG_ARGS} {REGISTRY_ARGS} --topic {topic} --key customer_id --table silver.customers"
    assert "rows=0" not in run(erase_command + " --warehouse {out}")
    assert "rows=0" in run(erase_command + " --warehouse {out}")
