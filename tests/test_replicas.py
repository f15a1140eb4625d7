"""Compare replicas built from CDC topics with a sequential replay of the same messages."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, time
from decimal import Decimal

from tailrace.plans import dossiers, erasure, replicas
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Warehouse
from tests.support.compare import assert_same_rows, to_epoch_micros
from tests.support.plain_values import format_decimal


def replay_changes(messages, key_column):
    def sort_key(message):
        lsn = message.record["source"]["lsn"]
        return lsn is not None, lsn, message.partition, message.offset

    rows = {}
    for message in sorted(messages, key=sort_key):
        if image := message.after or message.record["before"]:
            rows[image[key_column]] = message.after
    return {key: row for key, row in rows.items() if row}


def test_reconciliation_lists_missing_extra_and_different_customers(spark, tables):
    extracts = tables.rows("customer_extracts")
    latest_extract_date = max(row["extract_date"] for row in extracts)
    source = {
        row["customer_id"]: row | {"created_at": to_epoch_micros(row["created_at"])}
        for row in extracts
        if row["extract_date"] == latest_extract_date
    }
    cutoff_ms = (
        to_epoch_micros(datetime.combine(latest_extract_date, time(), UTC)) // 1000
    )
    messages = tables.readable("pg1.nbe_mock.customers")
    replica = replay_changes(
        [m for m in messages if m.record["source"]["ts_ms"] < cutoff_ms], "customer_id"
    )

    expected = [
        (key, "missing_in_replica", None) for key in source.keys() - replica.keys()
    ]
    expected += [
        (key, "extra_in_replica", None) for key in replica.keys() - source.keys()
    ]
    for key in source.keys() & replica.keys():
        if diff_columns := sorted(
            c for c, value in replica[key].items() if value != source[key][c]
        ):
            expected.append((key, "different", ",".join(diff_columns)))
    assert_same_rows(
        replicas.customers_source_reconciliation(spark, tables.folder), expected
    )


def test_branch_deposits_count_each_current_account_once(spark, tables):
    branches = replay_changes(tables.readable("pg1.nbe_mock.branches"), "branch_id")
    banks = replay_changes(tables.readable("pg1.nbe_mock.banks"), "bank_id")
    balances = defaultdict(list)
    for account in replay_changes(
        tables.readable("pg1.nbe_mock.accounts"), "account_id"
    ).values():
        balance = Decimal(format_decimal(account["balance"], 2))
        balances[account["branch_id"], account["currency"]].append(balance)
    expected = []
    for (branch_id, currency), amounts in balances.items():
        branch = branches.get(branch_id, {})
        bank = banks.get(branch.get("bank_id"), {})
        attributes = (
            branch.get("branch_name"),
            branch.get("bank_id"),
            bank.get("bank_name"),
        )
        expected.append((branch_id, currency, *attributes, len(amounts), sum(amounts)))
    assert_same_rows(
        replicas.deposits_by_bank_and_branch(spark, tables.folder), expected
    )


def test_orphans_are_children_of_unseen_or_deleted_permits(spark, tables):
    orphan_reasons = {}
    for m in sorted(
        tables.readable("raw-TB_CB_LPCO"), key=lambda m: (m.time, m.partition, m.offset)
    ):
        if image := m.after or m.envelope["before"]:
            orphan_reasons[image["LPCO_NO"], image["LPCO_SN"]] = (
                None if m.after else "deleted"
            )
    orphan_counts = Counter()
    for message in tables.readable(*replicas.PERMIT_CHILD_TOPICS):
        key = message.after and (message.after["LPCO_NO"], message.after["LPCO_SN"])
        if (
            key
            and None not in key
            and (reason := orphan_reasons.get(key, "never_seen"))
        ):
            orphan_counts[message.topic, *key, reason] += 1
    expected = [(*orphan, row_count) for orphan, row_count in orphan_counts.items()]
    assert_same_rows(replicas.permit_orphan_children(spark, tables.folder), expected)


def test_dossiers_join_current_permits_with_current_child_records(spark, tables):
    def get_current_rows(suffix, *key_columns):
        def sort_key(message):
            return (
                message.envelope["source"]["ts_ms"],
                message.partition,
                message.offset,
            )

        rows = {}
        messages = tables.readable(f"raw-TB_CB_LPCO{suffix}")
        for message in sorted(
            (m for m in messages if "source" in m.envelope), key=sort_key
        ):
            if image := message.after or message.envelope["before"]:
                rows[tuple(image[name] for name in key_columns)] = message.after
        return sorted(
            (key, row) for key, row in rows.items() if row and None not in key
        )

    goods = get_current_rows("_CMDT", "LPCO_NO", "LPCO_SN", "LPCO_CMDT_SN")
    comments = get_current_rows("_CMNT", "APFM_REFNO", "APFM_REFNO_SN", "CMNT_SN")
    customs = dict(get_current_rows("_CSTMS", "LPCO_NO", "LPCO_SN"))
    expected = []
    for key, permit in get_current_rows("", "LPCO_NO", "LPCO_SN"):
        application_key, usage = (
            permit["APFM_REFNO"],
            permit["APFM_REFNO_SN"],
        ), customs.get(key, {})
        permit_goods = {pk[2]: row for pk, row in goods if pk[:2] == key}
        permit_comments = {
            pk[2]: row for pk, row in comments if pk[:2] == application_key
        }
        dossier_rows = permit, usage, *permit_goods.values(), *permit_comments.values()
        modified_times = {row.get("LAST_MOD_DTTM") for row in dossier_rows}
        child_ids = (
            ",".join(map(str, children)) for children in (permit_goods, permit_comments)
        )
        last_modified = max(modified_times - {None}, default=None)
        expected.append(
            (*key, permit["ISAGC_CD"], *child_ids, usage.get("USED_YN"), last_modified)
        )
    assert_same_rows(dossiers.permit_dossiers(spark, tables.folder), expected)


def test_erasure_retains_only_history_of_current_customers(spark, tables):
    messages = tables.readable("pg1.nbe_mock.customers")
    current_customers = replay_changes(messages, "customer_id")
    retained = [
        m.after
        for m in messages
        if m.after and m.after["customer_id"] in current_customers
    ]
    result_df = erasure.erase_deleted_customers(spark, tables.folder)
    assert_same_rows(result_df, [tuple(image.values()) for image in retained])


def test_erasure_deletes_owned_stale_files_and_reports_unowned_locations(
    spark, warehouse
):
    table = warehouse.table("silver.people")
    table.append(spark.range(9).selectExpr("id % 3 AS id"), Commit.once())
    assert erasure.erase(table, spark.range(-5, 1)) == erasure.ErasureReport(1, 3, ())
    location = table.location
    assert erasure.erase(table, spark.range(1)).rows == 0 and table.location == location
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    assert spark.read.parquet(str(warehouse.root / "tables"), **options).count() == 6

    reopened = Warehouse(spark, str(warehouse.root), warehouse.catalog_prefix).table(
        table.name
    )
    assert erasure.erase(reopened, spark.range(2)) == erasure.ErasureReport(
        1, 3, (location,)
    )
