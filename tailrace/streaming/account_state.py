"""Maintain current account state and running balance totals from the account CDC stream."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import ValueState

from tailrace.functions.times import from_epoch_days
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Warehouse
from tailrace.streaming.keyed_state import get_keyed_checkpoint_path, update_by_key
from tailrace.streaming.runner import QueryChain, start_two_stage_query
from tailrace.streaming.state_tables import KeyedTable

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP_KEY_DDL = "branch_id int, currency string, status string"
# A change's transaction log position, plus the fields to aggregate as JSON (empty for a delete).
_CHANGE_DDL = "has_lsn boolean, lsn bigint, log_offset bigint, image string"


class CurrentAccounts:
    """Maintains the latest row image of each account in ``<namespace>.accounts``.

    Changes are ordered by transaction log position, so a late or duplicate event cannot
    overwrite a newer image or restore a deleted account.
    """

    def __init__(self, warehouse: Warehouse, namespace: str = "gold"):
        self.accounts = KeyedTable(
            warehouse,
            f"{namespace}.accounts",
            """account_id bigint, account_no string, customer_id bigint, branch_id int,
               account_type string, currency string, opened_date date, status string,
               balance decimal(18,2), lsn bigint, log_offset bigint, deleted boolean""",
            key=["account_id"],
            order=["lsn", "log_offset"],
            visible="NOT deleted",
            internal=["log_offset", "deleted"],
        )

    def start(
        self, changes: DataFrame, checkpoint: str, interval: str = "60 seconds"
    ) -> StreamingQuery:
        return self.accounts.follow(_flatten_changes(changes), checkpoint, interval)


class BalanceTotals:
    """Maintains account counts and balances by branch, currency and status.

    Results are written to ``<namespace>.balance_totals``. Before images are unreliable because
    earlier changes may have been lost, so an account's previous contribution is retracted using
    the image in the state store. Each batch is first deduplicated to the latest change per
    account, and looks up state only for those accounts.
    """

    def __init__(self, warehouse: Warehouse, namespace: str = "gold"):
        self.totals = KeyedTable(
            warehouse,
            f"{namespace}.balance_totals",
            f"{_GROUP_KEY_DDL}, accounts bigint, total_balance decimal(38,2)",
            key=["branch_id", "currency", "status"],
            totals=["accounts", "total_balance"],
            visible="accounts > 0",
        )

    def start(
        self, changes: DataFrame, checkpoint: str, interval: str = "60 seconds"
    ) -> QueryChain:
        projected = changes.selectExpr(
            "account_id",
            "source.lsn",
            "log_offset",
            "IF(after IS NULL, NULL, struct(after.branch_id, after.currency, after.status, "
            "after.balance)) AS image",
        )
        schema = f"account_id bigint, change struct<{_CHANGE_DDL}>"
        return start_two_stage_query(
            projected, _get_latest_changes, schema, self._count, checkpoint, interval
        )

    def _count(
        self, changes: DataFrame, checkpoint: str, interval: str
    ) -> StreamingQuery:
        flattened = changes.select("account_id", "change.*")
        deltas = update_by_key(
            flattened,
            "account_id",
            _replace_image,
            "sign bigint, image string",
            _CHANGE_DDL,
        )
        image = F.from_json("image", f"{_GROUP_KEY_DDL}, balance decimal(18,2)").alias(
            "image"
        )
        contributions = (
            deltas.filter("image != ''")
            .select("sign", image)
            .selectExpr(
                "image.*",
                "sign AS accounts",
                "int(sign) * nvl(image.balance, 0) AS total_balance",
            )
        )
        return self.totals.follow(
            contributions, get_keyed_checkpoint_path(checkpoint), interval
        )


def _get_latest_changes(changes: DataFrame, _: Commit) -> DataFrame:
    change = "struct(lsn IS NOT NULL AS has_lsn, nvl(lsn, 0) AS lsn, log_offset, image)"
    latest = changes.groupBy("account_id").agg(F.max(F.expr(change)).alias("change"))
    image_json = F.expr("nvl(to_json(change.image), '')")
    return latest.withColumn("change", F.col("change").withField("image", image_json))


def _replace_image(rows: Iterable[Row], state: ValueState) -> Iterator[Row]:
    """If a change is newer than the state, retract the previous image and emit the new one."""
    latest = max(row[1:] for row in rows)
    previous = state.get()
    if previous is None or latest > previous:
        state.update(latest)
        if previous:
            yield Row(sign=-1, image=previous[-1])
        yield Row(sign=1, image=latest[-1])


def _flatten_changes(changes: DataFrame) -> DataFrame:
    """Flatten CDC envelopes into after-image fields, log position and a ``deleted`` flag."""
    images = changes.withColumn("image", F.col("after").dropFields("account_id"))
    flattened = images.selectExpr(
        "account_id", "image.*", "source.lsn", "log_offset", "after IS NULL AS deleted"
    )
    return flattened.withColumn("opened_date", from_epoch_days("opened_date"))


CURRENT_ACCOUNTS_SQL = """
SELECT account_id, after.account_no, after.customer_id, after.branch_id, after.account_type,
       after.currency, DATE '1970-01-01' + after.opened_date AS opened_date, after.status,
       after.balance, source.lsn
FROM account_changes
QUALIFY after IS NOT NULL AND row_number() OVER (
    PARTITION BY account_id ORDER BY source.lsn DESC NULLS LAST, log_offset DESC) = 1
"""

BALANCE_TOTALS_SQL = f"""
SELECT branch_id, currency, status, count(*) AS accounts,
       coalesce(sum(balance), 0) AS total_balance
FROM ({CURRENT_ACCOUNTS_SQL}) GROUP BY ALL
"""
