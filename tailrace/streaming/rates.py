"""Maintain daily OHLC bars and local-currency trade permit values from the exchange-rate feed.

Quotes and corrections can arrive arbitrarily late, so no watermark is safe. The jobs store their
input partitioned by day alongside their checkpoint, and each batch recomputes only affected days.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.files import StoragePath
from tailrace.functions.times import MICROS_PER_DAY, utc_date
from tailrace.operators.days import AffectedDays
from tailrace.operators.groups import latest_per_key
from tailrace.operators.quotes import get_valid_quotes, join_quotes_as_of
from tailrace.sinks.commits import Commit, commit_by_day, read_days
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.tables import stream_table
from tailrace.streaming.runner import DRAIN, QueryChain, start_two_stage_query
from tailrace.streaming.state_tables import KeyedTable

DOLLAR_PAIR = "USD/ETB"


def _append_and_read_days(
    df: DataFrame, date_col: str, path: str, commit: Commit, days: AffectedDays
) -> DataFrame:
    """Append rows partitioned by ``date_col``, and return all stored rows for ``days``."""
    history_dir = StoragePath(df.sparkSession, path)
    commit_by_day(df, date_col, history_dir, commit)
    return read_days(df.sparkSession, history_dir, df.schema, days).filter(
        days.overlap(date_col)
    )


class DailyBars:
    """Maintains OHLC bars per currency pair and UTC day in ``<namespace>.fx_bars``."""

    def __init__(self, warehouse: Warehouse, namespace: str = "gold"):
        # New quotes increase the count and corrections the offset sum, so newer bars sort last.
        self.bars = KeyedTable(
            warehouse,
            f"{namespace}.fx_bars",
            """pair string, rate_date date, open_rate double, high_rate double, low_rate double,
               close_rate double, quotes bigint, offset_sum decimal(38,0)""",
            key=["rate_date", "pair"],
            order=["quotes", "offset_sum"],
            internal=["offset_sum"],
        )

    def start(
        self, rates: DataFrame, checkpoint: str, interval: str = "60 seconds"
    ) -> QueryChain:
        recompute_bars = partial(self._revised_bars, f"{checkpoint}/quotes")
        table = self.bars
        quotes = get_valid_quotes(rates)
        return start_two_stage_query(
            quotes, recompute_bars, table.schema, table.follow, checkpoint, interval
        )

    def _revised_bars(
        self, quotes_dir: str, new_quotes: DataFrame, commit: Commit
    ) -> DataFrame:
        days = AffectedDays.of(new_quotes, "rate_date")
        records = _append_and_read_days(
            new_quotes, "rate_date", quotes_dir, commit, days
        )
        quotes = latest_per_key(records, ["pair", "as_of"], ["quote_offset"])
        return quotes.groupBy("pair", "rate_date").agg(
            F.min_by("rate", "as_of").alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            F.max_by("rate", "as_of").alias("close_rate"),
            F.count("*").alias("quotes"),
            F.sum(F.col("quote_offset").cast("decimal(28,0)")).alias("offset_sum"),
        )


class PermitValuation:
    """Joins permits and rates into ``<namespace>.valued_permits``, regardless of arrival order.

    Each trade permit is valued at the latest USD quote in the 24 hours up to its issue time.
    When a quote arrives late, stored permits from that day and the next are revalued.
    """

    _PERMIT_COLUMNS = (
        "issue_date",
        "log_offset",
        "permit_id",
        "issued_at",
        "value_usd",
    )

    def __init__(self, warehouse: Warehouse, namespace: str = "gold"):
        self.valued = KeyedTable(
            warehouse,
            f"{namespace}.valued_permits",
            """issue_date date, log_offset bigint, permit_id string, issued_at timestamp,
               value_usd double, quote_time timestamp, quote_offset bigint, rate double,
               value_etb double""",
            key=["issue_date", "log_offset"],
            order=["quote_time", "quote_offset"],
            internal=["issue_date", "value_usd", "quote_offset"],
        )

    def start(
        self,
        permits: DataFrame,
        rates: DataFrame,
        checkpoint: str,
        interval: str = "60 seconds",
    ) -> QueryChain:
        """Read both streams in one query, so that a single checkpoint tracks their progress."""
        dated_permits = permits.withColumn("issue_date", utc_date("issued_at"))
        quotes = get_valid_quotes(rates).filter(F.col("pair") == DOLLAR_PAIR)
        unioned = dated_permits.select(
            F.struct(*self._PERMIT_COLUMNS).alias("permit")
        ).unionByName(
            quotes.select(F.struct("*").alias("quote")), allowMissingColumns=True
        )
        compute_valuations = partial(self._valuations, checkpoint)
        table = self.valued
        return start_two_stage_query(
            unioned,
            compute_valuations,
            table.schema,
            table.follow,
            checkpoint,
            interval,
        )

    def _valuations(self, base_dir: str, batch: DataFrame, commit: Commit) -> DataFrame:
        new_permits = batch.filter("permit IS NOT NULL").select("permit.*")
        new_quotes = batch.filter("quote IS NOT NULL").select("quote.*")
        revaluation_days = AffectedDays.of(new_quotes, "rate_date", after=1)
        lookup_days = AffectedDays.of(new_permits, "issue_date", before=1)
        permits = _append_and_read_days(
            new_permits, "issue_date", f"{base_dir}/permits", commit, revaluation_days
        )
        permits = permits.union(
            new_permits.filter(f"NOT ({revaluation_days.overlap('issue_date')})")
        )
        # Existing permits need only the new quotes: the upsert keeps a stored quote if it is newer.
        quotes = _append_and_read_days(
            new_quotes, "rate_date", f"{base_dir}/quotes", commit, lookup_days
        )
        quotes = quotes.union(
            new_quotes.filter(f"NOT ({lookup_days.overlap('rate_date')})")
        )

        joined = join_quotes_as_of(
            permits.withColumn("pair", F.lit(DOLLAR_PAIR)), "issued_at", quotes
        )
        is_fresh = (
            F.unix_micros("issued_at") - F.unix_micros("quote.as_of") <= MICROS_PER_DAY
        )
        return joined.withColumn("quote", F.when(is_fresh, F.col("quote"))).selectExpr(
            *self._PERMIT_COLUMNS,
            "quote.as_of AS quote_time",
            "quote.quote_offset",
            "quote.rate",
            "value_usd * quote.rate AS value_etb",
        )


def fx_daily_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rate feed, and return the daily bars of every currency pair."""
    warehouse = Warehouse.for_new_run(spark)
    job = DailyBars(warehouse)
    rates = stream_table(spark, data_dir, "fx_rates")
    job.start(rates, warehouse.checkpoint("bars"), DRAIN).awaitTermination()
    return job.bars.read()


def trade_fx_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trade permit and rate streams, and return each permit's value in local currency."""
    warehouse = Warehouse.for_new_run(spark)
    job = PermitValuation(warehouse)
    permits, rates = (
        stream_table(spark, data_dir, name) for name in ("trade_permits", "fx_rates")
    )
    job.start(
        permits, rates, warehouse.checkpoint("valuation"), DRAIN
    ).awaitTermination()
    return job.valued.read()


DAILY_BARS_SQL = """
WITH quotes AS (
    SELECT upper(trim(pair, ' ')) AS pair, as_of, arg_max(rate, log_offset) AS rate
    FROM fx_rates WHERE isfinite(rate) AND rate > 0 GROUP BY ALL
)
SELECT pair, as_of::DATE AS rate_date, arg_min(rate, as_of) AS open_rate, max(rate) AS high_rate,
       min(rate) AS low_rate, arg_max(rate, as_of) AS close_rate, count(*) AS quotes
FROM quotes GROUP BY ALL
"""

VALUED_PERMITS_SQL = """
SELECT p.log_offset, p.permit_id, p.issued_at, q.as_of AS quote_time, q.rate,
       p.value_usd * q.rate AS value_etb
FROM trade_permits p
LEFT JOIN (
    SELECT * FROM fx_rates WHERE upper(trim(pair, ' ')) = 'USD/ETB' AND isfinite(rate) AND rate > 0
) q ON q.as_of BETWEEN p.issued_at - INTERVAL 24 HOURS AND p.issued_at
QUALIFY row_number() OVER (PARTITION BY p.log_offset ORDER BY q.as_of DESC, q.log_offset DESC) = 1
"""
