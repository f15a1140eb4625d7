"""Reports on the agency feeds: tax, trade, transport, education and exchange rates.

Records may be redelivered or corrected; deduplication keeps the one with the highest offset.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrace.functions.text import normalize_code, normalize_name
from tailrace.functions.times import utc_date, utc_month
from tailrace.operators.groups import latest_per_key
from tailrace.operators.quantiles import exact_median
from tailrace.operators.quotes import (
    is_finite_and_positive,
    get_valid_quotes,
    join_quotes_as_of,
)
from tailrace.session import materialize
from tailrace.sources.tables import read_table

LOCAL_CURRENCY = "ETB"
EXPIRY_WARNING = timedelta(days=30)


def _get_latest_records(df: DataFrame, business_key: str) -> DataFrame:
    return latest_per_key(
        df.drop("log_time", "record_key"), [business_key], ["log_offset"]
    )


def read_valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each tax payment, with a normalized currency code.

    Payments whose latest amount is not finite and positive are dropped.
    """
    payments = _get_latest_records(
        read_table(spark, data_dir, "tax_payments"), "payment_id"
    )
    valid_payments = payments.filter(is_finite_and_positive("amount"))
    return valid_payments.withColumn("currency", normalize_code("currency"))


def tax_revenue_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tax by day and currency, converting each payment at the rate as of its payment time."""
    columns = ["log_offset", "paid_at", "currency", "amount"]
    payments = materialize(read_valid_payments(spark, data_dir).select(*columns))
    quotes = get_valid_quotes(read_table(spark, data_dir, "fx_rates"))
    is_local = F.col("currency") == LOCAL_CURRENCY
    currency_pair = F.concat("currency", F.lit(f"/{LOCAL_CURRENCY}"))
    foreign = payments.filter(~is_local).withColumn("pair", currency_pair)
    foreign_with_rate = join_quotes_as_of(foreign, "paid_at", quotes).select(
        *columns, "quote.rate"
    )
    with_rate = foreign_with_rate.union(
        payments.filter(is_local).withColumn("rate", F.lit(1.0))
    )
    return with_rate.groupBy(utc_date("paid_at").alias("paid_date"), "currency").agg(
        F.expr("count(*) AS payments"),
        F.expr("count_if(rate IS NULL) AS unconverted"),
        F.expr("sum(amount) AS amount"),
        F.expr("sum(amount * rate) AS amount_etb"),
    )


def trade_top_companies(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Rank the top companies by trade value per commodity and month, with their market share."""
    permits = _get_latest_records(
        read_table(spark, data_dir, "trade_permits"), "permit_id"
    )
    market_key = ["commodity", "month_start"]
    company_totals = (
        permits.filter(is_finite_and_positive("value_usd"))
        .groupBy(
            normalize_name("commodity").alias("commodity"),
            utc_month("issued_at").alias("month_start"),
            normalize_name("company_name").alias("company"),
        )
        .agg(F.count("*").alias("permits"), F.sum("value_usd").alias("total_usd"))
    )
    company_totals = materialize(company_totals)
    # Spark limits each task to its top N rows per market before shuffling for this window.
    window = Window.partitionBy(*market_key).orderBy(
        F.round("total_usd", 2).desc(), "company"
    )
    ranked = company_totals.withColumn("place", F.row_number().over(window))
    top_companies = ranked.filter(F.col("place") <= places)
    market_totals = company_totals.groupBy(*market_key).agg(
        F.sum("total_usd").alias("market_usd")
    )
    return top_companies.join(market_totals, market_key).selectExpr(
        *market_key,
        "place",
        "company",
        "permits",
        "total_usd",
        "total_usd / market_usd AS share",
    )


def transport_permit_expiry(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 7, 1, tzinfo=UTC)
) -> DataFrame:
    """Return each vehicle's latest-expiring permit and its status: expired, expiring or valid."""
    permits = _get_latest_records(
        read_table(spark, data_dir, "transport_permits"), "permit_no"
    )
    vehicles = (
        permits.groupBy(normalize_code("vehicle_plate").alias("plate"))
        .agg(
            F.expr("max(struct(valid_until, log_offset, permit_no, route)) AS longest"),
            F.count("*").alias("permits"),
            F.count_if(F.col("valid_until") >= now).alias("valid_permits"),
        )
        .filter("plate != ''")
    )
    expiry = F.col("longest.valid_until")
    status = F.when(expiry < now, "expired").when(
        expiry < now + EXPIRY_WARNING, "expiring"
    )
    return vehicles.select(
        "plate",
        "longest.permit_no",
        "longest.route",
        expiry,
        status.otherwise("valid").alias("standing"),
        "permits",
        "valid_permits",
    )


def education_region_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student-teacher ratios by region from each school's latest valid report."""
    reports = read_table(spark, data_dir, "education_stats").drop(
        "log_time", "record_key"
    )
    valid_reports = reports.filter("students >= 0 AND teachers >= 0")
    latest_reports = latest_per_key(
        valid_reports, ["school_id"], ["reported_at", "log_offset"]
    )
    schools = materialize(
        latest_reports.select(
            normalize_name("region").alias("region"), "students", "teachers"
        )
    )
    region_totals = schools.groupBy("region").agg(
        F.expr("count(*) AS schools"),
        F.expr("sum(students) AS students"),
        F.expr("sum(teachers) AS teachers"),
        F.expr("count_if(teachers = 0) AS unstaffed_schools"),
    )
    ratio = F.try_divide("students", "teachers")
    medians = exact_median(schools.withColumn("ratio", ratio), ["region"], "ratio")
    return region_totals.withColumn("students_per_teacher", ratio).join(
        medians.toDF("region", "median_school_ratio"), "region", "left"
    )


def fx_trend_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Fit a log-linear trend to each currency pair's daily closes and forecast ``days`` ahead."""
    quotes = get_valid_quotes(read_table(spark, data_dir, "fx_rates"))
    daily_closes = latest_per_key(
        quotes, ["pair", "rate_date"], ["as_of", "quote_offset"]
    )
    trends = daily_closes.groupBy("pair").agg(
        F.expr("regr_slope(ln(rate), unix_date(rate_date)) AS slope"),
        F.expr("avg(ln(rate)) AS mean_level"),
        F.expr("avg(unix_date(rate_date)) AS mean_day"),
        F.expr("max(rate_date) AS last_date"),
        F.expr("count(*) AS closes"),
    )
    forecast_dates = (
        f"explode(sequence(last_date + 1, last_date + {days:d})) AS forecast_date"
    )
    return (
        trends.filter("closes >= 2")
        .selectExpr("*", forecast_dates)
        .selectExpr(
            "pair",
            "forecast_date",
            "exp(mean_level + slope * (unix_date(forecast_date) - mean_day)) AS forecast_rate",
            "closes",
        )
    )


_QUOTES_SQL = """
    SELECT upper(trim(pair, ' ')) AS pair, as_of, arg_max(rate, log_offset) AS rate
    FROM fx_rates WHERE isfinite(rate) AND rate > 0 GROUP BY ALL
"""

VALID_PAYMENTS_SQL = """
SELECT tin, amount, upper(trim(currency, ' ')) AS currency, paid_at FROM tax_payments
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY payment_id)
    AND isfinite(amount) AND amount > 0
"""

TAX_REVENUE_SQL = f"""
WITH rated AS (
    SELECT p.*, IF(currency = 'ETB', 1, q.rate) AS rate
    FROM ({VALID_PAYMENTS_SQL}) p
    ASOF LEFT JOIN ({_QUOTES_SQL}) q ON q.pair = p.currency || '/ETB' AND p.paid_at >= q.as_of
)
SELECT paid_at::DATE AS paid_date, currency, count(*) AS payments,
       count(*) - count(rate) AS unconverted, sum(amount) AS amount,
       sum(amount * rate) AS amount_etb
FROM rated GROUP BY ALL
"""

TOP_COMPANIES_SQL = """
WITH permits AS (
    SELECT * FROM trade_permits
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY permit_id)
        AND isfinite(value_usd) AND value_usd > 0
), companies AS (
    SELECT lower(regexp_replace(trim(commodity, ' '), ' +', ' ', 'g')) AS commodity,
           date_trunc('month', issued_at)::DATE AS month_start,
           lower(regexp_replace(trim(company_name, ' '), ' +', ' ', 'g')) AS company,
           count(*) AS permits, sum(value_usd) AS total_usd
    FROM permits GROUP BY 1, 2, 3
)
SELECT commodity, month_start,
       row_number() OVER (market ORDER BY round(total_usd, 2) DESC, company)::INT AS place,
       company, permits, total_usd, total_usd / sum(total_usd) OVER market AS share
FROM companies
WINDOW market AS (PARTITION BY commodity, month_start)
QUALIFY place <= 3
"""

PERMIT_EXPIRY_SQL = """
WITH permits AS (
    SELECT *, upper(trim(vehicle_plate, ' ')) AS plate FROM transport_permits
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY permit_no)
)
SELECT plate, permit_no, route, valid_until,
       CASE WHEN valid_until < '2025-07-01 00:00:00+00' THEN 'expired'
            WHEN valid_until < '2025-07-31 00:00:00+00' THEN 'expiring'
            ELSE 'valid' END AS standing,
       count(*) OVER vehicle AS permits,
       count(*) FILTER (standing != 'expired') OVER vehicle AS valid_permits
FROM permits WHERE plate != ''
WINDOW vehicle AS (PARTITION BY plate)
QUALIFY row_number() OVER (vehicle ORDER BY valid_until DESC, log_offset DESC) = 1
"""

REGION_RATIOS_SQL = """
WITH latest AS (
    SELECT * FROM education_stats WHERE students >= 0 AND teachers >= 0
    QUALIFY row_number() OVER (
        PARTITION BY school_id ORDER BY reported_at DESC, log_offset DESC) = 1
)
SELECT lower(regexp_replace(trim(region, ' '), ' +', ' ', 'g')) AS region, count(*) AS schools,
       sum(students)::BIGINT AS students, sum(teachers)::BIGINT AS teachers,
       count(*) FILTER (teachers = 0) AS unstaffed_schools,
       sum(students) / nullif(sum(teachers), 0) AS students_per_teacher,
       median(students / nullif(teachers, 0)) AS median_school_ratio
FROM latest GROUP BY 1
"""

RATE_FORECAST_SQL = f"""
WITH closes AS (
    SELECT pair, as_of::DATE - DATE '2025-01-01' AS day, ln(arg_max(rate, as_of)) AS level
    FROM ({_QUOTES_SQL}) GROUP BY ALL
), trends AS (
    SELECT pair, regr_slope(level, day) AS slope, regr_intercept(level, day) AS intercept,
           max(day) + unnest(range(1, 8)) AS day, count(*) AS closes
    FROM closes GROUP BY pair HAVING count(*) >= 2
)
SELECT pair, DATE '2025-01-01' + day::INT AS forecast_date,
       exp(intercept + slope * day) AS forecast_rate, closes
FROM trends
"""
