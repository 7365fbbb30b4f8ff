"""Queries for the fraud dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import dashboards
from ledgersift.queries import sql_parts as sql
from ledgersift.sources.tables import TableReader


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total, fraud and high-value counts with a 7-day rolling fraud rate."""
    tables = TableReader(spark, data_dir)
    return dashboards.daily_fraud_trend(tables.facts, tables.dates)


DAILY_FRAUD_TREND_SQL = f"""
SELECT *, sum(fraud_txn) OVER week / nullif(sum(total_txn) OVER week, 0) AS fraud_rate_7d
FROM (
    SELECT full_date, count(f.date_key) AS total_txn, {sql.FRAUD_TXN}, {sql.HIGH_VALUE_TXN}
    FROM dim_date LEFT JOIN fact_transactions f USING (date_key)
    WHERE full_date IS NOT NULL GROUP BY 1
)
WINDOW week AS (ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING)
"""


def fraud_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of volume, fraud and customer counts by month, risk segment and account type."""
    tables = TableReader(spark, data_dir)
    return dashboards.fraud_cube(tables.facts, tables.dimensions)


FRAUD_DASHBOARD_CUBE_SQL = f"""
SELECT month_start, risk_segment, account_type, grouping(month_start) = 1 AS all_months,
    grouping(risk_segment) = 1 AS all_segments, grouping(account_type) = 1 AS all_types,
    count(*) AS total_txn, {sql.FRAUD_TXN}, count(DISTINCT customer_id) AS n_customers,
    {sql.TOTAL_AMOUNT}
FROM (
    SELECT f.*, {sql.MONTH_START}, risk_segment, account_type FROM fact_transactions f
    LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_customers USING (customer_id)
    LEFT JOIN dim_accounts USING (account_id)
)
GROUP BY CUBE (month_start, risk_segment, account_type) HAVING total_txn > 0
"""


def top_fraud_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by fraud count per month and risk segment."""
    tables = TableReader(spark, data_dir)
    return dashboards.top_fraud_customers(tables.facts, tables.customers, tables.dates)


TOP_FRAUD_CUSTOMERS_SQL = f"""
SELECT month_start, risk_segment, row_number() OVER league::INT AS rank_no, customer_id, fraud_count
FROM (
    SELECT {sql.MONTH_START}, risk_segment, customer_id, count(*) AS fraud_count
    FROM {sql.DATED_FACTS} JOIN dim_customers USING (customer_id) WHERE is_fraud GROUP BY ALL
)
WINDOW league AS (PARTITION BY month_start, risk_segment ORDER BY fraud_count DESC, customer_id)
QUALIFY rank_no <= 10
"""


def risk_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume by risk segment as of the transaction date and by current risk segment."""
    tables = TableReader(spark, data_dir)
    return dashboards.risk_segment_as_of(
        tables.facts, tables.customers, tables.dates, tables.customer_records
    )


RISK_SEGMENT_AS_OF_SQL = f"""
WITH day_ends AS (
    SELECT customer_id, effective_at::DATE AS day, risk_segment FROM customer_records
    WHERE effective_at IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, day ORDER BY effective_at DESC, record_id DESC) = 1
)
SELECT r.risk_segment AS segment_then, c.risk_segment AS segment_now, count(*) AS total_txn,
    {sql.FRAUD_TXN}, {sql.TOTAL_AMOUNT}
FROM {sql.DATED_FACTS} f JOIN dim_customers c USING (customer_id)
ASOF LEFT JOIN day_ends r ON r.customer_id = f.customer_id AND r.day <= f.full_date
GROUP BY ALL
"""


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of amounts per risk segment."""
    tables = TableReader(spark, data_dir)
    return dashboards.amount_drift(tables.facts, tables.customers, tables.dates)


AMOUNT_DRIFT_SQL = f"""
WITH banded AS (
    SELECT risk_segment, {sql.MONTH_START},
        len([e FOR e IN [10, 100, 1000, 10000] IF abs(amount) > e]) AS own_band,
        unnest(range(5)) AS band
    FROM {sql.DATED_FACTS} JOIN dim_customers USING (customer_id) WHERE isfinite(amount)
),
shares AS (
    SELECT risk_segment, month_start, band, count(*) AS total_txn,
        (count(*) FILTER (own_band = band) + 1) / (count(*) + 5) AS share
    FROM banded GROUP BY 1, 2, 3
)
SELECT p.risk_segment, p.month_start, p.total_txn,
    sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares p LEFT JOIN shares q ON p.risk_segment IS NOT DISTINCT FROM q.risk_segment
    AND p.band = q.band AND p.month_start = q.month_start + INTERVAL 1 MONTH
GROUP BY ALL
"""


def high_value_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-value rule's alert count, precision and recall at thresholds up to 50000."""
    return dashboards.threshold_backtest(TableReader(spark, data_dir).facts)


HIGH_VALUE_THRESHOLD_BACKTEST_SQL = """
SELECT threshold, count(*) FILTER (amount > threshold) AS n_alerts,
    count(*) FILTER (amount > threshold AND is_fraud) AS n_caught,
    count(*) FILTER (is_fraud) - n_caught AS n_missed,
    n_caught / nullif(n_alerts, 0) AS alert_precision,
    n_caught / nullif(n_caught + n_missed, 0) AS fraud_recall
FROM generate_series(1000, 50000, 1000) t(threshold)
LEFT JOIN fact_transactions ON is_fraud IS NOT NULL GROUP BY 1
"""
