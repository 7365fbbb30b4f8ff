"""Streaming queries, each run until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.models.fraud import FraudModel
from ledgersift.queries import sql_parts as sql
from ledgersift.schema import FEED
from ledgersift.sources.csv_files import restore_source
from ledgersift.sources.tables import TableReader
from ledgersift.storage import new_scratch_folder
from ledgersift.streaming.alerts import FraudConfirmations, FraudScores, HighValueAlerts
from ledgersift.streaming.bronze import BronzeIngest
from ledgersift.streaming.jobs import read_feed
from ledgersift.streaming.state import CurrentFacts, FraudCounts
from ledgersift.streaming.windows import (
    AccountBursts,
    HourlyVolume,
    SlidingDepositAlerts,
)

_BOOKINGS = f"(SELECT * FROM {sql.DISTINCT_MESSAGES} WHERE operation = 'INSERT' AND booked_at IS NOT NULL)"


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, TableReader(spark, data_dir).location(FEED))


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source CSV files into the bronze layer and return its rows."""
    landing = restore_source(TableReader(spark, data_dir).source_lines)
    return BronzeIngest(spark, new_scratch_folder(spark, "bronze")).catch_up(landing)


STREAM_BRONZE_INGEST_SQL = (
    f"SELECT * FROM {sql.RAW_SOURCE_RECORDS} WHERE {sql.ALL_PRESENT}"
)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert change feed messages and return each transaction's current state."""
    return CurrentFacts(spark, new_scratch_folder(spark, "states")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_FACT_UPSERT_SQL = f"""
SELECT {sql.FACT_COLUMNS}, message_id, false AS is_deleted
FROM {sql.LATEST_MESSAGES} WHERE operation <> 'DELETE'
UNION ALL BY NAME
SELECT transaction_id, message_id, true AS is_deleted
FROM {sql.LATEST_MESSAGES} WHERE operation = 'DELETE'
"""


def stream_fraud_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running fraud counts per customer, net of cleared flags and deletes."""
    return FraudCounts(spark, new_scratch_folder(spark, "counts")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_FRAUD_BY_CUSTOMER_SQL = f"""
SELECT customer_id, count(*) AS fraud_count FROM {sql.LATEST_MESSAGES}
WHERE is_fraud AND operation <> 'DELETE' GROUP BY 1
"""


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per message with an amount above 10000, enriched with customer risk data."""
    job = HighValueAlerts(
        spark,
        new_scratch_folder(spark, "alerts"),
        TableReader(spark, data_dir).customers,
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_HIGH_VALUE_ALERTS_SQL = f"""
SELECT message_id, transaction_id, customer_id, amount, booked_at, kyc_status, risk_segment
FROM {sql.DISTINCT_MESSAGES} LEFT JOIN dim_customers USING (customer_id)
WHERE operation <> 'DELETE' AND {sql.HIGH_VALUE}
"""


def stream_risk_segment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly volume per risk segment, excluding messages published over 24 hours late."""
    job = HourlyVolume(
        spark,
        new_scratch_folder(spark, "hourly"),
        TableReader(spark, data_dir).customers,
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_RISK_SEGMENT_HOURLY_SQL = f"""
SELECT date_trunc('hour', booked_at) AS hour_start, risk_segment, count(*) AS total_txn,
    {sql.FRAUD_TXN}, {sql.TOTAL_AMOUNT}
FROM {_BOOKINGS} JOIN dim_customers USING (customer_id)
WHERE published_at <= booked_at + INTERVAL 24 HOUR GROUP BY ALL
"""


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers whose sub-threshold deposits total over 10000 in a 24-hour sliding window."""
    job = SlidingDepositAlerts(spark, new_scratch_folder(spark, "deposits"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_THRESHOLD_ALERTS_SQL = f"""
SELECT customer_id, time_bucket(INTERVAL 6 HOUR, booked_at) - to_hours(back) AS period_start,
    count(*) AS total_txn, {sql.TOTAL_AMOUNT}
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {_BOOKINGS})
WHERE customer_id IS NOT NULL AND amount > 0 AND amount <= 10000
GROUP BY ALL HAVING total_amount > 10000
"""


def stream_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-account session windows (10-minute gap) with three or more transactions."""
    return AccountBursts(spark, new_scratch_folder(spark, "bursts")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_ACCOUNT_BURSTS_SQL = f"""
WITH starts AS (
    SELECT account_id, booked_at AS first_at FROM {_BOOKINGS}
    QUALIFY coalesce(booked_at > INTERVAL 10 MINUTE
        + lag(booked_at) OVER (PARTITION BY account_id ORDER BY booked_at), true)
)
SELECT b.account_id, first_at, max(booked_at) AS last_at, count(*) AS total_txn, {sql.TURNOVER}
FROM {_BOOKINGS} b ASOF JOIN starts s ON b.account_id = s.account_id AND booked_at >= first_at
GROUP BY ALL HAVING total_txn >= 3
"""


def stream_fraud_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unflagged inserts to the updates that flag them as fraud within 30 days."""
    job = FraudConfirmations(spark, new_scratch_folder(spark, "confirmations"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_FRAUD_CONFIRMATIONS_SQL = f"""
SELECT b.message_id AS booking_id, c.message_id AS confirmation_id, transaction_id, b.customer_id,
    b.amount, (epoch_us(c.published_at) - epoch_us(b.published_at)) // 1000000 AS delay_seconds
FROM {sql.DISTINCT_MESSAGES} b JOIN {sql.DISTINCT_MESSAGES} c USING (transaction_id)
WHERE b.operation = 'INSERT' AND b.is_fraud IS NOT TRUE AND c.operation = 'UPDATE' AND c.is_fraud
    AND c.published_at BETWEEN b.published_at AND b.published_at + INTERVAL 30 DAY
"""


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on the warehouse and score each new transaction in the feed."""
    tables = TableReader(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    FraudModel.train(tables.facts, tables.dimensions, model_dir)
    job = FraudScores(spark, new_scratch_folder(spark, "scores"), model_dir)
    return job.catch_up(_read_feed_stream(spark, data_dir))
