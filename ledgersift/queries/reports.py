"""Standard reports and star schema joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import reports, star
from ledgersift.queries.sql_parts import HIGH_VALUE
from ledgersift.sources.tables import TableReader


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions above the reporting threshold of 10000."""
    return reports.high_value_transactions(TableReader(spark, data_dir).facts)


HIGH_VALUE_TRANSACTIONS_SQL = f"SELECT * FROM fact_transactions WHERE {HIGH_VALUE}"


def fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that investigators flagged as fraud."""
    return reports.fraud_transactions(TableReader(spark, data_dir).facts)


FRAUD_TRANSACTIONS_SQL = "SELECT * FROM fact_transactions WHERE is_fraud"


def fraud_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud counts per customer, highest first."""
    return reports.fraud_by_customer(TableReader(spark, data_dir).facts)


FRAUD_BY_CUSTOMER_SQL = """
SELECT customer_id, count(*) FILTER (is_fraud) AS fraud_count FROM fact_transactions
GROUP BY 1 HAVING fraud_count > 0 ORDER BY 2 DESC, 1 NULLS LAST
"""


def risk_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount per risk segment."""
    tables = TableReader(spark, data_dir)
    return reports.risk_segment_summary(tables.facts, tables.customers)


RISK_SEGMENT_SUMMARY_SQL = """
SELECT risk_segment, count(*) AS total_txn, sum(amount) AS total_amount
FROM fact_transactions JOIN dim_customers USING (customer_id) GROUP BY ALL
"""


def fraud_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud counts for each day of the week."""
    tables = TableReader(spark, data_dir)
    return reports.fraud_by_day_of_week(tables.facts, tables.dates)


FRAUD_BY_DAY_OF_WEEK_SQL = """
SELECT day_of_week, count(*) AS fraud_txn
FROM fact_transactions JOIN dim_date USING (date_key) WHERE is_fraud GROUP BY ALL
"""


def weekend_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud counts for weekends versus weekdays."""
    tables = TableReader(spark, data_dir)
    return reports.weekend_fraud(tables.facts, tables.dates)


WEEKEND_FRAUD_SQL = """
SELECT is_weekend, count(*) AS fraud_txn
FROM fact_transactions JOIN dim_date USING (date_key) WHERE is_fraud GROUP BY ALL
"""


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join transactions to the customer dimension."""
    tables = TableReader(spark, data_dir)
    return star.join_customers(tables.facts, tables.customers)


JOIN_CUSTOMERS_SQL = (
    "SELECT * FROM fact_transactions JOIN dim_customers USING (customer_id)"
)


def join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join transactions to the date dimension."""
    tables = TableReader(spark, data_dir)
    return star.join_dates(tables.facts, tables.dates)


JOIN_DATES_SQL = "SELECT * FROM fact_transactions JOIN dim_date USING (date_key)"


def transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table for analysts."""
    tables = TableReader(spark, data_dir)
    return star.enrich_facts(tables.facts, tables.dimensions)


TRANSACTIONS_ENRICHED_SQL = """
SELECT f.*, name, kyc_status, risk_segment, full_date, day_of_week, is_weekend,
       account_type, balance_limit
FROM fact_transactions f JOIN dim_customers USING (customer_id) JOIN dim_date USING (date_key)
LEFT JOIN dim_accounts USING (account_id)
"""
