"""Approximate aggregation and sampling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import estimates
from ledgersift.sources.datasets import replace_dataset
from ledgersift.sources.tables import TableReader
from ledgersift.storage import new_scratch_folder


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day rolling distinct active customers from stored daily sketches."""
    tables = TableReader(spark, data_dir)
    sketches = estimates.daily_customer_sketches(tables.facts, tables.dates)
    return estimates.active_customers(
        replace_dataset(sketches, new_scratch_folder(spark, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per risk segment, for use in setting alert thresholds."""
    tables = TableReader(spark, data_dir)
    return estimates.amount_quantiles(tables.facts, tables.customers)


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that each have at least 0.1% of all transactions."""
    return estimates.heavy_hitter_accounts(TableReader(spark, data_dir).facts)


HEAVY_HITTER_ACCOUNTS_SQL = """
SELECT account_id, count(*) AS approx_txn, sum(count(*)) OVER ()::BIGINT AS n_total
FROM fact_transactions WHERE account_id IS NOT NULL GROUP BY 1 QUALIFY approx_txn * 1000 >= n_total
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 100 transactions per risk segment and high-value flag."""
    tables = TableReader(spark, data_dir)
    return estimates.audit_sample(tables.facts, tables.customers)
