"""Queries that apply corrections, late-arriving data and customer updates to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgersift.operators.changes import split_ordered_batches, reconcile
from ledgersift.operators.conformance import cast_columns
from ledgersift.plans.customers import CustomerDimension, CustomerHistory
from ledgersift.plans.facts import (
    DayPartitionedFactTable,
    KeyedFactTable,
    LateCustomerFactBuffer,
)
from ledgersift.plans.marts import DailySegmentMart
from ledgersift.queries import sql_parts as sql
from ledgersift.schema import FACTS
from ledgersift.sources.tables import TableReader
from ledgersift.storage import new_scratch_folder


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a copy of the fact table and return the result."""
    tables = TableReader(spark, data_dir)
    target = KeyedFactTable(spark, new_scratch_folder(spark, "facts"))
    target.table.replace(tables.facts)
    target.upsert(tables.feed)
    return target.table.read()


FACT_UPSERT_SQL = f"""
SELECT * FROM fact_transactions ANTI JOIN transaction_feed USING (transaction_id)
UNION ALL SELECT {sql.FACT_COLUMNS} FROM {sql.LATEST_MESSAGES} WHERE operation <> 'DELETE'
"""


def fact_day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fact table and overwrite the daily partitions covered by the staged extract."""
    tables = TableReader(spark, data_dir)
    target = DayPartitionedFactTable(spark, new_scratch_folder(spark, "facts"))
    target.replace_days(tables.facts)
    target.reload(tables.staged)
    return target.read()


FACT_DAY_RELOAD_SQL = f"""
WITH fresh AS (SELECT {sql.FACT_COLUMNS} FROM {sql.select_valid_rows("staged_transactions")})
SELECT * FROM fact_transactions ANTI JOIN fresh USING (date_key) UNION ALL SELECT * FROM fresh
"""


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that loading the staged extract would add, remove or change."""
    tables = TableReader(spark, data_dir)
    return reconcile(cast_columns(tables.staged, FACTS.types), tables.facts)


EXTRACT_RECONCILIATION_SQL = f"""
WITH fresh AS (
    SELECT {sql.FACT_COLUMNS} FROM (SELECT {sql.TYPED_COLUMNS} FROM staged_transactions)
    WHERE transaction_id IS NOT NULL AND date_key IS NOT NULL
),
kept AS (
    SELECT * REPLACE (nullif(amount, 'NaN'::DOUBLE) AS amount)
    FROM fact_transactions SEMI JOIN fresh USING (date_key) WHERE transaction_id IS NOT NULL
),
differing AS (
    SELECT DISTINCT transaction_id
    FROM ((FROM fresh EXCEPT FROM kept) UNION ALL (FROM kept EXCEPT FROM fresh))
),
counted AS (
    SELECT transaction_id,
        (SELECT count(*) FROM kept k WHERE k.transaction_id = d.transaction_id) AS n_stored,
        (SELECT count(*) FROM fresh f WHERE f.transaction_id = d.transaction_id) AS n_extract
    FROM differing d
)
SELECT transaction_id,
    CASE WHEN n_stored = 0 THEN 'added' WHEN n_extract = 0 THEN 'removed' ELSE 'changed' END
        AS change_type,
    n_stored, n_extract
FROM counted
"""


def late_customer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions held for an unknown customer, and whether a record has released them."""
    tables = TableReader(spark, data_dir)
    buffer = LateCustomerFactBuffer(spark, new_scratch_folder(spark, "held"))
    buffer.load(tables.facts, tables.customers)
    return buffer.replay(tables.customer_records)


LATE_CUSTOMER_REPLAY_SQL = f"""
SELECT f.*, r.record_id IS NOT NULL AS released, r.risk_segment
FROM fact_transactions f ANTI JOIN dim_customers USING (customer_id)
LEFT JOIN {sql.LATEST_RECORDS} r USING (customer_id) WHERE f.customer_id IS NOT NULL
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily risk-segment mart, then refresh it from the change feed in two batches."""
    tables = TableReader(spark, data_dir)
    mart = DailySegmentMart(
        tables.facts, tables.customers, new_scratch_folder(spark, "mart")
    )
    mart.build()
    for batch_id, batch in enumerate(
        split_ordered_batches(tables.feed, col("message_id"), 2), 1
    ):
        mart.refresh(batch, batch_id)
    return mart.read()


GOLD_INCREMENTAL_REFRESH_SQL = f"""
SELECT date_key, risk_segment, count(*) AS total_txn, {sql.FRAUD_TXN}, {sql.TOTAL_AMOUNT}
FROM ({FACT_UPSERT_SQL}) JOIN dim_customers USING (customer_id) GROUP BY ALL
"""


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest records into the customer dimension; return each row with its outcome."""
    tables = TableReader(spark, data_dir)
    dimension = CustomerDimension(spark, new_scratch_folder(spark, "customers"))
    dimension.load(tables.customers)
    return dimension.upsert(tables.customer_records)


CUSTOMER_UPSERT_SQL = f"""
WITH latest AS {sql.LATEST_RECORDS}
SELECT *, 'unchanged' AS outcome FROM dim_customers ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT r.customer_id, r.name, r.kyc_status, r.risk_segment,
    CASE WHEN c.customer_id IS NULL THEN 'inserted'
         WHEN [r.name, r.kyc_status, r.risk_segment]
              IS DISTINCT FROM [c.name, c.kyc_status, c.risk_segment] THEN 'updated'
         ELSE 'unchanged' END
FROM latest r LEFT JOIN dim_customers c USING (customer_id)
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from two batches ordered by ``record_id``."""
    history = CustomerHistory(spark, new_scratch_folder(spark, "history"))
    records = TableReader(spark, data_dir).customer_records
    for batch in split_ordered_batches(records, col("record_id"), 2):
        history.fold(batch)
    return history.table.read()


CUSTOMER_HISTORY_SQL = """
WITH in_force AS (
    SELECT *, [name, kyc_status, risk_segment] AS details FROM customer_records
    WHERE customer_id IS NOT NULL AND effective_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_at ORDER BY record_id DESC) = 1
),
changing AS (
    SELECT * FROM in_force
    QUALIFY details
        IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY effective_at)
)
SELECT customer_id, effective_at AS valid_from,
    lead(effective_at) OVER (PARTITION BY customer_id ORDER BY effective_at) AS valid_to,
    name, kyc_status, risk_segment, valid_to IS NULL AS is_current
FROM changing
"""
