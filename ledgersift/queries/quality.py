"""Data quality checks for completeness, types and key constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import changes, cleaning, keys
from ledgersift.operators.conformance import cast_columns
from ledgersift.plans import warehouse
from ledgersift.queries import sql_parts as sql
from ledgersift.schema import FACTS, STAGED, STAR_TABLES
from ledgersift.sources.catalog import CatalogWarehouse
from ledgersift.sources.tables import TableReader
from ledgersift.storage import new_scratch_folder


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions that contain a null or NaN."""
    return cleaning.drop_incomplete_rows(TableReader(spark, data_dir).facts)


DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM fact_transactions WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(amount)
"""


def dropped_rows_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud and high-value transactions dropped as incomplete, grouped by missing columns."""
    return cleaning.dropped_rows_impact(TableReader(spark, data_dir).facts)


_MISSING_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(
        f"if({c} IS NULL OR isnan({c}::DOUBLE), '{c}', NULL)" for c in FACTS.columns
    )
)

DROPPED_ROWS_IMPACT_SQL = f"""
SELECT {_MISSING_COLUMNS} AS missing_columns, count(*) AS n_rows, {sql.FRAUD_TXN},
    count(*) FILTER (amount > 10000 AND NOT isnan(amount)) AS high_value_txn, {sql.TURNOVER}
FROM fact_transactions WHERE missing_columns <> '' GROUP BY 1
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the staged extract to show what cleaning will drop."""
    return cleaning.null_profile(TableReader(spark, data_dir).staged)


_N_MISSING = " + ".join(f"(NOT {sql.present(name)})::INT" for name in STAGED.columns)

NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (NOT {sql.present(name)}) AS n_missing,
        count(*) FILTER (NOT {sql.present(name)} AND {_N_MISSING} = 1) AS n_only_missing
    FROM staged_transactions
    """ for name in STAGED.columns)


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged extract to the fact schema, listing each row's columns that failed to cast."""
    return cast_columns(TableReader(spark, data_dir).staged, FACTS.types)


_INVALID_COLUMN_NAMES = ", ".join(
    f"if({sql.unfit(*c)}, '{c[0]}', NULL)" for c in FACTS.types.items()
)

CONFORM_TRANSACTIONS_SQL = f"""
SELECT {sql.TYPED_COLUMNS}, nullif(concat_ws(',', {_INVALID_COLUMN_NAMES}), '') AS unfit_columns
FROM staged_transactions
"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the four warehouse tables."""
    tables = TableReader(spark, data_dir)
    violations = (
        keys.primary_key_violations(tables.read(spec), spec) for spec in STAR_TABLES
    )
    return reduce(DataFrame.union, violations)


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS table_name, {spec.primary_key} AS key_value, count(*) AS n_rows
    FROM {spec.name} GROUP BY 2 HAVING n_rows > 1 OR key_value IS NULL
    """ for spec in STAR_TABLES)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, account and date foreign keys with no matching dimension row."""
    tables = TableReader(spark, data_dir)
    return keys.foreign_key_violations(tables.facts, tables.dimensions)


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT transaction_id, '{spec.primary_key}' AS fk_column, {spec.primary_key} AS fk_value
    FROM fact_transactions ANTI JOIN {spec.name} USING ({spec.primary_key})
    WHERE fk_value IS NOT NULL
    """ for spec in FACTS.dimensions)


def account_owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who transact on an account owned by another customer."""
    tables = TableReader(spark, data_dir)
    return keys.account_owner_mismatches(
        tables.facts, tables.accounts, tables.customers
    )


ACCOUNT_OWNER_MISMATCHES_SQL = f"""
SELECT account_id, f.customer_id, a.customer_id AS holder_id,
    c.customer_id IS NOT NULL AS holder_known, count(*) AS total_txn, {sql.FRAUD_TXN}
FROM fact_transactions f JOIN dim_accounts a USING (account_id)
LEFT JOIN dim_customers c ON c.customer_id = a.customer_id
WHERE f.customer_id <> a.customer_id GROUP BY ALL
"""


def transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, counting copies and flagging distinct rows that share an ID."""
    return keys.deduplicate_and_flag_conflicts(
        TableReader(spark, data_dir).facts, FACTS.primary_key
    )


TRANSACTION_DEDUP_SQL = """
SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) > 1 AS has_conflict
FROM (SELECT *, count(*) AS n_copies FROM fact_transactions GROUP BY ALL)
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, late and incomplete change feed messages per day."""
    return changes.feed_health(TableReader(spark, data_dir).feed)


FEED_HEALTH_SQL = """
SELECT published_at::DATE AS sent_on, count(DISTINCT message_id) AS n_messages,
    count(*) - n_messages AS n_redeliveries,
    count(DISTINCT message_id) FILTER (transaction_id IS NULL) AS n_unidentified,
    count(DISTINCT inserted) FILTER (booked_at IS NULL) AS n_untimed_inserts,
    count(DISTINCT inserted) FILTER (published_at - booked_at > INTERVAL 1 DAY) AS n_late_inserts
FROM (SELECT *, if(operation = 'INSERT', message_id, NULL) AS inserted FROM transaction_feed)
GROUP BY 1
"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks a candidate fact table must pass to be published, and return the report."""
    tables = TableReader(spark, data_dir)
    target = CatalogWarehouse.scratch(spark)
    report_dir = new_scratch_folder(spark, "gate-report")
    return warehouse.run_quality_gate(
        tables.facts, tables.dimensions, target, report_dir
    )


QUALITY_GATE_SQL = f"""
WITH counts AS (
    SELECT count(*) AS n_rows,
        count(*) FILTER (reasons LIKE '%null_id%') AS id_filled,
        count(*) FILTER (reasons LIKE '%repeated_id%') AS id_unique,
        count(*) FILTER (reasons LIKE '%unknown_customer%') AS customer_known,
        count(*) FILTER (reasons LIKE '%unknown_account%') AS account_known,
        count(*) FILTER (reasons LIKE '%unknown_date%') AS date_known,
        count(*) FILTER ({_MISSING_COLUMNS} <> '') AS row_complete
    FROM {sql.with_key_violations(FACTS.name)}
)
SELECT check_name, n_rows, n_failed, n_failed = 0 AS passed, max(n_failed) OVER () = 0 AS published
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME check_name VALUE n_failed)
"""
