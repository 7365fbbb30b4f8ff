"""Queries that build and load the warehouse and its silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersift.operators.cleaning import drop_incomplete_rows
from ledgersift.operators.star import build_date_dimension
from ledgersift.plans import layers, rebuild, refresh
from ledgersift.plans.warehouse import (
    create_star_schema,
    describe_star_schema,
    load_dimension,
)
from ledgersift.queries import sql_parts as sql
from ledgersift.schema import (
    ACCOUNT_EXTRACT,
    ACCOUNT_MAPPING,
    ACCOUNTS,
    DATES,
    FACTS,
    REASONS,
    STAR_TABLES,
)
from ledgersift.sources.catalog import CatalogWarehouse
from ledgersift.sources.csv_files import restore_source
from ledgersift.sources.jdbc import SETTINGS_PREFIX, JdbcWarehouse
from ledgersift.sources.tables import TableReader
from ledgersift.storage import new_scratch_folder

# Fallback database used when the session has no JDBC URL configured.
EMBEDDED_DATABASE = "warehouse"


def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the source CSV through raw and bronze, and return the fact table."""
    source = restore_source(TableReader(spark, data_dir).source_lines)
    warehouse = CatalogWarehouse.scratch(spark)
    refresh.full_refresh(source, new_scratch_folder(spark, "layers"), warehouse)
    return warehouse.read(FACTS.name)


ETL_FULL_REFRESH_SQL = f"SELECT * FROM {sql.select_valid_rows(sql.RAW_SOURCE_RECORDS)}"


def warehouse_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the catalog fact table's data and schema with cleaned staged rows, and return it."""
    tables = TableReader(spark, data_dir)
    warehouse = CatalogWarehouse.scratch(spark)
    warehouse.replace(FACTS.name, tables.facts)
    bronze_df = drop_incomplete_rows(tables.staged)
    refresh.load_facts(bronze_df, warehouse, new_scratch_folder(spark, "load"))
    return warehouse.read(FACTS.name)


WAREHOUSE_LOAD_TABLE_SQL = (
    f"SELECT * FROM {sql.select_valid_rows('staged_transactions')}"
)


def warehouse_load_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the JDBC fact table with the complete transactions and return it.

    Connects to ``spark.ledgersift.jdbc.url``. If that is unset, falls back to an embedded
    in-process database, which only works in local mode.
    """
    warehouse = JdbcWarehouse.from_session(spark, fallback=EMBEDDED_DATABASE)
    facts_df = TableReader(spark, data_dir).facts
    refresh.load_typed_facts(facts_df, warehouse, new_scratch_folder(spark, "load"))
    return warehouse.read(FACTS.name)


WAREHOUSE_LOAD_JDBC_SQL = """
SELECT * FROM fact_transactions WHERE COLUMNS(*) IS NOT NULL AND isfinite(amount)
"""


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a JDBC table in parallel. Nothing is written.

    Uses the same database as `warehouse_load_jdbc`, so ``data_dir`` is ignored. The table is set
    by ``spark.ledgersift.jdbc.table`` and defaults to the fact table.
    """
    table_name = spark.conf.get(f"{SETTINGS_PREFIX}table", FACTS.name)
    return JdbcWarehouse.from_session(spark, fallback=EMBEDDED_DATABASE).read(
        table_name
    )


def star_schema_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the star schema, then describe its columns, keys and non-null counts."""
    tables = TableReader(spark, data_dir)
    warehouse = CatalogWarehouse.scratch(spark)
    create_star_schema(warehouse, tables.facts, tables.dimensions)
    return describe_star_schema(warehouse)


_VALID_FACTS = (
    f"(SELECT * FROM {sql.with_key_violations(FACTS.name)} WHERE reasons IS NULL)"
)

STAR_SCHEMA_CREATE_SQL = f"WITH admitted AS {_VALID_FACTS} " + " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS table_name, '{name}' AS column_name, {column_no} AS column_no,
        '{sql_type}' AS data_type, '{spec.key_role(name)}' AS key_role,
        count(*) AS n_rows, count({name}) AS n_filled
    FROM {"admitted" if spec is FACTS else spec.name}
    """
    for spec in STAR_TABLES
    for column_no, (name, sql_type) in enumerate(spec.types.items(), start=1)
)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a contiguous date dimension covering every valid booking date."""
    warehouse = CatalogWarehouse.scratch(spark)
    warehouse.replace(
        DATES.name, build_date_dimension(TableReader(spark, data_dir).facts)
    )
    return warehouse.read(DATES.name)


DATE_DIMENSION_SQL = """
WITH booked AS (
    SELECT try_strptime(date_key::VARCHAR, '%Y%m%d') AS day FROM fact_transactions
    WHERE date_key BETWEEN 19000101 AND 20991231
)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS full_date,
    dayname(day) AS day_of_week, isodow(day) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM booked)
"""


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account dimension from the account extract, excluding null and duplicate keys."""
    source_df = TableReader(spark, data_dir).read(ACCOUNT_EXTRACT)
    warehouse = CatalogWarehouse.scratch(spark)
    load_dimension(
        source_df,
        ACCOUNT_MAPPING,
        ACCOUNTS,
        warehouse,
        new_scratch_folder(spark, "accounts"),
    )
    return warehouse.read(ACCOUNTS.name)


_MAPPED_COLUMNS = ", ".join(
    f"{sql.cast_text(source_col, ACCOUNTS.types[target_col])} AS {target_col}"
    for source_col, target_col in ACCOUNT_MAPPING.items()
)

DIMENSION_LOAD_SQL = f"""
SELECT * FROM (SELECT {_MAPPED_COLUMNS} FROM account_extract)
WHERE account_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY account_id) = 1
"""


def star_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four star schema tables together from their sources and return them joined."""
    tables = TableReader(spark, data_dir)
    warehouse = CatalogWarehouse.scratch(spark)
    rebuild.rebuild_star(
        restore_source(tables.source_lines),
        tables.customer_records,
        tables.read(ACCOUNT_EXTRACT),
        warehouse,
        new_scratch_folder(spark, "rebuild"),
    )
    dimension_cols = (
        "name",
        "kyc_status",
        "risk_segment",
        "account_type",
        "day_of_week",
    )
    flag_cols = ("customer_is_placeholder", "account_is_placeholder")
    return rebuild.read_star(warehouse).select(
        *FACTS.columns, *dimension_cols, *flag_cols
    )


STAR_REBUILD_SQL = f"""
WITH facts AS (
    SELECT {sql.FACT_COLUMNS}, try_strptime(date_key::VARCHAR, '%Y%m%d') AS day
    FROM {sql.select_valid_rows(sql.RAW_SOURCE_RECORDS)}
    WHERE date_key BETWEEN 19000101 AND 20991231 AND day IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
)
SELECT f.* EXCLUDE day, name, kyc_status, risk_segment, account_type, dayname(day) AS day_of_week,
    c.customer_id IS NULL AS customer_is_placeholder, a.account_id IS NULL AS account_is_placeholder
FROM facts f LEFT JOIN {sql.LATEST_RECORDS} c ON f.customer_id = c.customer_id
LEFT JOIN ({DIMENSION_LOAD_SQL}) a ON f.account_id = a.account_id
"""


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return every transaction with its layer and any quarantine reasons."""
    tables = TableReader(spark, data_dir)
    result = layers.build_silver(
        tables.facts, tables.dimensions, new_scratch_folder(spark, "silver")
    )
    silver_df = result.kept().withColumn("layer", lit("silver"))
    quarantine_df = result.set_aside().withColumn("layer", lit("quarantine"))
    combined_df = silver_df.unionByName(quarantine_df, allowMissingColumns=True)
    return combined_df.withColumnRenamed(REASONS, "reasons")


SILVER_TRANSACTIONS_SQL = f"""
SELECT {sql.FACT_COLUMNS}, if(reasons IS NULL, 'silver', 'quarantine') AS layer, reasons
FROM {sql.with_key_violations(FACTS.name)}
"""


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five standard reports as gold marts and return their row and transaction counts."""
    tables = TableReader(spark, data_dir)
    output_dir = new_scratch_folder(spark, "gold")
    return layers.build_gold(tables.facts, tables.customers, tables.dates, output_dir)


def _build_mart_counts_sql(fact_relation: str) -> str:
    groupings = {
        "fraud_by_customer": ("customer_id", "WHERE is_fraud"),
        "risk_segment_summary": (
            "risk_segment",
            "JOIN dim_customers USING (customer_id)",
        ),
        "fraud_by_day_of_week": (
            "day_of_week",
            "JOIN dim_date USING (date_key) WHERE is_fraud",
        ),
    }
    return f"""
        SELECT 'high_value_transactions' AS mart, count(*) AS n_rows, count(*) AS n_transactions
        FROM {fact_relation} WHERE {sql.HIGH_VALUE}
        UNION ALL SELECT 'fraud_transactions', count(*), count(*) FROM {fact_relation} WHERE is_fraud
    """ + " ".join(
        f"UNION ALL SELECT '{mart}', count(DISTINCT [{key}]), count(*) FROM {fact_relation} {clauses}"
        for mart, (key, clauses) in groupings.items()
    )


GOLD_MARTS_SQL = _build_mart_counts_sql(FACTS.name)


def source_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the source CSV to the gold marts and return row counts per dataset."""
    tables = TableReader(spark, data_dir)
    source = restore_source(tables.source_lines)
    return layers.source_to_gold(
        spark, source, tables.dimensions, new_scratch_folder(spark, "layers")
    )


SOURCE_TO_GOLD_SQL = f"""
WITH raw AS MATERIALIZED {sql.RAW_SOURCE_RECORDS},
bronze AS (SELECT * FROM raw WHERE {sql.ALL_PRESENT}),
silver AS (SELECT * FROM {sql.with_key_violations(sql.select_valid_rows("raw"))} WHERE reasons IS NULL)
SELECT 'raw' AS dataset, count(*) AS n_rows FROM raw
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'quarantine', count(*) - (SELECT count(*) FROM silver) FROM bronze
UNION ALL SELECT mart, n_rows FROM ({_build_mart_counts_sql("silver")})
"""
