"""Queries that ingest CSV into the raw and bronze layers and export warehouse data to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from ledgersift.operators import cleaning, deliveries, star
from ledgersift.operators.changes import split_ordered_batches
from ledgersift.plans import evolution, refresh
from ledgersift.plans.deliveries import FileLoader
from ledgersift.queries import sql_parts as sql
from ledgersift.schema import FACTS, SOURCE_RECORDS, STAGED
from ledgersift.sources.catalog import CatalogWarehouse
from ledgersift.sources.csv_files import restore_source, write_csv
from ledgersift.sources.tables import TableReader
from ledgersift.storage import new_scratch_folder


def extract_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load parseable source CSV records into the raw layer as strings, with nulls normalized."""
    source = restore_source(TableReader(spark, data_dir).source_lines)
    return refresh.extract_raw(spark, source, new_scratch_folder(spark, "raw")).kept()


EXTRACT_RAW_SQL = f"SELECT {sql.NULL_NORMALIZED_COLUMNS} FROM {sql.RAW_SOURCE_RECORDS}"


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged extract with all missing-value markers replaced by null."""
    return cleaning.normalize_nulls(TableReader(spark, data_dir).staged)


CSV_NULL_TOKENS_SQL = f"SELECT {sql.NULL_NORMALIZED_COLUMNS} FROM staged_transactions"


def transform_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze layer from staged rows with no missing values."""
    raw_path = TableReader(spark, data_dir).location(STAGED)
    return refresh.transform_bronze(
        spark, raw_path, new_scratch_folder(spark, "bronze")
    )


TRANSFORM_BRONZE_SQL = f"SELECT * FROM staged_transactions WHERE {sql.ALL_PRESENT}"


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export transactions with customer name and KYC status to CSV and read the result back."""
    tables = TableReader(spark, data_dir)
    customer_details = tables.customers.select("customer_id", "name", "kyc_status")
    export = star.join_customers(tables.facts, customer_details, "left")
    return write_csv(export, new_scratch_folder(spark, "export"))


CSV_SINK_SQL = """
SELECT f.* REPLACE (nullif(amount, 'NaN'::DOUBLE) AS amount),
       nullif(name, '') AS name, nullif(kyc_status, '') AS kyc_status
FROM fact_transactions f LEFT JOIN dim_customers USING (customer_id)
"""

_COLUMNS_BY_NAME = ", ".join(
    f"fs[list_position(header, '{c}')] AS {c}" for c in SOURCE_RECORDS.columns
)

_BRANCH_FILE_CTES = rf"""
split AS (
    SELECT file_id, [r FOR r IN regexp_extract_all(
        ltrim(content, chr(65279)) || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
    ) IF trim(r, ' ') <> ''] AS rs
    FROM branch_files
),
files AS (SELECT file_id, {sql.fields("rs[1]")} AS header, rs[2:] AS rs FROM split),
records AS MATERIALIZED (
    SELECT file_id, header, {sql.fields("r")} AS fs FROM (SELECT *, unnest(rs) AS r FROM files)
),
fitting AS (SELECT file_id, header, fs, {_COLUMNS_BY_NAME} FROM records WHERE len(fs) <= len(header))
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse branch files with varying headers into one typed table, flagging malformed records."""
    return deliveries.scan(TableReader(spark, data_dir).branch_files, SOURCE_RECORDS)


CSV_SCAN_SQL = f"""
WITH {_BRANCH_FILE_CTES}
SELECT file_id, {sql.TYPED_COLUMNS}, if({sql.ANY_INVALID}, 'unfit', 'ok') AS status FROM fitting
UNION ALL BY NAME
SELECT file_id, 'too_long' AS status FROM records WHERE len(fs) > len(header)
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each branch file's column types from all values, without sampling."""
    return deliveries.infer_schemas(TableReader(spark, data_dir).branch_files)


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {_BRANCH_FILE_CTES},
headings AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM files
),
cells AS (
    SELECT h.*, fs IS NOT NULL AS is_record, {sql.cast_text("fs[column_no]", "string")} AS v
    FROM headings h LEFT JOIN fitting USING (file_id)
)
SELECT file_id, column_no, column_name,
    CASE WHEN NOT bool_or(is_record) THEN 'string'
         WHEN count(v) = 0 THEN 'double'
         WHEN count({sql.cast_text("v", "bigint")}) FILTER (v NOT LIKE '%.%') = count(v) THEN 'bigint'
         WHEN count({sql.cast_text("v", "double")}) = count(v) THEN 'double'
         WHEN bool_and(lower(trim(v, ' ')) IN ('true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type,
    count(v) AS n_values
FROM cells GROUP BY 1, 2, 3
"""


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each branch file's columns and values against the declared fact schema."""
    return deliveries.check_schemas(TableReader(spark, data_dir).branch_files, FACTS)


_INVALID_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT file_id, '{name}' AS column_name, count(*) AS n FROM fitting "
    f"WHERE {sql.unfit(name, sql_type)} GROUP BY 1"
    for name, sql_type in FACTS.types.items()
)

SCHEMA_CONFORMANCE_SQL = f"""
WITH {_BRANCH_FILE_CTES},
declared AS (
    SELECT file_id, unnest({FACTS.columns}) AS column_name, true AS is_declared FROM files
),
found AS (SELECT DISTINCT file_id, unnest(header) AS column_name, true AS is_found FROM files)
SELECT file_id, column_name,
    CASE WHEN is_declared AND is_found THEN 'present' WHEN is_found THEN 'extra' ELSE 'missing' END
        AS status,
    CASE WHEN is_declared AND is_found THEN coalesce(n, 0) END AS n_uncastable
FROM declared FULL JOIN found USING (file_id, column_name)
LEFT JOIN ({_INVALID_COUNTS_SQL}) USING (file_id, column_name)
"""


def evolving_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all branch files, inferring types for undeclared columns, and return column stats."""
    files = TableReader(spark, data_dir).branch_files
    warehouse = CatalogWarehouse.scratch(spark)
    table = "branch_transactions"
    records_dir = new_scratch_folder(spark, "records")
    columns = evolution.load_with_schema_evolution(
        files, FACTS, warehouse, table, records_dir
    )
    return evolution.describe_columns(warehouse.read(table), columns)


_DECLARED_TYPE_VALUES = ", ".join(map(repr, FACTS.types.items()))

EVOLVING_SCHEMA_LOAD_SQL = f"""
WITH {_BRANCH_FILE_CTES},
declared (column_name, declared_type) AS (VALUES {_DECLARED_TYPE_VALUES}),
names AS (SELECT column_name FROM declared UNION SELECT unnest(header) FROM files),
cells AS (
    SELECT column_name, fs IS NOT NULL AS is_record,
        {sql.cast_text("fs[list_position(header, column_name)]", "string")} AS v
    FROM names LEFT JOIN fitting ON true
),
typed AS (
    SELECT *, {sql.cast_text("v", "bigint")} AS whole, {sql.cast_text("v", "double")} AS number,
        {sql.cast_text("v", "boolean")} AS flag
    FROM cells LEFT JOIN declared USING (column_name)
)
SELECT column_name,
    CASE WHEN declared_type IS NOT NULL THEN declared_type
         WHEN count(v) = 0 THEN 'double'
         WHEN count(whole) FILTER (v NOT LIKE '%.%') = count(v) THEN 'bigint'
         WHEN count(number) = count(v) THEN 'double'
         WHEN count(flag) = count(v) AND count(number) = 0 THEN 'boolean'
         ELSE 'string' END AS data_type,
    declared_type IS NOT NULL AS is_declared, count(*) FILTER (is_record) AS n_rows,
    CASE data_type WHEN 'bigint' THEN count(whole) WHEN 'double' THEN count(number)
        WHEN 'boolean' THEN count(flag) ELSE count(v) END AS n_filled,
    CASE data_type WHEN 'bigint' THEN count(DISTINCT whole) WHEN 'boolean' THEN count(DISTINCT flag)
        WHEN 'double' THEN count(DISTINCT number) ELSE count(DISTINCT v) END AS n_distinct
FROM typed GROUP BY column_name, declared_type
"""


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load branch files into bronze in two batches by delivery date; return the ingestion log."""
    loader = FileLoader(spark, new_scratch_folder(spark, "deliveries"))
    delivery_day = unix_date(col("delivered_at").cast("date"))
    for files in split_ordered_batches(
        TableReader(spark, data_dir).branch_files, delivery_day, 2
    ):
        loader.load(files)
    return loader.ledger.read().drop("digest")


INCREMENTAL_FILE_LOAD_SQL = f"""
WITH {_BRANCH_FILE_CTES},
resent AS (
    SELECT file_id, nullif(
        first_value(file_id) OVER (PARTITION BY content ORDER BY delivered_at, file_id), file_id
    ) AS duplicate_of
    FROM branch_files
),
complete AS (
    SELECT file_id, count(*) AS n FROM fitting
    WHERE len(fs) = len(header) AND NOT list_has_any(fs, [{sql.NULL_MARKERS}]) GROUP BY 1
)
SELECT file_id,
    CASE WHEN duplicate_of IS NOT NULL THEN 'duplicate'
         WHEN list_has_all(header, {FACTS.columns}) THEN 'loaded' ELSE 'refused' END AS status,
    duplicate_of, if(status = 'loaded', coalesce(n, 0), 0) AS n_loaded
FROM resent JOIN files USING (file_id) LEFT JOIN complete USING (file_id)
"""
