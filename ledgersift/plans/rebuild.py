"""Rebuild the star schema from the source systems and publish its four tables together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from ledgersift import storage
from ledgersift.functions.dates import date_from_key
from ledgersift.operators.changes import get_latest_records
from ledgersift.operators.cleaning import missing_columns
from ledgersift.operators.conformance import (
    INVALID_COLUMNS,
    cast_columns,
    with_rejects_as_json,
)
from ledgersift.operators.keys import (
    count_quality_failures,
    primary_key_violations,
    find_unknown_keys,
    with_key_violations,
)
from ledgersift.operators.star import build_date_dimension, enrich_facts
from ledgersift.plans.refresh import extract_raw
from ledgersift.plans.stages import stage
from ledgersift.plans.warehouse import clean_dimension, read_dimensions
from ledgersift.runtime import materialize, run_concurrently
from ledgersift.schema import (
    ACCOUNT_MAPPING,
    ACCOUNTS,
    CUSTOMERS,
    FACTS,
    REASONS,
    RECORD,
    STAR_TABLES,
    Dimensions,
    TableSpec,
)
from ledgersift.sources.datasets import ValidatedDataset
from ledgersift.sources.warehouse import Warehouse


class KeyViolationError(ValueError):
    """Raised when the tables to be published violate a primary or foreign key constraint."""


def get_placeholder_spec(dimension: TableSpec) -> TableSpec:
    """Return the spec of the table that lists a dimension's placeholder keys.

    Placeholders are tracked separately because a real row can also have all-null attributes.
    """
    key = dimension.primary_key
    return TableSpec(f"{dimension.name}_placeholders", {key: dimension.types[key]}, key)


def rebuild_star(
    source: str,
    records: DataFrame,
    account_list: DataFrame,
    warehouse: Warehouse,
    root: str,
) -> None:
    """Rebuild all four tables from the source CSV, the customer records and the account list.

    A customer or account that appears only in the facts gets a placeholder row (inferred member),
    so its transactions are not dropped. Rejected rows are quarantined under ``root`` with their
    reasons: transactions in ``raw``, ``typed`` and ``facts``, and accounts in ``accounts``.
    """
    spark = warehouse.spark
    table_paths = [
        folder for spec in STAR_TABLES for folder in warehouse.folders_of(spec.name)
    ]
    storage.check_no_overlap(spark, source, root, *table_paths)
    with stage("sift"):
        facts, customers, accounts = run_concurrently(
            spark,
            lambda: _filter_valid_facts(
                extract_raw(spark, source, f"{root}/raw").kept(), root
            ),
            lambda: materialize(get_latest_records(records).select(*CUSTOMERS.columns)),
            lambda: clean_dimension(
                account_list, ACCOUNT_MAPPING, ACCOUNTS, f"{root}/accounts"
            ),
        )
    with stage("complete"):
        completed_dimensions, placeholders = [], []
        for spec, dimension in ((CUSTOMERS, customers), (ACCOUNTS, accounts)):
            missing_keys = materialize(
                find_unknown_keys(facts, dimension, spec.primary_key).drop("n_rows")
            )
            completed_dimensions.append(
                dimension.unionByName(missing_keys, allowMissingColumns=True)
            )
            placeholders.append((get_placeholder_spec(spec), missing_keys))
        dimensions = Dimensions(
            *completed_dimensions, materialize(build_date_dimension(facts))
        )
    with stage("check"):
        _check_keys(facts, dimensions)
    with stage("publish"):
        warehouse.rebuild([*dimensions.with_specs(), (FACTS, facts), *placeholders])


def read_star(warehouse: Warehouse) -> DataFrame:
    """Read the stored facts, enriched with dimension attributes and placeholder flags."""
    dimensions = read_dimensions(warehouse)

    def with_placeholder_flag(
        spec: TableSpec, df: DataFrame, flag_column: str
    ) -> DataFrame:
        placeholders = warehouse.read(get_placeholder_spec(spec).name).withColumn(
            flag_column, lit(True)
        )
        return df.join(placeholders, spec.primary_key, "left").fillna(
            {flag_column: False}
        )

    customers = with_placeholder_flag(
        CUSTOMERS, dimensions.customers, "customer_is_placeholder"
    )
    accounts = with_placeholder_flag(
        ACCOUNTS, dimensions.accounts, "account_is_placeholder"
    )
    flag_columns = [customers.columns[-1], accounts.columns[-1]]
    flagged_dimensions = Dimensions(customers, accounts, dimensions.dates)
    return enrich_facts(
        warehouse.read(FACTS.name), flagged_dimensions, extra_columns=flag_columns
    )


def _filter_valid_facts(raw: DataFrame, root: str) -> DataFrame:
    """Return complete records with valid types and dates whose id is unique among such records."""
    spark = raw.sparkSession
    audit_columns = {
        RECORD: struct("*"),
        REASONS: concat(lit("missing:"), missing_columns(raw)),
    }
    reject_reason = coalesce(
        REASONS,
        concat(lit("unfit:"), INVALID_COLUMNS),
        when(date_from_key(col("date_key")).isNull(), "unreal_date"),
    )
    typed = cast_columns(raw.withColumns(audit_columns), FACTS.types).withColumn(
        REASONS, reject_reason
    )
    typed = with_rejects_as_json(typed.select(*FACTS.columns, RECORD, REASONS))
    valid_records = ValidatedDataset(spark, f"{root}/typed").replace(typed).kept()
    flagged_records = with_key_violations(valid_records, FACTS.primary_key)
    return ValidatedDataset(spark, f"{root}/facts").replace(flagged_records).kept()


def _check_keys(facts: DataFrame, dimensions: Dimensions) -> None:
    failure_counts = (
        count_quality_failures(facts, dimensions).drop("n_rows").first().asDict()
    )
    violations = (
        primary_key_violations(df, spec) for spec, df in dimensions.with_specs()
    )
    failure_counts.update(
        reduce(DataFrame.union, violations).groupBy("table_name").count().collect()
    )
    if failed_checks := [
        name for name, num_failed in failure_counts.items() if num_failed
    ]:
        raise KeyViolationError(
            f"nothing was published, as these failed: {', '.join(failed_checks)}"
        )
