"""Create the star schema, load its dimensions and run quality checks before publishing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from ledgersift.functions.columns import named
from ledgersift.operators.conformance import (
    INVALID_COLUMNS,
    cast_columns,
    with_rejects_as_json,
)
from ledgersift.operators.keys import count_quality_failures, with_key_violations
from ledgersift.runtime import run_concurrently, create_small_dataframe
from ledgersift.schema import FACTS, REASONS, RECORD, STAR_TABLES, Dimensions, TableSpec
from ledgersift.sources.datasets import ValidatedDataset, replace_dataset
from ledgersift.sources.warehouse import Warehouse


def create_star_schema(
    warehouse: Warehouse, facts: DataFrame, dimensions: Dimensions
) -> None:
    """Create and load the four tables, skipping facts that violate key constraints."""
    warehouse.create(STAR_TABLES)
    load_tasks = (
        partial(warehouse.append, spec.name, df) for spec, df in dimensions.with_specs()
    )
    run_concurrently(warehouse.spark, *load_tasks)
    checked = with_key_violations(facts, FACTS.primary_key, dimensions)
    warehouse.append(
        FACTS.name, checked.where(col(REASONS).isNull()).select(*FACTS.columns)
    )


def read_dimensions(warehouse: Warehouse) -> Dimensions:
    return Dimensions(*(warehouse.read(spec.name) for spec in FACTS.dimensions))


def describe_star_schema(warehouse: Warehouse) -> DataFrame:
    """Return each star schema column's position, type, key role, and row and non-null counts."""

    def describe_table(spec: TableSpec) -> DataFrame:
        table = warehouse.read(spec.name)
        column_stats = [
            struct(
                lit(spec.name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(sql_type).alias("data_type"),
                lit(spec.key_role(name)).alias("key_role"),
                count("*").alias("n_rows"),
                count(named(name)).alias("n_filled"),
            )
            for position, (name, sql_type) in enumerate(table.dtypes, start=1)
        ]
        return table.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )

    return reduce(DataFrame.union, map(describe_table, STAR_TABLES))


def load_dimension(
    source: DataFrame,
    mapping: Mapping[str, str],
    spec: TableSpec,
    warehouse: Warehouse,
    output_dir: str,
) -> None:
    """Overwrite a dimension table with the valid rows from `clean_dimension`."""
    warehouse.refill(spec, clean_dimension(source, mapping, spec, output_dir))


def clean_dimension(
    source: DataFrame, mapping: Mapping[str, str], spec: TableSpec, output_dir: str
) -> DataFrame:
    """Return valid dimension rows cast from strings; ``mapping`` maps source to target columns.

    Rows with a null or duplicate key are quarantined in ``output_dir`` with their source values,
    since a duplicate key would fan out fact joins in every report.
    """
    if sorted(mapping.values()) != sorted(spec.columns):
        raise ValueError(
            f"the mapping must give each column of {spec.name} exactly once"
        )
    renamed = source.select(
        *(
            named(source_col).alias(target_col)
            for source_col, target_col in mapping.items()
        ),
        struct(*map(named, mapping)).alias(RECORD),
    )
    checked = with_key_violations(
        cast_columns(renamed, spec.types).drop(INVALID_COLUMNS), spec.primary_key
    )
    dataset = ValidatedDataset(source.sparkSession, output_dir)
    dataset.replace(
        with_rejects_as_json(checked.select(*spec.columns, RECORD, REASONS))
    )
    return dataset.kept()


def run_quality_gate(
    candidate: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    report_dir: str,
    table: str = FACTS.name,
) -> DataFrame:
    """Publish ``candidate`` as the fact table if all checks pass; write and return the report.

    If any check fails, the existing table is left unchanged.
    """
    failures = count_quality_failures(candidate, dimensions).first().asDict()
    n_rows = failures.pop("n_rows")
    published = not any(failures.values())
    if published:
        warehouse.replace(table, candidate)
    report = create_small_dataframe(
        warehouse.spark,
        [
            (check, n_rows, n_failed, not n_failed, published)
            for check, n_failed in failures.items()
        ],
        "check_name string, n_rows bigint, n_failed bigint, passed boolean, published boolean",
    )
    return replace_dataset(report, report_dir)
