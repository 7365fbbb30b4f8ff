"""Schema evolution: load files with changing columns into one table with the merged schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
)

from ledgersift.functions import values
from ledgersift.functions.columns import named
from ledgersift.operators import deliveries
from ledgersift.runtime import create_small_dataframe
from ledgersift.schema import TableSpec
from ledgersift.sources.datasets import ValidatedDataset
from ledgersift.sources.warehouse import Warehouse

# More undeclared header names than this indicates headerless files, so the load is rejected.
MAX_COLUMNS = 2000


@dataclass(frozen=True)
class LoadedColumn:
    """Maps a source ``name`` to its ``stored_as`` name, as table columns are case-insensitive."""

    name: str
    stored_as: str
    sql_type: str
    is_declared: bool


def load_with_schema_evolution(
    files: DataFrame, spec: TableSpec, warehouse: Warehouse, table: str, folder: str
) -> list[LoadedColumn]:
    """Overwrite the table with the files' records and return its columns.

    Declared columns use their declared types; others get the narrowest type that fits all their
    values across all files. Absent columns and missing or invalid values become null. Records with
    too many fields are quarantined in ``folder``.
    """
    records = (
        ValidatedDataset(warehouse.spark, folder)
        .replace(deliveries.parse_named_fields(files))
        .kept()
    )
    columns, used_names = [], {""}
    for name, sql_type in {
        **spec.types,
        **_infer_undeclared_types(files, records, spec),
    }.items():
        stored_as = name
        while stored_as.lower() in used_names:
            stored_as += "_"
        used_names.add(stored_as.lower())
        columns.append(LoadedColumn(name, stored_as, sql_type, name in spec.types))
    raw_df = records.select(*(col("texts")[c.name].alias(c.stored_as) for c in columns))
    typed_columns = (
        values.parse_value(named(c.stored_as), c.sql_type).alias(c.stored_as)
        for c in columns
    )
    warehouse.replace(table, raw_df.select(*typed_columns))
    return columns


def describe_columns(df: DataFrame, columns: list[LoadedColumn]) -> DataFrame:
    """Return each loaded column's stored type and its row, non-null and distinct counts."""
    types = dict(df.dtypes)
    metadata = [
        (i, c.name, types[c.stored_as], c.is_declared) for i, c in enumerate(columns)
    ]
    ddl = "pos int, column_name string, data_type string, is_declared boolean"
    unpivoted = df.select(
        posexplode(array(*map(_to_canonical_string, columns)))
    ).dropna()
    counts = unpivoted.groupBy("pos").agg(
        count("*").alias("n_filled"), count_distinct("col").alias("n_distinct")
    )
    return (
        create_small_dataframe(df.sparkSession, metadata, ddl)
        .withColumn("n_rows", lit(df.count()).cast("bigint"))
        .join(counts, "pos", "left")
        .drop("pos")
        .fillna(0)
    )


def _to_canonical_string(column: LoadedColumn) -> Column:
    """Cast to a string that is identical for equal values. Adding zero normalizes -0.0 to 0.0."""
    value = named(column.stored_as)
    return (value + 0.0 if column.sql_type == "double" else value).cast("string")


def _infer_undeclared_types(
    files: DataFrame, records: DataFrame, spec: TableSpec
) -> dict[str, str]:
    header_names = files.select(
        explode(deliveries.parse_header(col("content"))), lit(None)
    )
    fields = (
        records.select(explode("texts"))
        .union(header_names)
        .where(~col("key").isin(spec.columns))
    )
    type_mask = bit_and(values.compatible_type_mask(col("value")))
    types = fields.groupBy("key").agg(values.narrowest_type(type_mask, count("*")))
    inferred_types = types.orderBy("key").take(MAX_COLUMNS + 1)
    if len(inferred_types) > MAX_COLUMNS:
        raise ValueError(
            f"the files' headers have more than {MAX_COLUMNS} undeclared names"
        )
    return dict(inferred_types)
