"""Parsing of CSV files, given as rows of ``file_id`` and ``content``, each with its own header.

Spark's CSV reader applies one header to all files, so these are parsed with column
expressions instead, and each file's columns are resolved by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_union,
    arrays_overlap,
    arrays_zip,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from ledgersift.functions import csv_text, values
from ledgersift.operators.conformance import INVALID_COLUMNS, cast_columns
from ledgersift.runtime import repartition_small_input
from ledgersift.schema import REASONS, RECORD, TableSpec


def parse_header(content: Column) -> Column:
    """Return a file's column names, or null if it has no non-blank record."""
    return csv_text.fields(csv_text.first_record(content))


def _records(files: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-blank record, with the file's ``header`` and the record's ``fields``.

    Each of ``columns`` is read from the first header of that name, and only for data records with
    no more fields than the header. The header has ``record_no`` 0, and a file with no records
    yields one row of nulls.
    """
    with_header = files.withColumn("header", parse_header(col("content"))).withColumns(
        {"width": size("header")}
        | {name: array_position("header", name).cast("int") - 1 for name in columns}
    )
    indexed_records = posexplode_outer(csv_text.records(col("content"))).alias(
        "record_no", "record"
    )
    return (
        repartition_small_input(
            with_header.select("file_id", "header", "width", *columns, indexed_records)
        )
        .withColumn("fields", csv_text.fields(col("record")))
        .withColumns(
            {
                name: when(_is_data_record() & _fits_header(), get("fields", name))
                for name in columns
            }
        )
    )


def _is_data_record() -> Column:
    return col("record_no") > 0


def _fits_header() -> Column:
    return size("fields") <= col("width")


def scan(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse data records to the declared types, with status ``ok``, ``unfit`` or ``too_long``."""
    records = _records(files, spec.columns).where(_is_data_record())
    raw_values = records.select(
        "file_id", _fits_header().alias("fits_header"), *spec.columns
    )
    status = (
        when(~col("fits_header"), "too_long")
        .when(col(INVALID_COLUMNS).isNotNull(), "unfit")
        .otherwise("ok")
    )
    return cast_columns(raw_values, spec.types).select(
        "file_id", *spec.columns, status.alias("status")
    )


def parse_complete_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the records that have a value for every header column, as strings.

    Fields not in ``columns`` are kept as name-value pairs in ``other_fields``.
    """
    has_missing = arrays_overlap("fields", values.missing_markers())
    is_complete = _is_data_record() & (size("fields") == col("width")) & ~has_missing
    pairs = arrays_zip(col("header").alias("name"), col("fields").alias("value"))
    other_fields = F.filter(pairs, lambda pair: ~pair["name"].isin(*columns)).alias(
        "other_fields"
    )
    return (
        _records(files, columns)
        .where(is_complete)
        .select("file_id", *columns, other_fields)
    )


def parse_named_fields(files: DataFrame) -> DataFrame:
    """Parse each record into a ``texts`` map by header name, keeping the first duplicate header.

    Records with more fields than the header populate `REASONS` and `RECORD` instead.
    """
    names = array_distinct("header")
    raw_values = transform(
        names, lambda name: get("fields", array_position("header", name) - 1)
    )
    return (
        _records(files)
        .where(_is_data_record())
        .select(
            "file_id",
            when(_fits_header(), map_from_arrays(names, raw_values)).alias("texts"),
            when(~_fits_header(), col("record")).alias(RECORD),
            when(~_fits_header(), "too_long").alias(REASONS),
        )
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each column of each file."""
    # Keep the header as an all-null record so that every column appears at least once.
    records = _records(files).where(_fits_header())
    cells = records.select("*", posexplode("header").alias("position", "column_name"))
    return (
        cells.withColumn("text", when(_is_data_record(), get("fields", "position")))
        .withColumn("mask", values.compatible_type_mask(col("text")))
        .groupBy("file_id", (col("position") + 1).alias("column_no"), "column_name")
        .agg(
            values.narrowest_type(bit_and("mask"), count_if(_is_data_record())).alias(
                "inferred_type"
            ),
            count("mask").alias("n_values"),
        )
    )


def check_schemas(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Report each file's present, missing and extra columns, with counts of uncastable values."""
    records = _records(files, spec.columns)
    invalid_counts = [
        count_if(
            values.is_parse_failure(col(name), values.parse_value(col(name), sql_type))
        )
        for name, sql_type in spec.types.items()
    ]
    expected_cols = lit(spec.columns)
    per_file = records.groupBy(
        "file_id", coalesce("header", array()).alias("header")
    ).agg(map_from_arrays(expected_cols, array(*invalid_counts)).alias("n_unfit"))
    name = col("column_name")
    status = (
        when(~name.isin(*spec.columns), "extra")
        .when(array_contains("header", name), "present")
        .otherwise("missing")
    )
    per_column = per_file.withColumn(
        "column_name", explode(array_union(expected_cols, "header"))
    )
    return per_column.select(
        "file_id",
        name,
        status.alias("status"),
        when(status == "present", col("n_unfit")[name]).alias("n_uncastable"),
    )
