"""Type casting and type inference for string columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    col,
    concat,
    count,
    lit,
    struct,
    to_json,
    when,
)

from ledgersift.functions import values
from ledgersift.functions.columns import named, concat_matching_names
from ledgersift.schema import REASONS, RECORD

INVALID_COLUMNS = "unfit_columns"


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared ``types`` without dropping rows.

    Missing and invalid values become null, and `INVALID_COLUMNS` lists each row's failed casts.
    Undeclared string columns remain strings, and non-string columns pass through unchanged.
    """
    missing_cols = [name for name in types if name not in df.columns]
    if missing_cols:
        raise ValueError(f"declared columns are absent: {', '.join(missing_cols)}")
    target_types = {
        name: types.get(name, "string")
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    parsed_names = {name: f"_parsed_{i}" for i, name in enumerate(target_types)}
    parsed = df.withColumns(
        {
            parsed_names[name]: values.parse_value(named(name), target_types[name])
            for name in target_types
        }
    )
    parse_failures = {
        name: values.is_parse_failure(named(name), col(parsed_names[name]))
        for name in target_types
        if target_types[name] != "string"
    }
    return parsed.select(
        *(named(parsed_names.get(name, name)).alias(name) for name in df.columns),
        concat_matching_names(parse_failures).alias(INVALID_COLUMNS),
    )


def cast_with_reject_reasons(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """`conform`, giving rows with an unfit value a reason like ``unfit:amount`` and their text."""
    typed = cast_columns(df.withColumn(RECORD, struct("*")), types)
    reason = concat(lit("unfit:"), col(INVALID_COLUMNS))
    return with_rejects_as_json(typed.withColumn(REASONS, reason).drop(INVALID_COLUMNS))


def with_rejects_as_json(df: DataFrame) -> DataFrame:
    """Serialize the `RECORD` struct to JSON for rows with `REASONS`; set it to null otherwise."""
    return df.withColumn(RECORD, when(col(REASONS).isNotNull(), to_json(RECORD)))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column in a single pass."""
    masks = (bit_and(values.compatible_type_mask(named(name))) for name in df.columns)
    types = df.agg(*(values.narrowest_type(mask, count("*")) for mask in masks)).first()
    return dict(zip(df.columns, types))
