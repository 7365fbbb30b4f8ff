"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, nullif, when


def quoted(name: str) -> str:
    """Quote and escape a column name for Spark. CSV headers may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to a temporary column name until it is unused in all the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if none are."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))


def band(value: Column, upper_bounds: Sequence[float]) -> Column:
    """Return the bucket index of ``value``, given ascending, inclusive ``upper_bounds``.

    Values above the last bound and NaN map to ``len(upper_bounds)``; null stays null.
    """
    bucket = when(value.isNull(), None)
    for index, upper_bound in enumerate(upper_bounds):
        bucket = bucket.when(value <= upper_bound, index)
    return bucket.otherwise(len(upper_bounds))


def sums(*col_names: str) -> list[Column]:
    """Return sum aggregates that roll up partial totals, preserving the column names."""
    return [F.sum(name).alias(name) for name in col_names]
