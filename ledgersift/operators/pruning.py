"""Data skipping for looking up a batch's keys in a large history table without a full scan.

Ids and dates increase as data arrives, so range predicates let Parquet statistics skip most files.
Spark does not use statistics for ``timestamp_ntz`` columns, so tables queried by time also have a
date column.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, shiftright, unix_date

from ledgersift.operators.skew import lookup
from ledgersift.runtime import is_tiny_input

# Key ranges are computed per day or per block of 2**12 ids, falling back to 2**24 if there are too
# many blocks. Keys that are more scattered still leave little to prune, so they get a full scan.
_ID_BLOCK_BITS = (12, 24)
_MAX_BLOCKS = 10_000
# Also exclude up to this many of the widest gaps, so one outlier key cannot force a full scan.
_MAX_GAPS = 24


def prune_by_key_range(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter by the id or date ranges in the first column of ``keys``; non-matches may remain."""
    key_column, sql_type = keys.dtypes[0]
    if sql_type not in ("bigint", "date") or is_tiny_input(df):
        return df
    return df.where(
        col(key_column).isNull()
        | _key_range_predicate(keys, key_column, sql_type == "date")
    )


def _key_range_predicate(keys: DataFrame, key_column: str, is_date: bool) -> Column:
    key = col(key_column)
    numeric_key, to_literal = (
        (unix_date(key), _date_from_epoch_day) if is_date else (key, lit)
    )
    for bits in (0,) if is_date else _ID_BLOCK_BITS:
        by_block = keys.where(key.isNotNull()).groupBy(shiftright(numeric_key, bits))
        blocks = by_block.agg(F.min(numeric_key), F.max(numeric_key)).take(
            _MAX_BLOCKS + 1
        )
        if len(blocks) <= _MAX_BLOCKS:
            break
    ranges = sorted((low, high) for _, low, high in blocks)
    if not ranges or len(ranges) > _MAX_BLOCKS:
        return lit(bool(ranges))
    predicate = key.between(to_literal(ranges[0][0]), to_literal(ranges[-1][1]))
    gaps = sorted(
        (gap_end - gap_start, gap_start, gap_end)
        for (_, gap_start), (gap_end, _) in pairwise(ranges)
    )
    for width, gap_start, gap_end in gaps[-_MAX_GAPS:]:
        if width > 1:
            predicate &= (key <= to_literal(gap_start)) | (key >= to_literal(gap_end))
    return predicate


def _date_from_epoch_day(number: int) -> Column:
    return date_from_unix_date(lit(number))


def filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Apply a null-safe semi join on all columns of ``keys``, or return all rows if it is None."""
    if keys is None:
        return df
    candidates = prune_by_key_range(df, keys)
    return lookup(
        candidates, keys.distinct(), keys.columns, "left_semi", match_nulls=True
    )
