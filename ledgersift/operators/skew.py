"""Data skew handling for tables dominated by one key, such as a payment processor.

Most reports avoid skew by aggregating before they join. `lookup` and `transform_with_skew_split`
are for those that need transaction-level results. This module never forces a broadcast: Spark
broadcasts a join side only after checking its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgersift.functions.columns import named, quoted, unique_column_name
from ledgersift.runtime import fits_broadcast, estimate_input_bytes, is_tiny_input

# Sample size for hot key detection: a base size plus an increment per shuffle partition. The
# estimate only affects row distribution, never the results.
_PROBE_BYTES = 1 << 20
_SAMPLE_BYTES_PER_PARTITION = 4 << 10
# Salt buckets are hash-partitioned, so they must be small for collisions to even out.
_SALTS_PER_PARTITION = 16
# Spark's estimate for an input of unknown size.
_UNKNOWN_SIZE = 2**63 - 1
# In hash tables, rows take about 40 times their stored size.
_STORED_BYTES_PER_TASK = 4 << 20
# Beyond this many tasks, shuffle blocks get so small that spilling is cheaper.
_MAX_TASKS = 20_000

Transform = Callable[[DataFrame], DataFrame]


class HotKeys:
    """The keys of a DataFrame that would each fill over half an average shuffle partition.

    This threshold implies fewer than two hot keys per partition. They are detected lazily, in one
    pass over the key columns. A tiny DataFrame is treated as having none.

    Pass ``gathered`` if the other keys go through `repartition_by_key`, whose partitions may be
    smaller.
    """

    def __init__(self, rows: DataFrame, *key: str, gathered: bool = False) -> None:
        self._rows = rows
        self._key = key
        self._gathered = gathered

    @cached_property
    def _salts_by_hash(self) -> dict[int, int]:
        if is_tiny_input(self._rows):
            return {}
        num_partitions = _get_shuffle_partitions(self._rows)
        if self._gathered:
            num_partitions = max(num_partitions, _estimate_num_tasks(self._rows))
        input_bytes = estimate_input_bytes(self._rows)
        sample_bytes = _PROBE_BYTES + _SAMPLE_BYTES_PER_PARTITION * num_partitions
        fraction = (
            sample_bytes / input_bytes
            if sample_bytes < input_bytes < _UNKNOWN_SIZE
            else 1.0
        )
        sample = self._rows.select(xxhash64(*self._key).alias("key")).sample(
            fraction, seed=0
        )
        sorted_counts = sample.rollup("key").count().orderBy(desc("count"), "key")
        counts = dict(sorted_counts.take(2 * num_partitions + 1))
        rows_per_partition = max(2.0, counts.pop(None, 0) / num_partitions)
        fill_ratios = {key: n / rows_per_partition for key, n in counts.items()}
        return {
            key: math.ceil(n * _SALTS_PER_PARTITION)
            for key, n in fill_ratios.items()
            if n > 0.5
        }

    def __bool__(self) -> bool:
        return bool(self._salts_by_hash)

    def is_hot(self) -> Column:
        return xxhash64(*self._key).isin(*self._salts_by_hash)

    def n_salts(self) -> Column:
        """Return the number of salt buckets for the row's key, proportional to its frequency."""
        salt_counts = self._salts_by_hash
        salt_map = map_from_arrays(
            lit(list(salt_counts)), lit(list(salt_counts.values()))
        )
        return when(self.is_hot(), salt_map[xxhash64(*self._key)]).otherwise(1)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_num_tasks(rows: DataFrame) -> int:
    input_bytes = estimate_input_bytes(rows)
    if input_bytes >= _UNKNOWN_SIZE:
        return _get_shuffle_partitions(rows)
    return min(math.ceil(input_bytes / _STORED_BYTES_PER_TASK), _MAX_TASKS)


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key, scaling the partition count rather than partition size with the input.

    Use this for high-cardinality aggregations with nearly as many groups as rows. Spark would size
    those tasks by compressed shuffle bytes, leaving each with millions of groups in memory.
    """
    num_tasks = _estimate_num_tasks(rows)
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, _get_shuffle_partitions(rows)
    )
    if num_tasks <= parallelism:
        return rows.repartition(*key)
    return rows.repartition(math.ceil(num_tasks / parallelism) * parallelism, *key)


def transform_with_skew_split(
    rows: DataFrame, hot: HotKeys, ordinary: Transform, busy: Transform
) -> DataFrame:
    """Apply ``busy`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

    The two transforms must be logically equivalent. ``ordinary`` may process all rows of a key in
    one task, which usually saves a shuffle.
    """
    if not hot:
        return ordinary(rows)
    return ordinary(rows.where(~hot.is_hot())).unionByName(
        busy(rows.where(hot.is_hot()))
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    match_nulls: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has one or a few rows per join key.

    The columns of ``rows`` come first. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. If the table is too large to broadcast, each hot key is salted across several
    tasks and its lookup rows are replicated for each salt.

    Pass ``hot`` to detect hot keys on a cheaper upstream DataFrame, or to reuse them in a loop.

    Pass ``spread_by``, columns that distinguish rows within a key, if callers may filter the
    result. The salt then depends only on these, which preserves predicate pushdown and column
    pruning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [c for c in table.columns if c not in join_keys]
    )
    output_columns = [*rows.columns, *lookup_columns]
    hot = HotKeys(rows, *join_keys) if hot is None else hot
    if not fits_broadcast(table) and hot:
        salt_column = unique_column_name("_salt", rows, table)
        row_hash = F.hash(*map(named, spread_by)) if spread_by else _stable_hash(rows)
        rows = rows.withColumn(salt_column, pmod(row_hash, hot.n_salts()))
        table = table.withColumn(
            salt_column, explode(sequence(lit(0), hot.n_salts() - 1))
        )
        join_keys.append(salt_column)
    condition = join_keys
    if match_nulls:
        table = table.withColumnsRenamed({name: f"_their_{name}" for name in join_keys})
        condition = [col(name).eqNullSafe(col(f"_their_{name}")) for name in join_keys]
    return rows.join(table, condition, how).selectExpr(*map(quoted, output_columns))


def _stable_hash(rows: DataFrame) -> Column:
    """Return a row hash that is stable across task retries, so no row is lost or duplicated.

    Doubles are excluded because a floating-point sum can differ slightly between attempts. The
    partition id is included so that even exact duplicates are distributed.
    """
    bigint_columns = (
        named(name) for name, sql_type in rows.dtypes if sql_type == "bigint"
    )
    return F.hash(spark_partition_id(), *bigint_columns)
