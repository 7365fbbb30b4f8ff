"""Window calculations over groups that may be too large for one task.

A Spark window sends a whole group to one task. Here the rows are first range-partitioned into
evenly sized slices. Each slice is processed independently, and one partial aggregate per group and
slice carries the result across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ledgersift.operators.skew import HotKeys, lookup, transform_with_skew_split
from ledgersift.runtime import materialize, materialize_for_join

_SLICE = "_slice"
_PIECE = "_piece"
_CARRY = "_carry"


@dataclass(frozen=True)
class SortedGroups:
    """Grouped, ordered rows that support running aggregates, lag and lead."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def in_slices(
        cls, rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> SortedGroups:
        """Range-partition groups of any size. ``order`` must have no ties within a group.

        The slices are materialized because Spark resamples range boundaries for every plan.
        """
        partitioned = rows.repartitionByRange(*by, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        sliced = (
            materialize(partitioned)
            .withColumn(_PIECE, struct(*by, _SLICE))
            .drop(_SLICE)
        )
        return cls(sliced, by, order)

    @classmethod
    def whole(
        cls, rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> SortedGroups:
        """Use standard windows for groups known to fit in a single task."""
        return cls(rows, by, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_PIECE)

    @property
    def _is_cut(self) -> bool:
        return _PIECE in self.sliced.columns

    @property
    def _within_piece(self) -> WindowSpec:
        return Window.partitionBy([_PIECE] if self._is_cut else list(self.by)).orderBy(
            *self.order
        )

    @property
    def _across_pieces(self) -> WindowSpec:
        slice_key = col(_PIECE)
        return Window.partitionBy(*(slice_key[name] for name in self.by)).orderBy(
            slice_key[_SLICE]
        )

    def _with(
        self, name: str, value: Column, partial_agg: Column, carry_expr: Column
    ) -> SortedGroups:
        if self._is_cut:
            slice_aggregates = self.sliced.groupBy(_PIECE).agg(
                partial_agg.alias(_CARRY)
            )
            rows = self.sliced.join(
                slice_aggregates.withColumn(_CARRY, carry_expr), _PIECE
            )
        else:
            rows = self.sliced.withColumn(_CARRY, lit(None))
        return replace(self, sliced=rows.withColumn(name, value).drop(_CARRY))

    def where(self, condition: Column) -> SortedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_total(self, name: str, weight: Column) -> SortedGroups:
        """Add the cumulative sum of ``weight`` within each group, including the current row."""
        preceding_slices = self._across_pieces.rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_piece.rowsBetween(Window.unboundedPreceding, 0)
        running_total = coalesce(col(_CARRY), lit(0)) + F.sum(weight).over(
            running_window
        )
        return self._with(
            name, running_total, F.sum(weight), F.sum(_CARRY).over(preceding_slices)
        )

    def with_running_max(self, name: str, value: Column) -> SortedGroups:
        """Add the running maximum of ``value`` within each group, including the current row."""
        preceding_slices = self._across_pieces.rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_piece.rowsBetween(Window.unboundedPreceding, 0)
        running_max = greatest(col(_CARRY), F.max(value).over(running_window))
        return self._with(
            name, running_max, F.max(value), F.max(_CARRY).over(preceding_slices)
        )

    def with_previous(self, name: str, value: Column) -> SortedGroups:
        """Add the lag of ``value`` per group. Requires non-null values and ascending order."""
        previous_value = coalesce(lag(value).over(self._within_piece), col(_CARRY))
        last_value = max_by(value, struct(*self.order))
        return self._with(
            name, previous_value, last_value, lag(_CARRY).over(self._across_pieces)
        )

    def with_next(self, name: str, value: Column) -> SortedGroups:
        """Add the lead of ``value`` per group. Requires non-null values and ascending order."""
        next_value = coalesce(lead(value).over(self._within_piece), col(_CARRY))
        first_value = min_by(value, struct(*self.order))
        return self._with(
            name, next_value, first_value, lead(_CARRY).over(self._across_pieces)
        )


def with_lower_median(rows: DataFrame, by: str, value: Column) -> DataFrame:
    """Add ``group_size`` and the exact lower ``median`` of ``value`` within each group.

    Neither ``by`` nor ``value`` may be null. Regular groups are sorted in one shuffle. Rows with
    hot keys are not shuffled: only their counts per distinct value are range-partitioned and sorted.
    """
    hot_keys = HotKeys(rows, by)

    def process_hot_keys(rows: DataFrame) -> DataFrame:
        return lookup(
            rows,
            materialize_for_join(_medians_by_counting(rows, by, value)),
            by,
            hot=hot_keys,
        )

    return transform_with_skew_split(
        rows,
        hot_keys,
        partial(_median_by_sorting, by=by, value=value),
        process_hot_keys,
    )


def _median_by_sorting(rows: DataFrame, by: str, value: Column) -> DataFrame:
    ordered_window = Window.partitionBy(by).orderBy("_value")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.withColumn("_value", value).withColumns(
        {
            "_position": row_number().over(ordered_window),
            "group_size": count("*").over(group_window),
        }
    )
    upper_half = when(col("_position") >= col("group_size") / 2, col("_value"))
    return ranked.withColumn("median", F.min(upper_half).over(group_window)).drop(
        "_value", "_position"
    )


def _medians_by_counting(rows: DataFrame, by: str, value: Column) -> DataFrame:
    value_counts = rows.groupBy(by, value.alias("value")).count()
    sorted_counts = SortedGroups.in_slices(value_counts, [by], ["value"])
    group_sizes = sorted_counts.rows.groupBy(by).agg(F.sum("count").alias("group_size"))
    cumulative_counts = sorted_counts.with_running_total("position", col("count")).rows
    return (
        lookup(cumulative_counts, group_sizes, by, hot=HotKeys(sorted_counts.rows, by))
        .where(col("position") * 2 >= col("group_size"))
        .groupBy(by, "group_size")
        .agg(F.min("value").alias("median"))
    )
