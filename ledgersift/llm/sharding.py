"""Sharding by vector bin packing, balancing bytes, tokens and rows together.

Uses the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011). The
heuristic is sequential, so groups are hash-partitioned into lanes that are packed in parallel, each
with its share of the remaining shard capacity. Groups are assigned in weight tiers, heaviest first.
Each lane therefore holds many groups of similar weight, and lighter tiers correct the imbalance
left by heavier ones.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from ledgersift.functions.columns import named, unique_column_name
from ledgersift.llm import corpus
from ledgersift.llm.corpus import materialize_and_free_shuffle
from ledgersift.operators.ordering import SortedGroups
from ledgersift.operators.skew import lookup
from ledgersift.runtime import create_small_dataframe

_LOAD_COLUMNS = ("bytes", "tokens", "rows")
_PLACEMENT_SCHEMA = "group binary, bytes bigint, tokens bigint, rows bigint, shard int"

# The first tier contains the heaviest groups, which are few enough to fit in one lane. Within each
# later tier, weights differ by at most this factor.
_TIER_RATIO = 64
# Assign a group while every shard still has capacity for about this many groups of its weight.
_WEIGHT_BIAS = 10
# Rows with identical text are salted into pieces. These set the approximate maximum number of rows
# per piece and the minimum number of pieces needed to fill a shard.
_PIECE_ROWS = 50_000
_PIECES_PER_SHARD = 16


def size_in_bytes() -> Column:
    """Return the UTF-8 byte length of the text plus one separator byte."""
    return octet_length(corpus.text()).cast("bigint") + 1


def assign_shards(
    docs_df: DataFrame,
    n_shards: int,
    tokens: Column | None = None,
    groups_per_lane: int = 50_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its zero-based position within the shard.

    Rows with identical text form a group and share a shard. A group is split into pieces only if it
    alone exceeds a shard's capacity in bytes, tokens or rows. Slots follow a deterministic
    pseudorandom order. ``tokens`` is the per-row token count and defaults to the word count.

    Null text is treated as empty, a null token count as 0, and a null id as a regular id. Duplicate
    rows each get a slot and are split like any other rows with identical text. Existing ``shard``
    and ``slot`` columns are replaced; all others are preserved. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_pieces = max(_PIECES_PER_SHARD * n_shards, docs_df.count() // _PIECE_ROWS)
    temp_cols = [
        unique_column_name(name, docs_df)
        for name in ("_content", "_piece", "_shard", "_first_slot")
    ]
    key, (shard, first_slot) = temp_cols[:2], map(col, temp_cols[2:])
    content_hash = corpus.digest(corpus.text())
    salt = pmod(xxhash64("doc_id"), lit(n_pieces))
    tokens = coalesce(
        corpus.word_count() if tokens is None else tokens.cast("bigint"), lit(0)
    )
    tokens_col = unique_column_name("_tokens", docs_df)
    keyed_df = docs_df.withColumns(
        {key[0]: content_hash, key[1]: salt, tokens_col: tokens}
    )

    pieces_df = _aggregate_pieces(keyed_df, key, tokens_col)
    totals = np.array([total or 1 for total in _sum_loads(pieces_df).first()], float)
    # Even if all texts are identical, only duplicate ids can make a multi-row piece this large.
    oversized_df = pieces_df.where(
        (col("rows") > 1) & (_dominant_load_share(totals) > 2 / n_pieces)
    )
    if not oversized_df.isEmpty():
        keyed_df = _split_oversized_pieces(
            keyed_df,
            materialize_and_free_shuffle(
                oversized_df.select("content", "piece").toDF(*key)
            ),
            n_pieces,
        )
        pieces_df = _aggregate_pieces(keyed_df, key, tokens_col)
    pieces_df = pieces_df.withColumn(
        "group", _placement_key(pieces_df, totals, n_shards)
    )
    assignments_df = _place_groups(
        materialize_and_free_shuffle(_sum_loads(pieces_df, "group")),
        totals,
        n_shards,
        groups_per_lane,
    )

    sharded_df = keyed_df.join(
        _compute_slot_offsets(lookup(pieces_df, assignments_df, "group")).toDF(
            *temp_cols
        ),
        key,
    )
    slot = (
        first_slot + row_number().over(Window.partitionBy(*key).orderBy("doc_id")) - 1
    )
    passthrough_cols = map(named, docs_df.drop("shard", "slot").columns)
    return sharded_df.select(
        *passthrough_cols, shard.alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def pack(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign demands to bins and return the bin indices. Bytes are the first dimension.

    Among bins with enough free bytes, choose the one whose remaining capacity has the highest dot
    product with the demand. If none fits, choose the bin with the most free bytes.
    """
    capacity = capacity.copy()
    bins = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        fits = capacity[:, 0] >= demand[0]
        scores = (
            np.where(fits, capacity @ demand, -np.inf) if fits.any() else capacity[:, 0]
        )
        bins[i] = scores.argmax()
        capacity[bins[i]] -= demand
    return bins


def _sum_loads(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(*(F.sum(name).alias(name) for name in _LOAD_COLUMNS))


def _aggregate_pieces(
    keyed_df: DataFrame, key: list[str], tokens_col: str
) -> DataFrame:
    loads_df = keyed_df.select(*key, size_in_bytes(), tokens_col, lit(1))
    return materialize_and_free_shuffle(
        _sum_loads(
            loads_df.toDF("content", "piece", *_LOAD_COLUMNS), "content", "piece"
        )
    )


def _split_oversized_pieces(
    keyed_df: DataFrame, oversized_df: DataFrame, n_pieces: int
) -> DataFrame:
    """Distribute the rows of each oversized piece round-robin across ``n_pieces`` new pieces.

    These rows may be exact duplicates, so they are materialized with surrogate ids and numbered in
    that order. This keeps the ids stable across task retries. Other rows are not materialized.
    """
    key = oversized_df.columns
    oversized_rows_df = lookup(keyed_df, oversized_df, key, "left_semi").select(
        *key,
        "doc_id",
        monotonically_increasing_id(),
        struct(*map(named, keyed_df.columns)),
    )
    indexed_df = materialize_and_free_shuffle(
        oversized_rows_df.toDF("content", "piece", "doc_id", "serial", "row")
    )
    sorted_groups = SortedGroups.in_slices(
        indexed_df, ["content", "piece"], ["doc_id", "serial"]
    )
    numbered_df = sorted_groups.with_running_total("no", lit(1)).rows
    salt = col("piece") + col("no") % n_pieces * n_pieces
    resalted_df = numbered_df.select(
        col("row").withField(key[1], salt).alias("row")
    ).select("row.*")
    return lookup(keyed_df, oversized_df, key, "left_anti").union(resalted_df)


def _dominant_load_share(totals: np.ndarray) -> Column:
    """Return the largest of the three loads, each normalized by its total for equal weighting."""
    return greatest(
        *(col(name) / float(total) for name, total in zip(_LOAD_COLUMNS, totals))
    )


def _placement_key(pieces_df: DataFrame, totals: np.ndarray, n_shards: int) -> Column:
    """Return the grouping key: the content hash, plus the piece if the group exceeds a shard.

    Fewer than ``3 * n_shards`` groups can exceed a shard's capacity, which bounds the collect.
    """
    oversized = (
        _sum_loads(pieces_df, "content")
        .where(_dominant_load_share(totals) > 1 / n_shards)
        .collect()
    )
    content_hash = col("content")
    salted_key = concat(content_hash, col("piece").cast("string").cast("binary"))
    return when(
        content_hash.isin([row.content for row in oversized]), salted_key
    ).otherwise(content_hash)


def _place_groups(
    groups_df: DataFrame, totals: np.ndarray, n_shards: int, groups_per_lane: int
) -> DataFrame:
    """Assign groups to shards one tier at a time and return ``(group, shard)`` rows."""
    top_tier_threshold = len(_LOAD_COLUMNS) / groups_per_lane
    tier = greatest(
        ceil(
            log(float(_TIER_RATIO), top_tier_threshold / _dominant_load_share(totals))
        ),
        lit(0),
    )
    tiers_df = groups_df.groupBy(tier).agg(count("*"), *map(F.sum, _LOAD_COLUMNS))
    capacity = np.full((n_shards, len(_LOAD_COLUMNS)), 1 / n_shards)
    assignment_dfs = [
        create_small_dataframe(groups_df.sparkSession, [], _PLACEMENT_SCHEMA)
    ]
    for tier_index, n_groups, *tier_load in sorted(tiers_df.collect()):
        lane = pmod(xxhash64("group"), lit(math.ceil(n_groups / groups_per_lane)))
        lanes_df = groups_df.where(tier == tier_index).withColumn("lane", lane)
        assignment_dfs.append(
            materialize_and_free_shuffle(
                _pack_lanes(lanes_df, capacity, np.maximum(tier_load, 1), totals)
            )
        )
        for shard, *load in _sum_loads(assignment_dfs[-1], "shard").collect():
            capacity[shard] -= load / totals
    return reduce(DataFrame.union, assignment_dfs).select("group", "shard")


def _pack_lanes(
    lanes_df: DataFrame, capacity: np.ndarray, tier_load: np.ndarray, totals: np.ndarray
) -> DataFrame:
    """Pack each lane into a share of the capacity proportional to its share of the tier's load.

    Groups are packed in pseudorandom order, biased so that heavier ones come first. Sorting strictly
    by weight would leave all short texts until last, too late to balance rows against bytes.
    """

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by("group")
        loads = np.column_stack([lane[name] for name in _LOAD_COLUMNS])
        weights = (loads / totals).sum(axis=1)
        order_bias = _WEIGHT_BIAS * len(capacity) * weights / weights.sum()
        order = np.argsort(np.linspace(0, 1, len(lane)) - order_bias, kind="stable")
        shards = pack(loads[order] / totals, capacity * loads.sum(axis=0) / tier_load)
        return lane.take(order).append_column("shard", pa.array(shards))

    return lanes_df.groupBy("lane").applyInArrow(pack_lane, _PLACEMENT_SCHEMA)


def _compute_slot_offsets(pieces_df: DataFrame) -> DataFrame:
    sort_keys = [xxhash64("content", "piece"), "content", "piece"]
    sorted_groups = SortedGroups.in_slices(
        pieces_df.drop("group", "bytes", "tokens"), ["shard"], sort_keys
    )
    cumulative_df = sorted_groups.with_running_total("end", col("rows")).rows
    return cumulative_df.select("content", "piece", "shard", col("end") - col("rows"))
