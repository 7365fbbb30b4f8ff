"""Shards preserve all rows, have contiguous slots, and are balanced by bytes, tokens and rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from ledgersift.llm import queries
from ledgersift.llm.corpus import read_table, word_count
from ledgersift.llm.sharding import assign_shards, pack, size_in_bytes, write_shards
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, generate_text, with_clashing_columns


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def compute_shard_imbalance(sharded_df) -> np.ndarray:
    """Return (max - min) / mean of the per-shard byte, word and row counts."""
    totals_df = sharded_df.groupBy("shard").agg(
        F.sum(size_in_bytes()), F.sum(word_count()), count("*")
    )
    loads = np.array(collect_rows(totals_df))[:, 1:]
    return np.ptp(loads, axis=0) / loads.mean(axis=0)


def test_pack_selects_bin_with_capacity_best_aligned_to_demand():
    capacity = np.array([[5.0, 9, 1], [5.0, 1, 9], [0.5, 99, 99]])
    assert pack(
        np.array([[1.0, 0, 2], [1.0, 2, 0], [7.0, 0, 0]]), capacity
    ).tolist() == [1, 0, 0]


@pytest.mark.usefixtures("like_a_cluster")
def test_balances_bytes_tokens_and_rows_across_lanes_and_tiers(spark):
    rng = random.Random(1)
    text_generators = (lambda n: "a " * n, lambda n: "x" * 5 * n, lambda n: "")
    texts = [
        f"{i}{rng.choice(text_generators)(rng.randrange(200))}" for i in range(9000)
    ]
    docs = documents(
        spark,
        enumerate([*texts, *["a much copied text"] * 500, generate_text(9000, 1)]),
    )
    sharded_df = assign_shards(docs, 8, groups_per_lane=1000)
    assert (compute_shard_imbalance(sharded_df) < 0.03).all()
    assert_contiguous_slots(sharded_df)
    assert_rows_equal(
        assign_shards(docs.repartition(5), 8, groups_per_lane=1000), sharded_df
    )


@pytest.mark.parametrize("copied", [None, generate_text(40, -1)])
def test_splits_only_groups_exceeding_shard_capacity(spark, copied):
    unique_texts = [generate_text(5 + i % 60, i) for i in range(700)]
    texts = [
        *unique_texts,
        *unique_texts[:200],
        *[unique_texts[9]] * 100,
        *[copied] * 500,
    ]
    sharded_df = assign_shards(documents(spark, enumerate(texts)), 8)
    split_groups_df = (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("n"))
        .where("n > 1")
    )
    assert_rows_equal(split_groups_df.select("text"), [(copied,)])
    assert (compute_shard_imbalance(sharded_df) < [0.01, 0.05, 0.15]).all()
    assert_contiguous_slots(sharded_df)


@pytest.mark.usefixtures("like_a_cluster")
def test_heavily_duplicated_row_does_not_skew_shards(spark):
    rows = [
        *((i, generate_text(5 + i % 60, i)) for i in range(1000)),
        *[(None, generate_text(40, -1))] * 500,
    ]
    sharded_df = assign_shards(documents(spark, rows).repartition(3), 8)
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    assert (compute_shard_imbalance(sharded_df) < [0.01, 0.05, 0.15]).all()
    assert_contiguous_slots(sharded_df)


def test_preserves_edge_case_rows_and_columns(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, None),
        (2, ""),
        (3, "é " * 300_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    sharded_df = assign_shards(docs, 2, tokens=col("doc_id"))
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert sharded_df.where("text = 'a'").select("shard").distinct().count() == 1
    assert_contiguous_slots(sharded_df)
    assert assign_shards(docs.limit(0), 3).isEmpty()


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, ((i, generate_text(9, i)) for i in range(40))), 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )


def test_query_returns_every_document(spark, small_dir):
    result_df = queries.balanced_shards(spark, small_dir)
    rows = collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes", None)
        for doc_id, t in rows
    ]
    assert_rows_equal(result_df.drop("shard", "slot"), expected)
    assert_contiguous_slots(result_df)
