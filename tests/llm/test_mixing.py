"""Tests that mixing meets quotas exactly and randomly assigns each block to exactly one shard."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgersift.llm import mixing, queries
from ledgersift.llm.mixing import list_sources, plan_mix, compute_source_targets
from ledgersift.llm.splitting_tree import (
    get_shard_blocks,
    draw_without_replacement,
    permute,
    get_shard_allocation,
)
from ledgersift.runtime import create_small_dataframe
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import with_clashing_columns


def make_docs_with_source(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "doc_id bigint, text string, source string"
    )


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 110, "c": 880, "unweighted": 0}
    targets = compute_source_targets(
        sizes, {"a": 2, "b": 1, "c": 1, "absent": 5}, 1.0, 3
    )
    assert targets == {"a": 30, "b": 330, "c": 640, "unweighted": 0}
    assert compute_source_targets({"a": 10}, {"a": 1}, 9.0, 3) == {"a": 30}


def test_shard_allocation_is_hypergeometric():
    counts = [
        get_shard_allocation(2, 5, np.array([30, 70]), seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(6, abs=0.15)
    assert np.var(counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_sample_size_is_exact_for_population_of_trillions():
    population = np.array([3 * 10**12, 10**12, 0, 1])
    sampled = draw_without_replacement(population, 10**12, np.random.default_rng(1))
    assert (
        sampled.sum() == 10**12
        and (0 <= sampled).all()
        and (sampled <= population).all()
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_valid_permutation(size):
    assert sorted(permute(np.arange(size), size, key=7)) == list(range(size))


@pytest.mark.parametrize("n_shards", [1, 7, 600])
def test_assigns_each_block_once_across_balanced_shards(n_shards):
    quotas = np.array([400, 0, 1, 99])
    blocks_by_shard = [
        list(zip(*get_shard_blocks(shard, n_shards, quotas, 3)))
        for shard in range(n_shards)
    ]
    expected_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert (
        sorted(block for blocks in blocks_by_shard for block in blocks)
        == expected_blocks
    )
    assert max(map(len, blocks_by_shard)) - min(map(len, blocks_by_shard)) <= 1


@pytest.mark.usefixtures("like_a_cluster")
def test_blocks_are_full_and_sources_meet_their_targets(spark):
    sources = ["hot"] * 30 + ["b"] * 6 + [None] * 3 + ["rare"]
    docs_df = make_docs_with_source(
        spark, ((i, "w " * (i % 37), sources[i % 40]) for i in range(800))
    )
    weights = {"hot": 3, "b": 2, None: 1, "rare": 3}
    mix = plan_mix(docs_df, weights, block_words=50, n_shards=5)
    sampled_df = mix.taken()
    source_totals = collect_rows(sampled_df.groupBy("source", "target").sum("taken"))
    assert all(abs(target - n_words) <= 0.5 for _, target, n_words in source_totals)
    assert sampled_df.where(
        "taken > 3 * size OR (source = 'rare' AND taken < 3 * size)"
    ).isEmpty()

    end = F.max(col("offset") + col("n_words"))
    blocks = collect_rows(
        mix.segments.groupBy("shard", "position").agg(F.sum("n_words"), end)
    )
    assert all(n_words == end <= 50 for *_, n_words, end in blocks)
    assert sum(end < 50 for *_, end in blocks) <= len(weights)

    word_counts = Counter()
    for _, text, source in collect_rows(mix.whole_documents(docs_df)):
        word_counts[source] += len(text.split())
    assert all(
        abs(word_counts[source] - target) <= 19 for source, target, _ in source_totals
    )

    repartitioned_mix = plan_mix(
        docs_df.repartition(3), weights, block_words=50, n_shards=5
    )
    assert_rows_equal(repartitioned_mix.segments, mix.segments)


def test_blocks_contain_exactly_the_sampled_words(spark):
    texts = [
        " " + "".join(f"{doc_id}é{pos} \x0b\n" for pos in range(doc_id))
        for doc_id in range(60)
    ]
    rows = [
        (doc_id, text, "rare" if doc_id % 10 == 0 else None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[7], (99, None, None), (None, "x", None)]
    docs_df = with_clashing_columns(make_docs_with_source(spark, rows))
    mix = plan_mix(docs_df, {"rare": 1, None: 4}, block_words=25, n_shards=3)
    expected = {}
    for segment in sorted(mix.segments.collect(), key=lambda segment: segment.offset):
        lines = (
            texts[segment.doc_id]
            .lstrip()
            .split("\n")[segment.first_word :][: segment.n_words]
        )
        passage = (segment.doc_id, "\n".join([*lines, ""]))
        expected.setdefault((segment.shard, segment.position), []).append(passage)
    blocks = mix.blocks(docs_df).collect()
    assert {block[:2]: list(map(tuple, block.passages)) for block in blocks} == expected
    assert mix.blocks(docs_df.limit(0)).isEmpty()


def test_handles_edge_case_rows(spark):
    long_text = "w " * 200_000
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (2, None, "b"),
        (3, "", None),
        (None, "x", "a"),
    ]
    docs_df = with_clashing_columns(
        make_docs_with_source(spark, [*rows, (4, "x y", "c")])
    )
    mix = queries.plan_standard_mix(docs_df)
    assert_rows_equal(
        mix.taken().select("doc_id", "taken"), [(1, 199_996), (2, 0), (3, 0), (4, 6)]
    )
    expected_df = make_docs_with_source(spark, [rows[0], *[(4, "x y", "c")] * 3])
    assert_rows_equal(mix.whole_documents(docs_df), with_clashing_columns(expected_df))
    assert queries.plan_standard_mix(docs_df.limit(0)).taken().isEmpty()


def test_list_sources_sorts_by_code_point_and_enforces_limit(spark, monkeypatch):
    docs_df = make_docs_with_source(
        spark, ((1, "", source) for source in [None, "😀", "～", "a", "B", "a"])
    )
    assert list_sources(docs_df) == ["B", "a", "～", "😀", None]
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="at most 4 sources"):
        list_sources(docs_df)


def test_source_mix_preserves_total_word_count(spark, small_dir):
    result_df = queries.source_mix(spark, small_dir)
    source_totals = collect_rows(
        result_df.groupBy("source", "target", "source_size").sum("taken", "size")
    )
    assert all(
        abs(target - taken) <= 0.5 and size == size_sum
        for _, target, size, taken, size_sum in source_totals
    )
    assert sum(row[1] for row in source_totals) == pytest.approx(
        sum(row[2] for row in source_totals)
    )
