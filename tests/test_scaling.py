"""Tests that skew-resistant operators match their standard equivalents."""

from __future__ import annotations

import random
import re
import statistics
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, spark_partition_id

from ledgersift.operators import graphs, star
from ledgersift.operators.graphs import connected_components, nearest_sources
from ledgersift.operators.keys import (
    _find_duplicate_keys,
    deduplicate_and_flag_conflicts,
    count_quality_failures,
)
from ledgersift.operators.monitoring import duplicate_payments, rule_precision
from ledgersift.operators.ordering import SortedGroups, with_lower_median
from ledgersift.operators.pruning import prune_by_key_range, filter_by_keys
from ledgersift.operators.skew import lookup
from ledgersift.plans.layers import build_silver
from ledgersift.runtime import create_small_dataframe
from ledgersift.sources.tables import TableReader
from tests import build
from tests.build import day
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return a skewed DataFrame where key 0 and the null key each hold about a third of the rows."""
    rng = random.Random(1)
    rows = [
        (i, rng.choice([0, None, i // 40]), rng.randrange(300)) for i in range(3000)
    ]
    return create_small_dataframe(spark, rows, "no bigint, key bigint, value bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how, match_nulls):
    lookup_rows = [(key, str(key)) for key in [None, *range(50)]]
    lookup_df = create_small_dataframe(spark, lookup_rows, "key bigint, text string")
    right_df = lookup_df.withColumnRenamed("key", "other")
    join_condition = expr("key <=> other" if match_nulls else "key = other")
    expected = skewed.join(right_df, join_condition, how).drop("other")
    assert_rows_equal(
        lookup(skewed, lookup_df, "key", how, match_nulls=match_nulls), expected
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    joined_df = lookup(skewed, spark.range(100).toDF("key"), "key", "left")
    assert (
        max(n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count()))
        < 3000 / 8
    )


def test_lookup_preserves_existing_salt_column(spark, skewed):
    df = skewed.withColumnRenamed("value", "_salt")
    assert_rows_equal(lookup(df, spark.range(100).toDF("key"), "key", "left"), df)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("whole_star", [False, True])
def test_salted_join_allows_filter_pushdown_and_column_pruning(
    spark, sample_dir, configure, capsys, whole_star
):
    configure({"spark.sql.shuffle.partitions": "200"})
    tables = TableReader(spark, sample_dir)
    if whole_star:
        enriched_df = star.enrich_facts(tables.facts, tables.dimensions)
    else:
        enriched_df = star.join_customers(tables.facts, tables.customers)
    enriched_df.where("date_key = 20240105").select("name").explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters, read_schema = re.search(
        r"fact_transactions.*\n(.*)\n(.*)", plan
    ).groups()
    assert "_salt" in plan
    assert "EqualTo(date_key,20240105)" in pushed_filters
    assert "amount" not in read_schema and "is_fraud" not in read_schema
    assert ("account_id" in read_schema) == whole_star


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("sql_type", "key_no"), [("date", day), ("bigint", lambda i: i << 30)]
)
def test_outlier_keys_do_not_cause_full_history_scan(spark, sql_type, key_no):
    def make_keys(*indices):
        return create_small_dataframe(
            spark, [(None,), *((key_no(i),) for i in indices)], f"key {sql_type}"
        )

    history_df = make_keys(*range(1000))
    batch_df = make_keys(-40_000, 3, 998, 999, 40_000)
    assert_rows_equal(prune_by_key_range(history_df, batch_df), make_keys(3, 998, 999))
    assert_rows_equal(
        filter_by_keys(history_df, make_keys(*range(0, 1000, 7))),
        make_keys(*range(0, 1000, 7)),
    )
    assert_rows_equal(filter_by_keys(history_df, batch_df.limit(0)), [])


def test_sliced_windows_match_native_window_functions(skewed):
    value = col("value")
    window = Window.partitionBy("key").orderBy("no")
    groups = SortedGroups.in_slices(skewed, ["key"], ["no"])
    assert len(groups.rows.inputFiles()) > 1
    assert_rows_equal(
        groups.with_running_total("a", value)
        .with_previous("b", value)
        .with_next("c", value)
        .rows,
        skewed.select(
            "*", *(window_fn(value).over(window) for window_fn in (F.sum, lag, lead))
        ),
    )


def test_lower_median_is_exact_for_hot_and_regular_keys(skewed):
    rows = collect_rows(skewed.dropna())
    values_by_key = defaultdict(list)
    for _, key, value in rows:
        values_by_key[key].append(value)
    stats_by_key = {
        key: (len(values), statistics.median_low(values))
        for key, values in values_by_key.items()
    }
    result = with_lower_median(skewed.dropna(), "key", col("value"))
    assert_rows_equal(result, [(*row, *stats_by_key[row[1]]) for row in rows])


def test_connected_components_handles_long_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [*pairwise(chain), *((50, leaf) for leaf in range(-5, 50)), (999, 999)]
    expected = [
        *((node, 100) for node in chain),
        *((node, -5) for node in range(-5, 51)),
    ]
    assert_rows_equal(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )


def find_nearest_sources_by_relaxation(edges, sources) -> list[tuple]:
    best_by_node = {node: (0, node) for node in sources}
    while True:
        best_by_hub = {}
        for node, hub in edges:
            if node in best_by_node:
                best_by_hub[hub] = min(
                    best_by_hub.get(hub, best_by_node[node]), best_by_node[node]
                )
        previous = dict(best_by_node)
        for node, hub in edges:
            if hub in best_by_hub:
                candidate = (best_by_hub[hub][0] + 1, best_by_hub[hub][1])
                best_by_node[node] = min(best_by_node.get(node, candidate), candidate)
        if best_by_node == previous:
            return [
                (node, *distance_and_source)
                for node, distance_and_source in best_by_node.items()
            ]


@pytest.mark.parametrize("chain_length", [7, 150])
def test_nearest_sources_matches_brute_force_in_few_iterations(spark, chain_length):
    rng, chain_offset = random.Random(2), 2**60
    edges = {(rng.randrange(60), rng.randrange(50)) for _ in range(130)}
    edges |= {
        (chain_offset + i + step, 100 + i)
        for i in range(1, chain_length)
        for step in (0, 1)
    }
    for cycle_offset in (2000, 3000):
        edges |= {
            (cycle_offset + (i + step) % 11, cycle_offset + i)
            for i in range(11)
            for step in (0, 1)
        }
    sources = [3, 4, 1000, 2000, 2004, chain_offset + 1]
    with patch.object(graphs, "_relax", wraps=graphs._relax) as relax_spy:
        result = nearest_sources(
            create_small_dataframe(spark, list(edges), "node bigint, hub bigint"),
            create_small_dataframe(spark, [(node,) for node in sources], "node bigint"),
        )
    assert_rows_equal(result, find_nearest_sources_by_relaxation(edges, sources))
    assert relax_spy.call_count <= 15


def test_quality_gate_and_rule_precision_limit_fact_table_scans(
    spark, sample_dir, capsys
):
    tables = TableReader(spark, sample_dir)
    failure_counts_df = count_quality_failures(tables.facts, tables.dimensions)
    for df, expected_scans in (
        (failure_counts_df, 2),
        (rule_precision(tables.facts, tables.dates), 1),
    ):
        df.explain("formatted")
        assert capsys.readouterr().out.count("fact_transactions") == expected_scans


@pytest.fixture
def long_history(spark, configure):
    """Set two shuffle partitions and return a million synthetic payments, each recorded under two IDs."""
    configure({"spark.sql.shuffle.partitions": "2"})
    return spark.range(2_000_000).selectExpr(
        "id AS transaction_id",
        "id DIV 20 AS customer_id",
        "id DIV 20 AS account_id",
        "20240101 + id % 10 AS date_key",
        "5D AS amount",
    )


def count_rows_per_partition(df) -> list[int]:
    return [n for _, n in collect_rows(df.groupBy(spark_partition_id()).count())]


def test_duplicate_payments_limits_partition_size_on_large_input(long_history):
    partition_sizes = count_rows_per_partition(
        duplicate_payments(long_history).where("last_id = first_id + 10")
    )
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 300_000


def test_deduplication_limits_partition_size_on_large_input(long_history):
    deduplicated_df = deduplicate_and_flag_conflicts(long_history, "transaction_id")
    partition_sizes = count_rows_per_partition(
        deduplicated_df.where("n_copies = 1 AND NOT has_conflict")
    )
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 600_000


def test_find_duplicate_keys_limits_partition_size_with_hot_key(long_history):
    ids_df = long_history.selectExpr("least(transaction_id DIV 2, 800000) AS id")
    duplicates_df = _find_duplicate_keys(ids_df, "id").where(
        "n_rows = if(id = 800000, 400000, 2)"
    )
    partition_sizes = count_rows_per_partition(duplicates_df)
    assert sum(partition_sizes) == 800_001
    assert max(partition_sizes) < 300_000


def test_silver_and_quarantine_use_concurrent_writers_to_avoid_sort(spark, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_limit = spark.conf.get(conf_key)
    original_write = DataFrameWriter.parquet
    recorded_limits = []

    def record_limit_and_write(writer, path):
        recorded_limits.append(int(spark.conf.get(conf_key)))
        original_write(writer, path)

    facts_df = build.facts(spark, *map(build.fact, (1, 2, 1, 3)))
    with patch.object(DataFrameWriter, "parquet", record_limit_and_write):
        silver = build_silver(facts_df, build.dimensions(spark), str(tmp_path))
    assert recorded_limits == [3]
    assert spark.conf.get(conf_key) == original_limit
    assert_rows_equal(silver.kept(), map(build.fact, (2, 3)))
    assert_rows_equal(silver.set_aside(), [(*build.fact(1), "repeated_id")] * 2)
