"""Approximate queries match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col

from ledgersift.operators import estimates
from ledgersift.queries import estimates as queries
from ledgersift.queries.sql_parts import DATED_FACTS
from ledgersift.sources.tables import TableReader
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_to_exact_customer_counts(result_df, data_dir) -> None:
    statement = f"SELECT full_date, list(customer_id) FROM {DATED_FACTS} WHERE customer_id NOTNULL"
    ids_by_day = dict(
        connect_duckdb(data_dir).sql(f"{statement} GROUP BY 1").fetchall()
    )
    rows = collect_rows(result_df)
    assert sorted(row[0] for row in rows) == sorted(ids_by_day)
    for day, total_txn, *approx_counts in rows:
        assert total_txn == len(ids_by_day[day])
        for estimate, n_days in zip(approx_counts, (1, 30)):
            window_ids = (
                ids_by_day[txn_day]
                for txn_day in ids_by_day
                if 0 <= (day - txn_day).days < n_days
            )
            exact = len(set().union(*window_ids))
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_customer_estimates_are_within_five_percent(spark, folder):
    assert_close_to_exact_customer_counts(
        queries.approx_active_customers(spark, folder), folder
    )


def test_sketches_from_separate_loads_are_mergeable(spark, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    is_deposit = (col("amount") > 0).eqNullSafe(True)
    deposit_sketches, other_sketches = (
        estimates.daily_customer_sketches(tables.facts.where(predicate), tables.dates)
        for predicate in (is_deposit, ~is_deposit)
    )
    combined_df = estimates.active_customers(deposit_sketches.union(other_sketches))
    assert_close_to_exact_customer_counts(combined_df, awkward_dir)


def test_quantiles_are_within_rank_error_bound(spark, folder):
    statement = """
        SELECT risk_segment, list(amount ORDER BY amount) FROM fact_transactions
        JOIN dim_customers USING (customer_id) WHERE isfinite(amount) GROUP BY 1
    """
    amounts_by_segment = dict(connect_duckdb(folder).sql(statement).fetchall())
    rows = collect_rows(queries.approx_amount_quantiles(spark, folder))
    assert len(rows) == 4 * len(amounts_by_segment)
    for segment, per_mille, n_values, amount in rows:
        amounts = amounts_by_segment[segment]
        tolerance = 0.0005 * n_values + 1
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert n_values == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_values * per_mille / 1000 <= max_rank + tolerance
        )


def test_audit_sample_covers_every_stratum_uniformly(spark, folder):
    statement = """
        SELECT (risk_segment, amount > 10000),
            list((transaction_id, amount) ORDER BY transaction_id)
        FROM (
            FROM fact_transactions
            QUALIFY count(transaction_id) OVER (PARTITION BY transaction_id) = 1
        )
        JOIN dim_customers USING (customer_id) WHERE isfinite(amount) GROUP BY 1
    """
    strata = dict(connect_duckdb(folder).sql(statement).fetchall())
    positions = defaultdict(list)
    for transaction_id, amount, *stratum, size in collect_rows(
        queries.audit_sample(spark, folder)
    ):
        eligible = strata[tuple(stratum)]
        assert size == len(eligible)
        positions[tuple(stratum)].append(eligible.index((transaction_id, amount)))
    for stratum, eligible in strata.items():
        sampled_positions = positions[stratum]
        assert (
            len(sampled_positions)
            == len(set(sampled_positions))
            == min(100, len(eligible))
        )
        assert (
            len(sampled_positions) < 100
            or 0.35 < mean(sampled_positions) / len(eligible) < 0.65
        )


def test_audit_sample_depends_on_seed_not_row_order(spark, awkward_dir):
    def collect_sample(facts, seed):
        return collect_rows(
            estimates.audit_sample(facts, tables.customers, per_stratum=5, seed=seed)
        )

    tables = TableReader(spark, awkward_dir)
    baseline = collect_sample(tables.facts, seed=1)
    assert_rows_equal(collect_sample(tables.facts.repartition(5), seed=1), baseline)
    assert set(collect_sample(tables.facts, seed=2)) != set(baseline)
