"""Boundary tests for the monitoring and investigation rules."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from datetime import date, datetime

import pytest

from ledgersift.operators import investigations, monitoring
from ledgersift.operators.changes import feed_health
from ledgersift.operators.names import similar_customer_names
from ledgersift.operators.rule_mining import mine_fraud_rules
from ledgersift.operators.tracing import trace_fraud_funds
from ledgersift.runtime import create_small_dataframe
from ledgersift.schema import CUSTOMER_RECORDS, FEED
from tests import build
from tests.build import day, fact
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def dates(spark):
    return build.dimensions(spark).dates


def make_transactions(spark, *days_and_amounts):
    return build.facts(
        spark,
        *(fact(on=txn_day, amount=amount) for txn_day, amount in days_and_amounts),
    )


def test_deposits_must_exceed_threshold_by_at_least_one_cent(spark, dates):
    at_threshold = [(0, 9999.7), (0, 0.1), (0, 0.2)]
    facts_df = make_transactions(
        spark, *at_threshold, (1, 10000), (1, 0.01), (1, -5), (1, 20000)
    )
    assert_rows_equal(
        monitoring.daily_threshold_alerts(facts_df, dates),
        [(1, day(1), 2, 1, 10000.01)],
    )


def test_structuring_looks_back_six_days(spark, dates):
    facts_df = make_transactions(
        spark, (0, 9000), (3, 10000), (5, 8999.99), (6, 9500), (10, 9500)
    )
    assert_rows_equal(
        monitoring.structuring_alerts(facts_df, dates),
        [(1, day(6), day(0), 3, 28500.0)],
    )


def test_velocity_baseline_excludes_activity_older_than_thirty_days(spark, dates):
    facts_df = make_transactions(spark, *[(0, 1)] * 30, *[(30, 1)] * 5, *[(31, 1)] * 5)
    assert_rows_equal(
        monitoring.velocity_spikes(facts_df, dates),
        [(1, day(0), 30, 0), (1, day(31), 5, 5)],
    )


def test_pass_through_compares_ninety_percent_outflow_in_exact_cents(spark, dates):
    facts_df = make_transactions(
        spark, (0, 10000.7), (2, -9000.63), (10, 20000), (12, -17999.99), (13, -5000)
    )
    assert_rows_equal(
        monitoring.pass_through_accounts(facts_df, dates),
        [(10, day(0), 10000.7, 9000.63)],
    )


def test_account_becomes_dormant_at_180_inactive_days(spark, dates):
    facts_df = make_transactions(spark, (0, 1), (179, 1), (359, -2))
    reactivations_df = monitoring.dormant_account_reactivation(facts_df, dates)
    assert_rows_equal(reactivations_df, [(10, day(359), day(179), 180, 1, 2.0)])


def test_balance_limit_breach_is_reported_on_its_first_day(spark, dates):
    facts_df = make_transactions(
        spark, (0, 100), (1, 0.01), (2, 5), (3, -50), (3, 500), (3, -500), (4, 60)
    )
    breaches_df = monitoring.balance_limit_breaches(
        facts_df, build.dimensions(spark).accounts, dates
    )
    assert_rows_equal(
        breaches_df, [(10, day(1), 100.01, 100.0), (10, day(4), 115.01, 100.0)]
    )


def test_eight_day_gap_starts_new_fraud_episode(spark, dates):
    facts_df = build.facts(
        spark, *(fact(on=txn_day, fraud=True) for txn_day in (0, 7, 15))
    )
    expected = [(1, day(0), day(7), 2, 1, 2.0), (1, day(15), day(15), 1, 1, 1.0)]
    assert_rows_equal(investigations.fraud_episodes(facts_df, dates), expected)


def test_lookback_matches_each_fact_to_next_fraud_once(spark, dates):
    fraud_rows = [fact(on=txn_day, fraud=True) for txn_day in (40, 40, 45)]
    unflagged_rows = [
        fact(txn_day, on=txn_day, fraud=None) for txn_day in (9, 10, 40, 41, 46)
    ]
    facts_df = build.facts(spark, *fraud_rows, *unflagged_rows)
    lookback_df = investigations.fraud_lookback(facts_df, dates).select(
        "transaction_id", "days_before"
    )
    assert_rows_equal(lookback_df, [(10, 30), (40, 0), (41, 4)])


def test_statement_carries_balance_forward_for_inactive_month(spark, dates):
    facts_df = make_transactions(
        spark, (0, 100.1), (1, -0.2), (70, -50), (71, float("nan"))
    )
    assert_rows_equal(
        investigations.account_statements(facts_df, dates),
        [
            (10, date(2024, 1, 1), 2, 0.0, 100.1, 0.2, 99.9),
            (10, date(2024, 2, 1), 0, 99.9, 0.0, 0.0, 99.9),
            (10, date(2024, 3, 1), 1, 99.9, 0.0, 50.0, 49.9),
        ],
    )


def test_review_is_overdue_the_day_after_segment_review_cycle_ends(spark, dates):
    reviewed_at = datetime(2023, 1, 2, 23)
    records = [
        (1, 1, None, None, " high", reviewed_at),
        (2, 2, None, None, "LOW", reviewed_at),
    ]
    facts_df = build.facts(spark, fact(on=1), fact(on=2), fact(on=2, customer=2))
    overdue_df = investigations.overdue_reviews(
        facts_df, build.table(spark, CUSTOMER_RECORDS, records), dates
    )
    assert_rows_equal(
        overdue_df, [(1, " high", reviewed_at.date(), day(1), day(2), 1, 1.0)]
    )


def test_overdue_period_closed_by_late_review_is_still_reported(spark, dates):
    review_times = [
        datetime(2023, 1, 2),
        datetime(2024, 1, 11, 15),
        datetime(2025, 2, 1),
    ]
    records = [
        (i, 1, None, None, "HIGH", reviewed_at)
        for i, reviewed_at in enumerate(review_times)
    ]
    facts_df = make_transactions(spark, (1, 1), (2, 2), (9, -4), (10, 8))
    overdue_df = investigations.overdue_reviews(
        facts_df, build.table(spark, CUSTOMER_RECORDS, records), dates
    )
    assert_rows_equal(
        overdue_df, [(1, "HIGH", date(2023, 1, 2), day(1), day(9), 2, 6.0)]
    )


def test_rule_precision_does_not_count_fraud_as_predicting_itself(spark, dates):
    high_value_rows = [fact(on=txn_day, amount=20000.0) for txn_day in (9, 10)]
    facts_df = build.facts(
        spark, *high_value_rows, fact(on=40, amount=20000.0, fraud=True), fact(on=41)
    )
    expected = [("high_value", 3, 1, 1, 1 / 3), ("any_activity", 4, 1, 1, 1 / 4)]
    assert_rows_equal(monitoring.rule_precision(facts_df, dates), expected)


def test_cases_are_queued_by_month_and_number_of_alerts(spark, dates):
    multi_alert_rows = [
        fact(customer=2, amount=20000.0, fraud=True),
        *[fact(customer=2, on=1, amount=6e3)] * 2,
    ]
    other_rows = [
        fact(fraud=True),
        fact(fraud=True),
        fact(on=31, amount=2e4),
        fact(9, 99, fraud=True),
    ]
    customers_df = build.dimensions(spark).customers
    alerts_df = monitoring.rule_alerts(
        build.facts(spark, *multi_alert_rows, *other_rows), customers_df, dates
    )
    assert_rows_equal(
        monitoring.case_queue(alerts_df),
        [
            (2, day(0), "HIGH", 3, "fraud,high_value,split", 1),
            (1, day(0), "LOW", 1, "fraud", 2),
            (1, day(31), "LOW", 1, "high_value", 1),
        ],
    )


def test_feed_health_counts_each_issue_once_per_message(spark):
    def make_message(message_id, operation, txn_id, booked_day):
        booked_at = booked_day and datetime(2025, 1, booked_day)
        return (message_id, operation, *fact(txn_id), booked_at, datetime(2025, 1, 3))

    late = make_message(1, "INSERT", 1, 1)
    on_time = make_message(2, "INSERT", 2, 2)
    other_messages = [
        make_message(3, "INSERT", None, None),
        make_message(4, "UPDATE", 1, 1),
    ]
    feed_df = build.table(spark, FEED, [late, late, late, on_time, *other_messages])
    assert_rows_equal(feed_health(feed_df), [(date(2025, 1, 3), 4, 2, 1, 1, 1)])


def test_first_digit_alerts_use_first_significant_digit_of_small_amounts(spark):
    rows = [
        fact(customer=i, amount=amount)
        for i, amount in enumerate([7.0, 0.07, -7e-5, 0.0])
    ]
    alerts = collect_rows(monitoring.first_digit_alerts(build.facts(spark, *rows * 50)))
    assert_rows_equal(alerts, [(i, *alerts[0][1:]) for i in range(3)])


def test_mined_rule_must_outperform_all_its_subrules(spark):
    foreign_account_rows = [fact(account=99, fraud=i < 10) for i in range(200)]
    outflow_rows = [
        fact(account=99, on=txn_day, amount=-1.0, fraud=True) for txn_day in (0, 5)
    ] * 10
    rules_df = mine_fraud_rules(
        build.facts(spark, *foreign_account_rows, *outflow_rows),
        build.dimensions(spark),
    )
    weekend_rule = (None, None, None, True, None, None, None, 10, 10, 220 / 30)
    assert_rows_equal(
        rules_df,
        [weekend_rule, (None, None, None, None, None, True, None, 20, 20, 220 / 30)],
    )


def trace_funds_fifo(rows: list[tuple]) -> list[tuple]:
    traced, queues = [], defaultdict(deque)
    for txn_day, txn_id, account_id, cents, is_fraud in sorted(rows):
        queue = queues[account_id]
        if cents > 0:
            queue.append([cents, txn_id, txn_day, is_fraud])
        while cents < 0 and queue:
            remaining, deposit_id, deposit_day, is_traced = queue[0]
            allocated = min(remaining, -cents)
            traced += [
                (
                    account_id,
                    deposit_id,
                    txn_id,
                    1,
                    txn_day - deposit_day,
                    allocated / 100,
                )
            ] * is_traced
            cents, queue[0][0] = cents + allocated, remaining - allocated
            if allocated == remaining:
                queue.popleft()
    unspent = [
        (account_id, *deposit)
        for account_id, queue in queues.items()
        for deposit in queue
        if deposit[-1]
    ]
    return traced + [
        (account_id, txn_id, None, None, None, remaining / 100)
        for account_id, remaining, txn_id, *_ in unspent
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_tracing_matches_fifo_reference_on_skewed_accounts(spark, dates):
    rng = random.Random(1)
    rows = [
        (
            rng.randrange(60),
            i,
            rng.choice([0, i % 30]),
            rng.randint(-9, 9) * 10,
            i % 3 == 0,
        )
        for i in range(900)
    ]
    fact_rows = [
        fact(txn_id, 1, account_id, txn_day, cents / 100, is_fraud)
        for txn_day, txn_id, account_id, cents, is_fraud in rows
    ]
    ignored_rows = [
        fact(None, fraud=True),
        *[fact(999, fraud=True)] * 2,
        fact(998, 1, None, fraud=True),
    ]
    traced_df = trace_fraud_funds(build.facts(spark, *fact_rows, *ignored_rows), dates)
    assert_rows_equal(traced_df, trace_funds_fifo(rows))


def test_first_digit_alerts_flag_only_deviations_from_benfords_law(spark):
    benford_rows = [fact(customer=1, amount=1.1**i) for i in range(300)]
    manipulated_rows = [fact(customer=2, amount=-9000.0 - i) for i in range(50)]
    small_sample_rows = [fact(customer=3, amount=9000.0)] * 49
    alerts_df = monitoring.first_digit_alerts(
        build.facts(spark, *benford_rows, *manipulated_rows, *small_sample_rows)
    )
    assert_rows_equal(alerts_df.select("customer_id", "total_txn"), [(2, 50)])


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("block_letters", [2, 3, 4, 128])
def test_similar_names_match_brute_force_comparison(spark, monkeypatch, block_letters):
    monkeypatch.setattr("ledgersift.operators.names._BLOCK_LETTERS", block_letters)
    rng = random.Random(1)
    names = ["".join(rng.choices("aAaé -", k=rng.randrange(9, 16))) for _ in range(250)]
    names += ["z" * 30 + name[:6] for name in names[:40]]
    normalized = {
        i: "".join(filter(str.isalpha, name.lower())) for i, name in enumerate(names)
    }
    normalized = {i: text for i, text in normalized.items() if len(text) >= 8}
    matches_by_id = {
        i: [j for j in normalized if j != i and edit_distance(text, normalized[j]) <= 1]
        for i, text in normalized.items()
    }
    customers_df = create_small_dataframe(
        spark, list(enumerate(names)), "customer_id bigint, name string"
    )
    expected = [
        (i, len(matches), min(matches))
        for i, matches in matches_by_id.items()
        if matches
    ]
    assert_rows_equal(similar_customer_names(customers_df), expected)
