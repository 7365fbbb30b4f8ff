"""First-in, first-out (FIFO) tracing of fraudulent deposits to withdrawals.

Each deposit is an interval of its account's cumulative deposited amount. Under FIFO, withdrawals
form consecutive intervals from the start of the same range, and the amount a withdrawal takes from
a deposit is their overlap. Both kinds of interval come from running totals, so no account is
processed row by row, and hot accounts can be sorted in slices.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, least, lit, struct, when

from ledgersift.functions import amounts
from ledgersift.operators.keys import with_key_violations
from ledgersift.operators.ordering import SortedGroups
from ledgersift.operators.skew import HotKeys, lookup, transform_with_skew_split
from ledgersift.operators.star import with_full_date
from ledgersift.runtime import materialize, materialize_for_join
from ledgersift.schema import REASONS

Grouping = Callable[..., SortedGroups]


def trace_fraud_funds(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the amount each withdrawal took from each fraudulent deposit.

    A deposit's remaining balance is reported in a row with a null ``withdrawal_id``.

    Only facts with a unique id, an account, a date and a finite amount are included, ordered by
    date and id. Accounts start at zero, and any amount withdrawn beyond the balance is ignored.
    Sums are exact to the cent; an amount of 10**28 or more overflows and is treated as infinite.
    """
    decimal_amount = amounts.to_cents("amount").try_cast("decimal(30, 2)")
    unique_facts = with_key_violations(facts, "transaction_id").where(
        col(REASONS).isNull()
    )
    fraud_accounts = (
        facts.where("is_fraud AND amount > 0").select("account_id").distinct()
    )
    hot_keys = HotKeys(facts, "account_id")
    transactions = materialize(
        lookup(
            with_full_date(unique_facts, dates),
            materialize_for_join(fraud_accounts),
            "account_id",
            "left_semi",
            hot=hot_keys,
        )
        .withColumn("amount", decimal_amount)
        .where("amount != 0")
        .select(
            "account_id",
            "transaction_id",
            "customer_id",
            "full_date",
            "amount",
            "is_fraud",
        )
    )
    return transform_with_skew_split(
        transactions,
        HotKeys(transactions, "account_id"),
        ordinary=partial(_match_overlapping_intervals, grouped=SortedGroups.whole),
        busy=partial(_match_overlapping_intervals, grouped=SortedGroups.in_slices),
    )


def _match_overlapping_intervals(moves: DataFrame, grouped: Grouping) -> DataFrame:
    """Match fraudulent deposits to withdrawals by interval overlap.

    A running max finds every pair: at the point where an overlap begins, its two intervals are the
    most recently started deposit and withdrawal.
    """
    interval = struct("start", "end", "transaction_id", "customer_id", "full_date")
    is_deposit = col("is_deposit")
    candidate_pairs = (
        grouped(
            _build_fund_intervals(moves, grouped),
            ["account_id"],
            ["start", "is_deposit"],
        )
        .with_running_max("deposit", when(is_deposit, interval))
        .with_running_max("taker", when(~is_deposit, interval))
        .rows.dropna(subset=["deposit", "taker"])
    )
    overlap = least("deposit.end", "taker.end") - col("start")
    return candidate_pairs.where(overlap > 0).select(
        "account_id",
        col("deposit.transaction_id").alias("deposit_id"),
        col("taker.transaction_id").alias("withdrawal_id"),
        col("taker.customer_id").alias("withdrawn_by"),
        datediff("taker.full_date", "deposit.full_date").alias("days_held"),
        overlap.cast("double").alias("traced_amount"),
    )


def _build_fund_intervals(moves: DataFrame, grouped: Grouping) -> DataFrame:
    """Compute the cumulative ``start`` and ``end`` of each withdrawal and fraudulent deposit.

    One extra open-ended interval per account, with no id, represents funds never withdrawn.
    """
    amount = col("amount")
    is_deposit = col("amount") > 0
    # The cumulative shortfall is the running max of total withdrawals in excess of total deposits.
    total_withdrawn = col("asked") - col("shortfall")
    running_totals = materialize(
        grouped(moves, ["account_id"], ["full_date", "transaction_id"])
        .with_running_total("paid_in", _clip_at_zero(amount))
        .with_running_total("asked", _clip_at_zero(-amount))
        .with_running_max("shortfall", _clip_at_zero(col("asked") - col("paid_in")))
        .with_previous("taken_before", total_withdrawn)
        .rows
    )
    start = when(is_deposit, col("paid_in") - amount).otherwise(
        _clip_at_zero("taken_before")
    )
    end = when(is_deposit, col("paid_in")).otherwise(total_withdrawn)
    intervals = (
        running_totals.where(col("is_fraud") | ~is_deposit)
        .withColumns({"is_deposit": is_deposit, "start": start, "end": end})
        .where("start < end")
        .select(*moves.columns, "is_deposit", "start", "end")
    )
    remainder_intervals = running_totals.groupBy("account_id").agg(
        F.max(total_withdrawn).alias("start"), lit(False).alias("is_deposit")
    )
    return intervals.unionByName(remainder_intervals, allowMissingColumns=True)


def _clip_at_zero(value: Column | str) -> Column:
    return greatest(value, lit(0))
