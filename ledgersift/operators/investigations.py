"""Investigation reports on customers and the activity surrounding fraudulent transactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    months_between,
    sequence,
    when,
)

from ledgersift.functions import amounts
from ledgersift.functions.columns import named, sums
from ledgersift.functions.dates import month_start
from ledgersift.functions.values import normalize_label
from ledgersift.operators.changes import join_records_as_of
from ledgersift.operators.reports import fraud_transactions
from ledgersift.operators.skew import lookup
from ledgersift.operators.star import join_dates, with_full_date
from ledgersift.schema import Dimensions

_CUSTOMER_DAY_KEY = ["customer_id", "full_date"]

# Months between customer reviews, by risk segment. Unknown segments use the shortest cycle.
REVIEW_CYCLES = {"LOW": 36, "MEDIUM": 24, "HIGH": 12}


def customer_risk_profile(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Summarize accounts, activity, cash flow and fraud per customer, including inactive ones."""
    activity = (
        join_dates(facts, dimensions.dates.select("date_key", "full_date"), "left")
        .groupBy("customer_id")
        .agg(
            amounts.total_txn(),
            amounts.fraud_txn(),
            amounts.high_value_txn(),
            amounts.money_in(),
            amounts.money_out(),
            count_distinct("full_date").alias("active_days"),
            F.min("full_date").alias("first_day"),
            F.max("full_date").alias("last_day"),
        )
    )
    account_counts = dimensions.accounts.groupBy("customer_id").agg(
        count("*").alias("n_accounts")
    )
    return (
        dimensions.customers.select("customer_id", "kyc_status", "risk_segment")
        .join(account_counts, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .fillna(0)
    )


def unverified_customer_activity(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize activity for customers whose KYC status is null or not ``VERIFIED``."""
    unverified = customers.where(
        ~normalize_label(col("kyc_status")).eqNullSafe("VERIFIED")
    )
    activity = facts.groupBy("customer_id").agg(
        amounts.total_txn(),
        amounts.fraud_txn(),
        amounts.high_value_txn(),
        amounts.turnover(),
    )
    return unverified.select("customer_id", "kyc_status").join(activity, "customer_id")


def overdue_reviews(
    facts: DataFrame,
    records: DataFrame,
    dates: DataFrame,
    cycles: Mapping[str, int] = REVIEW_CYCLES,
) -> DataFrame:
    """Summarize, per customer review, the transactions made after the next review was due.

    Each day uses the record in effect on that day, so a late review ends an overdue period
    without removing it from the report.
    """
    months_by_segment = map_from_arrays(lit(list(cycles)), lit(list(cycles.values())))
    cycle_months = months_by_segment[normalize_label(col("risk_segment"))]
    reviewed_on = col("effective_at").cast("date")
    due_on = add_months(reviewed_on, coalesce(cycle_months, lit(min(cycles.values()))))
    daily = with_full_date(facts, dates).groupBy(*_CUSTOMER_DAY_KEY)
    return (
        join_records_as_of(daily.agg(amounts.total_txn(), amounts.turnover()), records)
        .withColumns({"reviewed_on": reviewed_on, "due_on": due_on})
        .where(col("full_date") > col("due_on"))
        .groupBy("customer_id", "risk_segment", "reviewed_on", "due_on")
        .agg(F.max("full_date").alias("last_day"), *sums("total_txn", "turnover"))
    )


def account_statements(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute monthly inflows, outflows and a running balance from zero for each account.

    Includes every month from an account's first transaction to its last, even with no activity.
    """
    month_window = Window.partitionBy("account_id").orderBy("month_start")
    months_to_next = months_between(
        lead("month_start").over(month_window), "month_start"
    ).cast("int")
    is_inactive = col("months_later") > 0
    metric_cols = ("total_txn", "money_in", "money_out")
    monthly = (
        with_full_date(
            facts.where(col("account_id").isNotNull() & amounts.is_finite()), dates
        )
        .groupBy("account_id", month_start())
        .agg(amounts.total_txn(), amounts.money_in(), amounts.money_out())
        .withColumn("n_quiet", coalesce(months_to_next - 1, lit(0)))
        .withColumn("months_later", explode(sequence(lit(0), "n_quiet")))
        .withColumn("month_start", add_months("month_start", "months_later"))
        .withColumns(
            {name: when(is_inactive, 0).otherwise(col(name)) for name in metric_cols}
        )
    )
    net_flow = col("money_in") - col("money_out")
    balances = monthly.withColumn(
        "closing_balance", amounts.to_cents(F.sum(net_flow).over(month_window))
    )
    return balances.select(
        "account_id",
        "month_start",
        "total_txn",
        lag("closing_balance", 1, 0.0).over(month_window).alias("opening_balance"),
        *(amounts.to_cents(name).alias(name) for name in ("money_in", "money_out")),
        "closing_balance",
    )


def _dated_frauds(facts: DataFrame, dates: DataFrame) -> DataFrame:
    return with_full_date(
        fraud_transactions(facts).where(col("customer_id").isNotNull()), dates
    )


def _fraud_days(frauds: DataFrame) -> DataFrame:
    """Return each customer's distinct fraud dates, with the gap in days since the previous one."""
    previous_date = lag("full_date").over(
        Window.partitionBy("customer_id").orderBy("full_date")
    )
    fraud_days = frauds.select(*_CUSTOMER_DAY_KEY).distinct()
    return fraud_days.withColumn("gap", datediff("full_date", previous_date))


def fraud_episodes(
    facts: DataFrame, dates: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Sessionize each customer's frauds into episodes, splitting at gaps over ``max_gap_days``."""
    frauds = _dated_frauds(facts, dates)
    is_episode_start = col("gap").isNull() | (col("gap") > max_gap_days)
    date_window = Window.partitionBy("customer_id").orderBy("full_date")
    episode_by_day = _fraud_days(frauds).select(
        *_CUSTOMER_DAY_KEY,
        F.max(when(is_episode_start, col("full_date")))
        .over(date_window)
        .alias("first_day"),
    )
    daily = frauds.groupBy(*_CUSTOMER_DAY_KEY, "account_id").agg(
        amounts.fraud_txn(), amounts.turnover()
    )
    return (
        lookup(daily, episode_by_day, _CUSTOMER_DAY_KEY)
        .groupBy("customer_id", "first_day")
        .agg(
            F.max("full_date").alias("last_day"),
            *sums("fraud_txn"),
            count_distinct("account_id").alias("n_accounts"),
            *sums("turnover"),
        )
    )


def _fraud_lookback_days(facts: DataFrame, dates: DataFrame, n_days: int) -> DataFrame:
    """Map each customer's dates up to ``n_days`` before a fraud to their next fraud date.

    Each lookback range stops short of the previous fraud date, so ranges never overlap. This
    turns a range join into an equi-join that cannot duplicate rows.
    """
    max_days_before = least(col("gap") - 1, lit(n_days))
    return (
        _fraud_days(_dated_frauds(facts, dates))
        .withColumn("days_before", explode(sequence(lit(0), max_days_before)))
        .select(
            "customer_id",
            date_sub("full_date", "days_before").alias("full_date"),
            col("full_date").alias("next_fraud_day"),
            "days_before",
        )
    )


def fraud_lookback(facts: DataFrame, dates: DataFrame, n_days: int = 30) -> DataFrame:
    """Return unflagged transactions on or up to ``n_days`` before their customer's fraud dates."""
    unflagged = with_full_date(facts.where(~col("is_fraud").eqNullSafe(True)), dates)
    return lookup(
        unflagged, _fraud_lookback_days(facts, dates, n_days), _CUSTOMER_DAY_KEY
    ).select(*map(named, facts.columns), "next_fraud_day", "days_before")
