"""Transaction-monitoring rules.

Multi-day rules first aggregate the facts by day and by customer or account. Each window partition
then holds at most one row per calendar day, regardless of the key's transaction volume.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    regexp_extract,
    rint,
    when,
)

from ledgersift.functions import amounts
from ledgersift.functions.amounts import REPORTING_THRESHOLD, to_cents
from ledgersift.functions.columns import named, concat_matching_names
from ledgersift.functions.dates import day_range_window, month_start
from ledgersift.operators.ordering import SortedGroups, with_lower_median
from ledgersift.operators.skew import (
    HotKeys,
    repartition_by_key,
    transform_with_skew_split,
)
from ledgersift.operators.star import with_full_date, with_risk_segment

CASE_RULES = ("fraud", "high_value", "split")

# Structuring defaults: minimum deposit count, minimum amount and window length in days.
# Velocity spike defaults: minimum daily count, multiple of the prior daily mean and lookback days.
_NEAR_DEPOSITS = 3
_NEAR_FROM = 9_000
_NEAR_DAYS = 7
_SPIKE_TXN, _SPIKE_FACTOR, _SPIKE_DAYS = 5, 5, 30

# Expected frequency of each leading digit in naturally occurring amounts, per Benford's law.
_BENFORD_PROBABILITIES = {
    str(digit): math.log10(1 + 1 / digit) for digit in range(1, 10)
}


def _aggregate_daily(
    facts: DataFrame, dates: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    keyed_facts = facts.where(col(key).isNotNull())
    return with_full_date(keyed_facts, dates).groupBy(key, "full_date").agg(*aggregates)


def daily_threshold_alerts(
    facts: DataFrame, dates: DataFrame, threshold: float = REPORTING_THRESHOLD
) -> DataFrame:
    """Return days on which a customer's deposits at or below the threshold sum to more than it."""
    daily = _aggregate_daily(
        facts.where(amounts.is_unreported_deposit(threshold)),
        dates,
        "customer_id",
        amounts.total_txn(),
        count_distinct("account_id").alias("n_accounts"),
        to_cents(F.sum("amount")).alias("total_amount"),
    )
    return daily.where(col("total_amount") > threshold)


def structuring_alerts(
    facts: DataFrame,
    dates: DataFrame,
    min_amount: float = _NEAR_FROM,
    threshold: float = REPORTING_THRESHOLD,
    min_deposits: int = _NEAR_DEPOSITS,
    n_days: int = _NEAR_DAYS,
) -> DataFrame:
    """Return customer-days whose trailing window has several deposits just under the threshold."""
    near_threshold = facts.where(col("amount").between(min_amount, threshold))
    daily = _aggregate_daily(
        near_threshold,
        dates,
        "customer_id",
        amounts.total_txn(),
        amounts.total_amount(),
    )
    trailing_window = day_range_window("customer_id", 1 - n_days, 0)
    return daily.select(
        "customer_id",
        "full_date",
        F.min("full_date").over(trailing_window).alias("first_day"),
        F.sum("total_txn").over(trailing_window).alias("total_txn"),
        F.sum("total_amount").over(trailing_window).alias("total_amount"),
    ).where(col("total_txn") >= min_deposits)


def velocity_spikes(
    facts: DataFrame,
    dates: DataFrame,
    min_txn: int = _SPIKE_TXN,
    factor: float = _SPIKE_FACTOR,
    n_days: int = _SPIKE_DAYS,
) -> DataFrame:
    """Return customer-days with over ``factor`` times the prior mean daily transaction count."""
    daily = _aggregate_daily(facts, dates, "customer_id", count("*").alias("day_txn"))
    daily_with_prior = daily.withColumn("prior_txn", _prior_txn(n_days))
    return daily_with_prior.where(_is_spike(col("prior_txn"), min_txn, factor, n_days))


def _prior_txn(n_days: int) -> Column:
    return coalesce(
        F.sum("day_txn").over(day_range_window("customer_id", -n_days, -1)), lit(0)
    )


def _is_spike(prior_txn: Column, min_txn: int, factor: float, n_days: int) -> Column:
    return (col("day_txn") >= min_txn) & (col("day_txn") * n_days > prior_txn * factor)


def amount_outliers(
    facts: DataFrame, factor: float = 10, min_history: int = 20
) -> DataFrame:
    """Return facts exceeding ``factor`` times the customer's median, comparing absolute amounts."""
    abs_amount = F.abs("amount")
    valid_facts = facts.where(col("customer_id").isNotNull() & amounts.is_finite())
    return (
        with_lower_median(valid_facts, "customer_id", abs_amount)
        .where(
            (col("group_size") >= min_history) & (abs_amount > col("median") * factor)
        )
        .select(*map(named, facts.columns), col("median").alias("usual_amount"))
    )


def pass_through_accounts(
    facts: DataFrame,
    dates: DataFrame,
    threshold: float = REPORTING_THRESHOLD,
    percent_out: int = 90,
    n_days_after: int = 2,
) -> DataFrame:
    """Return account-days with a large inflow that mostly flows out within ``n_days_after``."""
    valid_facts = facts.where(amounts.is_finite())
    daily = _aggregate_daily(
        valid_facts, dates, "account_id", amounts.money_in(), amounts.money_out()
    )
    is_relevant = (col("money_out") > 0) | (col("money_in") > threshold - 1)
    outflow_window = day_range_window("account_id", 0, n_days_after)
    flows = daily.where(is_relevant).withColumns(
        {
            "money_in": to_cents("money_in"),
            "money_out": to_cents(F.sum("money_out").over(outflow_window)),
        }
    )
    # Compare in whole cents to avoid floating-point error in the percentage check.
    cents_in, cents_out = (rint(col(name) * 100) for name in ("money_in", "money_out"))
    return flows.where(
        (col("money_in") > threshold) & (cents_out * 100 >= cents_in * percent_out)
    )


def dormant_account_reactivation(
    facts: DataFrame, dates: DataFrame, min_idle_days: int = 180
) -> DataFrame:
    """Return days on which an account is used at least ``min_idle_days`` after its last use."""
    daily = _aggregate_daily(
        facts, dates, "account_id", amounts.total_txn(), amounts.turnover()
    )
    previous_day = lag("full_date").over(
        Window.partitionBy("account_id").orderBy("full_date")
    )
    return (
        daily.withColumn("previous_day", previous_day)
        .withColumn("idle_days", datediff("full_date", "previous_day"))
        .where(col("idle_days") >= min_idle_days)
        .select(
            "account_id",
            "full_date",
            "previous_day",
            "idle_days",
            "total_txn",
            "turnover",
        )
    )


def balance_limit_breaches(
    facts: DataFrame, accounts: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return days on which an account's closing balance, starting at zero, goes over its limit."""
    daily = _aggregate_daily(
        facts.where(amounts.is_finite()), dates, "account_id", amounts.total_amount()
    )
    limits = accounts.where(amounts.is_finite("balance_limit"))
    account_window = Window.partitionBy("account_id").orderBy("full_date")
    is_above_limit = col("balance") > col("balance_limit")
    return (
        daily.join(limits, "account_id")
        .withColumn("balance", to_cents(F.sum("total_amount").over(account_window)))
        .withColumn("was_above", lag(is_above_limit, 1, False).over(account_window))
        .where(is_above_limit & ~col("was_above"))
        .select("account_id", "full_date", "balance", "balance_limit")
    )


def duplicate_payments(facts: DataFrame) -> DataFrame:
    """Return payments with the same customer, account, day and amount but different ids."""
    payment_key = ["customer_id", "account_id", "date_key", "amount"]
    valid_facts = facts.select(*payment_key, "transaction_id").dropna()
    valid_facts = valid_facts.where(amounts.is_finite() & (col("amount") != 0))

    def count_ids(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*payment_key)
            .agg(
                count("*").alias("n_payments"),
                F.min("transaction_id").alias("first_id"),
                F.max("transaction_id").alias("last_id"),
            )
        )

    # Both aggregations reuse one shuffle by account and day, except for hot keys.
    partition_key = ["account_id", "date_key"]
    payment_counts = transform_with_skew_split(
        valid_facts,
        HotKeys(facts, *partition_key, gathered=True),
        ordinary=lambda df: count_ids(repartition_by_key(df, *partition_key)),
        busy=count_ids,
    )
    return payment_counts.where(col("n_payments") > 1)


def first_digit_alerts(
    facts: DataFrame,
    min_txn: int = 50,
    min_chi_square: float = 26.12,
    min_deviation: float = 0.015,
) -> DataFrame:
    """Return customers whose amounts' first significant digits deviate from Benford's law.

    Fabricated or manipulated amounts tend to deviate. The default chi-square threshold corresponds
    to p = 0.001, and the mean absolute deviation threshold excludes slight bias in long histories.
    """
    abs_amount = F.abs("amount")
    n = col("total_txn")
    digit_counts = (
        count_if(col("digit") == digit).alias(digit) for digit in _BENFORD_PROBABILITIES
    )
    counts = (
        facts.where(
            col("customer_id").isNotNull() & amounts.is_finite() & (abs_amount > 0)
        )
        .withColumn("digit", regexp_extract(abs_amount.cast("string"), "[1-9]", 0))
        .groupBy("customer_id")
        .agg(amounts.total_txn(), *digit_counts)
    )
    deviations = [
        (col(digit) / n - expected, expected)
        for digit, expected in _BENFORD_PROBABILITIES.items()
    ]
    return counts.select(
        "customer_id",
        "total_txn",
        (
            n
            * reduce(
                operator.add, (diff * diff / expected for diff, expected in deviations)
            )
        ).alias("chi_square"),
        (
            reduce(operator.add, (F.abs(diff) for diff, _ in deviations))
            / len(deviations)
        ).alias("mean_deviation"),
    ).where(
        (n >= min_txn)
        & (col("chi_square") >= min_chi_square)
        & (col("mean_deviation") >= min_deviation)
    )


def _case_rule_conditions(threshold: float) -> list[Column]:
    """Return a boolean aggregate for each of `CASE_RULES`, true if a customer-day triggers it."""
    deposit_total = F.sum(when(amounts.is_unreported_deposit(threshold), col("amount")))
    return [
        bool_or("is_fraud").alias("fraud"),
        bool_or(amounts.is_high_value(threshold)).alias("high_value"),
        (to_cents(deposit_total) > threshold).alias("split"),
    ]


def rule_precision(facts: DataFrame, dates: DataFrame, n_days: int = 30) -> DataFrame:
    """Return, for each triggered rule, the share of alerts followed by fraud within ``n_days``.

    Alerts are per customer-day. Same-day fraud may have triggered the alert, so it is counted
    separately rather than as a hit. ``any_activity`` is the baseline. The facts are scanned once.
    """
    n_near = count_if(col("amount").between(_NEAR_FROM, REPORTING_THRESHOLD)).alias(
        "n_near"
    )
    aggregates = (
        count("*").alias("day_txn"),
        n_near,
        *_case_rule_conditions(REPORTING_THRESHOLD),
    )
    rolling_n_near = F.sum("n_near").over(
        day_range_window("customer_id", 1 - _NEAR_DAYS, 0)
    )
    rules = {
        "any_activity": lit(True),
        "high_value": col("high_value"),
        "split": col("split"),
        "structuring": (col("n_near") > 0) & (rolling_n_near >= _NEAR_DEPOSITS),
        "velocity": _is_spike(
            _prior_txn(_SPIKE_DAYS), _SPIKE_TXN, _SPIKE_FACTOR, _SPIKE_DAYS
        ),
    }
    fraud_follows = bool_or("fraud").over(day_range_window("customer_id", 1, n_days))
    return (
        _aggregate_daily(facts, dates, "customer_id", *aggregates)
        .withColumns(rules | {"fraud_follows": fraud_follows})
        .unpivot(["fraud", "fraud_follows"], list(rules), "rule_name", "is_raised")
        .where("is_raised")
        .groupBy("rule_name")
        .agg(
            count("*").alias("n_alerts"),
            count_if("fraud").alias("n_on_fraud_day"),
            count_if("fraud_follows").alias("n_before_fraud"),
        )
        .withColumn("hit_rate", col("n_before_fraud") / col("n_alerts"))
    )


def rule_alerts(
    facts: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    threshold: float = REPORTING_THRESHOLD,
) -> DataFrame:
    """Return one alert per known customer, day and triggered `CASE_RULES` rule, in one scan."""
    daily = _aggregate_daily(
        facts, dates, "customer_id", *_case_rule_conditions(threshold)
    )
    alerts = daily.unpivot(
        ["customer_id", "full_date"], CASE_RULES, "rule_name", "is_raised"
    )
    return with_risk_segment(alerts.where("is_raised").drop("is_raised"), customers)


def case_queue(alerts: DataFrame) -> DataFrame:
    """Return one case per customer and month, ranked within the month by descending alert count."""
    rule_flags = {
        rule: bool_or(col("rule_name") == rule) for rule in sorted(CASE_RULES)
    }
    cases = alerts.groupBy("customer_id", month_start(), "risk_segment").agg(
        count("*").alias("n_alerts"),
        concat_matching_names(rule_flags).alias("rule_names"),
    )
    queues = SortedGroups.in_slices(
        cases, ["month_start"], [desc("n_alerts"), "customer_id"]
    )
    return queues.with_running_total("queue_no", lit(1)).rows
