"""Aggregations by time and risk segment for the fraud dashboard."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    grouping,
    lag,
    lit,
    log,
    posexplode,
    row_number,
    try_divide,
    when,
)

from ledgersift.functions import amounts
from ledgersift.functions.columns import band, sums
from ledgersift.functions.dates import month_start, trailing_period_ends
from ledgersift.operators.changes import join_records_as_of
from ledgersift.operators.reports import fraud_transactions
from ledgersift.operators.skew import HotKeys, lookup
from ledgersift.operators.star import join_dates, with_full_date, with_risk_segment
from ledgersift.schema import Dimensions

_VOLUME_METRICS = ("total_txn", "fraud_txn", "total_amount")


def daily_fraud_trend(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute daily counts and the rolling 7-day fraud rate, including days with no activity."""
    count_cols = ("total_txn", "fraud_txn", "high_value_txn")
    per_date = facts.groupBy("date_key").agg(
        amounts.total_txn(), amounts.fraud_txn(), amounts.high_value_txn()
    )
    daily = (
        dates.dropna(subset="full_date")
        .join(per_date, "date_key", "left")
        .fillna(0, count_cols)
    )
    # Each day contributes to its own rolling window (age 0) and those of the next six days.
    exploded = daily.select(
        *count_cols, posexplode(trailing_period_ends(7)).alias("age", "full_date")
    )
    return (
        exploded.groupBy("full_date")
        .agg(
            *(
                F.sum(when(col("age") == 0, col(name))).alias(name)
                for name in count_cols
            ),
            try_divide(F.sum("fraud_txn"), F.sum("total_txn")).alias("fraud_rate_7d"),
        )
        .where(col("total_txn").isNotNull())
    )


def fraud_cube(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build a cube of volume and distinct customers by month, risk segment and account type.

    Each customer has one segment, so flagging their first row overall, per month and per type
    makes the distinct counts additive. The cube then only expands the finest-grain aggregates.
    """
    months = dimensions.dates.select("date_key", month_start())
    per_account = (
        join_dates(facts, months, "left")
        .groupBy("customer_id", "account_id", "month_start")
        .agg(amounts.total_txn(), amounts.fraud_txn(), amounts.total_amount())
    )
    account_types = dimensions.accounts.select("account_id", "account_type")
    enriched = lookup(
        per_account,
        account_types,
        "account_id",
        "left",
        hot=HotKeys(facts, "account_id"),
    )
    cube_cols = ["month_start", "risk_segment", "account_type"]
    per_customer = enriched.groupBy("customer_id", "month_start", "account_type").agg(
        *sums(*_VOLUME_METRICS)
    )
    flagged = with_risk_segment(per_customer, dimensions.customers, "left")
    scopes = {"overall": [], "in_month": ["month_start"], "of_type": ["account_type"]}
    for scope, scope_cols in scopes.items():
        window = Window.partitionBy("customer_id", *scope_cols).orderBy(
            "month_start", "account_type"
        )
        is_first = row_number().over(window) == 1
        flagged = flagged.withColumn(scope, when(is_first, col("customer_id")))
    base_aggregates = flagged.groupBy(*cube_cols).agg(
        *sums(*_VOLUME_METRICS),
        *(count(name).alias(name) for name in ("customer_id", *scopes)),
    )
    all_months, all_segments, all_types = (grouping(name) == 1 for name in cube_cols)
    n_customers = (
        when(all_months & all_types, F.sum("overall"))
        .when(all_types, F.sum("in_month"))
        .when(all_months, F.sum("of_type"))
        .otherwise(F.sum("customer_id"))
    )
    return base_aggregates.cube(*cube_cols).agg(
        all_months.alias("all_months"),
        all_segments.alias("all_segments"),
        all_types.alias("all_types"),
        *sums("total_txn", "fraud_txn"),
        n_customers.alias("n_customers"),
        amounts.to_cents(F.sum("total_amount")).alias("total_amount"),
    )


def top_fraud_customers(
    facts: DataFrame, customers: DataFrame, dates: DataFrame, n_customers: int = 10
) -> DataFrame:
    """Return the top ``n_customers`` by fraud count for each month and risk segment.

    Spark pushes the rank limit down to each task before the window shuffle.
    """
    monthly = (
        with_full_date(fraud_transactions(facts), dates)
        .groupBy("customer_id", month_start())
        .agg(count("*").alias("fraud_count"))
    )
    rank_window = Window.partitionBy("month_start", "risk_segment")
    rank_no = row_number().over(rank_window.orderBy(desc("fraud_count"), "customer_id"))
    return (
        with_risk_segment(monthly, customers)
        .withColumn("rank_no", rank_no)
        .where(col("rank_no") <= n_customers)
        .select("month_start", "risk_segment", "rank_no", "customer_id", "fraud_count")
    )


def risk_segment_as_of(
    facts: DataFrame, customers: DataFrame, dates: DataFrame, records: DataFrame
) -> DataFrame:
    """Aggregate volume by risk segment as of the transaction date and by current risk segment."""
    activity = (
        with_full_date(facts, dates)
        .groupBy("customer_id", "full_date")
        .agg(amounts.total_txn(), amounts.fraud_txn(), amounts.total_amount())
    )
    enriched = join_records_as_of(activity, records)
    return (
        with_risk_segment(
            enriched.withColumnRenamed("risk_segment", "segment_then"), customers
        )
        .groupBy("segment_then", col("risk_segment").alias("segment_now"))
        .agg(*sums(*_VOLUME_METRICS))
        .withColumn("total_amount", amounts.to_cents("total_amount"))
    )


def amount_drift(
    facts: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    band_edges: Sequence[float] = (10, 100, 1_000, 10_000),
) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of amounts per segment.

    Add-one smoothing keeps the index finite when a band is empty.
    """
    band_cols = [f"band_{i}" for i in range(len(band_edges) + 1)]
    band_counts = [
        count_if(col("band") == i).alias(name) for i, name in enumerate(band_cols)
    ]
    per_customer = (
        with_full_date(facts.where(amounts.is_finite()), dates)
        .withColumn("band", band(F.abs("amount"), band_edges))
        .groupBy("customer_id", month_start())
        .agg(amounts.total_txn(), *band_counts)
    )
    smoothed_total = col("total_txn") + len(band_cols)
    proportions = (
        with_risk_segment(per_customer, customers)
        .groupBy("risk_segment", "month_start")
        .agg(*sums("total_txn", *band_cols))
        .withColumns({name: (col(name) + 1) / smoothed_total for name in band_cols})
    )
    month_window = Window.partitionBy("risk_segment").orderBy("month_start")
    pairs = [(col(name), lag(name).over(month_window)) for name in band_cols]
    psi = reduce(
        operator.add, ((curr - prev) * log(curr / prev) for curr, prev in pairs)
    )
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return proportions.select(
        "risk_segment",
        "month_start",
        "total_txn",
        when(is_consecutive, psi).alias("stability_index"),
    )


def threshold_backtest(
    facts: DataFrame,
    thresholds: Sequence[float] = range(1_000, 50_001, 1_000),
    measure: str = "amount",
) -> DataFrame:
    """Compute the alert count, precision and recall of a rule on ``measure`` at each threshold.

    The facts are bucketed by threshold interval, so they are only aggregated once.
    """
    thresholds = sorted(set(thresholds))
    dtype = (
        "bigint"
        if all(isinstance(threshold, int) for threshold in thresholds)
        else "double"
    )
    counts = (
        facts.where(col("is_fraud").isNotNull())
        .groupBy(band(col(measure), thresholds).alias("n_exceeded"))
        .agg(amounts.total_txn(), amounts.fraud_txn())
        .fillna({"n_exceeded": 0})
    )
    # Add a row of zeros so every threshold appears in the output even if there are no facts.
    padded = counts.union(facts.sparkSession.sql("SELECT 0, 0, 0"))
    is_alert = col("n_exceeded") > col("position")
    true_positives = col("n_caught")
    false_negatives = col("n_missed")
    return (
        padded.select("*", posexplode(lit(thresholds)).alias("position", "threshold"))
        .groupBy(col("threshold").cast(dtype).alias("threshold"))
        .agg(
            F.sum(when(is_alert, col("total_txn")).otherwise(0)).alias("n_alerts"),
            F.sum(when(is_alert, col("fraud_txn")).otherwise(0)).alias("n_caught"),
            F.sum(when(is_alert, 0).otherwise(col("fraud_txn"))).alias("n_missed"),
        )
        .withColumn("alert_precision", try_divide(true_positives, col("n_alerts")))
        .withColumn(
            "fraud_recall", try_divide(true_positives, true_positives + false_negatives)
        )
    )
