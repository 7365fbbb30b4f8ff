"""Standard anti-money-laundering (AML) reports.

Reports that need a dimension aggregate the facts by key before joining, so a high-volume customer
contributes one row to the join rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from ledgersift.functions import amounts
from ledgersift.functions.amounts import REPORTING_THRESHOLD
from ledgersift.functions.columns import sums
from ledgersift.operators.star import with_risk_segment


def high_value_transactions(
    facts: DataFrame, threshold: float = REPORTING_THRESHOLD
) -> DataFrame:
    """Return facts whose signed amount is strictly above the threshold, keeping all columns."""
    return facts.where(amounts.is_high_value(threshold))


def fraud_transactions(facts: DataFrame) -> DataFrame:
    """Return facts that investigators flagged as fraud, keeping all columns."""
    return facts.where(col("is_fraud"))


def fraud_by_customer(facts: DataFrame) -> DataFrame:
    """Return fraud counts per customer id in descending order, including null and unknown ids."""
    return (
        fraud_transactions(facts)
        .groupBy("customer_id")
        .agg(count("*").alias("fraud_count"))
        .orderBy(desc("fraud_count"), asc_nulls_last("customer_id"))
    )


def risk_segment_summary(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per risk segment for known customers.

    The total is a plain SQL sum, so NaN and infinite amounts propagate to it.
    """
    customer_totals = facts.groupBy("customer_id").agg(
        amounts.total_txn(), F.sum("amount").alias("total_amount")
    )
    return (
        with_risk_segment(customer_totals, customers)
        .groupBy("risk_segment")
        .agg(*sums("total_txn", "total_amount"))
    )


def fraud_by_day_of_week(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return fraud counts per day of the week, as named in the date dimension."""
    return _fraud_by_calendar(facts, dates, "day_of_week")


def weekend_fraud(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return fraud counts for weekends and weekdays, as flagged in the date dimension."""
    return _fraud_by_calendar(facts, dates, "is_weekend")


def _fraud_by_calendar(facts: DataFrame, dates: DataFrame, attribute: str) -> DataFrame:
    daily_counts = (
        fraud_transactions(facts).groupBy("date_key").agg(amounts.fraud_txn())
    )
    return (
        daily_counts.join(dates, "date_key").groupBy(attribute).agg(*sums("fraud_txn"))
    )
