"""Predicates on a transaction's ``amount`` and aggregates shared across reports.

Amounts may be null, NaN or infinite. The sums here skip those values so that a single bad row
cannot corrupt a customer's total.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, log1p, when

# Transactions strictly above this amount must be reported.
REPORTING_THRESHOLD = 10_000


def is_finite(col_name: str = "amount") -> Column:
    """Return whether the column is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(col_name) < math.inf


def is_high_value(threshold: float = REPORTING_THRESHOLD) -> Column:
    """Return whether the amount is above the threshold. NaN counts as above, as in PostgreSQL.

    The explicit NaN check is required. Parquet statistics ignore NaN, so predicate pushdown of a
    plain comparison would skip row groups whose only match is a NaN.
    """
    amount = col("amount")
    return amount.isNotNull() & ((amount > threshold) | isnan(amount))


def is_unreported_deposit(threshold: float = REPORTING_THRESHOLD) -> Column:
    """Return whether the amount is a deposit at or below the threshold."""
    return (col("amount") > 0) & (col("amount") <= threshold)


def log_size() -> Column:
    """Return ``ln(1 + |amount|)`` for finite amounts, used to compare them on a log scale."""
    return when(is_finite(), log1p(F.abs("amount")))


def to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0.0))


def total_txn() -> Column:
    return count("*").alias("total_txn")


def fraud_txn() -> Column:
    return count_if("is_fraud").alias("fraud_txn")


def high_value_txn(threshold: float = REPORTING_THRESHOLD) -> Column:
    return count_if(is_high_value(threshold)).alias("high_value_txn")


def total_amount() -> Column:
    """Return the signed sum of finite amounts."""
    return _sum_where(is_finite(), col("amount")).alias("total_amount")


def turnover() -> Column:
    """Return the sum of the absolute values of finite amounts."""
    return _sum_where(is_finite(), F.abs("amount")).alias("turnover")


def money_in() -> Column:
    return _sum_where(is_finite() & (col("amount") > 0), col("amount")).alias(
        "money_in"
    )


def money_out() -> Column:
    return _sum_where(is_finite() & (col("amount") < 0), -col("amount")).alias(
        "money_out"
    )
