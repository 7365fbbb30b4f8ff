"""Star schema joins from facts to dimensions, and date dimension generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from ledgersift.functions import dates as calendar
from ledgersift.functions.columns import named
from ledgersift.operators.skew import HotKeys, lookup
from ledgersift.schema import CUSTOMERS, DATES, FACTS, Dimensions


def _join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, how: str, facts: DataFrame
) -> DataFrame:
    """Join a dimension, salting hot keys of ``facts`` by transaction id so filters push down."""
    spread_by = [FACTS.primary_key] if FACTS.primary_key in df.columns else []
    return lookup(df, dimension, key, how, hot=HotKeys(facts, key), spread_by=spread_by)


def join_customers(
    facts: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the customer's columns. By default facts with a null or unknown customer drop out."""
    return _join_dimension(facts, customers, "customer_id", how, facts)


def join_dates(facts: DataFrame, dates: DataFrame, how: str = "inner") -> DataFrame:
    """Join the date dimension. By default, drop facts with a null or unknown date."""
    return _join_dimension(facts, dates, "date_key", how, facts)


def with_full_date(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``full_date``, dropping facts that have none in the date dimension."""
    return join_dates(facts, dates.select("date_key", "full_date").dropna())


def with_risk_segment(
    totals: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``risk_segment`` to totals that have few rows per customer and so need no salting."""
    return totals.join(
        customers.select("customer_id", "risk_segment"), "customer_id", how
    )


def enrich_facts(
    facts: DataFrame, dimensions: Dimensions, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Denormalize facts with all three dimensions, keeping those with a known customer and date.

    Accounts are joined first so that the long customer names are never shuffled with the facts.
    """
    account_columns = ["account_type", "balance_limit"]
    accounts = dimensions.accounts.drop("customer_id")
    enriched = _join_dimension(facts, accounts, "account_id", "left", facts)
    enriched = _join_dimension(
        enriched, dimensions.customers, "customer_id", "inner", facts
    )
    enriched = _join_dimension(enriched, dimensions.dates, "date_key", "inner", facts)
    added_columns = [
        *CUSTOMERS.columns[1:],
        *DATES.columns[1:],
        *account_columns,
        *extra_columns,
    ]
    return enriched.select(*map(named, facts.columns), *added_columns)


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest valid booking date in the facts.

    Valid dates span two centuries, which bounds the result at about 73,000 rows.
    """
    booking_date = calendar.date_from_key(col("date_key"))
    date_range = (
        facts.select("date_key")
        .distinct()
        .agg(sequence(F.min(booking_date), F.max(booking_date)))
    )
    full_date = col("full_date")
    return (
        date_range.toDF("days")
        .select(explode("days").alias("full_date"))
        .select(
            calendar.to_date_key(full_date).alias("date_key"),
            full_date,
            calendar.day_name(full_date).alias("day_of_week"),
            calendar.is_weekend(full_date).alias("is_weekend"),
        )
    )
