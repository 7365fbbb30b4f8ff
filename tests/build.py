"""Helpers for building small test DataFrames and simulating a crash partway through a job."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from ledgersift import storage
from ledgersift.runtime import create_small_dataframe
from ledgersift.schema import ACCOUNTS, CUSTOMERS, DATES, FACTS, Dimensions, TableSpec

HEADER = "transaction_id,customer_id,account_id,date_key,amount,is_fraud,memo"


def table(spark: SparkSession, spec: TableSpec, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), spec.ddl)


def day(no: int) -> date:
    """Return the date ``no`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(no)


def date_key(no: int) -> int:
    return int(day(no).strftime("%Y%m%d"))


def fact(transaction=1, customer=1, account=10, on=0, amount=1.0, fraud=False) -> tuple:
    return (transaction, customer, account, date_key(on), amount, fraud)


def facts(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, FACTS, rows)


def dimensions(spark: SparkSession) -> Dimensions:
    """Build customers 1-4, accounts 10, 20 and 30 (owned by customers 1-3) and all 2024 dates."""
    risk_segments = {1: "LOW", 2: "HIGH", 3: None, 4: "MEDIUM"}
    date_rows = [
        (date_key(n), day(n), day(n).strftime("%A"), day(n).weekday() > 4)
        for n in range(366)
    ]
    return Dimensions(
        table(
            spark,
            CUSTOMERS,
            [(i, "Bo Ek", "VERIFIED", risk_segments[i]) for i in risk_segments],
        ),
        table(spark, ACCOUNTS, [(i * 10, i, "CHECKING", 100.0) for i in (1, 2, 3)]),
        table(spark, DATES, date_rows),
    )


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_commit(after: bool = False) -> Iterator[None]:
    """Simulate a crash once a batch's data is written, just before or just ``after`` the commit."""
    original_publish_note = storage.publish_note

    def simulate_crash(spark, location, text):
        if after:
            original_publish_note(spark, location, text)
        raise Stopped(location)

    with patch.object(storage, "publish_note", simulate_crash):
        yield
