"""Data marts beyond the standard reports: the incremental daily mart and the case queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, when

from ledgersift import storage
from ledgersift.functions import amounts
from ledgersift.functions.columns import sums
from ledgersift.operators import monitoring
from ledgersift.operators.changes import get_latest_states
from ledgersift.operators.skew import lookup
from ledgersift.runtime import fingerprint, materialize
from ledgersift.schema import to_ddl
from ledgersift.sources.bucketed import BucketedTable
from ledgersift.sources.datasets import replace_dataset
from ledgersift.sources.incremental import (
    REMOVED,
    AppendTable,
    JobTableStore,
    KeyedTable,
)

_ID_COLUMN = "transaction_id"
_GROUP_KEY_TYPES = {"date_key": "bigint", "risk_segment": "string"}
# Amounts are summed in fixed point (integer billionths), so retracting one leaves no rounding
# error. Unrealistically large amounts could overflow that sum and are aggregated separately.
_AMOUNT_SCALE_FACTOR = 1_000_000_000
_MAX_EXACT_AMOUNT = 1e15
_AGGREGATE_TYPES = {
    "total_txn": "bigint",
    "fraud_txn": "bigint",
    "units": "decimal(38, 0)",
    "outsize_txn": "bigint",
    "outsize_amount": "double",
}


class DailySegmentMart:
    """Transaction volume per day and risk segment, updated incrementally from the change feed.

    Each batch subtracts its transactions' old contributions from the aggregates and adds the new
    ones. The initial build stores every transaction's contribution, bucketed by id, so a batch
    never scans the facts and shuffles only its own ids. ``facts`` and ``customers`` must stay the
    same for the lifetime of the mart.
    """

    def __init__(self, facts: DataFrame, customers: DataFrame, root: str) -> None:
        self._facts = facts
        self._segments = customers.select("customer_id", "risk_segment")
        self._tables = JobTableStore(facts.sparkSession, root)
        contribution_ddl = to_ddl(
            {_ID_COLUMN: "bigint"} | _GROUP_KEY_TYPES | _AGGREGATE_TYPES
        )
        self._first_shares = BucketedTable(
            facts.sparkSession, f"{root}/shares", contribution_ddl, _ID_COLUMN
        )
        self._corrections = KeyedTable(
            self._tables, "corrections", contribution_ddl, [_ID_COLUMN]
        )
        self._cells = AppendTable(
            self._tables, "cells", to_ddl(_GROUP_KEY_TYPES | _AGGREGATE_TYPES)
        )
        self._bind_to(fingerprint(facts, customers))

    def _bind_to(self, input_fingerprint: str) -> None:
        spark = self._tables.spark
        fingerprint_path = f"{self._tables.root}/_inputs"
        stored_fingerprint = storage.read_control_file(spark, fingerprint_path)
        if stored_fingerprint is None:
            storage.publish_note(spark, fingerprint_path, input_fingerprint)
        elif stored_fingerprint != input_fingerprint:
            raise ValueError(
                f"{self._tables.root} was built from other facts or customers"
            )

    @property
    def last_batch(self) -> int:
        """The number of the last batch applied. The initial build is batch 0."""
        return self._tables.manifest().n_batches - 1

    def read(self) -> DataFrame:
        cents = F.round(col("units") / (_AMOUNT_SCALE_FACTOR // 100))
        total = cents.cast("double") / 100 + col("outsize_amount")
        return self._cells.read().select(
            *_GROUP_KEY_TYPES, "total_txn", "fraud_txn", total.alias("total_amount")
        )

    def build(self) -> None:
        """Build the mart from the facts. This is a no-op if it is already built."""
        if self._tables.is_due(0):
            with self._tables.together(0):
                contributions = (
                    self._shares_of(self._facts)
                    .groupBy(_ID_COLUMN, *_GROUP_KEY_TYPES)
                    .agg(*sums(*_AGGREGATE_TYPES))
                )
                self._first_shares.replace(contributions)
                self._book(self._first_shares.read(), lit(False))

    def refresh(self, messages: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently. Batches are numbered from 1 in message id order."""
        if batch_id < 1:
            raise ValueError("batches are numbered from 1")
        if self._tables.is_due(batch_id):
            with self._tables.together(batch_id):
                latest_states = materialize(get_latest_states(messages))
                ids = latest_states.select(_ID_COLUMN)
                old_contributions = self._corrections.read(
                    ids, start=self._first_shares.read(ids)
                )
                new_contributions = self._shares_of(
                    latest_states.where("NOT is_deleted")
                )
                self._book(
                    self._corrections.exchange(old_contributions, new_contributions),
                    col(REMOVED),
                )

    def _shares_of(self, facts: DataFrame) -> DataFrame:
        """Return each fact's contribution to the aggregates, excluding unknown customers."""
        units = rint(col("amount") * _AMOUNT_SCALE_FACTOR)
        is_exact = F.abs("amount") <= _MAX_EXACT_AMOUNT
        is_outsize = amounts.is_finite() & ~is_exact
        # Casting to decimal via bigint is several times faster, so do that when the value fits.
        exact_units = when(
            F.abs(units) < 2.0**63, units.cast("bigint").cast(_AGGREGATE_TYPES["units"])
        )
        contributions = lookup(facts, self._segments, "customer_id").select(
            _ID_COLUMN,
            *_GROUP_KEY_TYPES,
            lit(1),
            when(col("is_fraud"), 1).otherwise(0),
            exact_units.when(is_exact, units.cast(_AGGREGATE_TYPES["units"])).otherwise(
                0
            ),
            when(is_outsize, 1).otherwise(0),
            when(is_outsize, col("amount")).otherwise(0),
        )
        return contributions.toDF(_ID_COLUMN, *_GROUP_KEY_TYPES, *_AGGREGATE_TYPES)

    def _book(self, contributions: DataFrame, is_retraction: Column) -> None:
        signed_columns = (
            when(is_retraction, 0 - col(name)).otherwise(col(name))
            for name in _AGGREGATE_TYPES
        )
        deltas = contributions.select(*_GROUP_KEY_TYPES, *signed_columns)
        aggregates = (
            self._cells.read()
            .union(deltas)
            .groupBy(*_GROUP_KEY_TYPES)
            .agg(*sums(*_AGGREGATE_TYPES))
        )
        outsize_amount = when(col("outsize_txn") > 0, col("outsize_amount")).otherwise(
            0.0
        )
        self._cells.replace(
            aggregates.where("total_txn > 0").withColumn(
                "outsize_amount", outsize_amount
            )
        )


def build_case_queue(
    facts: DataFrame, customers: DataFrame, dates: DataFrame, root: str
) -> DataFrame:
    """Overwrite the stored ``alerts`` and the monthly ``cases`` derived from them."""
    alerts = replace_dataset(
        monitoring.rule_alerts(facts, customers, dates), f"{root}/alerts"
    )
    return replace_dataset(monitoring.case_queue(alerts), f"{root}/cases")
