"""Jobs that incrementally maintain current transaction state and per-customer fraud counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgersift.functions.columns import sums
from ledgersift.operators.changes import get_latest_states, get_messages_without_key
from ledgersift.schema import FACTS, FEED
from ledgersift.sources.incremental import REMOVED, AppendTable, KeyedTable
from ledgersift.streaming.jobs import FeedJob


class CurrentFacts(FeedJob):
    """Maintains one row per transaction, based on its latest message.

    The table resolves conflicts by highest message id, so upserts do not need to read it first.
    Deletes leave a tombstone so that an older message cannot restore the transaction.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        ddl = f"{FACTS.ddl}, message_id bigint, is_deleted boolean"
        self.table = KeyedTable(
            self.tables, "facts", ddl, ["transaction_id"], version="message_id"
        )
        self.set_aside = KeyedTable(self.tables, "set_aside", FEED.ddl, ["message_id"])

    def apply(self, messages: DataFrame) -> None:
        self.set_aside.merge(get_messages_without_key(messages))
        self.table.merge(get_latest_states(messages))

    def read(self) -> DataFrame:
        return self.table.read()


class FraudCounts(FeedJob):
    """Maintains fraud counts per customer, retracting cleared, reassigned or deleted frauds.

    The job also stores the currently flagged transactions, to find which customer's count to
    decrement, and a state log, to detect changes superseded by a later message. Each batch reads
    only the log entries for its own transactions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        ddl = "transaction_id bigint, customer_id bigint"
        self._log = AppendTable(
            self.tables, "log", f"{ddl}, is_fraud boolean, message_id bigint"
        )
        self._frauds = KeyedTable(self.tables, "frauds", ddl, ["transaction_id"])
        self._counts = KeyedTable(
            self.tables,
            "counts",
            "customer_id bigint, fraud_count bigint",
            ["customer_id"],
        )

    def apply(self, messages: DataFrame) -> None:
        states = self._log.append(get_latest_states(messages))
        is_recent = col("message_id") >= states.agg(F.min("message_id")).first()[0]
        history = self._log.read(states.select("transaction_id"))
        history_by_txn = history.where(is_recent).groupBy("transaction_id")
        updates = states.join(
            history_by_txn.agg(F.max("message_id").alias("logged_id")),
            "transaction_id",
            "left",
        ).where("logged_id IS NULL OR logged_id < message_id")
        old = self._frauds.read(updates.select("transaction_id"))
        new = updates.where("is_fraud")
        sign = when(col(REMOVED), -1).otherwise(1)
        deltas = self._frauds.exchange(old, new).select("customer_id", sign)
        existing_counts = self._counts.read(deltas.select("customer_id"))
        counts = (
            existing_counts.union(deltas)
            .groupBy("customer_id")
            .agg(*sums("fraud_count"))
        )
        self._counts.merge(counts, is_removal=col("fraud_count") == 0)

    def read(self) -> DataFrame:
        return self._counts.read()
