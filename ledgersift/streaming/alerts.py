"""Append-only jobs that emit alerts, fraud scores and confirmations as messages arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    extract,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)

from ledgersift.functions import amounts
from ledgersift.functions.amounts import REPORTING_THRESHOLD
from ledgersift.models.fraud import FraudModel
from ledgersift.operators.changes import is_delete, is_insert
from ledgersift.operators.pruning import prune_by_key_range
from ledgersift.operators.skew import lookup
from ledgersift.operators.star import join_customers
from ledgersift.sources.incremental import AppendTable
from ledgersift.streaming.jobs import FeedJob, MessageLog, filter_new_messages


class HighValueAlerts(FeedJob):
    """Emits one alert per message above the threshold, enriched with customer risk attributes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        customers: DataFrame,
        threshold: float = REPORTING_THRESHOLD,
    ) -> None:
        super().__init__(spark, root)
        self._details = customers.select("customer_id", "kyc_status", "risk_segment")
        self._threshold = threshold
        self._alerts = AppendTable(
            self.tables,
            "alerts",
            "message_id bigint, transaction_id bigint, customer_id bigint, amount double, "
            "booked_at timestamp_ntz, kyc_status string, risk_segment string",
        )

    def apply(self, messages: DataFrame) -> None:
        high_value = messages.where(
            ~is_delete() & amounts.is_high_value(self._threshold)
        )
        self._alerts.append(
            join_customers(
                filter_new_messages(high_value, self._alerts), self._details, "left"
            )
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class FraudScores(FeedJob):
    """Scores each new transaction with the saved fraud model."""

    def __init__(self, spark: SparkSession, root: str, model_path: str) -> None:
        super().__init__(spark, root)
        self._model = FraudModel.load(spark, model_path)
        self._journal = MessageLog(self.tables, "transaction_id", *FraudModel.INPUTS)
        ddl = "message_id bigint, transaction_id bigint, fraud_score double"
        self._scores = AppendTable(self.tables, "scores", ddl)

    def apply(self, messages: DataFrame) -> None:
        self._scores.append(
            self._model.score(self._journal.admit(messages.where(is_insert())))
        )

    def read(self) -> DataFrame:
        return self._scores.read()


class FraudConfirmations(FeedJob):
    """Joins unflagged bookings to each update that flags them as fraud within ``max_delay``.

    Either side may arrive first; the match is emitted by the batch containing the second. History
    lookups are limited to messages for the batch's transactions that were published within
    ``max_delay`` of the batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = timedelta(days=30)
    ) -> None:
        super().__init__(spark, root)
        self._max_delay = lit(max_delay)
        log_columns = (
            "transaction_id",
            "customer_id",
            "amount",
            "is_fraud",
            "published_at",
        )
        self._journal = MessageLog(self.tables, *log_columns, sent_on="date")
        self._matches = AppendTable(
            self.tables,
            "matches",
            "booking_id bigint, confirmation_id bigint, transaction_id bigint, "
            "customer_id bigint, amount double, delay_seconds bigint",
        )

    def apply(self, messages: DataFrame) -> None:
        keyed_messages = messages.dropna(subset="transaction_id").fillna(
            {"is_fraud": False}
        )
        expected_operation = when(col("is_fraud"), "UPDATE").otherwise("INSERT")
        published_at = col("published_at")
        candidates = keyed_messages.where(col("operation") == expected_operation)
        new_df = self._journal.admit(
            candidates.withColumn("sent_on", published_at.cast("date"))
        )
        start = F.min(published_at) - self._max_delay
        end = F.max(published_at) + self._max_delay
        date_range = sequence(start.cast("date"), end.cast("date")).alias("reach")
        days = (
            new_df.groupBy("sent_on")
            .agg(date_range)
            .select(explode("reach").alias("sent_on"))
        )
        history = prune_by_key_range(
            self._journal.read(new_df.select("transaction_id")), days
        )
        matches = self._match(new_df, new_df.union(history)).union(
            self._match(history, new_df)
        )
        self._matches.append(matches)

    def _match(
        self, booking_source: DataFrame, confirmation_source: DataFrame
    ) -> DataFrame:
        """Range join on time bins sized by ``max_delay``, so distant reuses of an id never pair."""
        period_days = extract(lit("DAY"), self._max_delay) + 1
        period = floor(unix_date("sent_on") / period_days)
        bookings = booking_source.where("NOT is_fraud").withColumn("period", period)
        confirmations = confirmation_source.where("is_fraud").select(
            "transaction_id",
            explode(array(period - 1, period)).alias("period"),
            col("message_id").alias("confirmation_id"),
            col("published_at").alias("confirmed_at"),
        )
        delay = col("confirmed_at") - col("published_at")
        return (
            lookup(bookings, confirmations, ["transaction_id", "period"])
            .withColumnRenamed("message_id", "booking_id")
            .where(delay.between(lit(timedelta(0)), self._max_delay))
            .withColumn("delay_seconds", delay.cast("bigint"))
        )

    def read(self) -> DataFrame:
        return self._matches.read()
