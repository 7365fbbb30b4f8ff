"""Tumbling, sliding and session window aggregations of new transactions by booking time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence

from ledgersift.functions import amounts
from ledgersift.functions.amounts import REPORTING_THRESHOLD
from ledgersift.functions.columns import sums
from ledgersift.operators.changes import is_insert, is_late
from ledgersift.operators.star import with_risk_segment
from ledgersift.schema import FEED
from ledgersift.sources.incremental import REMOVED, AppendTable, KeyedTable
from ledgersift.streaming.jobs import FeedJob, MessageLog


def _is_timed_insert() -> Column:
    return is_insert() & col("booked_at").isNotNull()


def _window_start(duration: str, slide: str | None = None) -> Column:
    """Return the start of each time window that contains the message's booking time."""
    return F.window("booked_at", duration, slide)["start"]


def _increment_totals(
    totals: KeyedTable, increments: DataFrame, touched: DataFrame
) -> DataFrame:
    """Add a batch's increments to the totals for the ``touched`` keys and return those totals."""
    measures = sums(*(name for name in totals.columns if name not in totals.key))
    combined = totals.read(touched).union(increments.select(*totals.columns))
    return totals.merge(combined.groupBy(*totals.key).agg(*measures))


class HourlyVolume(FeedJob):
    """Aggregates known customers' transaction volume by booking hour and risk segment.

    Messages published more than ``max_delay`` after booking are routed to `late` instead. Lateness
    is based on the message's own timestamps, so it is independent of processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        customers: DataFrame,
        max_delay: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, root)
        self._customers = customers
        self._is_late = is_late(max_delay)
        self._journal = MessageLog(self.tables, *FEED.columns[2:])
        self.late = AppendTable(self.tables, "late", self._journal.ddl)
        self._totals = KeyedTable(
            self.tables,
            "totals",
            "hour_start timestamp_ntz, risk_segment string, "
            "total_txn bigint, fraud_txn bigint, total_amount double",
            ["hour_start", "risk_segment"],
        )

    def apply(self, messages: DataFrame) -> None:
        new_df = self._journal.admit(messages.where(_is_timed_insert()))
        self.late.append(new_df.where(self._is_late))
        on_time = new_df.where(~self._is_late).withColumn(
            "hour_start", _window_start("1 hour")
        )
        per_customer = on_time.groupBy("customer_id", "hour_start").agg(
            amounts.total_txn(), amounts.fraud_txn(), amounts.total_amount()
        )
        increments = with_risk_segment(per_customer, self._customers)
        _increment_totals(
            self._totals, increments, touched=on_time.select("hour_start")
        )

    def read(self) -> DataFrame:
        return self._totals.read().withColumn(
            "total_amount", amounts.to_cents("total_amount")
        )


class SlidingDepositAlerts(FeedJob):
    """Flags customers whose unreported deposits sum to over the threshold in a sliding window.

    Deposit totals only increase, so an alert may be updated but is never retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: float = REPORTING_THRESHOLD,
        duration: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, root)
        self._threshold = threshold
        self._window = (duration, slide)
        self._journal = MessageLog(self.tables, "customer_id", "amount", "booked_at")
        key = ["customer_id", "period_start"]
        ddl = "customer_id long, period_start timestamp_ntz, total_txn long, total_amount double"
        self._totals = KeyedTable(
            self.tables, "totals", f"{ddl}, day date", ["day", *key]
        )
        self._alerts = KeyedTable(self.tables, "alerts", ddl, key)

    def apply(self, messages: DataFrame) -> None:
        deposits = messages.where(
            _is_timed_insert()
            & col("customer_id").isNotNull()
            & amounts.is_unreported_deposit(self._threshold)
        )
        increments = (
            self._journal.admit(deposits)
            .withColumn("period_start", _window_start(*self._window))
            .withColumns({"day": col("period_start").cast("date"), "total_txn": lit(1)})
            .withColumnRenamed("amount", "total_amount")
        )
        totals = _increment_totals(
            self._totals, increments, touched=increments.select(*self._totals.key)
        )
        candidates = totals.where(col("total_amount") > self._threshold - 1)
        rounded = candidates.withColumn(
            "total_amount", amounts.to_cents("total_amount")
        )
        self._alerts.merge(rounded.where(col("total_amount") > self._threshold))

    def read(self) -> DataFrame:
        return self._alerts.read()


class AccountBursts(FeedJob):
    """Detects bursts by sessionizing each account's transactions with a ``max_gap`` timeout.

    A second table stores all sessions, including those with fewer than ``min_txn`` transactions,
    because a late message may extend a session or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_gap: timedelta = timedelta(minutes=10),
        min_txn: int = 3,
    ) -> None:
        super().__init__(spark, root)
        self._max_gap = max_gap
        self._min_txn = min_txn
        self._journal = MessageLog(self.tables, "account_id", "amount", "booked_at")
        key = ["account_id", "first_at"]
        ddl = (
            "account_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
            "total_txn bigint, turnover double, day date, last_day date"
        )
        self._runs = KeyedTable(self.tables, "runs", ddl, ["day", *key])
        self._bursts = KeyedTable(self.tables, "bursts", ddl, ["last_day", *key])

    def apply(self, messages: DataFrame) -> None:
        bookings = messages.where(_is_timed_insert() & col("account_id").isNotNull())
        new_df = self._journal.admit(bookings)
        # Messages in one bucket of width max_gap always share a session. Pre-aggregating by bucket
        # leaves only a few rows per hour to sort, even for the busiest account.
        bucket = _window_start(f"{self._max_gap.total_seconds()} seconds").alias("slot")
        buckets = new_df.groupBy("account_id", bucket).agg(
            F.min("booked_at").alias("first_at"),
            F.max("booked_at").alias("last_at"),
            amounts.total_txn(),
            amounts.turnover(),
        )
        existing = self._short_runs_near(new_df).union(self._bursts_near(new_df))
        merged = self._join_up(
            existing.unionByName(buckets.drop("slot"), allowMissingColumns=True)
        )
        changes = self._runs.exchange(existing, merged)
        self._bursts.merge(
            changes.where(col("total_txn") >= self._min_txn), col(REMOVED)
        )

    def _short_runs_near(self, messages: DataFrame) -> DataFrame:
        """Return sessions below ``min_txn`` that the messages could extend, pruned by start day."""
        booked = col("booked_at")
        start = booked - lit(self._max_gap * self._min_txn)
        end = booked + lit(self._max_gap)
        days = explode(sequence(start.cast("date"), end.cast("date"))).alias("day")
        sessions = self._runs.read(messages.select(days, "account_id"))
        return sessions.where(col("total_txn") < self._min_txn)

    def _bursts_near(self, messages: DataFrame) -> DataFrame:
        """Return bursts within ``max_gap`` of each account's booking time range in the batch."""
        gap = lit(self._max_gap)
        start = F.min("booked_at") - gap
        end = F.max("booked_at") + gap
        time_ranges = messages.groupBy("account_id").agg(
            start.alias("since"), end.alias("until")
        )
        return (
            self._bursts.read(messages.select("account_id"))
            .where(col("last_day") >= messages.agg(start.cast("date")).first()[0])
            .join(time_ranges, "account_id")
            .where((col("last_at") >= col("since")) & (col("first_at") <= col("until")))
            .select(*self._bursts.columns)
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("account_id").orderBy("first_at")
        prev_max_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("first_at") > col("reach") + lit(self._max_gap)
        return (
            intervals.withColumn("reach", prev_max_end)
            .withColumn("run_no", count_if(is_new_session).over(window))
            .groupBy("account_id", "run_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                *sums("total_txn", "turnover"),
            )
            .withColumn("day", col("first_at").cast("date"))
            .withColumn("last_day", col("last_at").cast("date"))
        )

    def read(self) -> DataFrame:
        return self._bursts.read().drop("day", "last_day")
