"""Change data capture for transactions and customers: latest state, history and reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    last,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from ledgersift.functions.columns import sums
from ledgersift.operators.ordering import SortedGroups
from ledgersift.operators.skew import HotKeys, lookup, transform_with_skew_split
from ledgersift.runtime import materialize_for_join
from ledgersift.schema import CUSTOMERS, FACTS

CUSTOMER_DETAILS = CUSTOMERS.columns[1:]


def is_delete() -> Column:
    return col("operation") == "DELETE"


def is_insert() -> Column:
    return col("operation") == "INSERT"


def is_late(max_delay: timedelta) -> Column:
    """Check whether a message was published more than ``max_delay`` after its booking time."""
    return col("published_at") > col("booked_at") + lit(max_delay)


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, aggregating partially before the shuffle."""
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("last")
    return df.groupBy(*key).agg(latest).select(*key, "last.*").select(*df.columns)


def get_latest_states(messages: DataFrame) -> DataFrame:
    """Return each transaction's latest state by message id, with null values if it was deleted.

    Supports streaming input. Aggregating each column separately keeps this a hash aggregate.
    """
    values = {name: when(~is_delete(), col(name)) for name in FACTS.columns[1:]}
    return (
        messages.where(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            *(
                max_by(value, "message_id").alias(name)
                for name, value in values.items()
            ),
            F.max("message_id").alias("message_id"),
            max_by(is_delete(), "message_id").alias("is_deleted"),
        )
    )


def get_messages_without_key(messages: DataFrame) -> DataFrame:
    """Return the distinct messages that cannot be applied because ``transaction_id`` is null."""
    return messages.where(col("transaction_id").isNull()).distinct()


def feed_health(
    feed: DataFrame, max_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count messages, redeliveries, null keys and late or undated inserts per publish date."""
    quality_flags = {
        "n_unidentified": col("transaction_id").isNull(),
        "n_untimed_inserts": is_insert() & col("booked_at").isNull(),
        "n_late_inserts": is_insert() & is_late(max_delay),
    }
    return (
        feed.withColumns(quality_flags)
        .groupBy(
            "message_id",
            col("published_at").cast("date").alias("sent_on"),
            *quality_flags,
        )
        .count()
        .groupBy("sent_on")
        .agg(
            count("*").alias("n_messages"),
            F.sum(col("count") - 1).alias("n_redeliveries"),
            *(count_if(name).alias(name) for name in quality_flags),
        )
    )


def is_valid_record() -> Column:
    """Check whether a customer record has a non-null ``customer_id`` and ``effective_at``."""
    return col("customer_id").isNotNull() & col("effective_at").isNotNull()


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each customer, breaking ties by highest ``record_id``."""
    return get_latest_by_key(
        records.where(is_valid_record()), ["customer_id"], ["effective_at", "record_id"]
    )


def join_records_as_of(daily_totals: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``risk_segment`` and ``effective_at`` as of end of day to customers' daily totals.

    Unions the totals with each day's latest record and forward-fills per customer. This avoids
    joining every day to every record, and the date range bounds the size of a window partition.
    """
    dated_records = records.where(is_valid_record()).select(
        "customer_id",
        col("effective_at").cast("date").alias("full_date"),
        struct("effective_at", "record_id", "risk_segment").alias("record"),
    )
    latest_per_day = dated_records.groupBy("customer_id", "full_date").agg(
        F.max("record").alias("record")
    )
    as_of_window = Window.partitionBy("customer_id").orderBy(
        "full_date", col("record").isNull()
    )
    return (
        daily_totals.unionByName(latest_per_day, allowMissingColumns=True)
        .withColumn("in_force", last("record", ignorenulls=True).over(as_of_window))
        .where(col("record").isNull())
        .select(*daily_totals.columns, "in_force.risk_segment", "in_force.effective_at")
    )


def build_customer_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period of unchanged customer details."""
    details = struct(*CUSTOMER_DETAILS)

    def build_versions(
        records: DataFrame, make_groups: Callable[..., SortedGroups]
    ) -> DataFrame:
        deduplicated = get_latest_by_key(
            records, ["customer_id", "effective_at"], ["record_id"]
        )
        return (
            make_groups(deduplicated, ["customer_id"], ["effective_at"])
            .with_previous("before", details)
            .where(~details.eqNullSafe(col("before")))
            .with_next("valid_to", col("effective_at"))
            .rows
        )

    valid_records = records.where(is_valid_record())
    versions = transform_with_skew_split(
        valid_records,
        HotKeys(valid_records, "customer_id"),
        ordinary=lambda df: build_versions(
            df.repartition("customer_id"), SortedGroups.whole
        ),
        busy=lambda df: build_versions(df, SortedGroups.in_slices),
    )
    return versions.select(
        "customer_id",
        col("effective_at").alias("valid_from"),
        "valid_to",
        *CUSTOMER_DETAILS,
        col("valid_to").isNull().alias("is_current"),
    )


def reconcile(extract: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the transactions a typed extract adds, removes or changes on the dates it covers.

    Both sides are compared as sets of rows per id, so exact duplicates do not count as a change.
    """

    def normalize(df: DataFrame, is_stored: bool) -> DataFrame:
        return (
            df.dropna(subset=["transaction_id", "date_key"])
            .select(*FACTS.columns, lit(is_stored).alias("is_stored"))
            .withColumn("amount", when(~isnan("amount"), col("amount")))
        )

    incoming = normalize(extract, is_stored=False)
    date_keys = materialize_for_join(incoming.select("date_key").distinct())
    stored = lookup(
        normalize(facts, is_stored=True), date_keys, "date_key", "left_semi"
    )
    n_stored = col("n_stored")
    n_extract = col("n_extract")
    change_type = (
        when(n_stored == 0, "added")
        .when(n_extract == 0, "removed")
        .otherwise("changed")
    )
    return (
        stored.union(incoming)
        .groupBy(*FACTS.columns)
        .agg(
            count_if("is_stored").alias("n_stored"),
            count_if(~col("is_stored")).alias("n_extract"),
        )
        .groupBy("transaction_id")
        .agg(
            *sums("n_stored", "n_extract"),
            F.min(least(n_stored, n_extract)).alias("overlap"),
        )
        .where(col("overlap") == 0)
        .select("transaction_id", change_type.alias("change_type"), n_stored, n_extract)
    )


def split_ordered_batches(
    df: DataFrame, order_col: Column, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by ascending ranges of a non-null ``order_col``."""
    if n_batches == 1:
        return [df]
    percentiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = sorted(
        set(df.agg(percentile_approx(order_col, percentiles)).first()[0] or [])
    )
    batches = []
    for low, high in pairwise([None, *boundaries, None]):
        batch = df if low is None else df.where(order_col > low)
        batches.append(batch if high is None else batch.where(order_col <= high))
    return batches
