"""Incremental updates to the transaction fact tables, without a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgersift import storage
from ledgersift.functions.dates import date_from_key
from ledgersift.operators.changes import (
    get_latest_records,
    get_latest_states,
    get_messages_without_key,
)
from ledgersift.operators.cleaning import drop_incomplete_rows
from ledgersift.operators.keys import find_unknown_keys
from ledgersift.operators.skew import lookup
from ledgersift.plans.refresh import type_facts
from ledgersift.runtime import fills_all_cores, materialize, materialize_for_join
from ledgersift.schema import FACTS, FEED
from ledgersift.sources.incremental import AppendTable, JobTableStore, KeyedTable


class KeyedFactTable:
    """A fact table that supports inserts, updates and deletes by transaction id."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._tables = JobTableStore(spark, root)
        self.table = KeyedTable(
            self._tables, "facts", FACTS.ddl, [FACTS.primary_key], version="message_id"
        )
        self.set_aside = KeyedTable(self._tables, "set_aside", FEED.ddl, ["message_id"])

    def upsert(self, messages: DataFrame) -> None:
        """Apply a change feed batch. An older message never overwrites a newer one."""
        with self._tables.together():
            self.set_aside.merge(get_messages_without_key(messages))
            self.table.merge(get_latest_states(messages), is_removal=col("is_deleted"))


class DayPartitionedFactTable:
    """A fact table partitioned by date, so that each day can be overwritten independently.

    Facts with a null or invalid ``date_key`` share one table, however many such keys occur.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._undated = AppendTable(JobTableStore(spark, root), "undated", FACTS.ddl)
        self.folder = f"{root}/facts"
        self.extract_folder = f"{root}/last_extract"

    def read(self) -> DataFrame:
        undated = self._undated.read()
        if not storage.exists(self._spark, self.folder):
            return undated
        return undated.unionByName(
            self._spark.read.schema(FACTS.ddl).parquet(self.folder)
        )

    def replace_days(self, facts: DataFrame) -> None:
        """Overwrite the date keys present in ``facts`` without reading other date partitions."""
        has_valid_date = date_from_key(col("date_key")).isNotNull()
        self._replace_real_days(facts.where(has_valid_date))
        undated = facts.where(~has_valid_date).select(*FACTS.columns)
        if not undated.isEmpty():
            keys = undated.select("date_key").distinct()
            retained = lookup(
                self._undated.read(), keys, "date_key", "left_anti", match_nulls=True
            )
            self._undated.replace(retained.union(undated))

    def _replace_real_days(self, facts: DataFrame) -> None:
        # Both branches write a low-volume day to one file and split a high-volume day across many.
        # Rebalancing considers only size, so it would send all days of a small input to one task.
        if fills_all_cores(facts):
            repartitioned = facts.hint("rebalance", "date_key")
        else:
            num_cores = self._spark.sparkContext.defaultParallelism
            repartitioned = facts.repartitionByRange(
                num_cores, "date_key", "transaction_id", "amount"
            )
        writer = repartitioned.select(*FACTS.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy="date_key")

    def reload(self, extract: DataFrame) -> None:
        """Overwrite the days with valid rows in a text extract; quarantine rows with cast errors."""
        self.replace_days(
            type_facts(drop_incomplete_rows(extract), self.extract_folder)
        )


class LateCustomerFactBuffer:
    """Splits facts into ``accepted`` rows and rows ``held`` for a late-arriving customer.

    Rows move between the two tables atomically, so an interruption cannot lose a row or release it
    twice.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._tables = JobTableStore(spark, root)
        self.accepted = AppendTable(self._tables, "accepted", FACTS.ddl)
        self.held = AppendTable(self._tables, "quarantine", FACTS.ddl)

    def load(self, facts: DataFrame, customers: DataFrame) -> None:
        """Make the first split: facts that name an unknown customer are held."""
        unknown_ids = materialize_for_join(
            find_unknown_keys(facts, customers, "customer_id").select("customer_id")
        )
        with self._tables.together():
            self.accepted.replace(
                lookup(facts, unknown_ids, "customer_id", "left_anti")
            )
            self.held.replace(lookup(facts, unknown_ids, "customer_id", "left_semi"))

    def replay(self, records: DataFrame) -> DataFrame:
        """Release quarantined facts whose customer has a record, and return each fact's status."""
        arrived_customers = get_latest_records(records).select(
            "customer_id", lit(True).alias("released"), "risk_segment"
        )
        flagged_facts = materialize(
            lookup(self.held.read(), arrived_customers, "customer_id", "left").fillna(
                {"released": False}
            )
        )
        with self._tables.together():
            self.accepted.append(flagged_facts.where("released"))
            self.held.replace(flagged_facts.where("NOT released"))
        return flagged_facts
