"""Sync the customer dimension and its history with the know-your-customer (KYC) system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from ledgersift.operators.changes import (
    CUSTOMER_DETAILS,
    build_customer_versions,
    is_valid_record,
    get_latest_records,
)
from ledgersift.runtime import materialize
from ledgersift.schema import CUSTOMER_RECORDS, CUSTOMERS
from ledgersift.sources.incremental import AppendTable, JobTableStore, KeyedTable


class CustomerDimension:
    """Each customer's current attributes (SCD Type 1).

    Each row stores the id and effective time of its source record, so an older, late-arriving
    record does not overwrite it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        ddl = CUSTOMER_RECORDS.ddl
        self._tables = JobTableStore(spark, root)
        self.table = KeyedTable(self._tables, "customers", ddl, ["customer_id"])
        self.set_aside = KeyedTable(self._tables, "set_aside", ddl, ["record_id"])

    def read(self) -> DataFrame:
        return self.table.read().select(*CUSTOMERS.columns)

    def load(self, customers: DataFrame) -> None:
        """Initialize from an existing dimension. Any upserted record supersedes these rows."""
        null_version_columns = {
            name: lit(None).cast(CUSTOMER_RECORDS.types[name])
            for name in ("record_id", "effective_at")
        }
        self.table.replace(customers.withColumns(null_version_columns))

    def upsert(self, records: DataFrame) -> DataFrame:
        """Upsert the records and return the dimension with this merge's ``outcome`` per row."""
        details = struct(*CUSTOMER_DETAILS)
        version = struct("effective_at", "record_id")
        existing = self.table.read().select(
            "customer_id", details.alias("old_details"), version.alias("old_stamp")
        )
        is_new = col("old_stamp").isNull()
        outcome = when(is_new, "inserted").when(
            details != col("old_details"), "updated"
        )
        upserts = materialize(
            get_latest_records(records)
            .join(existing, "customer_id", "left")
            .where(is_new | (version > col("old_stamp")))
            .select(*CUSTOMER_RECORDS.columns, outcome.alias("outcome"))
        )
        with self._tables.together():
            self.set_aside.merge(records.where(~is_valid_record()).distinct())
            self.table.merge(upserts)
        outcomes = upserts.select("customer_id", "outcome")
        return (
            self.read()
            .join(outcomes, "customer_id", "left")
            .fillna({"outcome": "unchanged"})
        )


class CustomerHistory:
    """Every version of each customer's attributes, with its validity period (SCD Type 2).

    Source records are also retained: a record that changed nothing on arrival can still start a
    new version if a backdated record with different attributes is later inserted before it.
    """

    _DDL = (
        "customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "name string, kyc_status string, risk_segment string, is_current boolean"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._tables = JobTableStore(spark, root)
        self._records = AppendTable(self._tables, "records", CUSTOMER_RECORDS.ddl)
        self.table = KeyedTable(
            self._tables, "versions", self._DDL, ["customer_id", "valid_from"]
        )

    def fold(self, records: DataFrame) -> None:
        """Merge records, including backdated ones, into the affected customers' history."""
        with self._tables.together():
            new_records = self._records.append(records.where(is_valid_record()))
            affected_ids = new_records.select("customer_id")
            versions = build_customer_versions(
                self._records.read(affected_ids).union(new_records)
            )
            self.table.exchange(self.table.read(affected_ids), versions)
