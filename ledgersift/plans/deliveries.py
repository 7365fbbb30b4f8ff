"""Exactly-once ingestion of files delivered by branches into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    lit,
    sha2,
    size,
    struct,
    when,
)

from ledgersift.operators import deliveries
from ledgersift.operators.skew import lookup
from ledgersift.runtime import materialize
from ledgersift.schema import FACTS, SOURCE_RECORDS, STAGED
from ledgersift.sources.incremental import AppendTable, JobTableStore

_LEDGER_SCHEMA = (
    "file_id bigint, status string, duplicate_of bigint, n_loaded bigint, digest string"
)
_BRONZE_SCHEMA = f"file_id bigint, {STAGED.ddl}, other_fields array<struct<name: string, value: string>>"


class FileLoader:
    """Maintains bronze rows tagged with their ``file_id`` and a ledger of all processed files.

    A run commits its rows and ledger entries atomically, so an interruption cannot lose or
    duplicate a file.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._tables = JobTableStore(spark, root)
        self.bronze = AppendTable(self._tables, "bronze", _BRONZE_SCHEMA)
        self.ledger = AppendTable(self._tables, "ledger", _LEDGER_SCHEMA)

    def load(self, files: DataFrame) -> None:
        """Load the files that are not yet in the ledger."""
        missing_columns = array_except(
            lit(FACTS.columns), deliveries.parse_header(col("content"))
        )
        new_files = materialize(
            files.join(self.ledger.read(), "file_id", "left_anti").select(
                "file_id",
                "delivered_at",
                sha2("content", 256).alias("digest"),
                (size(missing_columns) == 0).alias("has_columns"),
            )
        )
        if new_files.isEmpty():
            return
        statuses = materialize(self._judge(new_files))
        files_to_load = files.join(
            statuses.where(col("status") == "loaded"), "file_id", "left_semi"
        )
        with self._tables.together():
            loaded = self.bronze.append(
                deliveries.parse_complete_records(files_to_load, SOURCE_RECORDS.columns)
            )
            counts = loaded.groupBy("file_id").agg(count("*").alias("n_loaded"))
            self.ledger.append(
                statuses.join(counts, "file_id", "left").fillna({"n_loaded": 0})
            )

    def _judge(self, new_files: DataFrame) -> DataFrame:
        """Return each new file's status, deduplicating by digest to avoid shuffling contents."""
        # Files in the ledger have a null delivered_at here, so they sort before every new file.
        known_files = self.ledger.read().where(col("duplicate_of").isNull())
        originals = (
            new_files.unionByName(known_files, allowMissingColumns=True)
            .groupBy("digest")
            .agg(F.min(struct("delivered_at", "file_id"))["file_id"].alias("original"))
        )
        is_duplicate = col("original") != col("file_id")
        status = when(is_duplicate, "duplicate").when(col("has_columns"), "loaded")
        return lookup(new_files, originals, "digest").select(
            "file_id",
            status.otherwise("refused").alias("status"),
            when(is_duplicate, col("original")).alias("duplicate_of"),
            "digest",
        )
