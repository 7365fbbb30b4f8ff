"""Streaming ingestion of CSV files into the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.streaming import StreamingQuery

from ledgersift import storage
from ledgersift.functions.columns import quoted
from ledgersift.operators.cleaning import missing_columns
from ledgersift.schema import REASONS, RECORD, SOURCE_RECORDS, to_ddl
from ledgersift.sources import csv_files
from ledgersift.sources.incremental import AppendTable, JobTableStore
from ledgersift.streaming.jobs import follow


class BronzeIngest:
    """Appends landing file records to bronze, quarantining malformed or incomplete ones.

    Each micro-batch is parsed the same way as a batch source and is committed exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Sequence[str] = tuple(SOURCE_RECORDS.columns),
    ) -> None:
        self._tables = JobTableStore(spark, root)
        self._columns = columns
        ddl = to_ddl(dict.fromkeys(map(quoted, [*columns, RECORD, REASONS]), "string"))
        self._records = AppendTable(self._tables, "records", ddl)

    def start(
        self, landing: str, files_per_batch: int = 10_000, **trigger: str | bool
    ) -> StreamingQuery:
        """Start streaming from the landing folder, resuming from the last checkpoint."""
        spark = self._tables.spark
        storage.check_no_overlap(spark, landing, self._tables.root)
        lines = csv_files.stream_lines(
            spark, landing, maxFilesPerTrigger=files_per_batch
        )
        return follow(lines, self._tables, self._append, **trigger)

    def catch_up(self, landing: str, files_per_batch: int = 10_000) -> DataFrame:
        """Ingest all available files, then stop and return the bronze table."""
        self.start(landing, files_per_batch, availableNow=True).awaitTermination()
        return self.bronze()

    def _append(self, lines: DataFrame) -> None:
        records = csv_files.parse_lines(lines, self._columns)
        missing_reason = concat(lit("missing:"), missing_columns(records.drop(RECORD)))
        self._records.append(
            records.withColumn(
                REASONS, coalesce(csv_files.parse_error_reason(), missing_reason)
            )
        )

    def bronze(self) -> DataFrame:
        return self._records.read().where(col(REASONS).isNull()).drop(RECORD, REASONS)

    def set_aside(self) -> DataFrame:
        return self._records.read().where(col(REASONS).isNotNull())
