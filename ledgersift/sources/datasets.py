"""Parquet datasets that jobs overwrite in full: data layers and marts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgersift import storage
from ledgersift.schema import REASONS, RECORD

_OUTCOME_COLUMN = "row_outcome"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def replace_dataset(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the dataset in ``folder`` and return the data read back."""
    spark = rows.sparkSession
    storage.check_only_spark_output(spark, folder)
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task write both outcome partitions concurrently to avoid sorting by outcome."""
    previous_limit = spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)
    # Spark falls back to sorting once the limit is reached, so it must be greater than two.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, max(int(previous_limit), 3))
    try:
        yield
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_limit)


class ValidatedDataset:
    """A pipeline step's output, partitioned into valid and rejected rows.

    A single write produces both partitions, so the input is read once and they stay consistent.
    Each is a plain Parquet folder: ``row_outcome=kept`` and ``row_outcome=set_aside``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._reader = spark.read

    @property
    def kept_folder(self) -> str:
        return f"{self.folder}/{_OUTCOME_COLUMN}=kept"

    def replace(self, rows: DataFrame) -> ValidatedDataset:
        """Overwrite the dataset, treating rows as valid where the `REASONS` column is null."""
        storage.check_only_spark_output(self.spark, self.folder)
        outcome = when(col(REASONS).isNull(), "kept").otherwise("set_aside")
        writer = rows.withColumn(_OUTCOME_COLUMN, outcome).write.partitionBy(
            _OUTCOME_COLUMN
        )
        with _enable_concurrent_writers(rows.sparkSession):
            writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
                self.folder
            )
        written_names = storage.list_names(self.spark, self.folder)
        for partition in (f"{_OUTCOME_COLUMN}=kept", f"{_OUTCOME_COLUMN}=set_aside"):
            if partition not in written_names:
                rows.limit(0).write.parquet(f"{self.folder}/{partition}")
        self._reader = self.spark.read.schema(rows.schema)
        return self

    def kept(self) -> DataFrame:
        return self._reader.parquet(self.kept_folder).drop(REASONS, RECORD)

    def set_aside(self) -> DataFrame:
        return self._reader.parquet(f"{self.folder}/{_OUTCOME_COLUMN}=set_aside")


def read_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Read a layer with its stored schema, dropping the rejection metadata columns."""
    return spark.read.parquet(folder).drop(REASONS, RECORD)
