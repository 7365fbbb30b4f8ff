"""A write-once bucketed table for repeated key lookups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgersift import storage
from ledgersift.operators.pruning import prune_by_key_range
from ledgersift.runtime import materialize


@dataclass(frozen=True)
class BucketedTable:
    """Parquet files bucketed and sorted by ``key``.

    A lookup of any size shuffles only the requested keys and skips irrelevant Parquet pages.
    """

    spark: SparkSession
    folder: str
    ddl: str
    key: str

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, using one bucket per shuffle partition and one file per bucket."""
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        storage.check_only_spark_output(self.spark, self.folder)
        with self._in_catalog(n_buckets) as table_name:
            df.repartition(n_buckets, self.key).write.insertInto(
                table_name, overwrite=True
            )
        storage.write_note(self.spark, f"{self.folder}/_buckets", str(n_buckets))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the keys in ``keys_df``."""
        if keys_df is None:
            return self.spark.read.schema(self.ddl).parquet(self.folder)
        n_buckets = int(
            storage.read_control_file(self.spark, f"{self.folder}/_buckets")
        )
        with self._in_catalog(n_buckets) as table_name:
            pruned_df = prune_by_key_range(self.spark.table(table_name), keys_df)
            return materialize(pruned_df.join(keys_df, self.key, "left_semi"))

    @contextmanager
    def _in_catalog(self, n_buckets: int) -> Iterator[str]:
        """Temporarily register the files as an external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping the table keeps the files.
        """
        table_name = f"bucketed_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.ddl}) USING parquet CLUSTERED BY ({self.key}) "
            f"SORTED BY ({self.key}) INTO {n_buckets} BUCKETS LOCATION {{location}}",
            location=storage.qualify_path(self.spark, self.folder),
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
