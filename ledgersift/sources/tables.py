"""Reader for warehouse tables and their inputs, stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgersift import schema
from ledgersift.schema import Dimensions, TableSpec


@dataclass(frozen=True)
class TableReader:
    """Reads Parquet tables from a folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def location(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.location(spec))

    @property
    def facts(self) -> DataFrame:
        return self.read(schema.FACTS)

    @property
    def customers(self) -> DataFrame:
        return self.read(schema.CUSTOMERS)

    @property
    def accounts(self) -> DataFrame:
        return self.read(schema.ACCOUNTS)

    @property
    def dates(self) -> DataFrame:
        return self.read(schema.DATES)

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.customers, self.accounts, self.dates)

    @property
    def source_lines(self) -> DataFrame:
        return self.read(schema.SOURCE_LINES)

    @property
    def staged(self) -> DataFrame:
        return self.read(schema.STAGED)

    @property
    def branch_files(self) -> DataFrame:
        return self.read(schema.BRANCH_FILES)

    @property
    def feed(self) -> DataFrame:
        return self.read(schema.FEED)

    @property
    def customer_records(self) -> DataFrame:
        return self.read(schema.CUSTOMER_RECORDS)
