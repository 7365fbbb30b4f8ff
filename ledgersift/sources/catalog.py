"""A warehouse backed by a Spark catalog database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift import storage
from ledgersift.runtime import run_concurrently
from ledgersift.schema import TableSpec
from ledgersift.sources.incremental import JobTableStore
from ledgersift.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """Parquet tables stored under ``folder`` and queryable in SQL as ``database.table``.

    Each load writes to new version folders. Once all tables are written, a single manifest commits
    them and the catalog is updated to point to them, so a failed load leaves the tables unchanged.

    The catalog cannot enforce keys, so they are recorded as table properties and validated by jobs.
    """

    spark: SparkSession
    database: str
    folder: str

    stores_infinity = True

    @classmethod
    def scratch(cls, spark: SparkSession) -> CatalogWarehouse:
        """Create an empty warehouse in the shared scratch folder."""
        folder = storage.new_scratch_folder(spark, "warehouse")
        return cls(spark, f"warehouse_{uuid.uuid4().hex}", folder)

    @cached_property
    def _versions(self) -> JobTableStore:
        return JobTableStore(self.spark, self.folder)

    @cached_property
    def _attached(self) -> dict[str, str]:
        """The version of each table that this instance last registered in the catalog."""
        return {}

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _location(self, *parts: str) -> str:
        # The catalog would resolve a relative path against its own warehouse directory.
        return storage.qualify_path(self.spark, "/".join([self.folder, *parts]))

    def _publish(
        self, tables: Mapping[str, tuple[DataFrame | None, TableSpec | None]]
    ) -> None:
        """Atomically commit new table versions, each built from a DataFrame, a spec or both."""
        versions = {table: f"version={uuid.uuid4().hex}" for table in tables}

        def write(table: str, df: DataFrame | None, spec: TableSpec | None) -> None:
            storage.check_only_spark_output(self.spark, self._location(table))
            location = self._location(table, versions[table])
            if df is not None:
                df.write.parquet(location)
            schema = StructType.fromDDL(spec.ddl) if df is None else df.schema
            storage.write_note(
                self.spark,
                f"{location}/_definition",
                _build_table_definition(schema, spec),
            )

        with self._versions.together() as manifest:
            run_concurrently(
                self.spark, *(partial(write, table, *tables[table]) for table in tables)
            )
            manifest.snapshots.update(versions)
        for table in tables:
            self._attach(table)

    def _attach(self, table: str) -> None:
        """Register the current version in the catalog. Another session may have committed it."""
        version = self._versions.manifest().snapshots.get(table)
        if version == self._attached.get(table):
            return
        location = self._location(table, version)
        definition = storage.read_control_file(self.spark, f"{location}/_definition")
        if not self._attached:
            create_database = (
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {location}"
            )
            self.spark.sql(
                create_database, name=self.database, location=self._location()
            )
        if self.spark.catalog.tableExists(self._name(table)):
            self.spark.sql("DROP TABLE IDENTIFIER({name})", name=self._name(table))
        escaped_definition = definition.replace("{", "{{").replace("}", "}}")
        create_table = f"CREATE TABLE IDENTIFIER({{name}}) {escaped_definition} LOCATION {{location}}"
        self.spark.sql(create_table, name=self._name(table), location=location)
        self._attached[table] = version

    def _create(self, specs: Sequence[TableSpec]) -> None:
        self._publish({spec.name: (None, spec) for spec in specs})

    def folders_of(self, table: str) -> list[str]:
        return [self._location(table)]

    def unused_folders(self, table: str) -> list[str]:
        """List superseded and uncommitted version folders, which can be deleted between loads."""
        current = self._versions.manifest().snapshots.get(table)
        versions = sorted(storage.list_names(self.spark, self._location(table)))
        return [
            self._location(table, version) for version in versions if version != current
        ]

    def has(self, table: str) -> bool:
        in_manifest = table in self._versions.manifest().snapshots
        return in_manifest or self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        self._attach(table)
        return self.spark.table(self._name(table))

    def append(self, table: str, df: DataFrame) -> None:
        df.select(*self.read(table).columns).write.insertInto(self._name(table))

    def replace(self, table: str, df: DataFrame) -> None:
        self._publish({table: (df, None)})

    def refill(self, spec: TableSpec, df: DataFrame) -> None:
        self.rebuild([(spec, df)])

    def rebuild(self, tables: Sequence[tuple[TableSpec, DataFrame]]) -> None:
        self._publish(
            {spec.name: (df.select(*spec.columns), spec) for spec, df in tables}
        )


def _build_table_definition(schema: StructType, spec: TableSpec | None) -> str:
    """Build the ``CREATE TABLE`` clauses between the table name and ``LOCATION``."""
    definition = f"({schema.toNullable().toDDL()}) USING parquet"
    if spec is None:
        return definition
    properties = f"primary_key = '{spec.primary_key}', foreign_keys = '{','.join(spec.foreign_keys)}'"
    return f"{definition} TBLPROPERTIES ({properties})"
