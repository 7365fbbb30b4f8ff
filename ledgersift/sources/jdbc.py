"""Warehouse backed by an external relational database, such as PostgreSQL."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession

from ledgersift.schema import FACTS, TableSpec
from ledgersift.sources.warehouse import KeysInUseError, Warehouse

log = logging.getLogger(__name__)

# Prefix of the Spark config keys for the JDBC url, user and password.
SETTINGS_PREFIX = "spark.ledgersift.jdbc."

_MAX_LOAD_ATTEMPTS = 3
_HISTOGRAM_BINS = 256


@dataclass(frozen=True)
class JdbcWarehouse(Warehouse):
    """JDBC warehouse that executors read and write over up to ``connections`` connections.

    The password is only passed as a connection property. It never appears in the URL, in this
    object's ``repr`` or in log and error messages.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    # Some databases support infinity, but loads should behave the same on every database.
    stores_infinity = False

    @classmethod
    def from_session(cls, spark: SparkSession, fallback: str) -> JdbcWarehouse:
        """Use the database in the Spark config, or else an `embedded` one named ``fallback``."""
        url, user, password = (
            spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("url", "user", "password")
        )
        return cls(spark, url, user, password) if url else cls.embedded(spark, fallback)

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> JdbcWarehouse:
        """Use an in-memory Derby database for testing. It runs in-process and opens no port."""
        log.warning(
            "Using the embedded database %s, which only this process sees. Executors in other "
            "processes cannot reach it; set %surl to use a real one.",
            name,
            SETTINGS_PREFIX,
        )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    @property
    def _properties(self) -> dict[str, str]:
        login = {"user": self.user, "password": self.password}
        credentials = {
            name: value for name, value in login.items() if value is not None
        }
        return {
            "batchsize": "10000",
            "fetchsize": "10000",
            **self.options,
            **credentials,
        }

    @property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _summary(self, query: str) -> list[Row]:
        """Push an aggregate query down to the database and collect its small result."""
        return self.spark.read.jdbc(
            self.url, f"({query}) q", properties=self._properties
        ).collect()

    @property
    def _spark_jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def _options_for(self, table: str):
        properties = self.spark._jvm.PythonUtils.toScalaMap(self._properties)
        return self._spark_jdbc.JdbcOptionsInWrite(
            self.url, _validate_table_name(table), properties
        )

    @contextmanager
    def _connection(self, table: str) -> Iterator:
        """Open a connection with Spark's factory, for SQL the DataFrame API cannot express."""
        connection = self._dialect.createConnectionFactory(
            self._options_for(table)
        ).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def _in_one_transaction(self, table: str, statements: list[str]) -> None:
        with self._connection(table) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def has(self, table: str) -> bool:
        with self._connection(table) as connection:
            return self._spark_jdbc.JdbcUtils.tableExists(
                connection, self._options_for(table)
            )

    def _create(self, specs: Sequence[TableSpec]) -> None:
        self._in_one_transaction(specs[0].name, list(map(self._creation, specs)))

    def _creation(self, spec: TableSpec) -> str:
        quote = self._dialect.quoteIdentifier
        constraints = [f"PRIMARY KEY ({quote(spec.primary_key)})"]
        for dimension in spec.dimensions:
            key = quote(dimension.primary_key)
            constraints.append(
                f"FOREIGN KEY ({key}) REFERENCES {dimension.name} ({key})"
            )
        jvm = self.spark._jvm
        schema = jvm.org.apache.spark.sql.types.StructType.fromDDL(spec.ddl)
        columns = self._spark_jdbc.JdbcUtils.schemaString(
            self._dialect, schema, False, jvm.scala.Option.empty()
        )
        return f"CREATE TABLE {spec.name} ({columns}, {', '.join(constraints)})"

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, _validate_table_name(table), mode, self._properties)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows atomically through a staging table, as in `replace`."""
        self._in_one_transaction(table, self._prepare_insertion(table, df))

    def _prepare_insertion(self, table: str, df: DataFrame) -> list[str]:
        """Load the staging table and return the statements that insert from it and drop it."""
        staging = self._fill_side_table(table, df)
        columns = ", ".join(map(self._dialect.quoteIdentifier, df.columns))
        insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
        return [insert_sql, f"DROP TABLE {staging}"]

    def rebuild(self, tables: Sequence[tuple[TableSpec, DataFrame]]) -> None:
        statements = [
            f"DROP TABLE {spec.name}" for spec, _ in tables[::-1] if self.has(spec.name)
        ]
        for spec, df in tables:
            statements.append(self._creation(spec))
            statements += self._prepare_insertion(spec.name, df.select(*spec.columns))
        self._in_one_transaction(tables[0][0].name, statements)

    def refill(self, spec: TableSpec, df: DataFrame) -> None:
        """Reload by merging from a staging table, since a foreign key target cannot be dropped."""
        if not self.has(spec.name):
            self.rebuild([(spec, df)])
            return
        table = spec.name
        staging = self._fill_side_table(spec.name, df)
        key, *columns = map(
            self._dialect.quoteIdentifier, [spec.primary_key, *spec.columns]
        )
        index_sql = f"CREATE INDEX {staging}_key ON {staging} ({key})"
        self._in_one_transaction(table, [index_sql])
        not_in_source = (
            f"NOT EXISTS (SELECT 1 FROM {staging} n WHERE n.{key} = {table}.{key})"
        )
        if spec in FACTS.dimensions and self.has(FACTS.name):
            n_used, min_key = self._summary(
                f"SELECT COUNT(*) AS n, MIN({key}) AS lo FROM {table} "
                f"WHERE {not_in_source} AND {key} IN (SELECT {key} FROM {FACTS.name})"
            )[0]
            if n_used:
                raise KeysInUseError(
                    f"{table} would lose {n_used} keys in use, such as {min_key}"
                )
        assignments = ", ".join(f"{name} = n.{name}" for name in columns if name != key)
        merge_sql = (
            f"MERGE INTO {table} t USING {staging} n ON t.{key} = n.{key} "
            f"WHEN MATCHED THEN UPDATE SET {assignments} WHEN NOT MATCHED THEN "
            f"INSERT ({', '.join(columns)}) VALUES ({', '.join(f'n.{name}' for name in columns)})"
        )
        delete_sql = f"DELETE FROM {table} WHERE {not_in_source}"
        self._in_one_transaction(
            table, [delete_sql, merge_sql, f"DROP TABLE {staging}"]
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's rows and schema; readers see the old table until the commit.

        Executors load a staging table, which is then swapped in within a single transaction.
        """
        staging = self._fill_side_table(table, df)
        is_derby = self.url.startswith("jdbc:derby:")
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        statements = [f"DROP TABLE {table}"] if self.has(table) else []
        statements.append(rename_sql.format(staging, table.rpartition(".")[2]))
        self._in_one_transaction(table, statements)

    def _fill_side_table(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to the staging table ``<table>_loading`` and return its name.

        If an executor is lost just after committing, the task retry inserts duplicates. A row
        count check detects this and reloads the staging table.
        """
        staging = f"{table}_loading"
        n_expected = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._write(staging, df, "overwrite")
            n_loaded = self._summary(f"SELECT COUNT(*) AS n FROM {staging}")[0][0]
            if n_loaded == n_expected:
                return staging
            log.warning("%s holds %d rows instead of %d", staging, n_loaded, n_expected)
        raise RuntimeError(
            f"could not load exactly {n_expected} rows; {table} is unchanged"
        )

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table in balanced range partitions on an integer column, by default the first.

        The outer ranges are unbounded and nulls get their own partition, so each row is read
        exactly once regardless of its key. A partition skewed by a hot key or nulls is split
        further by taking the other integer columns modulo the number of splits.
        """
        df = self.spark.read.jdbc(
            self.url, _validate_table_name(table), properties=self._properties
        )
        int_cols = [
            name for name, sql_type in df.dtypes if sql_type in ("int", "bigint")
        ]
        split_on = split_on or next(iter(int_cols), None)
        if split_on is None or self.connections < 3:
            return df
        key = self._dialect.quoteIdentifier(split_on)
        ranges = [f"{key} IS NULL"]
        for low, high in pairwise([None, *self._boundaries(table, key), None]):
            lower_bound = f"{key} IS NOT NULL" if low is None else f"{key} >= {low}"
            ranges.append(
                lower_bound if high is None else f"{lower_bound} AND {key} < {high}"
            )
        if salt_cols := [
            self._dialect.quoteIdentifier(col) for col in int_cols if col != split_on
        ]:
            ranges = self._shared_out(table, ranges, salt_cols)
        return self.spark.read.jdbc(
            self.url, table, predicates=ranges, properties=self._properties
        )

    def _shared_out(
        self, table: str, ranges: list[str], salt_cols: list[str]
    ) -> list[str]:
        """Return partition predicates, splitting skewed ranges in proportion to their row count."""
        counts = (
            f"COUNT(CASE WHEN {pred} THEN 1 END) AS n{i}"
            for i, pred in enumerate(ranges)
        )
        sizes = self._summary(f"SELECT {', '.join(counts)} FROM {table}")[0]
        predicates = []
        for pred, size in zip(ranges, sizes):
            n_splits = size * self.connections // max(1, sum(sizes))
            salt = " + ".join(
                f"ABS(MOD(COALESCE({name}, 0), {n_splits}))" for name in salt_cols
            )
            splits = [
                f"{pred} AND MOD({salt}, {n_splits}) = {i}" for i in range(n_splits)
            ]
            predicates += splits if n_splits > 1 else [pred]
        return predicates

    def _boundaries(self, table: str, key: str) -> list[int]:
        """Compute partition boundaries that balance row counts, even with outlier keys."""
        n_ranges = self.connections - 1
        stats_sql = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT({key}) AS n FROM"
        pending = self._summary(f"{stats_sql} {table}")
        target_size = pending[0][2] / n_ranges
        boundaries, cumulative_rows = [], 0
        while pending and target_size:
            low, high, n_rows = map(int, pending.pop())
            if n_rows > target_size and low < high:
                width = (high - low) // _HISTOGRAM_BINS + 1
                bins = self._summary(
                    f"{stats_sql} (SELECT {key}, {key} - MOD({key}, {width}) AS cell FROM {table} "
                    f"WHERE {key} BETWEEN {low} AND {high}) cells GROUP BY cell"
                )
                pending.extend(sorted(bins, reverse=True))
                continue
            if cumulative_rows >= target_size * (len(boundaries) + 1):
                boundaries.append(low)
            cumulative_rows += n_rows
        return boundaries


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table
