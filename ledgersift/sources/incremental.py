"""Manifest-backed Parquet tables for incremental batch jobs.

Parquet files cannot be updated in place, so every write goes to a new folder. A small manifest,
committed at the end of the batch, lists the folders that make up each table. Batches are therefore
atomic across tables, a job that fails mid-batch leaves the previous versions readable, and the
amortised cost of a write scales with the batch size rather than the table size.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from ledgersift import storage
from ledgersift.functions.columns import named
from ledgersift.operators.pruning import filter_by_keys
from ledgersift.operators.skew import lookup
from ledgersift.runtime import (
    estimate_input_bytes,
    is_tiny_input,
    create_small_dataframe,
)

# Number of parts with the same write count that triggers compaction into one. After a million
# batches, a table has a few dozen parts and each row has been rewritten about six times.
PARTS_PER_FOLD = 8

# Tombstone flag for change records that delete a key.
REMOVED = "_removed"
_VERSION = "_version"
_FOLDED_VERSION = "_folded_version"


@dataclass
class _Manifest:
    """Each table's latest snapshot folder, and subsequent part folders with their write counts."""

    n_batches: int = 0
    snapshots: dict[str, str] = field(default_factory=dict)
    parts: dict[str, dict[str, int]] = field(default_factory=dict)

    def of(self, table: str) -> tuple[list[str], list[str]]:
        snapshot = self.snapshots.get(table)
        return [snapshot] if snapshot else [], list(self.parts.get(table, ()))


class JobTableStore:
    """A job's tables, stored under ``root``. Supports multiple readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._published = _Manifest()
        self._draft: _Manifest | None = None
        manifest_names = storage.list_names(spark, f"{root}/_manifests")
        self._next_no = max(map(int, filter(str.isdigit, manifest_names)), default=0)

    def manifest(self) -> _Manifest:
        """Return the latest manifest, including commits made by other processes."""
        while text := storage.read_control_file(
            self.spark, f"{self.root}/_manifests/{self._next_no}"
        ):
            self._published = _Manifest(**json.loads(text))
            self._next_no += 1
        return self._published

    def is_due(self, batch_no: int) -> bool:
        """Return whether the zero-based ``batch_no`` is the next batch rather than a replay."""
        next_batch_no = self.manifest().n_batches
        if batch_no > next_batch_no:
            raise ValueError(
                f"batch {batch_no} is out of order: {next_batch_no} is not applied yet"
            )
        return batch_no == next_batch_no

    @contextmanager
    def together(self, batch_no: int | None = None) -> Iterator[_Manifest]:
        """Atomically commit the enclosed writes and record ``batch_no`` as applied.

        Reads return the previous table versions until the commit.
        """
        if self._draft is not None:
            yield self._draft
            return
        self._draft = copy.deepcopy(self.manifest())
        location = f"{self.root}/_manifests/{self._next_no}"
        if batch_no is not None:
            self._draft.n_batches = batch_no + 1
        try:
            yield self._draft
            storage.publish_note(
                self.spark, location, json.dumps(asdict(self._draft), indent=2)
            )
        finally:
            self._draft = None


class _Table:
    def __init__(self, tables: JobTableStore, name: str, ddl: str) -> None:
        self._tables = tables
        self.name = name
        self.folder = f"{tables.root}/{name}"
        self.ddl = ddl
        self.columns = StructType.fromDDL(ddl).names

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with a new snapshot."""
        with self._tables.together() as manifest:
            manifest.snapshots[self.name] = self._write(df.select(*self.columns))
            manifest.parts.pop(self.name, None)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which can be deleted while the job is not running."""
        snapshot, parts = self._folders()
        unused = set(storage.list_names(self._tables.spark, self.folder)) - {
            *snapshot,
            *parts,
        }
        return [f"{self.folder}/{name}" for name in sorted(unused)]

    def _folders(self) -> tuple[list[str], list[str]]:
        return self._tables.manifest().of(self.name)

    def _write(self, df: DataFrame) -> str:
        folder_name = uuid.uuid4().hex
        df.write.parquet(f"{self.folder}/{folder_name}")
        return folder_name

    def _scan(self, folder_names: Sequence[str], ddl: str) -> DataFrame:
        spark = self._tables.spark
        if not folder_names:
            return create_small_dataframe(spark, [], ddl)
        return spark.read.schema(ddl).parquet(
            *(f"{self.folder}/{name}" for name in folder_names)
        )

    def _combine(self, parts: Sequence[str]) -> DataFrame:
        return self._scan(parts, self.ddl)

    def _add_part(self, df: DataFrame) -> DataFrame:
        with self._tables.together() as manifest:
            parts = manifest.parts.setdefault(self.name, {})
            new_part, n_writes = self._write(df), 1
            parts[new_part] = n_writes
            while (
                len(tier_parts := [p for p in parts if parts[p] == n_writes])
                == PARTS_PER_FOLD
            ):
                n_writes = sum(map(parts.pop, tier_parts))
                parts[self._write(self._combine(tier_parts))] = n_writes
        return self._combine([new_part])


class AppendTable(_Table):
    """A table that supports incremental appends."""

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``keys_df`` on any subset of its columns."""
        snapshot, parts = self._folders()
        return filter_by_keys(self._scan(snapshot + parts, self.ddl), keys_df)

    def append(self, df: DataFrame) -> DataFrame:
        """Append the rows and return them as stored."""
        return self._add_part(df.select(*map(named, self.columns)))


class KeyedTable(_Table):
    """A merge-on-read table that supports upserts and deletes by key. Key matching is null-safe.

    Changes supersede the base rows, whose keys need not be unique. Among changes to the same key,
    the latest merge takes precedence, or the highest value of the ``version`` column if specified.

    Every read joins the base rows with the changes. Once the changes reach half the snapshot's size
    in bytes, the next merge first compacts the table with `fold` to keep read costs bounded.
    """

    def __init__(
        self,
        tables: JobTableStore,
        name: str,
        ddl: str,
        key: Sequence[str],
        version: str | None = None,
    ) -> None:
        super().__init__(tables, name, ddl)
        self.key = list(key)
        self._version = version
        schema = StructType.fromDDL(ddl)
        versions_schema = StructType([schema[column] for column in key]).add(
            _FOLDED_VERSION, "long"
        )
        self._folded = AppendTable(tables, f"{name}_versions", versions_schema.toDDL())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table and reset its key versions, so any later merge takes precedence."""
        with self._tables.together() as manifest:
            super().replace(df)
            manifest.snapshots.pop(self._folded.name, None)

    def fold(self) -> None:
        """Compact changes into a new snapshot, retaining key versions to reject stale updates."""
        changes_df = self._changes(self._folders()[1]).select(*self.key, _VERSION)
        versions_by_key = self._folded.read().union(changes_df).groupBy(*self.key)
        with self._tables.together():
            self.replace(self.read().sortWithinPartitions(self.key[0]))
            if self._version:
                latest_df = versions_by_key.agg(
                    F.max(_FOLDED_VERSION).alias(_FOLDED_VERSION)
                )
                self._folded.replace(latest_df.sort(*self.key))

    def unused_folders(self) -> list[str]:
        return super().unused_folders() + self._folded.unused_folders()

    def read(
        self, keys_df: DataFrame | None = None, start: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by ``keys_df`` on any subset of its key columns.

        For a table that stores only changes, pass the base rows to apply them to as ``start``.
        """
        snapshot, parts = self._folders()
        if start is None and snapshot:
            start = self._scan(snapshot, self.ddl)
        changes_df = filter_by_keys(self._changes(parts), keys_df)
        upserts_df = (
            self._newest(changes_df, parts).where(~col(REMOVED)).select(*self.columns)
        )
        if start is None:
            return upserts_df
        base_df = filter_by_keys(start.select(*self.columns), keys_df)
        if parts:
            base_df = lookup(
                base_df,
                changes_df.select(*self.key),
                self.key,
                "left_anti",
                match_nulls=True,
            )
        return base_df.union(upserts_df)

    def merge(self, df: DataFrame, is_removal: Column | None = None) -> DataFrame:
        """Upsert or delete rows by key. Each key may have at most one upsert and one delete.

        Return the stored changes, including the `REMOVED` tombstone column.
        """
        is_tombstone = lit(False) if is_removal is None else is_removal
        with self._tables.together() as manifest:
            if manifest.of(self.name) == self._folders() and self._is_worth_folding():
                self.fold()
            n_writes = sum(manifest.parts.get(self.name, {}).values())
            version = (col(self._version) if self._version else lit(n_writes)).cast(
                "bigint"
            )
            metadata_columns = (is_tombstone.alias(REMOVED), version.alias(_VERSION))
            changes_df = df.select(*self.columns, *metadata_columns)
            if self._folded.name in manifest.snapshots:
                changes_df = self._not_overruled(
                    changes_df, manifest.snapshots[self._folded.name]
                )
            # Sort so an outlier key widens the min/max statistics of one page, not the whole file.
            return self._add_part(changes_df.sortWithinPartitions(self.key[0])).drop(
                _VERSION
            )

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Delete the keys in ``old_df`` and upsert ``new_df`` in a single `merge`."""
        tombstones_df = old_df.select(*self.columns, lit(True).alias(REMOVED))
        return self.merge(
            tombstones_df.union(new_df.select(*self.columns, lit(False))), col(REMOVED)
        )

    def _is_worth_folding(self) -> bool:
        snapshot, parts = self._folders()
        if not (snapshot and parts) or is_tiny_input(
            changes_df := self._changes(parts)
        ):
            return False
        return 2 * estimate_input_bytes(changes_df) >= estimate_input_bytes(
            self._scan(snapshot, self.ddl)
        )

    def _not_overruled(self, changes_df: DataFrame, versions_folder: str) -> DataFrame:
        """Filter out changes older than the compacted version of their key."""
        versions_df = self._folded._scan([versions_folder], self._folded.ddl)
        versions_df = filter_by_keys(versions_df, changes_df.select(*self.key))
        joined_df = lookup(changes_df, versions_df, self.key, "left", match_nulls=True)
        is_current = col(_FOLDED_VERSION).isNull() | (
            col(_VERSION) >= col(_FOLDED_VERSION)
        )
        return joined_df.where(is_current).drop(_FOLDED_VERSION)

    def _changes(self, parts: Sequence[str]) -> DataFrame:
        return self._scan(parts, f"{self.ddl}, {REMOVED} boolean, {_VERSION} bigint")

    def _combine(self, parts: Sequence[str]) -> DataFrame:
        return self._newest(self._changes(parts), parts)

    def _newest(self, changes_df: DataFrame, parts: Sequence[str]) -> DataFrame:
        """Deduplicate changes across parts, keeping the latest for each key.

        A single part is returned as is, since it has at most one upsert and one delete per key.
        """
        if len(parts) < 2:
            return changes_df
        version_window = Window.partitionBy(*self.key).orderBy(desc(_VERSION), REMOVED)
        ranked_df = changes_df.withColumn("_age", row_number().over(version_window))
        return ranked_df.where(col("_age") == 1).drop("_age")
