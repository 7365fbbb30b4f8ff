"""Utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

# Stack of active `temporary_scratch` scopes, each listing the scratch folders created in it.
_scratch_scopes: list[list[str]] = []


class UnsafeLocationError(ValueError):
    """Raised when a write would destroy data other than the job's own output."""


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    return _resolve_path(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    filesystem, path = _resolve_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def fingerprint(spark: SparkSession, source: str) -> str:
    """Return a metadata hash that changes when a source file is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load(source)
    listing = files.coalesce(spark.sparkContext.defaultParallelism)
    return str(
        listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def write_note(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small control file, such as a progress marker."""
    filesystem, path = _resolve_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_note(spark: SparkSession, location: str, text: str) -> None:
    """Create a new control file atomically, so readers never see a partial write."""
    filesystem, path = _resolve_path(spark, location)
    temp_path = f"{location}.{uuid.uuid4().hex}"
    write_note(spark, temp_path, text)
    if filesystem.exists(path) or not filesystem.rename(
        _resolve_path(spark, temp_path)[1], path
    ):
        raise FileExistsError(f"another job has written {location}")


def read_control_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a control file, or ``None`` if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _canonicalize_path(filesystem, path) -> str:
    if filesystem.getScheme() == "file":
        return (
            "file:" + filesystem.pathToFile(path).getCanonicalPath().rstrip("/") + "/"
        )
    return path.toString().rstrip("/") + "/"


def check_no_overlap(spark: SparkSession, source: str, *outputs: str) -> None:
    """Raise if an output path equals, contains or is inside the source, which may be a glob.

    Spark clears the output folder before reading, so an overlap would delete source data.
    """
    filesystem, pattern = _resolve_path(spark, source)
    matches = [status.getPath() for status in filesystem.globStatus(pattern) or []]
    inputs = [_canonicalize_path(filesystem, path) for path in [pattern, *matches]]
    for output in outputs:
        target = _canonicalize_path(*_resolve_path(spark, output))
        if any(path.startswith(target) or target.startswith(path) for path in inputs):
            raise UnsafeLocationError(f"output {output} overlaps its source {source}")


def check_only_spark_output(spark: SparkSession, folder: str) -> None:
    """Raise if the folder exists and contains anything other than Spark writer output."""
    for name in list_names(spark, folder):
        if not (name.startswith(("part-", "_", ".spark-staging")) or "=" in name):
            raise UnsafeLocationError(
                f"{folder} is not a dataset to replace: it holds {name}"
            )


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new location under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgersift-"))
        root = sc.getCheckpointDir()
    folder = (
        f"{root.rstrip('/')}/ledgersift/{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"
    )
    if _scratch_scopes:
        _scratch_scopes[-1].append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that this process created within the context.

    Results that still depend on those folders must be written elsewhere before exiting.
    """
    _scratch_scopes.append([])
    try:
        yield
    finally:
        for folder in _scratch_scopes.pop():
            _delete(spark, folder)


class RollingScratch:
    """Provides a scratch folder per loop iteration, retaining only the latest."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: str | None = None

    @contextmanager
    def next_folder(self) -> Iterator[str]:
        """Yield a new scratch folder and delete the previous one once the block succeeds."""
        folder = new_scratch_folder(self._spark, "step")
        yield folder
        if self._latest:
            _delete(self._spark, self._latest)
        self._latest = folder


def _delete(spark: SparkSession, own_folder: str) -> None:
    filesystem, path = _resolve_path(spark, own_folder)
    filesystem.delete(path, True)
