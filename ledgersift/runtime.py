"""Execution helpers for estimating input sizes, materializing results and concurrent actions.

PySpark has no public API for plan size statistics, so those JVM calls are confined to this module.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift import storage

Result = TypeVar("Result")

# Below this size, a single task is faster than trying to parallelize or prune the work.
_TINY_INPUT_BYTES = 1 << 20


def _get_sql_conf(rows: DataFrame):
    """Return the JVM SQLConf, which has numeric sizes; ``spark.conf`` has strings like ``10MB``."""
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total on-disk size of the DataFrame's inputs without triggering a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimate_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def is_tiny_input(rows: DataFrame) -> bool:
    """Return whether the total input size is within both the tiny-input and broadcast thresholds."""
    broadcast_threshold = max(0, _get_sql_conf(rows).autoBroadcastJoinThreshold())
    return estimate_input_bytes(rows) <= min(_TINY_INPUT_BYTES, broadcast_threshold)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast join threshold."""
    size_bytes = _estimate_plan_bytes(table._jdf.queryExecution().optimizedPlan())
    return size_bytes <= _get_sql_conf(table).autoBroadcastJoinThreshold()


def fingerprint(*tables: DataFrame) -> str:
    """Hash the tables' input file paths and total sizes to detect changed inputs."""
    inputs = [
        (sorted(table.inputFiles()), estimate_input_bytes(table)) for table in tables
    ]
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def fills_all_cores(rows: DataFrame) -> bool:
    """Return whether the input is large enough to give every core a full-size file split."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        estimate_input_bytes(rows)
        >= num_cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    )


def get_min_split_bytes(rows: DataFrame) -> int:
    """Return the size in bytes up to which Spark never splits a file."""
    return min(
        _get_sql_conf(rows).filesMaxPartitionBytes(),
        _get_sql_conf(rows).filesOpenCostInBytes(),
    )


def pin_file_splits(spark: SparkSession) -> None:
    """Keep file splits stable across later scans.

    By default, splits depend on the core count, which changes if executors are lost.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive work; leave a large one as is."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if fills_all_cores(rows) else rows.repartition(num_cores)


def materialize(
    rows: DataFrame, passes: storage.RollingScratch | None = None
) -> DataFrame:
    """Write the DataFrame to shared scratch storage as Parquet and read it back.

    Unlike caching, this survives executor loss, truncates lineage, and gives the optimizer an
    actual size for choosing a join strategy. In a loop, reuse the same ``passes`` so that each
    iteration's output replaces the previous one.
    """
    spark = rows.sparkSession
    with (passes or storage.RollingScratch(spark)).next_folder() as output_dir:
        rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


def materialize_for_join(table: DataFrame) -> DataFrame:
    """Materialize a join input that is derived from a large source but is likely to be small.

    This gives the optimizer its actual size, so a small set of invalid keys is broadcast and the
    transactions are not shuffled. A large set is joined like any other table.
    """
    return (
        table if is_tiny_input(table) or fits_broadcast(table) else materialize(table)
    )


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, with a size known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
