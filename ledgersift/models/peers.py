"""Cluster customers into behavioural peer groups for comparing their activity."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    sqrt,
    stddev_pop,
)

from ledgersift.functions import amounts
from ledgersift.runtime import materialize, create_small_dataframe

MEASURES = ("log_txn", "mean_log_amount", "outflow_share")

_STANDARDISED_COLUMNS = [f"{name}_standardised" for name in MEASURES]
# A standard deviation below this is floating-point noise, so the column is treated as constant.
_MIN_STDDEV = 1e-12


def _standardise(measures: DataFrame) -> DataFrame:
    moments = measures.agg(
        *(array(avg(name), stddev_pop(name)) for name in MEASURES)
    ).first()
    return measures.withColumns(
        {
            output_col: (
                (col(name) - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)
            )
            for output_col, name, (mean, stddev) in zip(
                _STANDARDISED_COLUMNS, MEASURES, moments
            )
        }
    )


def _cluster(points: DataFrame, n_groups: int, seed: int) -> DataFrame:
    # Deduplicate into weighted points so identical customers cannot dominate the initial centroids.
    weighted_points = materialize(points.groupBy(*_STANDARDISED_COLUMNS).count())
    n_groups = min(n_groups, weighted_points.count())
    if n_groups < 2:
        return points.withColumn("peer_group", lit(0))
    assembler = VectorAssembler(inputCols=_STANDARDISED_COLUMNS, outputCol="features")
    estimator = KMeans(
        k=n_groups,
        seed=seed,
        maxIter=50,
        tol=0.01,
        weightCol="count",
        predictionCol="peer_group",
    )
    return estimator.fit(assembler.transform(weighted_points)).transform(
        assembler.transform(points)
    )


def peer_groups(
    facts: DataFrame, customers: DataFrame, n_groups: int = 5, seed: int = 0
) -> DataFrame:
    """Return each active customer's `MEASURES`, k-means cluster and distance to its centroid."""
    measures = materialize(
        facts.where(amounts.is_finite())
        .groupBy("customer_id")
        .agg(
            log(count("*")).alias("log_txn"),
            avg(amounts.log_size()).alias("mean_log_amount"),
            avg((col("amount") < 0).cast("double")).alias("outflow_share"),
        )
        .join(customers, "customer_id", "left_semi")
    )
    clustered = _cluster(_standardise(measures), n_groups, seed)
    means = (
        clustered.groupBy("peer_group")
        .agg(array(*map(avg, _STANDARDISED_COLUMNS)))
        .take(n_groups)
    )
    centroids = create_small_dataframe(
        facts.sparkSession, means, "peer_group int, centre array<double>"
    )
    squared_diffs = (
        (col(name) - col("centre")[i]) ** 2
        for i, name in enumerate(_STANDARDISED_COLUMNS)
    )
    return clustered.join(broadcast(centroids), "peer_group").select(
        "customer_id",
        *MEASURES,
        "peer_group",
        sqrt(reduce(operator.add, squared_diffs)).alias("peer_distance"),
    )
