"""Unsupervised anomaly scoring of transactions against customer and account baselines.

The score is a sum of surprisals, each the negative log-likelihood of one feature of the transaction
given the *other* transactions of that customer or account. A weak prior smooths short histories,
so a new customer's first transactions are not automatically anomalies.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    get,
    greatest,
    lit,
    log,
    log1p,
    nullif,
    rank,
    spark_partition_id,
    struct,
    when,
)

from ledgersift.functions import amounts
from ledgersift.functions.columns import named, sums
from ledgersift.operators.skew import (
    HotKeys,
    repartition_by_key,
    lookup,
    transform_with_skew_split,
)
from ledgersift.operators.star import join_dates
from ledgersift.runtime import materialize, materialize_for_join
from ledgersift.schema import Dimensions

_CUSTOMER_ACCOUNT_KEY = ["customer_id", "account_id"]
_CUSTOMER_DAY_KEY = ["customer_id", "full_date"]
_BASELINE_STATS = ("n", "n_outflows", "n_weekend", "n_sized", "sum_size", "sum_squares")

# Prior variance of log amounts, and its weight in pseudo-observations.
_PRIOR_VARIANCE = 1.0
_PRIOR_ROWS = 4
# Log amounts are modelled with a Student's t distribution. Its heavy tails keep a single outlier
# from dominating the other score components.
_DEGREES_OF_FREEDOM = 8
# Prior transaction rate: one transaction per customer in this many days.
_PRIOR_DAYS = 30
# An infinite or NaN amount scores about as high as the largest finite amount would.
_INVALID_AMOUNT_SURPRISAL = 100.0

# Scores are ranked in bands. Bands are hash-partitioned, so they must be small to avoid skew.
_BANDS_PER_PARTITION = 4
# Sampling only affects band sizes, never the ranks.
_SAMPLE_PER_BAND = 50


def _with_features(facts: DataFrame, dates: DataFrame) -> DataFrame:
    return join_dates(facts, dates.drop("day_of_week"), "left").withColumns(
        {"log_size": amounts.log_size(), "is_outflow": col("amount") < 0}
    )


def _compute_baselines(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the row count, account holder and both baselines for each customer-account pair."""
    log_size = col("log_size")
    pair_stats = materialize(
        df.groupBy(*_CUSTOMER_ACCOUNT_KEY).agg(
            count("*").alias("n"),
            count_if("is_outflow").alias("n_outflows"),
            count_if("is_weekend").alias("n_weekend"),
            count(log_size).alias("n_sized"),
            F.sum(log_size).alias("sum_size"),
            F.sum(log_size * log_size).alias("sum_squares"),
            F.min("full_date").alias("first_day"),
            F.max("full_date").alias("last_day"),
        )
    )
    hot_keys = {key: HotKeys(pair_stats, key) for key in _CUSTOMER_ACCOUNT_KEY}
    baselines = pair_stats.select(*_CUSTOMER_ACCOUNT_KEY, col("n").alias("n_together"))
    n_days = (datediff(F.max("last_day"), F.min("first_day")) + 1).alias("n_days")
    for key, name in zip(_CUSTOMER_ACCOUNT_KEY, ("customer", "account")):
        totals = pair_stats.groupBy(key).agg(
            struct(*sums(*_BASELINE_STATS), n_days).alias(name)
        )
        baselines = lookup(baselines, totals, key, "left", hot=hot_keys[key])
    holders = accounts.select("account_id", col("customer_id").alias("holder_id"))
    return lookup(baselines, holders, "account_id", "left", hot=hot_keys["account_id"])


def _with_history(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the `_compute_baselines` columns and the customer's daily transaction count to the facts.

    The count, ``n_that_day``, is null unless it exceeds one. A single shuffle by customer adds
    both, except for hot customers, whose rows use lookup joins instead.
    """
    baselines = _compute_baselines(
        _with_features(facts, dimensions.dates), dimensions.accounts
    )
    baselines = materialize_for_join(
        baselines.select(
            *_CUSTOMER_ACCOUNT_KEY,
            struct(*baselines.drop(*_CUSTOMER_ACCOUNT_KEY).columns).alias("habits"),
        )
    )
    hot_keys = HotKeys(facts, "customer_id", gathered=True)

    def enrich_regular_rows(df: DataFrame) -> DataFrame:
        regular_baselines = baselines.where(~hot_keys.is_hot()).withColumnRenamed(
            "habits", "offer"
        )
        combined = repartition_by_key(
            df.unionByName(regular_baselines, allowMissingColumns=True), "customer_id"
        )
        day_window = Window.partitionBy(*_CUSTOMER_DAY_KEY)
        pair_window = Window.partitionBy(*_CUSTOMER_ACCOUNT_KEY)
        daily_count = count(when(col("full_date").isNotNull(), col("customer_id")))
        return (
            _with_features(combined, dimensions.dates)
            .withColumn("n_that_day", daily_count.over(day_window))
            .withColumn("n_that_day", when(col("n_that_day") > 1, col("n_that_day")))
            .withColumn("habits", first("offer", ignorenulls=True).over(pair_window))
            .where(col("offer").isNull())
            .drop("offer")
        )

    def enrich_hot_rows(df: DataFrame) -> DataFrame:
        df = _with_features(df, dimensions.dates)
        daily_counts = df.groupBy(*_CUSTOMER_DAY_KEY).agg(
            count("*").alias("n_that_day")
        )
        df = lookup(
            df,
            materialize_for_join(daily_counts.where("n_that_day > 1")),
            _CUSTOMER_DAY_KEY,
            "left",
        )
        hot_baselines = materialize_for_join(baselines.where(hot_keys.is_hot()))
        return lookup(
            df,
            hot_baselines,
            _CUSTOMER_ACCOUNT_KEY,
            hot=HotKeys(facts, *_CUSTOMER_ACCOUNT_KEY),
            match_nulls=True,
        )

    return transform_with_skew_split(
        facts, hot_keys, enrich_regular_rows, enrich_hot_rows
    ).select("*", "habits.*")


def _size_surprisal(baseline: Column) -> Column:
    log_size = col("log_size")
    n_others = nullif(baseline["n_sized"] - 1, lit(0))
    mean = (baseline["sum_size"] - log_size) / n_others
    sum_sq_deviations = (
        baseline["sum_squares"] - log_size * log_size - n_others * mean * mean
    )
    variance = (sum_sq_deviations + _PRIOR_ROWS * _PRIOR_VARIANCE) / (
        n_others - 1 + _PRIOR_ROWS
    )
    z_squared = (log_size - mean) * (log_size - mean) / (variance * (1 + 1 / n_others))
    return (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / _DEGREES_OF_FREEDOM)


def _categorical_surprisal(n_matching: Column) -> Column:
    """Return the surprisal of a category, with Laplace smoothing.

    ``n_matching`` counts the customer's rows in that category, including the current row.
    """
    return -log(n_matching / (col("customer.n") + 1))


def _flag_surprisal(flag: str, n_true: Column) -> Column:
    n_matching = when(col(flag), n_true).when(~col(flag), col("customer.n") - n_true)
    return _categorical_surprisal(n_matching)


def _burst_surprisal() -> Column:
    """Return each row's share of the Poisson deviance of the customer's other same-day rows."""
    daily_count = col("n_that_day")
    daily_rate = (col("customer.n") - daily_count + 1) / (
        col("customer.n_days") + _PRIOR_DAYS
    )
    n_others = daily_count - 1
    return when(
        n_others > daily_rate,
        (n_others * log(n_others / daily_rate) - n_others + daily_rate) / daily_count,
    )


def anomaly_scores(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add ``anomaly_score``, ``main_reason`` and ``anomaly_rank`` to every fact row.

    Rank 1 is the most anomalous, and ties share a rank. ``main_reason`` is null for a score of 0.
    """
    is_non_holder = ~col("holder_id").eqNullSafe(col("customer_id"))
    surprisals = {
        "amount_for_customer": _size_surprisal(col("customer")),
        "amount_for_account": _size_surprisal(col("account")),
        "amount_not_finite": when(~amounts.is_finite(), _INVALID_AMOUNT_SURPRISAL),
        "busy_day": _burst_surprisal(),
        "direction": _flag_surprisal("is_outflow", col("customer.n_outflows")),
        "day_of_week": _flag_surprisal("is_weekend", col("customer.n_weekend")),
        "foreign_account": when(
            col("account_id").isNotNull() & is_non_holder,
            _categorical_surprisal(col("n_together")),
        ),
    }
    components = _with_history(facts, dimensions).select(
        *map(named, facts.columns),
        *(
            coalesce(surprisal, lit(0.0)).alias(name)
            for name, surprisal in surprisals.items()
        ),
    )
    total = reduce(operator.add, map(col, surprisals))
    reason_indices = (
        when(col(name) == col("strongest"), i) for i, name in enumerate(surprisals)
    )
    scored = materialize(
        components.withColumn(
            "strongest", nullif(greatest(*surprisals), lit(0.0))
        ).select(
            *map(named, facts.columns),
            total.alias("anomaly_score"),
            coalesce(*reason_indices).alias("main_reason"),
        )
    )
    # Map reason indices to names only after ranking, to reduce the shuffle size.
    return _with_anomaly_rank(scored).withColumn(
        "main_reason", get(lit(list(surprisals)), "main_reason")
    )


def _compute_band_edges(scored: DataFrame) -> list[float]:
    """Compute roughly equal-frequency band edges. A very frequent score gets its own band."""
    n_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bands = _BANDS_PER_PARTITION * n_partitions
    fraction = min(1.0, _SAMPLE_PER_BAND * n_bands / max(scored.count(), 1))
    sample = scored.select("anomaly_score").sample(fraction, seed=0)
    probabilities = [i / n_bands for i in range(1, n_bands)]
    quantiles = sample.approxQuantile(
        "anomaly_score", probabilities, 0.25 / n_bands
    ) or [0.0]
    return sorted(
        {
            -math.inf,
            *quantiles,
            *(math.nextafter(q, math.inf) for q in quantiles),
            math.inf,
        }
    )


def _with_anomaly_rank(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_rank`` in one shuffle: the rank within a band plus the rows in higher bands.

    A band with a single distinct score needs no sorting, so its rows stay spread across partitions.
    """
    score = col("anomaly_score")
    band = col("band")
    banded = Bucketizer(
        splits=_compute_band_edges(scored),
        inputCol="anomaly_score",
        outputCol="band",
        handleInvalid="keep",
    ).transform(scored)
    banded = banded.withColumn("band", band.cast("int"))
    rank_offset = F.sum("n_rows").over(Window.orderBy(band.desc())) - col("n_rows")
    band_stats = (
        banded.groupBy(band)
        .agg(
            count("*").alias("n_rows"), (F.min(score) == F.max(score)).alias("is_tied")
        )
        .select(band, "is_tied", rank_offset.alias("n_higher"))
    )
    rank_in_band = rank().over(
        Window.partitionBy("n_higher", "part").orderBy(score.desc())
    )
    return (
        banded.join(materialize_for_join(band_stats), "band")
        .withColumn("part", when(col("is_tied"), spark_partition_id()))
        .withColumn("anomaly_rank", col("n_higher") + rank_in_band)
        .select(*map(named, scored.columns), "anomaly_rank")
    )
