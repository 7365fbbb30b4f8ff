"""Bounded-size summaries: sketches, heavy hitters and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log2,
    map_from_arrays,
    percentile_approx,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgersift.functions import amounts
from ledgersift.functions.amounts import REPORTING_THRESHOLD
from ledgersift.functions.dates import trailing_period_ends
from ledgersift.operators.skew import HotKeys, lookup
from ledgersift.operators.star import join_customers, with_full_date
from ledgersift.runtime import materialize, materialize_for_join

# 2**14 HyperLogLog registers: 8 KB a day, with a standard error of 0.8%.
_SKETCH_BITS = 14
_ACCOUNT_BUCKET_BITS = 16


def daily_customer_sketches(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of customer ids for each day."""
    return (
        with_full_date(facts.where(col("customer_id").isNotNull()), dates)
        .groupBy("full_date")
        .agg(
            amounts.total_txn(),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day and over a rolling 30-day window.

    A day may have several sketches, for example one from each load that included that day.
    """
    exploded = sketches.select(
        "total_txn",
        "sketch",
        posexplode(trailing_period_ends(30)).alias("age", "full_date"),
    )
    is_same_day = col("age") == 0
    same_day_sketch = when(is_same_day, col("sketch"))
    return (
        exploded.groupBy("full_date")
        .agg(
            F.sum(when(is_same_day, col("total_txn"))).alias("total_txn"),
            hll_sketch_estimate(hll_union_agg(same_day_sketch)).alias("customers_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers_30d"),
        )
        .where(col("total_txn").isNotNull())
    )


def amount_quantiles(
    facts: DataFrame,
    customers: DataFrame,
    per_milles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of finite amounts per risk segment, within ``1 / accuracy`` rank error."""
    finite_amounts = facts.where(amounts.is_finite()).select("customer_id", "amount")
    quantiles = percentile_approx(
        "amount", [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    per_segment = (
        join_customers(finite_amounts, customers.select("customer_id", "risk_segment"))
        .groupBy("risk_segment")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(per_milles)), quantiles).alias("quantiles"),
        )
    )
    exploded = per_segment.select(
        "*", explode("quantiles").alias("per_mille", "amount_at")
    )
    return exploded.select("risk_segment", "per_mille", "n_values", "amount_at")


def heavy_hitter_accounts(facts: DataFrame, k: int = 1_000) -> DataFrame:
    """Return the accounts with at least ``1 / k`` of all transactions, with exact counts.

    Counting every account would shuffle a row for each. Instead, the first pass counts a fixed
    number of hash buckets, and the second counts only the accounts in buckets that reach the
    threshold. At most ``k`` buckets can qualify.
    """
    bucket = shiftright(F.hash("account_id"), 32 - _ACCOUNT_BUCKET_BITS)
    bucketed = facts.where(col("account_id").isNotNull()).withColumn("bucket", bucket)
    counts = dict(bucketed.rollup("bucket").count().orderBy(desc("count")).take(k + 1))
    n_total = counts.pop(None, 0)
    candidate_buckets = [
        bucket for bucket, n_rows in counts.items() if n_rows * k >= n_total
    ]
    return (
        bucketed.where(col("bucket").isin(candidate_buckets))
        .groupBy("account_id")
        .agg(count("*").alias("approx_txn"))
        .where(col("approx_txn") * k >= n_total)
        .withColumn("n_total", lit(n_total).cast("bigint"))
    )


def audit_sample(
    facts: DataFrame,
    customers: DataFrame,
    per_stratum: int = 100,
    seed: int = 0,
    threshold: float = REPORTING_THRESHOLD,
) -> DataFrame:
    """Take a random sample stratified by risk segment and side of the reporting threshold.

    Only transactions with a unique id and a finite amount qualify. They are ranked by a seeded
    hash of the id, so the sample is independent of input order and partitioning. A log2 histogram
    of the hashes gives a cutoff per stratum, so only the few rows below it need to be sorted.
    """
    unique_facts = (
        facts.where(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            amounts.total_txn(),
            *(F.max(name).alias(name) for name in ("customer_id", "amount")),
        )
        .where((col("total_txn") == 1) & amounts.is_finite())
    )
    segments = customers.select("customer_id", "risk_segment")
    eligible = materialize(
        lookup(
            unique_facts, segments, "customer_id", hot=HotKeys(facts, "customer_id")
        ).select(
            "transaction_id",
            "amount",
            "risk_segment",
            amounts.is_high_value(threshold).alias("is_high_value"),
        )
    )
    stratum_cols = ["risk_segment", "is_high_value"]
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "transaction_id"), 1)
    bucketed = eligible.withColumn("tier", floor(log2(id_hash + 1.0)))
    cumulative_window = Window.partitionBy(*stratum_cols).orderBy("tier")
    candidate_buckets = (
        bucketed.groupBy(*stratum_cols, "tier")
        .count()
        .withColumn(
            "stratum_size", F.sum("count").over(Window.partitionBy(*stratum_cols))
        )
        .withColumn("n_lower", F.sum("count").over(cumulative_window) - col("count"))
        .where(col("n_lower") < per_stratum)
    )
    sample_rank = row_number().over(
        Window.partitionBy(*stratum_cols).orderBy(id_hash, "transaction_id")
    )
    return (
        lookup(
            bucketed,
            materialize_for_join(candidate_buckets),
            [*stratum_cols, "tier"],
            match_nulls=True,
        )
        .withColumn("draw_no", sample_rank)
        .where(col("draw_no") <= per_stratum)
        .select(*eligible.columns, "stratum_size")
    )
