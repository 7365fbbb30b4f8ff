"""Mining of feature combinations with high fraud rates, as candidates for new rules.

The facts are aggregated once by all seven features. That small aggregate, rather than the facts, is
then rolled up into rules that constrain subsets of the features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from ledgersift.functions import amounts
from ledgersift.functions.columns import band, sums
from ledgersift.operators.skew import HotKeys, lookup
from ledgersift.operators.star import join_dates
from ledgersift.runtime import materialize
from ledgersift.schema import Dimensions

RULE_FEATURES = (
    "risk_segment",
    "kyc_status",
    "account_type",
    "is_weekend",
    "own_account",
    "is_outflow",
    "size_band",
)
_SIZE_BANDS = (10, 100, 1_000, 10_000)
_COUNT_COLUMNS = ("total_txn", "fraud_txn")


def mine_fraud_rules(
    facts: DataFrame,
    dimensions: Dimensions,
    min_frauds: int = 10,
    min_per_mille: int = 5,
    min_lift: int = 2,
) -> DataFrame:
    """Return rules that meet the thresholds, with null for each unconstrained `RULE_FEATURES` column.

    A rule must match at least ``min_frauds`` frauds and ``min_per_mille`` of all frauds. Its fraud
    rate must be at least ``min_lift`` times that of all labelled facts, and exceed that of every
    more general rule.
    """
    feature_counts = materialize(
        _count_by_features(facts.where(col("is_fraud").isNotNull()), dimensions)
    )
    n_facts, n_frauds = (
        n or 0 for n in feature_counts.agg(*sums(*_COUNT_COLUMNS)).first()
    )
    total_txn, fraud_txn = (_to_decimal(col(name)) for name in _COUNT_COLUMNS)
    rules = materialize(
        _explode_candidate_rules(feature_counts)
        .groupBy("rule")
        .agg(*sums(*_COUNT_COLUMNS))
        .where(
            (fraud_txn >= min_frauds) & (fraud_txn * 1000 >= n_frauds * min_per_mille)
        )
        .where(fraud_txn * n_facts >= total_txn * (n_frauds * min_lift))
    )
    # A more general rule with an equal or higher fraud rate also meets the thresholds above,
    # so it is already in `rules`.
    competing_rules = rules.select("rule", struct(*_COUNT_COLUMNS).alias("rival"))
    is_at_least_as_precise = _to_decimal(
        col("rival.fraud_txn")
    ) * total_txn >= fraud_txn * col("rival.total_txn")
    lift = col("fraud_txn") / col("total_txn") * n_facts / max(1, n_frauds)
    return (
        _explode_candidate_rules(rules.select("rule.*", *_COUNT_COLUMNS))
        .join(competing_rules, "rule")
        .groupBy(*RULE_FEATURES, *_COUNT_COLUMNS)
        .agg(count_if(is_at_least_as_precise).alias("n_as_good"))
        .where("n_as_good = 1")
        .select(*RULE_FEATURES, *_COUNT_COLUMNS, lift.alias("lift"))
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that products of counts cannot overflow."""
    return count.cast("decimal(18, 0)")


def _count_by_features(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    amount = when(amounts.is_finite(), col("amount"))
    amount_features = {
        "is_outflow": amount < 0,
        "size_band": band(F.abs(amount), _SIZE_BANDS),
    }
    counts = (
        join_dates(facts, dimensions.dates.select("date_key", "is_weekend"), "left")
        .withColumns(amount_features)
        .groupBy("customer_id", "account_id", "is_weekend", *amount_features)
        .agg(amounts.total_txn(), amounts.fraud_txn())
    )
    holders = dimensions.accounts.withColumnRenamed("customer_id", "holder_id")
    for key, dimension in (
        ("account_id", holders),
        ("customer_id", dimensions.customers),
    ):
        counts = lookup(counts, dimension, key, "left", hot=HotKeys(facts, key))
    counts_with_ownership = counts.withColumn(
        "own_account", col("customer_id") == col("holder_id")
    )
    return counts_with_ownership.groupBy(*RULE_FEATURES).agg(*sums(*_COUNT_COLUMNS))


def _explode_candidate_rules(df: DataFrame) -> DataFrame:
    """Explode each row into one ``rule`` per non-empty subset of its non-null feature values."""
    feature_mask = explode(sequence(lit(1), lit(2 ** len(RULE_FEATURES) - 1)))
    is_selected = {
        name: bit_get("chosen", lit(bit)) == 1 for bit, name in enumerate(RULE_FEATURES)
    }
    rule = struct(
        *(when(is_selected[name], col(name)).alias(name) for name in RULE_FEATURES)
    )
    has_null_feature = greatest(
        *(is_selected[name] & col(name).isNull() for name in RULE_FEATURES)
    )
    return (
        df.withColumn("chosen", feature_mask)
        .where(~has_null_feature)
        .withColumn("rule", rule)
    )
