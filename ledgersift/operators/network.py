"""Graph analysis of customers connected through shared accounts.

The graph is bipartite, with accounts as nodes. An account with a million users therefore adds a
million edges rather than a million squared customer pairs, so no account has to be skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, when

from ledgersift.functions import amounts
from ledgersift.operators.graphs import connected_components, nearest_sources
from ledgersift.operators.reports import fraud_transactions
from ledgersift.operators.skew import HotKeys, lookup
from ledgersift.runtime import materialize
from ledgersift.storage import RollingScratch

_CUSTOMER_ACCOUNT_KEY = ["customer_id", "account_id"]

# Checkpoint scores at this interval during risk propagation to keep query plans short.
_STEPS_PER_CHECKPOINT = 2


def build_customer_account_edges(
    facts: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return edges from known customers to the known accounts they hold or have transacted on.

    Each edge includes the account's ``n_users`` and ``first_user``, its smallest customer id.
    """
    edges = materialize(
        facts.select(*_CUSTOMER_ACCOUNT_KEY)
        .union(accounts.select(*_CUSTOMER_ACCOUNT_KEY))
        .dropna()
        .distinct()
    )
    hot_accounts = HotKeys(edges, "account_id")
    edges = lookup(edges, customers.select("customer_id"), "customer_id", "left_semi")
    account_stats = (
        edges.groupBy("account_id")
        .agg(count("*").alias("n_users"), F.min("customer_id").alias("first_user"))
        .join(accounts, "account_id", "left_semi")
    )
    return lookup(edges, account_stats, "account_id", hot=hot_accounts)


def _is_shared_account() -> Column:
    return col("n_users") > 1


def shared_account_rings(
    facts: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each linked customer's ring (connected component), with its size and fraud count."""
    edges = build_customer_account_edges(facts, customers, accounts).select(
        "customer_id", "first_user"
    )
    members = connected_components(edges).toDF("customer_id", "ring_id")
    fraud_counts = (
        fraud_transactions(facts).groupBy("customer_id").agg(amounts.fraud_txn())
    )
    rings = (
        members.join(fraud_counts, "customer_id", "left")
        .fillna({"fraud_txn": 0})
        .groupBy("ring_id")
        .agg(count("*").alias("ring_size"), F.sum("fraud_txn").alias("ring_fraud_txn"))
    )
    return lookup(members, rings, "ring_id")


def fraud_proximity(
    facts: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each customer's hop count to the nearest customer with fraud, if one is reachable."""
    edges = (
        build_customer_account_edges(facts, customers, accounts)
        .where(_is_shared_account())
        .select(*_CUSTOMER_ACCOUNT_KEY)
    )
    fraud_customers = fraud_transactions(facts).select("customer_id").distinct()
    sources = fraud_customers.join(customers, "customer_id", "left_semi")
    return nearest_sources(edges, sources).toDF(
        "customer_id", "hops", "nearest_source_id"
    )


def fraud_risk_propagation(
    facts: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    n_steps: int = 10,
    own_weight: float = 0.5,
) -> DataFrame:
    """Return each customer's own fraud rate and a risk score propagated through shared accounts.

    In each step, an account's score is the mean of its users' scores, and a customer's score is a
    weighted average of their own rate and their mean account score. Customers with no shared
    accounts keep their own rate and are excluded from propagation.
    """
    fraud_rates = facts.groupBy("customer_id").agg(
        (count_if("is_fraud") / count("*")).alias("own_rate")
    )
    own_rates = materialize(
        customers.select("customer_id")
        .join(fraud_rates, "customer_id", "left")
        .fillna(0)
    )
    edges = materialize(
        _build_weighted_edges(
            build_customer_account_edges(facts, customers, accounts), own_rates
        )
    )
    hot_keys = {key: HotKeys(edges, key) for key in _CUSTOMER_ACCOUNT_KEY}
    scores = own_rates.withColumnRenamed("own_rate", "score")
    checkpoints = RollingScratch(own_rates.sparkSession)
    for step in range(1, n_steps + 1):
        account_scores = (
            lookup(edges, scores, "customer_id", hot=hot_keys["customer_id"])
            .groupBy("account_id")
            .agg(avg("score").alias("value"))
        )
        mean_account_score = F.sum(col("value") * col("n_accounts")) / F.sum(
            "n_accounts"
        )
        scores = (
            lookup(edges, account_scores, "account_id", hot=hot_keys["account_id"])
            .groupBy("customer_id")
            .agg(
                (
                    F.max("own_rate") * own_weight
                    + mean_account_score * (1 - own_weight)
                ).alias("score")
            )
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, checkpoints)
    return own_rates.join(scores, "customer_id", "left").select(
        "customer_id", "own_rate", coalesce("score", "own_rate").alias("risk_score")
    )


def _build_weighted_edges(edges: DataFrame, own_rates: DataFrame) -> DataFrame:
    """Return weighted edges for customers who share an account, with their own fraud rate.

    A customer's unshared accounts all have the same score, so they collapse into one edge.
    """
    linked_customers = (
        edges.where(_is_shared_account()).select("customer_id").distinct()
    )
    linked_rates = own_rates.join(linked_customers, "customer_id")
    weighted_edges = edges.groupBy(
        "customer_id", when(_is_shared_account(), col("account_id"))
    ).agg(F.min("account_id").alias("account_id"), count("*").alias("n_accounts"))
    return lookup(
        weighted_edges.select(*_CUSTOMER_ACCOUNT_KEY, "n_accounts"),
        linked_rates,
        "customer_id",
    )
