"""Fraud scorecard: a logistic regression over a few categorical features.

A transaction's log-odds of fraud are a base value plus the points for its feature levels. That
makes scoring a plain column expression and gives each score an exact explanation. Training scans
the history twice and then iterates only over the counts per combination of levels. The number of
combinations is bounded regardless of the size of the history.
"""

from __future__ import annotations

import json
import operator
from collections import Counter
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ledgersift import storage
from ledgersift.functions import amounts
from ledgersift.functions.columns import named
from ledgersift.functions.values import label_index
from ledgersift.models.traits import FEATURES, CategoricalFeature, with_feature_levels
from ledgersift.operators.skew import HotKeys, lookup
from ledgersift.runtime import fits_broadcast, materialize, run_concurrently
from ledgersift.schema import ACCOUNT_TYPES, KYC_STATUSES, RISK_SEGMENTS, Dimensions
from ledgersift.sources.datasets import replace_dataset

# Name and schema of each profile table stored with the scorecard, by join key.
_PROFILES = {
    "account_id": ("accounts", "account_id bigint, holder_id bigint, type_index int"),
    "customer_id": (
        "customers",
        "customer_id bigint, segment_index int, kyc_index int, usual_size double",
    ),
    "date_key": ("dates", "date_key bigint, on_weekend boolean"),
}


@dataclass(frozen=True)
class FraudModel:
    """A persisted fraud scorecard and its profile tables.

    A level's points are relative to the average training transaction, whose points are zero. If the
    training data lacked either class, ``points`` is empty and every row scores ``fraud_share``.
    """

    INPUTS: ClassVar = ("customer_id", "account_id", "date_key", "amount")

    profiles: dict[str, DataFrame]
    fraud_share: float
    base: float
    points: dict[str, dict[str, float]]

    @classmethod
    def train(
        cls, facts: DataFrame, dimensions: Dimensions, model_dir: str
    ) -> FraudModel:
        """Train on the labelled facts and save the scorecard and profiles to a new ``model_dir``."""
        spark = facts.sparkSession
        if storage.read_control_file(spark, f"{model_dir}/scorecard.json"):
            raise FileExistsError(
                f"{model_dir} already holds a model, which jobs may be using"
            )
        labelled = facts.where(col("is_fraud").isNotNull()).select(
            *cls.INPUTS, "is_fraud"
        )
        writes = {
            key: partial(replace_dataset, df, f"{model_dir}/{_PROFILES[key][0]}")
            for key, df in _build_profiles(labelled, dimensions).items()
        }
        profiles = dict(zip(writes, run_concurrently(spark, *writes.values())))
        scorecard = _fit_scorecard(_extract_feature_levels(labelled, profiles))
        storage.write_note(
            spark, f"{model_dir}/scorecard.json", json.dumps(scorecard, indent=2)
        )
        return cls(profiles, **scorecard)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FraudModel:
        scorecard = storage.read_control_file(spark, f"{model_dir}/scorecard.json")
        if not scorecard:
            raise FileNotFoundError(f"{model_dir} holds no finished model")
        profiles = {
            key: spark.read.schema(ddl).parquet(f"{model_dir}/{name}")
            for key, (name, ddl) in _PROFILES.items()
        }
        return cls(profiles, **json.loads(scorecard))

    def _points(self, feature: CategoricalFeature) -> Column:
        points_by_level = self.points.get(feature.name, {})
        return lit([points_by_level.get(level, 0.0) for level in feature.levels])[
            col(feature.column)
        ]

    def _scored(self, df: DataFrame) -> DataFrame:
        log_odds = reduce(operator.add, map(self._points, FEATURES), lit(self.base))
        score = 1 / (1 + exp(-log_odds)) if self.points else lit(self.fraud_share)
        return _extract_feature_levels(df, self.profiles).withColumn(
            "fraud_score", score
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_score``, a probability. Requires the `INPUTS` columns, which may be null."""
        return self._scored(df).select(*map(named, df.columns), "fraud_score")

    def reasons(self, df: DataFrame, min_score: float, n_reasons: int = 3) -> DataFrame:
        """Return the feature levels that raised the score most, for rows at or above ``min_score``.

        ``odds_factor`` is the factor by which a level multiplied the odds of fraud.
        """
        contributions = [
            struct(
                exp(self._points(feature)).alias("odds_factor"),
                lit(feature.name).alias("trait"),
                lit(feature.levels)[col(feature.column)].alias("level"),
            )
            for feature in FEATURES
        ]
        top_reasons = F.slice(
            sort_array(array(*contributions), asc=False), 1, n_reasons
        )
        is_alert = col("fraud_score") >= min_score
        return (
            self._scored(df)
            .select(
                "*", posexplode(when(is_alert, top_reasons)).alias("position", "reason")
            )
            .where(col("reason.odds_factor") > 1)
            .select(
                *map(named, df.columns),
                "fraud_score",
                (col("position") + 1).alias("reason_no"),
                *("reason.trait", "reason.level", "reason.odds_factor"),
            )
        )


def _build_profiles(history: DataFrame, dimensions: Dimensions) -> dict[str, DataFrame]:
    baselines = (
        history.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(exp(avg(amounts.log_size())).alias("usual_size"))
    )
    customers = dimensions.customers.select(
        "customer_id",
        label_index("risk_segment", RISK_SEGMENTS).alias("segment_index"),
        label_index("kyc_status", KYC_STATUSES).alias("kyc_index"),
    )
    return {
        "account_id": dimensions.accounts.select(
            "account_id",
            col("customer_id").alias("holder_id"),
            label_index("account_type", ACCOUNT_TYPES).alias("type_index"),
        ),
        "customer_id": customers.join(baselines, "customer_id", "full"),
        "date_key": dimensions.dates.select(
            "date_key", col("is_weekend").alias("on_weekend")
        ),
    }


def _extract_feature_levels(df: DataFrame, profiles: dict[str, DataFrame]) -> DataFrame:
    joined = _join_party_profiles(df, profiles["account_id"], profiles["customer_id"])
    hot_keys = HotKeys(df, "date_key")
    return with_feature_levels(
        lookup(joined, profiles["date_key"], "date_key", "left", hot=hot_keys)
    )


def _join_party_profiles(
    df: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each row to its account and customer profiles.

    If neither table can be broadcast, accounts are pre-joined to their holders' profiles, so that
    only rows whose customer is not the account holder are shuffled a second time.
    """
    join_accounts = partial(lookup, df, on="account_id", how="left")
    hot_keys = HotKeys(df, "customer_id")
    join_customers = partial(
        lookup, table=customers, on="customer_id", how="left", hot=hot_keys
    )
    if fits_broadcast(accounts) or fits_broadcast(customers):
        return join_customers(join_accounts(accounts))
    holders = customers.withColumnRenamed("customer_id", "holder_id")
    joined = join_accounts(lookup(accounts, holders, "holder_id", "left"))
    # A plain `==` would push a null filter below the shuffle, so the branches could not reuse it.
    is_holder = col("holder_id").eqNullSafe(col("customer_id"))
    non_holder_rows = joined.where(~is_holder).drop(*holders.drop("holder_id").columns)
    return joined.where(is_holder).unionByName(join_customers(non_holder_rows))


def _fit_scorecard(history: DataFrame) -> dict:
    """Fit the scorecard on labelled rows that already have their feature level columns."""
    label = col("is_fraud").cast("int").alias("label")
    combinations = materialize(
        history.groupBy(*(feature.column for feature in FEATURES), label).count()
    )
    per_level = combinations.unpivot("count", None, "column", "level").groupBy(
        "column", "level"
    )
    counts = Counter(
        {(column, level): n for column, level, n in per_level.sum("count").collect()}
    )
    n_legitimate = counts["label", 0]
    n_frauds = counts["label", 1]
    fraud_share = n_frauds / max(n_legitimate + n_frauds, 1)
    if not (n_legitimate and n_frauds):
        return {"fraud_share": fraud_share, "base": 0.0, "points": {}}
    # The L2 penalty approximates a standard normal prior on each weight, regularizing rare levels.
    l2_penalty = 1 / (n_legitimate * fraud_share)
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=l2_penalty, tol=1e-3
    )
    train_df = (
        _one_hot_encode(combinations).select("features", "label", "count").persist()
    )
    try:
        model = estimator.fit(train_df)
    finally:
        train_df.unpersist()
    offsets = np.cumsum([len(feature.levels) for feature in FEATURES])[:-1]
    base, points = model.intercept, {}
    for feature, weights in zip(
        FEATURES, np.split(model.coefficients.toArray(), offsets)
    ):
        level_counts = [
            counts[feature.column, level] for level in range(len(feature.levels))
        ]
        mean_weight = float(np.average(weights, weights=level_counts))
        points[feature.name] = dict(
            zip(feature.levels, (weights - mean_weight).tolist())
        )
        base += mean_weight
    return {"fraud_share": fraud_share, "base": base, "points": points}


def _one_hot_encode(df: DataFrame) -> DataFrame:
    """Add a one-hot ``features`` vector covering every feature level, including unseen ones."""
    for feature in FEATURES:
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(feature.levels)}}
        df = df.withMetadata(feature.column, metadata)
    encoded_cols = [feature.name for feature in FEATURES]
    encoder = OneHotEncoder(
        inputCols=[feature.column for feature in FEATURES],
        outputCols=encoded_cols,
        dropLast=False,
    )
    encoded = encoder.fit(df).transform(df)
    return VectorAssembler(inputCols=encoded_cols, outputCol="features").transform(
        encoded
    )


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Compute ranking and calibration metrics for ``fraud_score`` on labelled rows."""
    label = col("is_fraud").cast("double").alias("label")
    predictions = scored.select(label, "fraud_score").dropna()
    metrics = predictions.agg(
        count("*").alias("n_rows"),
        count_if(col("label") == 1).alias("n_frauds"),
        avg("fraud_score").alias("mean_score"),
        avg((col("fraud_score") - col("label")) ** 2).alias("brier_score"),
    ).first()
    has_both_classes = 0 < metrics.n_frauds < metrics.n_rows
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score")
    roc_auc = evaluator.evaluate(predictions) if has_both_classes else None
    return {**metrics.asDict(), "roc_auc": roc_auc}
