"""Predict customer risk segments from behavioural features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    lit,
    log1p,
    stddev_pop,
    when,
    xxhash64,
)

from ledgersift.functions import amounts
from ledgersift.functions.values import label_index, normalize_label
from ledgersift.operators.star import join_dates
from ledgersift.runtime import materialize
from ledgersift.schema import ACCOUNT_TYPES, KYC_STATUSES, RISK_SEGMENTS, Dimensions


def _fraction_where(condition: Column) -> Column:
    return avg(condition.cast("double"))


def _build_customer_features(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build non-null numeric features for each customer, with the segment index as ``label``."""
    activity_features = (
        join_dates(facts, dimensions.dates.select("date_key", "is_weekend"), "left")
        .groupBy("customer_id")
        .agg(
            lit(1.0).alias("is_active"),
            log1p(count("*")).alias("log_txn"),
            avg(amounts.log_size()).alias("mean_log_size"),
            stddev_pop(amounts.log_size()).alias("spread_of_log_size"),
            _fraction_where(col("amount") < 0).alias("outflow_share"),
            _fraction_where(amounts.is_high_value()).alias("high_value_share"),
            _fraction_where(col("is_fraud")).alias("fraud_share"),
            _fraction_where(col("is_weekend")).alias("weekend_share"),
        )
    )
    account_type = normalize_label(col("account_type"))
    kyc_status = normalize_label(col("kyc_status"))
    log_limit = when(amounts.is_finite("balance_limit"), log1p(F.abs("balance_limit")))
    account_features = dimensions.accounts.groupBy("customer_id").agg(
        avg(log_limit).alias("mean_log_limit"),
        *(
            _fraction_where(account_type == name).alias(f"share_{name}")
            for name in ACCOUNT_TYPES
        ),
    )
    customers = dimensions.customers.select(
        "customer_id",
        label_index("risk_segment", RISK_SEGMENTS).alias("label"),
        *(
            (kyc_status == name).cast("double").alias(f"is_{name}")
            for name in KYC_STATUSES
        ),
    )
    joined = customers.join(activity_features, "customer_id", "left").join(
        account_features, "customer_id", "left"
    )
    return joined.fillna(0.0, joined.columns[2:])


def predict_risk_segments(
    facts: DataFrame,
    dimensions: Dimensions,
    holdout_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Predict a risk segment for every customer using multinomial logistic regression.

    A fraction of the labelled customers, selected by a seeded hash of the customer ID, is held out
    of training so that accuracy can be evaluated on them.
    """
    uniform_hash = xxhash64(lit(seed), "customer_id") / 2.0**64 + 0.5
    is_labelled = col("label").isNotNull()
    features = materialize(_build_customer_features(facts, dimensions))
    assembler = VectorAssembler(inputCols=features.columns[2:], outputCol="features")
    customers = assembler.transform(features).withColumn(
        "held_out", is_labelled & (uniform_hash < holdout_fraction)
    )
    train_df = customers.where(is_labelled & ~col("held_out"))
    if train_df.isEmpty():
        predictions = customers.withColumn("prediction", lit(None))
    else:
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=50, tol=1e-4
        )
        predictions = estimator.fit(train_df).transform(customers)
    segments = lit(list(RISK_SEGMENTS))
    return predictions.select(
        "customer_id",
        get(segments, "label").alias("known_segment"),
        "held_out",
        get(segments, col("prediction").cast("int")).alias("predicted_segment"),
    )
