"""Queries for model training, scoring and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.models.anomalies import anomaly_scores
from ledgersift.models.fraud import FraudModel
from ledgersift.models.peers import peer_groups
from ledgersift.models.segments import predict_risk_segments
from ledgersift.operators.dashboards import threshold_backtest
from ledgersift.plans import scoring
from ledgersift.sources.csv_files import restore_source
from ledgersift.sources.tables import TableReader
from ledgersift.storage import new_scratch_folder

# Minimum predicted fraud probability at which a transaction is flagged for investigation.
ALERT_SCORE = 0.2
CANDIDATE_ALERT_SCORES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8)


def fraud_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fraud model, then score the holdout set of the latest 180 days."""
    tables = TableReader(spark, data_dir)
    return scoring.train_and_test(
        tables.facts, tables.dimensions, new_scratch_folder(spark, "model")
    )


def fraud_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert count, precision and recall on the holdout set for each candidate threshold."""
    holdout_scores = fraud_model_train(spark, data_dir)
    return threshold_backtest(holdout_scores, CANDIDATE_ALERT_SCORES, "fraud_score")


def fraud_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud model on warehouse data, save it and use it to score the source CSV."""
    tables = TableReader(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    FraudModel.train(tables.facts, tables.dimensions, model_dir)
    source = restore_source(tables.source_lines)
    return scoring.score_source(
        spark, source, model_dir, new_scratch_folder(spark, "scores")
    )


def fraud_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three features that raised the score of each transaction the model flags."""
    tables = TableReader(spark, data_dir)
    model = FraudModel.train(
        tables.facts, tables.dimensions, new_scratch_folder(spark, "model")
    )
    return model.reasons(tables.facts, ALERT_SCORE)


def risk_segment_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's risk segment from their behaviour, holding out 20% for testing."""
    tables = TableReader(spark, data_dir)
    return predict_risk_segments(tables.facts, tables.dimensions)


def customer_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural groups, with each one's distance to its centroid."""
    tables = TableReader(spark, data_dir)
    return peer_groups(tables.facts, tables.customers)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions by anomaly score relative to their customer and account."""
    tables = TableReader(spark, data_dir)
    return anomaly_scores(tables.facts, tables.dimensions)
