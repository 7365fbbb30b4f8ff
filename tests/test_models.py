"""Model tests: holdout accuracy, data leakage, and degenerate training data."""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from ledgersift.models.anomalies import anomaly_scores
from ledgersift.models.fraud import FraudModel
from ledgersift.models.peers import MEASURES, peer_groups
from ledgersift.models.segments import predict_risk_segments
from ledgersift.plans.scoring import train_and_test
from ledgersift.queries import models, streams
from ledgersift.schema import FACTS, Dimensions
from ledgersift.sources.tables import TableReader
from tests import build
from tests.build import fact
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_fraud = labels.dropna().astype(bool)
    ranks = scores[is_fraud.index].rank()
    n_frauds = is_fraud.sum()
    return (ranks[is_fraud].mean() - (n_frauds + 1) / 2) / (len(is_fraud) - n_frauds)


def test_fraud_model_ranks_well_and_is_calibrated_on_temporal_holdout(
    spark, sample_dir, tmp_path
):
    tables = TableReader(spark, sample_dir)
    scored_df = train_and_test(tables.facts, tables.dimensions, str(tmp_path))
    holdout_sql = """
        SELECT f.* FROM fact_transactions f JOIN dim_date USING (date_key)
        WHERE is_fraud IS NOT NULL QUALIFY max(full_date) OVER () - full_date < 180
    """
    assert_rows_equal(
        scored_df.drop("fraud_score"),
        connect_duckdb(sample_dir).sql(holdout_sql).fetchall(),
    )
    holdout_pdf = scored_df.toPandas()
    model = FraudModel.load(spark, str(tmp_path))
    auc = roc_auc(holdout_pdf.fraud_score, holdout_pdf.is_fraud)
    assert auc > 0.8
    assert 0.5 < holdout_pdf.fraud_score.mean() / model.fraud_share < 2
    saved_metrics = json.loads((tmp_path / "quality.json").read_text())
    assert saved_metrics["roc_auc"] == pytest.approx(auc, 0.01)
    assert_rows_equal(model.score(scored_df.drop("fraud_score")), scored_df)


def test_transaction_ids_and_holdout_labels_do_not_leak_into_scores(
    spark, awkward_dir, tmp_path
):
    def train_and_score(facts_df, model_dir):
        scored_pdf = train_and_test(
            facts_df, tables.dimensions, str(tmp_path / model_dir)
        ).toPandas()
        assert scored_pdf.fraud_score.between(0, 1).all()
        return sorted(scored_pdf.fraud_score)

    tables = TableReader(spark, awkward_dir)
    holdout_date_keys = [
        key for key, day, *_ in collect_rows(tables.dates) if day and day.month > 6
    ]
    flipped_label = col("is_fraud") != col("date_key").isin(holdout_date_keys)
    perturbed_df = tables.facts.withColumns(
        {"is_fraud": flipped_label, "transaction_id": lit(1)}
    )
    assert train_and_score(perturbed_df, "tampered") == pytest.approx(
        train_and_score(tables.facts, "original")
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([False, None], 0.0), ([True], 1.0)]
)
def test_model_trained_without_both_classes_predicts_base_rate(
    spark, tmp_path, labels, score
):
    train_df = build.facts(spark, *(fact(fraud=label) for label in labels))
    model = FraudModel.train(train_df, build.dimensions(spark), str(tmp_path))
    scored_df = model.score(build.facts(spark, fact(), (None,) * 6))
    assert_rows_equal(scored_df.select("fraud_score"), [(score,), (score,)])


def test_score_backtest_counts_holdout_rows_above_each_threshold(spark, awkward_dir):
    scored_pdf = models.fraud_model_train(spark, awkward_dir).toPandas()
    alerts = {
        threshold: scored_pdf[scored_pdf.fraud_score > threshold]
        for threshold in models.CANDIDATE_ALERT_SCORES
    }
    expected = [
        (threshold, len(pdf), pdf.is_fraud.sum()) for threshold, pdf in alerts.items()
    ]
    backtest_df = models.fraud_score_backtest(spark, awkward_dir)
    assert_rows_equal(backtest_df.select("threshold", "n_alerts", "n_caught"), expected)


def test_batch_scoring_exceeds_minimum_auc(spark, sample_dir):
    scored_pdf = models.fraud_batch_scoring(spark, sample_dir).toPandas()
    assert scored_pdf.fraud_score.between(0, 1).all()
    assert roc_auc(scored_pdf.fraud_score, scored_pdf.is_fraud) > 0.8


def test_stream_scoring_exceeds_minimum_auc(spark, sample_dir):
    scored_pdf = streams.stream_fraud_scoring(spark, sample_dir).toPandas()
    fraud_ids = (
        TableReader(spark, sample_dir)
        .feed.where("is_fraud")
        .toPandas()
        .transaction_id.dropna()
    )
    assert (
        roc_auc(scored_pdf.fraud_score, scored_pdf.transaction_id.isin(fraud_ids)) > 0.8
    )


def test_reasons_identify_the_feature_that_predicts_fraud(spark, tmp_path):
    legitimate_rows = [fact(i, account=10) for i in range(200)]
    fraud_rows = [fact(i, account=20, fraud=True) for i in range(200, 230)]
    train_df = build.facts(spark, *legitimate_rows, *fraud_rows)
    model = FraudModel.train(train_df, build.dimensions(spark), str(tmp_path))
    reasons_pdf = model.reasons(train_df, min_score=0.5).toPandas()
    assert sorted(reasons_pdf.transaction_id) == list(range(200, 230))
    assert set(zip(reasons_pdf.trait, reasons_pdf.level)) == {
        ("account_holder", "someone else")
    }
    odds = reasons_pdf.fraud_score / (1 - reasons_pdf.fraud_score)
    assert np.allclose(odds, math.exp(model.base) * reasons_pdf.odds_factor)


def test_reasons_query_explains_exactly_the_alerted_transactions(spark, tmp_path):
    rows = [fact(i, account=10 if i < 200 else 20, fraud=i >= 200) for i in range(230)]
    for spec, df in [
        (FACTS, build.facts(spark, *rows)),
        *build.dimensions(spark).with_specs(),
    ]:
        df.write.parquet(f"{tmp_path}/{spec.name}.parquet")
    reasons_df = models.fraud_score_reasons(spark, str(tmp_path))
    expected = [(i, "account_holder", "someone else") for i in range(200, 230)]
    assert_rows_equal(reasons_df.select("transaction_id", "trait", "level"), expected)


def test_segment_model_beats_majority_baseline_and_ignores_holdout_labels(
    spark, sample_dir
):
    tables = TableReader(spark, sample_dir)
    predictions_df = predict_risk_segments(tables.facts, tables.dimensions)
    predictions_pdf = predictions_df.toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    assert predictions_pdf.predicted_segment.notna().all()
    assert 0.15 < len(holdout_pdf) / predictions_pdf.known_segment.count() < 0.25
    accuracy = (holdout_pdf.known_segment == holdout_pdf.predicted_segment).mean()
    assert (
        accuracy > holdout_pdf.known_segment.value_counts(normalize=True).max() + 0.08
    )

    label_override = when(
        col("customer_id").isin(holdout_pdf.customer_id.tolist()), "HIGH"
    )
    perturbed_df = tables.customers.withColumn(
        "risk_segment", coalesce(label_override, "risk_segment")
    )
    rerun_df = predict_risk_segments(
        tables.facts, Dimensions(perturbed_df, tables.accounts, tables.dates)
    )
    assert_rows_equal(
        rerun_df.drop("known_segment"), predictions_df.drop("known_segment")
    )


@pytest.mark.parametrize(
    ("label", "segment"), [(" low", "LOW"), ("High", "HIGH"), ("", None)]
)
def test_segment_model_handles_single_class_or_unlabelled_data(
    spark, awkward_dir, label, segment
):
    tables = TableReader(spark, awkward_dir)
    customers_df = tables.customers.withColumn("risk_segment", lit(label))
    dimensions = Dimensions(customers_df, tables.accounts, tables.dates)
    predictions_df = predict_risk_segments(tables.facts, dimensions)
    assert set(
        collect_rows(predictions_df.select("known_segment", "predicted_segment"))
    ) == {(segment, segment)}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_peer_groups_are_compact_and_report_distance_to_centroid(
    spark, request, tables
):
    peers_pdf = models.customer_peer_groups(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = peers_pdf[list(MEASURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(peers_pdf.peer_group).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled_features.values[:, None] - centroids.values, axis=2
    )
    assert np.allclose(
        peers_pdf.peer_distance, distances[peers_pdf.index, peers_pdf.peer_group]
    )
    assert (distances.argmin(axis=1) == peers_pdf.peer_group).mean() >= 0.9
    assert (peers_pdf.peer_distance**2).sum() <= 0.45 * (
        scaled_features.values**2
    ).sum()


@pytest.mark.parametrize("n_points", [1, 3, 5, 6])
def test_peer_group_count_is_capped_by_distinct_points(spark, n_points):
    rows = [fact(customer=i, amount=float(min(i, n_points - 1))) for i in range(60)]
    peers_pdf = peer_groups(
        build.facts(spark, *rows), spark.range(60).toDF("customer_id")
    ).toPandas()
    assert peers_pdf.peer_group.nunique() == min(n_points, 5)
    assert peers_pdf.groupby("mean_log_amount").peer_group.nunique().max() == 1


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    tables = TableReader(spark, sample_dir)
    unlabelled_df = tables.facts.withColumnRenamed("is_fraud", "hidden")
    scored_pdf = anomaly_scores(unlabelled_df, tables.dimensions).toPandas()
    assert roc_auc(scored_pdf.anomaly_score, scored_pdf.hidden) > 0.7


def test_anomaly_scores_rank_every_fact_and_report_main_reason(spark, awkward_dir):
    normal_rows = [fact(i, on=7 * i, amount=50.0 + i) for i in range(40)]
    anomalous_rows = [
        fact(101, on=1, amount=9e6),
        fact(102, on=2, amount=60.0, account=20),
        fact(103, on=3, amount=-60.0),
        *[fact(104, on=4, amount=60.0)] * 8,
    ]
    ranked_df = anomaly_scores(
        build.facts(spark, *normal_rows, *anomalous_rows), build.dimensions(spark)
    )
    reasons = dict(
        collect_rows(
            ranked_df.where("anomaly_rank <= 11").select(
                "transaction_id", "main_reason"
            )
        )
    )
    assert reasons.pop(101).startswith("amount")
    assert reasons == {102: "foreign_account", 103: "direction", 104: "busy_day"}

    scored_df = models.transaction_anomaly_scores(spark, awkward_dir)
    assert_rows_equal(
        scored_df.select(*FACTS.columns), TableReader(spark, awkward_dir).facts
    )
    scored_pdf = scored_df.toPandas()
    assert np.isfinite(scored_pdf.anomaly_score).all()
    assert (
        scored_pdf.anomaly_rank
        == scored_pdf.anomaly_score.rank(method="min", ascending=False)
    ).all()


def test_anomaly_ranks_distinguish_close_scores_and_put_non_finite_amounts_first(spark):
    normal_rows = [fact(i, on=7 * i, amount=50.0 + i / 100) for i in range(40)]
    edge_case_rows = [
        fact(101, on=1, amount=-math.inf),
        fact(102, on=2, amount=9e6),
        (103, *[None] * 5),
    ]
    scored_df = anomaly_scores(
        build.facts(spark, *normal_rows, *edge_case_rows), build.dimensions(spark)
    )
    by_id = {row.transaction_id: row for row in scored_df.collect()}
    assert len({row.anomaly_rank for row in by_id.values()}) == len(by_id)
    assert (by_id[101].anomaly_rank, by_id[101].main_reason) == (1, "amount_not_finite")
    assert (by_id[103].anomaly_score, by_id[103].main_reason) == (0, None)


def count_shuffled_rows(df, capsys) -> float:
    """Execute the DataFrame's own plan and sum its shuffled rows, counting reused exchanges once."""
    df.collect()
    df.explain("formatted")
    plan = capsys.readouterr().out
    return sum(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=(.*)\)\n\W*Exchange", plan))
    )


def test_large_profiles_give_the_same_scores_in_one_shuffle(
    spark, configure, capsys, tmp_path
):
    own_account_rows = [
        fact(i, 1 + i % 3, 10 + i % 3 * 10, fraud=i % 30 == 1) for i in range(3000)
    ]
    edge_case_rows = [
        fact(None, customer_id, account_id, fraud=customer_id == 4)
        for customer_id in (None, 1, 4, 99)
        for account_id in (None, 10, 20, 99)
    ]
    train_df = build.facts(spark, *own_account_rows, *edge_case_rows, *edge_case_rows)
    model = FraudModel.train(train_df, build.dimensions(spark), str(tmp_path))
    expected = collect_rows(model.score(train_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_rows_equal(model.score(train_df), expected)
    model.profiles["date_key"] = broadcast(model.profiles["date_key"])
    assert (
        len(own_account_rows)
        < count_shuffled_rows(model.reasons(train_df, 0.2), capsys)
        < 1.2 * len(own_account_rows)
    )


def test_anomaly_ranking_handles_hot_keys_and_ties_in_one_shuffle(
    spark, configure, capsys
):
    rows = [
        *(fact(i, i % 50, i % 7 * 10, on=i % 23, amount=i - 99.5) for i in range(3000)),
        *(fact(i, None, i % 3 * 10 or None, amount=i + 0.5) for i in range(30)),
        *((i, 2, None, None, i + 0.5, None) for i in range(30)),
        *[fact(7, customer=1)] * 1000,
    ]
    facts_df = build.facts(spark, *rows)
    dimensions = build.dimensions(spark)
    without_hot_keys = collect_rows(
        anomaly_scores(facts_df, dimensions).drop("anomaly_rank")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    scored_df = anomaly_scores(facts_df, dimensions)
    assert count_shuffled_rows(scored_df, capsys) == len(rows)
    assert_rows_equal(scored_df.drop("anomaly_rank"), without_hot_keys)
    scored_pdf = scored_df.toPandas()
    assert (
        scored_pdf.anomaly_rank
        == scored_pdf.anomaly_score.rank(method="min", ascending=False)
    ).all()
