"""The compression classifier is accurate on held-out documents, with no data leakage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit, when

from ledgersift.llm import queries, toxicity
from ledgersift.llm.corpus import read_table
from ledgersift.llm.toxicity import fit_toxicity
from ledgersift.runtime import create_small_dataframe
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, with_clashing_columns, words

VOCABULARY = words(400, 0)
# Nonsense words used as placeholders for insults in these tests.
INSULTS = ("grobnik", "zarflot", "mudwumple")


def make_passage(n_words: int, n_insults: int, seed: int) -> str:
    rng = random.Random(seed)
    sampled_words = rng.choices(VOCABULARY, k=n_words) + rng.choices(
        INSULTS, k=n_insults
    )
    return " ".join(rng.sample(sampled_words, len(sampled_words)))


def labels(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [(i, make_passage(80, 3 * (i % 5 == 0), i)) for i in range(300)]
    docs = documents(spark, [*rows, *rows[:3], (300, None), (301, ""), (None, "no id")])
    edge_case_labels = [(1, None), (None, 1), (5, 0), (300, 0), (301, 0), (999, 1)]
    labels_df = labels(
        spark, [*((i, int(i % 5 == 0)) for i in range(300)), *edge_case_labels]
    )
    return with_clashing_columns(docs).withColumn(
        "toxic", lit(1)
    ), with_clashing_columns(labels_df)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_classifies_unseen_texts(spark, model):
    rows = [(i, make_passage(40 + i, 3 * (i % 2), 1000 + i).title()) for i in range(60)]
    assert_rows_equal(model.drop_toxic(documents(spark, rows)), rows[::2])


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = make_passage(100_000, 0, 1)
    docs = documents(
        spark, [(1, clean_text), (2, f"{clean_text} {make_passage(500, 25, 2)}")]
    )
    assert_rows_equal(model.drop_toxic(docs).select("doc_id"), [(1,)])


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (1, None), (2, ""), (None, "!?")]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None, make_passage(20, 5, 1))])
    )
    assert_rows_equal(
        model.drop_toxic(docs), with_clashing_columns(documents(spark, rows))
    )
    assert_rows_equal(model.score(docs.limit(4)).select("score"), [(0.0,)] * 4)
    assert model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("rows", [[], [(0, 1)], [(1, 0)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, training, rows):
    model = fit_toxicity(training[0], labels(spark, rows))
    assert_rows_equal(model.score(training[0]).select("score").distinct(), [(0.0,)])


def test_training_sample_respects_document_and_byte_limits(training, monkeypatch):
    samples, train = [], toxicity.train_dictionaries
    monkeypatch.setattr(
        toxicity,
        "train_dictionaries",
        lambda *args: samples.extend(args) or train(*args),
    )
    fit_toxicity(*training, sample_docs=20)
    fit_toxicity(*training, sample_bytes=3000)
    assert all(15 < len(sample) <= 20 for sample in samples[:2])
    assert all(2000 < sum(map(len, sample)) <= 3000 for sample in samples[2:])


def test_query_meets_recall_and_precision_thresholds_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    pairs = collect_rows(labeled_df.select("toxic", "predicted"))
    true_positives, false_negatives, false_positives = map(
        pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) > 0.75
    assert true_positives / (true_positives + false_positives) > 0.9


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        *(
            queries.toxicity_scores(spark, data_dir)
            for data_dir in (small_dir, str(tmp_path))
        )
    )
