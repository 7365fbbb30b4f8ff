"""Train the fraud model with out-of-time evaluation and batch-score source files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from ledgersift import storage
from ledgersift.models import fraud
from ledgersift.models.fraud import FraudModel
from ledgersift.operators.conformance import cast_columns
from ledgersift.operators.star import with_full_date
from ledgersift.plans.refresh import extract_raw
from ledgersift.plans.stages import stage
from ledgersift.schema import FACTS, Dimensions
from ledgersift.sources.datasets import replace_dataset


def train_and_test(
    facts: DataFrame, dimensions: Dimensions, model_dir: str, n_test_days: int = 180
) -> DataFrame:
    """Train on labelled facts, holding out the last ``n_test_days``; return the scored test set.

    The scored test set and its evaluation metrics are saved with the model.
    """
    labelled = with_full_date(
        facts.where(col("is_fraud").isNotNull()), dimensions.dates
    )
    max_date = labelled.agg(F.max("full_date")).first()[0]
    is_test = datediff(lit(max_date).cast("date"), "full_date") < n_test_days
    with stage("train"):
        model = FraudModel.train(labelled.where(~is_test), dimensions, model_dir)
    with stage("test"):
        test_df = labelled.where(is_test).drop("full_date")
        scored = replace_dataset(model.score(test_df), f"{model_dir}/held_out")
        metrics_json = json.dumps(fraud.quality(scored), indent=2)
        storage.write_note(
            facts.sparkSession, f"{model_dir}/quality.json", metrics_json
        )
    return scored


def score_source(
    spark: SparkSession, source: str, model_dir: str, root: str
) -> DataFrame:
    """Score a source CSV, including incomplete records, and overwrite the stored scores.

    Records with too many fields are quarantined in the raw layer under ``root``.
    """
    raw_dir = f"{root}/raw"
    scores_dir = f"{root}/scores"
    storage.check_no_overlap(spark, source, raw_dir, scores_dir)
    model = FraudModel.load(spark, model_dir)
    with stage("extract"):
        records = extract_raw(spark, source, raw_dir).kept()
    with stage("score"):
        typed = cast_columns(records, FACTS.types).select(*FACTS.columns)
        return replace_dataset(model.score(typed), scores_dir)
