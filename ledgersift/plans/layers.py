"""The silver and gold layers, and the restartable pipeline from the source CSV to gold."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from ledgersift import storage
from ledgersift.operators import reports
from ledgersift.operators.conformance import cast_with_reject_reasons
from ledgersift.operators.keys import with_key_violations
from ledgersift.plans.refresh import extract_raw, transform_bronze
from ledgersift.plans.stages import stage
from ledgersift.runtime import (
    fingerprint,
    materialize,
    run_concurrently,
    create_small_dataframe,
)
from ledgersift.schema import FACTS, REASONS, Dimensions
from ledgersift.sources.datasets import ValidatedDataset, read_layer, replace_dataset

log = logging.getLogger(__name__)


def build_silver(
    facts: DataFrame, dimensions: Dimensions, folder: str
) -> ValidatedDataset:
    """Write the facts that satisfy the key constraints and quarantine the rest, with reasons."""
    validated = with_key_violations(facts, FACTS.primary_key, dimensions)
    return ValidatedDataset(facts.sparkSession, folder).replace(validated)


def silver_from_bronze(
    bronze: DataFrame, dimensions: Dimensions, folder: str
) -> ValidatedDataset:
    """Like `build_silver`, for string columns. Cast failures are quarantined before key checks."""
    typed = materialize(cast_with_reject_reasons(bronze, FACTS.types))
    is_valid = col(REASONS).isNull()
    validated = with_key_violations(
        typed.where(is_valid).drop(REASONS), FACTS.primary_key, dimensions
    )
    return ValidatedDataset(bronze.sparkSession, folder).replace(
        validated.union(typed.where(~is_valid))
    )


def build_gold(
    facts: DataFrame, customers: DataFrame, dates: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the five report marts and return the row and transaction counts of each."""

    def write_mart(
        name: str, report: DataFrame, transactions_per_row: str
    ) -> DataFrame:
        return replace_dataset(report, f"{folder}/{name}").agg(
            lit(name).alias("mart"),
            F.count("*").alias("n_rows"),
            coalesce(F.sum(expr(transactions_per_row)), lit(0)).alias("n_transactions"),
        )

    marts = {
        "high_value_transactions": (reports.high_value_transactions(facts), "1"),
        "fraud_transactions": (reports.fraud_transactions(facts), "1"),
        "fraud_by_customer": (reports.fraud_by_customer(facts), "fraud_count"),
        "risk_segment_summary": (
            reports.risk_segment_summary(facts, customers),
            "total_txn",
        ),
        "fraud_by_day_of_week": (
            reports.fraud_by_day_of_week(facts, dates),
            "fraud_txn",
        ),
    }
    actions = (partial(write_mart, name, *mart) for name, mart in marts.items())
    return reduce(DataFrame.union, run_concurrently(facts.sparkSession, *actions))


class _LayerCheckpoint:
    """Tracks a run's completed layers and their row counts in a checkpoint file next to them."""

    def __init__(self, spark: SparkSession, location: str, inputs: str) -> None:
        self._save = partial(storage.write_note, spark, location)
        self._inputs = inputs
        try:
            state = json.loads(storage.read_control_file(spark, location) or "{}")
        except json.JSONDecodeError:
            log.warning("%s was cut short; starting from the first layer", location)
            state = {}
        self.finished = state["finished"] if state.get("inputs") == inputs else {}

    def _record(self) -> None:
        self._save(
            json.dumps({"inputs": self._inputs, "finished": self.finished}, indent=2)
        )

    def run(self, layer: str, build: Callable[[], dict[str, int]]) -> None:
        if layer in self.finished:
            log.info("Layer %s is already finished", layer)
            return
        # Invalidate any earlier run's checkpoint before overwriting the layer it describes.
        self._record()
        with stage(layer):
            self.finished[layer] = build()
        self._record()


def source_to_gold(
    spark: SparkSession, source: str, dimensions: Dimensions, root: str
) -> DataFrame:
    """Build raw, bronze, silver and gold under ``root`` and return each dataset's row count.

    A restart resumes from the first incomplete layer, unless the source or dimension files have
    changed, in which case all layers are rebuilt.
    """
    raw, silver = (
        ValidatedDataset(spark, f"{root}/{layer}") for layer in ("raw", "silver")
    )
    bronze_path, gold_path, checkpoint_path = (
        f"{root}/{name}" for name in ("bronze", "gold", "progress.json")
    )
    storage.check_no_overlap(
        spark,
        source,
        raw.folder,
        bronze_path,
        silver.folder,
        gold_path,
        checkpoint_path,
    )

    def build_raw_layer() -> dict[str, int]:
        return {"raw": extract_raw(spark, source, raw.folder).kept().count()}

    def build_bronze_layer() -> dict[str, int]:
        return {"bronze": transform_bronze(spark, raw.kept_folder, bronze_path).count()}

    def build_silver_layer() -> dict[str, int]:
        silver_from_bronze(read_layer(spark, bronze_path), dimensions, silver.folder)
        return {
            "silver": silver.kept().count(),
            "quarantine": silver.set_aside().count(),
        }

    def build_gold_layer() -> dict[str, int]:
        marts = build_gold(
            silver.kept(), dimensions.customers, dimensions.dates, gold_path
        )
        return dict(marts.select("mart", "n_rows").collect())

    dimensions_fingerprint = fingerprint(
        *(dimension for _, dimension in dimensions.with_specs())
    )
    checkpoint = _LayerCheckpoint(
        spark,
        checkpoint_path,
        f"{storage.fingerprint(spark, source)}-{dimensions_fingerprint}",
    )
    checkpoint.run("raw", build_raw_layer)
    checkpoint.run("bronze", build_bronze_layer)
    checkpoint.run("silver", build_silver_layer)
    checkpoint.run("gold", build_gold_layer)
    counts = [
        count for layer in checkpoint.finished.values() for count in layer.items()
    ]
    return create_small_dataframe(spark, counts, "dataset string, n_rows bigint")
