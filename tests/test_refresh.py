"""Medallion pipeline tests: overwrite, rejection, failure and restart. Bad records are synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest

from ledgersift.plans import layers
from ledgersift.plans.stages import StageError
from ledgersift.schema import FACTS, REASONS
from ledgersift.sources.datasets import ValidatedDataset
from tests import build
from tests.compare import assert_rows_equal, collect_rows

SOURCE_RECORDS = [
    "1.0,1,10,20240105,25000,1,rent",
    "2,2,20,20240106,-5,false,twice",
    "2,2,20,20240106,-5,false,twice",
    "3,NA,10,20240105,5,true,no customer",
    "1,1,10,20240105,12.5d,true,unfit",
    "5,9,10,20240105,5,true,unknown customer",
    "6,1,10,20240105,5,true,too,long",
]
EXPECTED_ROWS = [
    (1, 1, 10, 20240105, 25000.0, True, "rent"),
    (2, 2, 20, 20240106, -5.0, False, "twice"),
    (2, 2, 20, 20240106, -5.0, False, "twice"),
    (5, 9, 10, 20240105, 5.0, True, "unknown customer"),
]


@pytest.fixture
def source(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "source.csv").write_text(
        "\n".join([build.HEADER, *SOURCE_RECORDS])
    )
    return str(tmp_path / "in" / "source.csv")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "lake")


def test_source_to_gold_resumes_from_first_incomplete_layer(spark, source, root):
    def run_pipeline() -> dict[str, int]:
        return dict(
            collect_rows(
                layers.source_to_gold(spark, source, build.dimensions(spark), root)
            )
        )

    with patch.object(layers, "silver_from_bronze", side_effect=build.Stopped):
        with pytest.raises(StageError, match="stage 'silver'"):
            run_pipeline()
    with patch.object(
        layers, "extract_raw", side_effect=AssertionError("raw was rebuilt")
    ):
        row_counts = run_pipeline()
    assert row_counts == {
        "raw": 6,
        "bronze": 5,
        "silver": 1,
        "quarantine": 4,
        "high_value_transactions": 1,
        "fraud_transactions": 1,
        "fraud_by_customer": 1,
        "risk_segment_summary": 1,
        "fraud_by_day_of_week": 1,
    }
    reason_counts_df = (
        ValidatedDataset(spark, f"{root}/silver").set_aside().groupBy(REASONS).count()
    )
    assert_rows_equal(
        reason_counts_df,
        [("repeated_id", 2), ("unfit:amount", 1), ("unknown_customer", 1)],
    )

    Path(source).write_text(build.HEADER)
    assert set(run_pipeline().values()) == {0}
