"""Standard report tests: hand-written edge cases and physical query plans."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from ledgersift.operators import reports, star
from ledgersift.schema import FACTS
from ledgersift.sources.tables import TableReader
from tests import build
from tests.awkward_data import write_rows
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def facts(spark):
    return build.facts(
        spark,
        (1, 1, 10, 20240105, 10000.0, False),
        (2, 1, 10, 20240106, 10000.0001, True),
        (3, 2, 20, 20240106, 25000.0, True),
        (4, 2, 20, 20240105, -15000.0, True),
        (5, 3, 30, 20240107, None, None),
        (6, None, 10, 20240105, 1.0, True),
        (7, 9, 99, 20240199, 20000.0, True),
    )


def ids(df) -> list[int]:
    return sorted(row[0] for row in collect_rows(df))


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_high_value_threshold_is_exclusive_and_uses_signed_amounts(facts):
    assert ids(reports.high_value_transactions(facts)) == [2, 3, 7]
    assert ids(reports.high_value_transactions(facts, threshold=20000)) == [3]


def test_high_value_filter_keeps_nan_omitted_from_parquet_statistics(spark, tmp_path):
    write_rows(
        tmp_path / "facts", FACTS, [build.fact(1), build.fact(2, amount=math.nan)]
    )
    assert ids(
        reports.high_value_transactions(spark.read.parquet(str(tmp_path / "facts")))
    ) == [2]


def test_fraud_transactions_preserves_extra_columns(facts):
    fraud_df = reports.fraud_transactions(facts.withColumn("memo", lit("rent")))
    assert ids(fraud_df) == [2, 3, 4, 6, 7]
    assert fraud_df.columns == [*FACTS.columns, "memo"]


def test_customers_are_sorted_by_fraud_count_then_id_with_nulls_last(facts):
    assert collect_rows(reports.fraud_by_customer(facts)) == [
        (2, 2),
        (1, 1),
        (9, 1),
        (None, 1),
    ]


def test_segment_summary_keeps_null_segment_and_sums_all_null_amounts_to_null(
    spark, facts
):
    summary_df = reports.risk_segment_summary(facts, build.dimensions(spark).customers)
    assert_rows_equal(
        summary_df, [("LOW", 2, 20000.0001), ("HIGH", 2, 10000.0), (None, 1, None)]
    )


def test_days_without_fraud_are_omitted(spark, facts):
    dates_df = build.dimensions(spark).dates
    assert_rows_equal(
        reports.fraud_by_day_of_week(facts, dates_df), [("Friday", 2), ("Saturday", 2)]
    )
    assert_rows_equal(reports.weekend_fraud(facts, dates_df), [(False, 2), (True, 2)])


def test_date_dimension_has_no_gaps_and_ignores_placeholder_keys(spark):
    date_keys = [20240228, 20240302, 20230229, 20240199, 99991231, 18991231, 0, None]
    assert_rows_equal(
        star.build_date_dimension(
            build.facts(spark, *((1, 1, 1, key, 1.0, False) for key in date_keys))
        ),
        [
            (20240228, date(2024, 2, 28), "Wednesday", False),
            (20240229, date(2024, 2, 29), "Thursday", False),
            (20240301, date(2024, 3, 1), "Friday", False),
            (20240302, date(2024, 3, 2), "Saturday", True),
        ],
    )


def test_fraud_report_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys
):
    tables = TableReader(spark, sample_dir)
    plan = get_query_plan(
        reports.fraud_by_day_of_week(tables.facts, tables.dates), capsys
    )
    assert "EqualTo(is_fraud,true)" in plan
    assert "ReadSchema: struct<date_key:bigint,is_fraud:boolean>" in plan


def test_small_dimensions_are_joined_without_shuffling_the_facts(
    spark, sample_dir, capsys
):
    tables = TableReader(spark, sample_dir)
    assert "hashpartitioning" not in get_query_plan(
        star.enrich_facts(tables.facts, tables.dimensions), capsys
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_large_dimensions_are_not_broadcast_and_hot_keys_are_salted(
    spark, awkward_dir, capsys
):
    tables = TableReader(spark, awkward_dir)
    plan = get_query_plan(star.enrich_facts(tables.facts, tables.dimensions), capsys)
    assert "Broadcast" not in plan
    assert "_salt" in plan
