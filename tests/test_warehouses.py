"""Tests for the Spark catalog and embedded JDBC warehouse backends."""

from __future__ import annotations

import math
import uuid
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id
from ledgersift.plans.rebuild import read_star, rebuild_star
from ledgersift.plans.warehouse import (
    create_star_schema,
    load_dimension,
    run_quality_gate,
)
from ledgersift.queries.warehouse import warehouse_scan
from ledgersift.runtime import create_small_dataframe
from ledgersift.schema import (
    ACCOUNT_EXTRACT,
    CUSTOMER_RECORDS,
    CUSTOMERS,
    DATES,
    FACTS,
    REASONS,
    STAR_TABLES,
)
from ledgersift.sources.catalog import CatalogWarehouse
from ledgersift.sources.datasets import ValidatedDataset
from ledgersift.sources.jdbc import JdbcWarehouse
from tests import build
from tests.build import fact
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def database(spark) -> JdbcWarehouse:
    return JdbcWarehouse.embedded(spark, uuid.uuid4().hex)


@pytest.fixture(params=["catalog", "database"])
def warehouse(request, spark, database):
    return database if request.param == "database" else CatalogWarehouse.scratch(spark)


def test_replace_overwrites_rows_and_schema(spark, warehouse):
    warehouse.replace("loaded", build.facts(spark, fact()))
    replacement_df = create_small_dataframe(
        spark, [(2**63 - 1, None)], "id bigint, memo string"
    )
    for _ in range(2):
        warehouse.replace("loaded", replacement_df)
    assert warehouse.read("loaded").dtypes == [("id", "bigint"), ("memo", "string")]
    assert_rows_equal(warehouse.read("loaded"), [(2**63 - 1, None)])


def inject_task_failure(df):
    """Return a DataFrame whose tasks fail when they evaluate the amount column."""
    return df.repartition(2).withColumn(
        "amount", raise_error(lit("lost")).cast("double")
    )


def test_failed_load_preserves_existing_table(spark, warehouse):
    warehouse.replace("loaded", build.facts(spark, fact(1)))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("loaded", inject_task_failure(build.facts(spark, fact(2))))
    assert_rows_equal(warehouse.read("loaded"), [fact(1)])


def test_separate_reader_sees_latest_load_and_lists_unused_folders(spark):
    writer = CatalogWarehouse.scratch(spark)
    reader = CatalogWarehouse(spark, f"{writer.database}_elsewhere", writer.folder)
    for i in range(2):
        writer.replace("loaded", build.facts(spark, fact(i)))
        assert_rows_equal(reader.read("loaded"), [fact(i)])
        assert len(reader.unused_folders("loaded")) == i


def test_rebuild_replaces_all_star_tables_atomically(spark, warehouse, tmp_path):
    dimensions = build.dimensions(spark)
    create_star_schema(warehouse, build.facts(spark, fact(1)), dimensions)
    empty_dimensions = [(spec, df.limit(0)) for spec, df in dimensions.with_specs()]
    with pytest.raises(Exception, match="lost"):
        warehouse.rebuild(
            [
                *empty_dimensions,
                (FACTS, inject_task_failure(build.facts(spark, fact(2)))),
            ]
        )
    assert [warehouse.read(spec.name).count() for spec in STAR_TABLES] == [4, 3, 366, 1]

    lines = ["7,5,50,20240229,1,0,x", "8,6,60,20240302,1,0,x", "9,6,60,20240230,1,0,x"]
    (tmp_path / "source.csv").write_text("\n".join([build.HEADER, *lines]))
    customer_records_df = build.table(
        spark, CUSTOMER_RECORDS, [(1, 5, None, None, None, datetime(2024, 1, 1))]
    )
    accounts_df = build.table(spark, ACCOUNT_EXTRACT, [("060", "6", "CREDIT", "1")])
    rebuild_star(
        f"{tmp_path}/source.csv",
        customer_records_df,
        accounts_df,
        warehouse,
        f"{tmp_path}/rebuild",
    )
    assert [warehouse.read(spec.name).count() for spec in STAR_TABLES] == [2, 2, 3, 2]
    star_df = read_star(warehouse)
    expected = [(7, "Thursday", False, True), (8, "Saturday", True, False)]
    assert_rows_equal(
        star_df.select("transaction_id", "day_of_week", *star_df.columns[-2:]), expected
    )
    rejected_df = ValidatedDataset(spark, f"{tmp_path}/rebuild/typed").set_aside()
    assert_rows_equal(
        rejected_df.select("transaction_id", REASONS), [(9, "unreal_date")]
    )


def test_warehouse_scan_reads_configured_table_without_writing(
    spark, database, sample_dir
):
    rows = [fact(1), fact(1), fact(None)]
    database.replace("their_facts", build.facts(spark, *rows))
    session = spark.newSession()
    session.conf.set("spark.ledgersift.jdbc.url", database.url)
    session.conf.set("spark.ledgersift.jdbc.table", "their_facts")
    assert_rows_equal(warehouse_scan(session, sample_dir), rows)
    assert not database.has(FACTS.name)


def test_star_schema_rejects_facts_violating_key_constraints(spark, warehouse):
    valid_rows = [fact(1), fact(2, customer=None)]
    invalid_rows = [fact(None), fact(3), fact(3), fact(4, account=99)]
    create_star_schema(
        warehouse,
        build.facts(spark, *valid_rows, *invalid_rows),
        build.dimensions(spark),
    )
    assert_rows_equal(warehouse.read(FACTS.name), valid_rows)
    for spec in STAR_TABLES:
        assert warehouse.read(spec.name).dtypes == list(spec.types.items())


def test_load_dimension_quarantines_null_and_duplicate_keys(spark, warehouse, tmp_path):
    rows = [(key, "Bo Ek", "NA", "LOW") for key in ("0017", "17.0", "TX-1", " 18")]
    source_df = create_small_dataframe(
        spark, rows, "no string, who string, kyc string, risk string"
    )
    column_mapping = dict(zip(source_df.columns, CUSTOMERS.columns))
    load_dimension(source_df, column_mapping, CUSTOMERS, warehouse, str(tmp_path))
    assert_rows_equal(warehouse.read(CUSTOMERS.name), [(18, "Bo Ek", None, "LOW")])
    reasons_df = ValidatedDataset(spark, str(tmp_path)).set_aside().select(REASONS)
    assert_rows_equal(reasons_df, [("repeated_id",), ("repeated_id",), ("null_id",)])


def test_quality_gate_publishes_valid_data_and_blocks_invalid_overwrite(
    spark, warehouse, tmp_path
):
    def run_gate_and_get_failures(*rows) -> set[tuple]:
        candidate_df = build.facts(spark, *rows)
        report_df = run_quality_gate(
            candidate_df, build.dimensions(spark), warehouse, str(tmp_path)
        )
        return set(
            collect_rows(report_df.where("NOT passed").select("check_name", "n_failed"))
        )

    assert run_gate_and_get_failures(fact(1), fact(2)) == set()
    invalid_rows = [fact(3), fact(3, amount=math.nan)]
    assert run_gate_and_get_failures(*invalid_rows) == {
        ("id_unique", 2),
        ("row_complete", 1),
    }
    assert_rows_equal(warehouse.read(FACTS.name), [fact(1), fact(2)])


def test_interrupted_jdbc_load_preserves_existing_table(spark, database):
    database.replace("loaded", build.facts(spark, fact(1)))
    with patch.object(JdbcWarehouse, "_in_one_transaction", side_effect=build.Stopped):
        with pytest.raises(build.Stopped):
            database.replace("loaded", build.facts(spark, fact(2)))
    assert_rows_equal(database.read("loaded"), [fact(1)])
    database.replace("loaded", build.facts(spark, fact(2)))
    assert_rows_equal(database.read("loaded"), [fact(2)])


def test_duplicates_from_task_retry_are_not_published(spark, database):
    original_write = JdbcWarehouse._write
    pending_retries = [True]

    def write_with_one_retry(self, table, rows, mode):
        original_write(self, table, rows, mode)
        if pending_retries and pending_retries.pop():
            original_write(self, table, rows, "append")

    with patch.object(JdbcWarehouse, "_write", write_with_one_retry):
        database.replace("loaded", build.facts(spark, fact(1), fact(1)))
    assert_rows_equal(database.read("loaded"), [fact(1), fact(1)])


def test_jdbc_read_balances_partitions_despite_outlier_keys(spark, database):
    keys = [None, None, -(2**63), 2**63 - 1, -1, 7, 7, *range(10**10, 10**10 + 2000)]
    database.replace("loaded", build.facts(spark, *map(fact, keys)))
    loaded_df = database.read("loaded")
    assert_rows_equal(loaded_df, map(fact, keys))
    partition_sizes = [
        n for _, n in collect_rows(loaded_df.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) == database.connections
    assert max(partition_sizes) < len(keys) / 4


def test_jdbc_read_splits_null_and_hot_keys_across_partitions(spark, database):
    rows = [fact([None, 7][i % 2], customer=-(i // 2) or None) for i in range(800)]
    database.replace("loaded", build.facts(spark, *rows))
    loaded_df = database.read("loaded")
    assert_rows_equal(loaded_df, rows)
    assert (
        max(n for _, n in collect_rows(loaded_df.groupBy(spark_partition_id()).count()))
        <= 800 / 6
    )


def test_password_is_not_exposed_in_repr_or_query_plan(spark, database, capsys):
    password = "made-up-for-this-test"
    authenticated_db = JdbcWarehouse(spark, database.url, user="app", password=password)
    authenticated_db.replace("loaded", build.facts(spark, fact()))
    authenticated_db.read("loaded").explain("extended")
    assert password not in repr(authenticated_db) + capsys.readouterr().out


def test_embedded_fallback_warns_that_database_is_process_local(spark, caplog):
    JdbcWarehouse.from_session(spark, fallback="trial")
    assert "only this process sees" in caplog.text


def test_read_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="plain table name"):
        database.read("facts; DROP TABLE facts")
