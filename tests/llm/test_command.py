"""Tests that the CLI writes a query's result to the output path."""

from __future__ import annotations

from ledgersift.llm import queries
from ledgersift.llm.__main__ import main
from tests.compare import assert_rows_equal


def test_writes_query_result_to_output_path(spark, small_dir, tmp_path):
    main(["secret_findings", "--tables", small_dir, "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), queries.secret_findings(spark, small_dir)
    )
