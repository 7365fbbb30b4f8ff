"""Check each built-in query against the reference SQL defined in its module."""

from __future__ import annotations

import inspect
import re

import pytest

from ledgersift import queries
from tests.compare import assert_matches_sql

# warehouse_scan reads a database instead of a table directory, so the warehouse tests cover it.
QUERIES = {
    name: query
    for name, query in queries.discover_queries().items()
    if name != "warehouse_scan"
}
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Cross joins, broadcasts that ignore table size, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = "CartesianProduct|Broadcast|BatchEvalPython"


@pytest.fixture
def explained_writes(spark, monkeypatch):
    """Print the plan of every DataFrame a query writes, so intermediate plans are captured too."""
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, SQL_STATEMENTS[name], empty_dir)
    elif name == "fraud_score_backtest":
        assert [row.n_alerts for row in result_df.collect()] == [0] * 8
    else:
        assert result_df.isEmpty()
