"""Incremental table updates: results must not depend on batching, retries or interruptions."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from ledgersift.operators.changes import split_ordered_batches
from ledgersift.plans.customers import CustomerDimension, CustomerHistory
from ledgersift.plans.deliveries import FileLoader
from ledgersift.plans.facts import (
    DayPartitionedFactTable,
    KeyedFactTable,
    LateCustomerFactBuffer,
)
from ledgersift.plans.marts import DailySegmentMart
from ledgersift.queries.changes import FACT_UPSERT_SQL
from ledgersift.runtime import create_small_dataframe
from ledgersift.schema import BRANCH_FILES, CUSTOMER_RECORDS, FEED, STAGED
from ledgersift.sources import incremental
from ledgersift.sources.incremental import AppendTable, JobTableStore, KeyedTable
from ledgersift.sources.tables import TableReader
from tests import build
from tests.build import Stopped, fact, stop_at_commit
from tests.compare import assert_matches_sql, assert_rows_equal

ID_TEXT_SCHEMA = "id bigint, text string"


def january(day: int) -> datetime:
    return datetime(2025, 1, day)


def records(spark, *entries):
    """Build customer records from ``(record_id, customer_id, risk_segment, day in January)``."""
    rows = [
        (record_id, customer_id, "Bo Ek", "VERIFIED", risk, january(day))
        for record_id, customer_id, risk, day in entries
    ]
    return build.table(spark, CUSTOMER_RECORDS, rows)


def pairs(spark, *rows):
    return create_small_dataframe(spark, list(rows), ID_TEXT_SCHEMA)


def test_keyed_table_replaces_and_deletes_by_key(spark, tmp_path):
    def open_table():
        return KeyedTable(
            JobTableStore(spark, str(tmp_path)), "pairs", ID_TEXT_SCHEMA, ["id"]
        )

    open_table().replace(
        pairs(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e"))
    )
    open_table().exchange(
        pairs(spark, (1, ""), (2, "")), pairs(spark, (1, "new"), (None, "new"))
    )
    for n_unused in (0, 2):
        assert_rows_equal(open_table().read(), [(1, "new"), (None, "new"), (3, "e")])
        assert_rows_equal(
            open_table().read(pairs(spark, (None, ""), (2, "")).select("id")),
            [(None, "new")],
        )
        assert len(open_table().unused_folders()) == n_unused
        open_table().replace(open_table().read())


def test_batch_commits_all_tables_atomically_and_exactly_once(spark, tmp_path):
    store = JobTableStore(spark, str(tmp_path))
    first, second = (
        AppendTable(store, name, ID_TEXT_SCHEMA) for name in ("first", "second")
    )
    with store.together(batch_no=0):
        second.append(first.append(pairs(spark, (1, "a"))))
        assert first.read().isEmpty()
    assert_rows_equal(first.read().union(second.read()), [(1, "a"), (1, "a")])
    first.replace(first.read())
    assert not store.is_due(0) and store.is_due(1)
    with pytest.raises(ValueError, match="out of order"):
        store.is_due(2)


def test_concurrent_writes_fail_the_later_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), JobTableStore(spark, str(tmp_path)).together():
        AppendTable(
            JobTableStore(spark, str(tmp_path)), "pairs", ID_TEXT_SCHEMA
        ).append(pairs(spark))


def test_small_file_compaction_preserves_table_contents(spark, tmp_path):
    table = KeyedTable(
        JobTableStore(spark, str(tmp_path)), "pairs", ID_TEXT_SCHEMA, ["id"]
    )
    table.replace(pairs(spark, (0, "old"), (9, "old")))
    with patch.object(incremental, "PARTS_PER_FOLD", 2):
        for i in range(5):
            table.merge(pairs(spark, (i, "new"), (7, str(i))), is_removal=col("id") < 3)
    assert_rows_equal(table.read(), [(3, "new"), (4, "new"), (7, "4"), (9, "old")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


@pytest.mark.usefixtures("like_a_cluster")
def test_large_deltas_are_compacted_and_stale_versions_are_still_ignored(
    spark, tmp_path
):
    def merge(version: int, *rows):
        versioned_df = pairs(spark, *rows).withColumn("no", lit(version))
        table.merge(versioned_df, is_removal=col("text") == "gone")

    table = KeyedTable(
        JobTableStore(spark, str(tmp_path)),
        "pairs",
        ID_TEXT_SCHEMA,
        ["id"],
        version="no",
    )
    table.replace(pairs(spark, (1, "a"), (2, "b"), (3, "c"), (3, "d")).coalesce(1))
    initial_files = set(table.read().inputFiles())
    merge(5, (1, "new"), (2, "gone"), (None, "new"))
    with stop_at_commit(), pytest.raises(Stopped):
        merge(9, (3, "gone"))
    merge(4, (1, "late"), (2, "late"), (None, "late"), (4, "late"))
    assert initial_files.isdisjoint(table.read().inputFiles())
    merge(3, (2, "later"), (4, "gone"))
    table.fold()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    merge(6, (None, "newest"))
    assert_rows_equal(
        table.read(), [(1, "new"), (3, "c"), (3, "d"), (4, "late"), (None, "newest")]
    )

    table.replace(pairs(spark))
    merge(1, (2, "afresh"))
    assert_rows_equal(table.read(), [(2, "afresh")])


@pytest.mark.usefixtures("like_a_cluster")
def test_compaction_preserves_earlier_writes_in_same_batch(spark, tmp_path):
    store = JobTableStore(spark, str(tmp_path))
    table = KeyedTable(store, "pairs", ID_TEXT_SCHEMA, ["id"])
    table.replace(pairs(spark, (1, "a")))
    table.merge(pairs(spark, (2, "b")))
    with store.together():
        table.merge(pairs(spark, (3, "c")))
        table.merge(pairs(spark, (1, "d")))
    assert_rows_equal(table.read(), [(1, "d"), (2, "b"), (3, "c")])


def test_batched_upsert_with_failure_and_replay_matches_single_upsert(
    spark, awkward_dir, tmp_path
):
    tables = TableReader(spark, awkward_dir)
    target = KeyedFactTable(spark, str(tmp_path))
    target.table.replace(tables.facts)
    batches = split_ordered_batches(tables.feed, col("message_id"), 3)
    with stop_at_commit(), pytest.raises(Stopped):
        target.upsert(batches[0])
    assert_rows_equal(target.table.read(), tables.facts)
    for batch_df in [*batches, batches[-1], batches[0]]:
        target.upsert(batch_df)
    assert_matches_sql(target.table.read(), FACT_UPSERT_SQL, awkward_dir)
    assert_rows_equal(
        target.set_aside.read(), tables.feed.where("transaction_id IS NULL").distinct()
    )


def test_reload_does_not_rewrite_other_day_partitions(spark, tmp_path):
    def list_first_day_files() -> list[Path]:
        return sorted(tmp_path.glob("facts/*20240101/*.parquet"))

    null_date_row = (3, 1, 10, None, 1.0, False)
    table = DayPartitionedFactTable(spark, str(tmp_path))
    table.replace_days(build.facts(spark, fact(1, on=0), fact(2, on=1), null_date_row))
    initial_files = list_first_day_files()
    staged_rows = [
        ("9", "1", "10", "20240102", "1", "0", "x"),
        ("8", "1", "10", "20240101", "?", "0", "x"),
    ]
    for _ in range(2):
        table.reload(build.table(spark, STAGED, staged_rows))
    assert_rows_equal(table.read(), [fact(1, on=0), fact(9, on=1), null_date_row])
    assert initial_files and list_first_day_files() == initial_files


def test_invalid_date_keys_reload_individually_without_their_own_partitions(
    spark, tmp_path
):
    invalid_rows = [(i, 1, 10, i, 1.0, False) for i in range(10_000)]
    table = DayPartitionedFactTable(spark, str(tmp_path))
    table.replace_days(build.facts(spark, *invalid_rows))
    table.reload(build.table(spark, STAGED, [("-9", "1", "10", "0", "1", "0", "x")]))
    assert_rows_equal(table.read(), [(-9, 1, 10, 0, 1.0, False), *invalid_rows[1:]])
    assert sum(path.is_dir() for path in tmp_path.rglob("*")) < 12


def test_interrupted_replay_releases_each_buffered_row_once(spark, tmp_path):
    rows = [
        fact(txn_id, customer_id)
        for txn_id, customer_id in [(1, 1), (2, 7), (2, 7), (3, 8), (4, 9)]
    ]
    buffer = LateCustomerFactBuffer(spark, str(tmp_path))
    buffer.load(build.facts(spark, *rows), build.dimensions(spark).customers)
    with stop_at_commit(), pytest.raises(Stopped):
        buffer.replay(records(spark, (1, 7, "LOW", 1)))
    for _ in range(2):
        buffer.replay(records(spark, (1, 7, "LOW", 1), (2, 8, "LOW", 1)))
    assert_rows_equal(buffer.accepted.read(), rows[:4])
    assert_rows_equal(buffer.held.read(), rows[4:])


def test_older_customer_record_does_not_overwrite_newer_record(spark, tmp_path):
    dimension = CustomerDimension(spark, str(tmp_path))
    dimension.load(build.dimensions(spark).customers.where("customer_id = 1"))
    for entry, outcome in [
        ((1, 1, "HIGH", 9), "updated"),
        ((2, 1, "MEDIUM", 2), "unchanged"),
    ]:
        merged_df = dimension.upsert(records(spark, entry))
        assert_rows_equal(merged_df, [(1, "Bo Ek", "VERIFIED", "HIGH", outcome)])


def test_backdated_records_split_and_merge_scd2_versions(spark, tmp_path):
    history = CustomerHistory(spark, str(tmp_path))

    def merge_and_read_periods(*entries):
        history.fold(records(spark, *entries))
        return history.table.read().select("risk_segment", "valid_from", "valid_to")

    assert_rows_equal(
        merge_and_read_periods((1, 1, "LOW", 1), (2, 1, "LOW", 9)),
        [("LOW", january(1), None)],
    )
    assert_rows_equal(
        merge_and_read_periods((3, 1, "HIGH", 5)),
        [
            ("LOW", january(1), january(5)),
            ("HIGH", january(5), january(9)),
            ("LOW", january(9), None),
        ],
    )
    assert_rows_equal(
        merge_and_read_periods((4, 1, "LOW", 5)), [("LOW", january(1), None)]
    )


def test_mart_refresh_retracts_deleted_amounts_exactly(spark, tmp_path):
    def make_deletes(*txn_ids):
        rows = [
            (txn_id, "DELETE", txn_id, *[None] * 6, january(1)) for txn_id in txn_ids
        ]
        return build.table(spark, FEED, rows)

    customers_df = build.dimensions(spark).customers
    rows = [
        fact(1, amount=0.01),
        fact(2, amount=9e14),
        fact(3, amount=1e300),
        fact(4, on=1),
    ]
    mart = DailySegmentMart(build.facts(spark, *rows), customers_df, str(tmp_path))
    mart.build()
    with stop_at_commit(), pytest.raises(Stopped):
        mart.refresh(make_deletes(2, 3, 4), 1)
    assert mart.last_batch == 0
    for _ in range(2):
        mart.refresh(make_deletes(2, 3, 4), 1)
    assert mart.last_batch == 1
    assert_rows_equal(mart.read(), [(20240101, "LOW", 1, 0, 0.01)])
    with pytest.raises(ValueError, match="other facts"):
        DailySegmentMart(build.facts(spark, fact()), customers_df, str(tmp_path))


@pytest.mark.parametrize("after", [False, True])
def test_files_load_exactly_once_despite_failure_before_or_after_commit(
    spark, tmp_path, after
):
    def make_files(*file_ids):
        rows = [
            (file_id, "branch.csv", january(file_id), contents[file_id])
            for file_id in file_ids
        ]
        return build.table(spark, BRANCH_FILES, rows)

    first_csv = f"{build.HEADER},channel\n1,1,1,1,1,1,rent,web\n2,1,1,1,1,1,rent,NA"
    contents = {
        1: first_csv,
        2: "id\n1",
        3: f"{build.HEADER}\n3,1,1,1,1,1,fee",
        4: first_csv,
    }
    loader = FileLoader(spark, str(tmp_path))
    with stop_at_commit(after), pytest.raises(Stopped):
        loader.load(make_files(1, 2))
    for batch_df in [make_files(1, 2, 3), make_files(3, 4), make_files(1, 2, 3, 4)]:
        loader.load(batch_df)
    assert_rows_equal(
        loader.ledger.read().drop("digest"),
        [
            (1, "loaded", None, 1),
            (2, "refused", None, 0),
            (3, "loaded", None, 1),
            (4, "duplicate", 1, 0),
        ],
    )
    assert_rows_equal(
        loader.bronze.read().select("file_id", "memo", "other_fields"),
        [(1, "rent", [{"name": "channel", "value": "web"}]), (3, "fee", [])],
    )
