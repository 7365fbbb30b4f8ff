"""Tests for streaming jobs under out-of-order arrival, redelivery, and mid-batch failures."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ledgersift.models.fraud import FraudModel
from ledgersift.queries import streams
from ledgersift.schema import FEED, REASONS
from ledgersift.sources.tables import TableReader
from ledgersift.streaming.alerts import FraudConfirmations, FraudScores, HighValueAlerts
from ledgersift.streaming.bronze import BronzeIngest
from ledgersift.streaming.jobs import read_feed
from ledgersift.streaming.state import CurrentFacts, FraudCounts
from ledgersift.streaming.windows import (
    AccountBursts,
    HourlyVolume,
    SlidingDepositAlerts,
)
from tests import awkward_data, build
from tests.compare import assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.usefixtures("like_a_cluster")

MESSAGES = awkward_data.tables()[FEED.name]


def run_with_interruptions(spark, job, landing_dir):
    """Run the job on three overlapping batches, injecting failures after one commit and before another."""
    landing_dir.mkdir()
    feed_df = read_feed(spark, str(landing_dir), files_per_batch=1)
    awkward_data.write_rows(landing_dir / "0.parquet", FEED, MESSAGES[:400])
    awkward_data.write_rows(landing_dir / "1.parquet", FEED, MESSAGES[350:700])
    for after_commit in (True, False):
        with build.stop_at_commit(after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job.catch_up(feed_df)
    awkward_data.write_rows(
        landing_dir / "2.parquet", FEED, MESSAGES[700:] + MESSAGES[:50]
    )
    return job.catch_up(feed_df)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(FraudCounts, streams.STREAM_FRAUD_BY_CUSTOMER_SQL, id="counts"),
        pytest.param(
            SlidingDepositAlerts, streams.STREAM_THRESHOLD_ALERTS_SQL, id="sums"
        ),
        pytest.param(AccountBursts, streams.STREAM_ACCOUNT_BURSTS_SQL, id="bursts"),
        pytest.param(
            FraudConfirmations, streams.STREAM_FRAUD_CONFIRMATIONS_SQL, id="matches"
        ),
    ],
)
def test_streaming_result_matches_batch_sql_over_full_feed(
    spark, tmp_path, awkward_dir, kind, statement
):
    result = run_with_interruptions(
        spark, kind(spark, str(tmp_path / "job")), tmp_path / "feed"
    )
    assert assert_matches_sql(result, statement, awkward_dir) > 0


def test_current_facts_upserts_and_quarantines_null_ids(spark, tmp_path, awkward_dir):
    job = CurrentFacts(spark, str(tmp_path / "job"))
    result = run_with_interruptions(spark, job, tmp_path / "feed")
    assert_matches_sql(result, streams.STREAM_FACT_UPSERT_SQL, awkward_dir)
    expected_quarantined_ids = {
        (message[0],) for message in MESSAGES if message[2] is None
    }
    assert_rows_equal(
        job.set_aside.read().select("message_id"), expected_quarantined_ids
    )


def test_redelivery_does_not_emit_duplicate_alerts(spark, tmp_path, awkward_dir):
    job = HighValueAlerts(
        spark, str(tmp_path / "job"), TableReader(spark, awkward_dir).customers
    )
    result = run_with_interruptions(spark, job, tmp_path / "feed")
    assert_matches_sql(result, streams.STREAM_HIGH_VALUE_ALERTS_SQL, awkward_dir)


def test_hourly_volume_matches_sql_and_records_late_messages(
    spark, tmp_path, awkward_dir
):
    job = HourlyVolume(
        spark, str(tmp_path / "job"), TableReader(spark, awkward_dir).customers
    )
    result = run_with_interruptions(spark, job, tmp_path / "feed")
    assert_matches_sql(result, streams.STREAM_RISK_SEGMENT_HOURLY_SQL, awkward_dir)
    expected_late_ids = {
        (message_id,)
        for message_id, operation, *_, booked_at, published_at in MESSAGES
        if operation == "INSERT"
        and booked_at
        and published_at - booked_at > timedelta(days=1)
    }
    assert_rows_equal(job.late.read().select("message_id"), expected_late_ids)


def test_streaming_scores_match_batch_scores(spark, tmp_path, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    model = FraudModel.train(tables.facts, tables.dimensions, str(tmp_path / "model"))
    job = FraudScores(spark, str(tmp_path / "job"), str(tmp_path / "model"))
    result = run_with_interruptions(spark, job, tmp_path / "feed")
    expected = model.score(tables.feed.where("operation = 'INSERT'").distinct())
    assert_rows_equal(result, expected.select(*result.columns))


def test_bronze_ingests_each_file_exactly_once(spark, tmp_path):
    # The records with missing or extra fields are synthetic test data.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = BronzeIngest(spark, str(tmp_path / "job"))
    for name in ("first", "second"):
        records = [
            build.HEADER,
            '1,1,1,1,1,1," two\nlines"',
            " ",
            "2,NA,1,1,1,1",
            "3,1,1,1,1,1,x,",
        ]
        (landing_dir / f"{name}.csv").write_text("\n".join(records))
        job.catch_up(str(landing_dir))
    assert_rows_equal(job.catch_up(str(landing_dir)), [(*"111111", " two\nlines")] * 2)
    reason_counts_df = job.set_aside().groupBy(REASONS).count()
    assert_rows_equal(
        reason_counts_df, [("missing:customer_id,memo", 2), ("too_long", 2)]
    )
