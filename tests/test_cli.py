"""End-to-end CLI tests, from warehouse setup to reporting."""

from __future__ import annotations

import uuid

import pandas as pd
import pytest

from ledgersift import queries
from ledgersift.cli import main
from ledgersift.streaming.bronze import BronzeIngest
from tests import build

pytestmark = pytest.mark.usefixtures("spark")


def make_deployment_options(tmp_path) -> list[str]:
    """Write a settings file and a single-record source, and return the CLI options to use them."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in/source.csv").write_text(
        f"{build.HEADER}\n7,1,101,20240101,25000,true,rent\n"
    )
    (tmp_path / "bank.toml").write_text(
        f'source = "{tmp_path}/in/source.csv"\n'
        f'root = "{tmp_path}/lake"\n'
        f'database = "bank_{uuid.uuid4().hex}"\n'
    )
    return ["--settings", str(tmp_path / "bank.toml")]


def test_setup_refresh_and_report(tmp_path, awkward_dir, caplog):
    settings = make_deployment_options(tmp_path)
    assert main(["setup", *settings, "--tables", awkward_dir]) == 0
    assert main(["setup", *settings, "--tables", awkward_dir]) == 1
    assert "already has dim_customers" in caplog.text
    assert main(["refresh", *settings]) == 0
    statement = "SELECT memo, amount FROM fact_transactions JOIN dim_customers USING (customer_id)"
    csv_options = ["--output", f"{tmp_path}/out", "--format", "csv"]
    assert main(["sql", *settings, statement, *csv_options]) == 0
    exported = pd.concat(map(pd.read_csv, (tmp_path / "out").glob("*.csv")))
    assert exported.values.tolist() == [["rent", 25000.0]]


def test_query_rejects_output_path_overlapping_input_tables(awkward_dir, caplog):
    output = f"{awkward_dir}/fact_transactions.parquet"
    assert (
        main(
            ["query", "fraud_transactions", "--tables", awkward_dir, "--output", output]
        )
        == 1
    )
    assert "overlaps" in caplog.text


def test_password_in_settings_file_is_rejected_and_not_logged(tmp_path, caplog):
    lines = [
        'source = "a"',
        'root = "b"',
        "[jdbc]",
        'password = "made-up-for-this-test"',
    ]
    (tmp_path / "bank.toml").write_text("\n".join(lines))
    assert main(["refresh", "--settings", str(tmp_path / "bank.toml")]) == 1
    assert "LEDGERSIFT_JDBC_PASSWORD" in caplog.text and "made-up" not in caplog.text


def test_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == queries.discover_queries().keys()


def test_train_score_and_follow(tmp_path, awkward_dir, capsys, caplog):
    settings = make_deployment_options(tmp_path)
    feed = f"{awkward_dir}/transaction_feed.parquet"
    assert main(["setup", *settings, "--tables", awkward_dir]) == 0
    assert main(["score", *settings]) == 1
    assert "no finished model" in caplog.text
    assert main(["train", *settings]) == 0
    assert "roc_auc" in capsys.readouterr().out
    assert main(["score", *settings]) == 0
    assert pd.read_parquet(
        tmp_path / "lake/scoring/scores"
    ).transaction_id.tolist() == [7]
    for job in ("fraud_scores", "high_value_alerts", "current_facts"):
        assert (
            main(["follow", *settings, job, feed, "--output", f"{tmp_path}/{job}"]) == 0
        )
        assert pd.read_parquet(tmp_path / job).message_id.is_unique
    assert main(["follow", *settings, "fraud_counts", f"{tmp_path}/mistyped"]) == 1
    assert "no feed" in caplog.text


def test_ingest_is_idempotent(spark, tmp_path):
    settings = make_deployment_options(tmp_path)
    for _ in range(2):
        assert main(["ingest", *settings, f"{tmp_path}/in"]) == 0
    assert BronzeIngest(spark, f"{tmp_path}/lake/streams/bronze").bronze().count() == 1
