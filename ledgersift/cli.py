"""Command-line interface: ``python -m ledgersift --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgersift import queries, storage
from ledgersift.plans.layers import source_to_gold
from ledgersift.plans.rebuild import rebuild_star
from ledgersift.plans.refresh import full_refresh
from ledgersift.plans.scoring import score_source, train_and_test
from ledgersift.plans.stages import StageError
from ledgersift.plans.warehouse import (
    create_star_schema,
    describe_star_schema,
    read_dimensions,
)
from ledgersift.schema import ACCOUNT_EXTRACT, CUSTOMERS, FACTS, STAR_TABLES
from ledgersift.session import build_session
from ledgersift.settings import Settings
from ledgersift.sources.csv_files import write_csv
from ledgersift.sources.datasets import replace_dataset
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

log = logging.getLogger(__name__)

_WRITERS = {"parquet": replace_dataset, "csv": write_csv}

_FEED_JOBS = {
    "current_facts": CurrentFacts,
    "fraud_counts": FraudCounts,
    "high_value_alerts": HighValueAlerts,
    "deposit_alerts": SlidingDepositAlerts,
    "hourly_volume": HourlyVolume,
    "account_bursts": AccountBursts,
    "fraud_confirmations": FraudConfirmations,
    "fraud_scores": FraudScores,
}


def _run_setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the star schema and load it from a directory of tables."""
    warehouse = Settings.read(args.settings).warehouse(spark)
    reader = TableReader(spark, args.tables)
    create_star_schema(warehouse, reader.facts, reader.dimensions)
    describe_star_schema(warehouse).show(truncate=False)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh of raw, bronze and the warehouse fact table from the source CSV."""
    settings = Settings.read(args.settings)
    warehouse = settings.warehouse(spark)
    full_refresh(
        settings.source, f"{settings.root}/refresh", warehouse, strict=settings.strict
    )


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all four tables together from the source CSV, customer records and account extract."""
    settings = Settings.read(args.settings)
    reader = TableReader(spark, args.tables)
    extracts = reader.customer_records, reader.read(ACCOUNT_EXTRACT)
    rebuild_star(
        settings.source,
        *extracts,
        settings.warehouse(spark),
        f"{settings.root}/rebuild",
    )


def _run_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the source CSV through raw, bronze, silver and gold, resuming an interrupted run."""
    settings = Settings.read(args.settings)
    dimensions = read_dimensions(settings.warehouse(spark))
    counts_df = source_to_gold(
        spark, settings.source, dimensions, f"{settings.root}/layers"
    )
    counts_df.show(truncate=False)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the fraud model on the warehouse and print evaluation metrics for the latest days."""
    settings = Settings.read(args.settings)
    warehouse = settings.warehouse(spark)
    train_and_test(
        warehouse.read(FACTS.name), read_dimensions(warehouse), settings.model_folder
    )
    print(storage.read_control_file(spark, f"{settings.model_folder}/quality.json"))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the source CSV with the fraud model and overwrite the stored scores."""
    settings = Settings.read(args.settings)
    score_source(
        spark, settings.source, settings.model_folder, f"{settings.root}/scoring"
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new CSV files from a landing directory to bronze."""
    job = BronzeIngest(spark, f"{Settings.read(args.settings).root}/streams/bronze")
    job.start(args.landing, **_get_trigger_options(args)).awaitTermination()


def _run_feed_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the change feed, resuming from its checkpoint."""
    settings = Settings.read(args.settings)
    job_cls = _FEED_JOBS[args.job]
    root = f"{settings.root}/streams/{args.job}"
    if job_cls in (HighValueAlerts, HourlyVolume):
        job = job_cls(spark, root, settings.warehouse(spark).read(CUSTOMERS.name))
    elif job_cls is FraudScores:
        job = job_cls(spark, root, settings.model_folder)
    else:
        job = job_cls(spark, root)
    job.start(
        read_feed(spark, args.feed), **_get_trigger_options(args)
    ).awaitTermination()
    _write_result(job.read(), [args.feed, root], args)


def _get_trigger_options(args: argparse.Namespace) -> dict[str, str | bool]:
    return {"processingTime": args.every} if args.every else {"availableNow": True}


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    warehouse = Settings.read(args.settings).warehouse(spark)
    existing_tables = [spec.name for spec in STAR_TABLES if warehouse.has(spec.name)]
    for table in existing_tables:
        warehouse.read(table).createOrReplaceTempView(table)
    input_paths = [
        path for table in existing_tables for path in warehouse.folders_of(table)
    ]
    _write_result(spark.sql(args.statement), input_paths, args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query against a directory of tables."""
    _write_result(
        queries.discover_queries()[args.name](spark, args.tables), [args.tables], args
    )


def _write_result(
    df: DataFrame, input_paths: Sequence[str], args: argparse.Namespace
) -> None:
    if args.output is None:
        df.show(truncate=40)
        return
    for path in input_paths:
        storage.check_no_overlap(df.sparkSession, path, args.output)
    _WRITERS[args.format](df, args.output)


def _build_parser() -> argparse.ArgumentParser:
    settings, tables, output, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    settings.add_argument(
        "--settings", required=True, help="TOML file of locations and warehouse"
    )
    tables.add_argument(
        "--tables", required=True, help="folder of <table>.parquet datasets"
    )
    output.add_argument(
        "--output", help="folder for the whole result; without it, print a preview"
    )
    output.add_argument("--format", choices=_WRITERS, default="parquet")
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )

    parser = argparse.ArgumentParser(prog="ledgersift")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", _run_setup, settings, tables)
    add_command("refresh", _run_refresh, settings)
    add_command("rebuild", _run_rebuild, settings, tables)
    add_command("layers", _run_layers, settings)
    add_command("train", _run_train, settings)
    add_command("score", _score, settings)
    add_command("ingest", _run_ingest, settings, stream).add_argument("landing")
    follow_parser = add_command("follow", _run_feed_job, settings, stream, output)
    follow_parser.add_argument("job", choices=_FEED_JOBS)
    follow_parser.add_argument(
        "feed", help="folder where the feed's Parquet files arrive"
    )
    add_command("sql", _run_sql, settings, output).add_argument("statement")
    query_parser = add_command("query", _run_query, tables, output)
    query_parser.add_argument(
        "name", choices=queries.discover_queries(), metavar="name"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(queries.discover_queries().items()):
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgersift").setLevel(logging.INFO)
    spark = build_session()
    try:
        with storage.temporary_scratch(spark):
            args.run(spark, args)
    except (StageError, AnalysisException, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
