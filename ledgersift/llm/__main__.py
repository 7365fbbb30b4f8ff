"""Run a built-in corpus query: ``python -m ledgersift.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ledgersift import storage
from ledgersift.llm import queries
from ledgersift.session import build_session

_QUERIES = (
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.token_counts,
    queries.source_mix,
    queries.balanced_shards,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgersift.llm")
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of <table>.parquet datasets"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    with storage.temporary_scratch(spark):
        args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
