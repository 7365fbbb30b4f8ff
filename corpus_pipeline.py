"""Five-stage pipeline from raw documents to training shards. Each stage is written to Parquet.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents``, ``labels`` and ``benchmark``. Every stage preserves its input
columns, regardless of their names, and returns an empty result for empty input. Document text is
never truncated or modified.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgersift import storage
from ledgersift.llm.corpus import read_table
from ledgersift.llm.decontamination import drop_contaminated
from ledgersift.llm.near_duplicates import drop_near_duplicates
from ledgersift.llm.queries import N_SHARDS, plan_standard_mix, train_toxicity_model
from ledgersift.llm.sharding import assign_shards, write_shards
from ledgersift.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic, based only on their own text. Null and empty texts are kept."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    One row is kept per id. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) so that each source meets its target weight.

    A null source is treated as its own source. Rows with no words or a null id are excluded, and
    duplicate ids count once.
    """
    return plan_standard_mix(docs).whole_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` on every row, including duplicate and null rows."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, deleting each stage's intermediate tables once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = storage.new_scratch_folder(spark, name)
        with storage.temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn documents into training shards.")
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    spark = build_session()
    with storage.temporary_scratch(spark):
        write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
