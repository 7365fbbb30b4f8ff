"""Mix sources according to target weights, assigning blocks to shards with a splitting tree.

Each source is treated as a stream of words: its documents in a seeded random order, repeated for
further epochs if its target requires. The stream is truncated at the target and split into blocks,
and the block count is the source's quota. Planning shuffles only ids and sizes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ledgersift.functions.columns import named, unique_column_name
from ledgersift.llm import corpus
from ledgersift.llm.corpus import materialize_and_free_shuffle
from ledgersift.llm.splitting_tree import get_shard_blocks
from ledgersift.operators.ordering import SortedGroups
from ledgersift.runtime import create_small_dataframe

Source = str | None

# One row per source is collected and broadcast, so corpora with more sources are rejected.
MAX_SOURCES = 100_000
# Maximum blocks per shard and minimum shard count, used when n_shards is not given.
_BLOCKS_PER_SHARD = 8192
_MIN_SHARDS = 8


@dataclass(frozen=True)
class MixPlan:
    """The sampling and block layout of a source mix.

    ``sizes`` has ``(doc_id, source, size, source_size, target)`` per document, measured in words.
    Each row of ``segments`` maps ``n_words`` words of a ``doc_id``, starting at ``first_word``, to
    ``offset`` in the block at ``position`` of ``shard``. ``epoch`` is the number of times the
    document was sampled before.
    """

    sizes: DataFrame
    segments: DataFrame

    def taken(self) -> DataFrame:
        """Return `sizes` with ``taken``, the words sampled per document, including repeats."""
        word_counts = self.segments.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(word_counts, "doc_id", "left").fillna({"taken": 0})

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return ``(shard, position, passages)`` per block, given the ``docs`` used for planning.

        Passages are ordered by offset, and each holds a ``doc_id`` and its sampled ``text``. Words
        keep their trailing whitespace, so concatenating a document's passages reconstructs its
        text from the first word onwards.
        """
        segment_struct = struct("shard", "position", "offset", "first_word", "n_words")
        doc_segments = self.segments.groupBy("doc_id").agg(
            collect_list(segment_struct).alias("cuts")
        )
        texts = (
            corpus.deduplicate_by_id(docs)
            .select("doc_id", "text")
            .join(doc_segments, "doc_id")
        )
        words = regexp_extract_all(corpus.text(), lit(rf"{corpus.WORD}\s*"), 0)

        def extract_passage(segment: Column) -> Column:
            segment_words = F.slice(
                "words", segment.first_word.cast("int") + 1, segment.n_words.cast("int")
            )
            return segment.withField("text", array_join(segment_words, ""))

        exploded_passages = inline(transform("cuts", extract_passage))
        passage_rows = texts.withColumn("words", words).select(
            "doc_id", exploded_passages
        )
        sorted_passages = sort_array(collect_list(struct("offset", "doc_id", "text")))
        passages = transform(
            sorted_passages, lambda passage: passage.dropFields("offset")
        )
        return passage_rows.groupBy("shard", "position").agg(passages.alias("passages"))

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once for every time the mix samples its middle word.

        Each source's total is within half a document of its target.
        """
        middle_offset = floor(col("size") / 2) - col("first_word")
        middle_segments = self.segments.where(
            (middle_offset >= 0) & (middle_offset < col("n_words"))
        )
        count_col = unique_column_name("_n_uses", docs)
        counts = corpus.materialize_join_keys(
            middle_segments.groupBy("doc_id").agg(count("*").alias(count_col))
        )
        sampled = corpus.deduplicate_by_id(docs).join(counts, "doc_id")
        repeated = sampled.withColumn(
            count_col, explode(sequence(lit(1), col(count_col)))
        )
        return repeated.select(*map(named, docs.columns))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    n_shards: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted mix of sources totalling ``share`` times the corpus word count.

    Targets come from `compute_source_targets` and are met to the nearest word. Block counts differ
    by at most one across shards. The result is deterministic for the same rows and ``seed``,
    regardless of partitioning.

    Null is a valid source, and sources without a weight are excluded. Null, empty and blank texts
    contribute no words; long texts span multiple blocks. Rows with a null id are ignored, and the
    rest are deduplicated by id (see `corpus.deduplicate_by_id`). Other columns are ignored. Empty
    input produces an empty mix.
    """
    spark = docs.sparkSession
    sizes = corpus.get_unique_docs(docs).select(
        "doc_id", "source", corpus.word_count().alias("size")
    )
    sizes = materialize_and_free_shuffle(
        sizes.withColumn("source", col("source").cast("string"))
    )
    totals = dict(_collect_source_rows(sizes.groupBy("source").sum("size")))
    targets = compute_source_targets(totals, weights, share, max_epochs)
    rows = [
        (s, i, totals[s], float(targets[s]), round(targets[s]))
        for i, s in enumerate(totals)
    ]
    ddl = "name string, source_no int, source_size bigint, target double, stream_end bigint"
    sources = broadcast(create_small_dataframe(spark, rows, ddl))
    sizes = sizes.join(sources, col("source").eqNullSafe(col("name")))

    quotas = np.array([math.ceil(row[-1] / block_words) for row in rows], np.int64)
    n_shards = n_shards or max(_MIN_SHARDS, math.ceil(quotas.sum() / _BLOCKS_PER_SHARD))
    assignments = _assign_blocks_to_shards(spark, quotas, n_shards, seed)
    segments = _split_into_blocks(sizes, block_words, seed).join(
        assignments, ["source_no", "block"]
    )
    return MixPlan(
        sizes.select("doc_id", "source", "size", "source_size", "target"),
        segments.drop("source_no", "block"),
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate words by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    if min(weights.values(), default=0) < 0:
        raise ValueError("a weight cannot be negative")
    caps = {source: size * Fraction(max_epochs) for source, size in sizes.items()}
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        targets[source] = min(
            caps[source], remaining_words * active_weights[source] / remaining_weight
        )
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def list_sources(docs: DataFrame) -> list[Source]:
    """Return the distinct sources sorted by code point, with null last."""
    sources = docs.select(col("source").cast("string")).distinct()
    return [source for (source,) in _collect_source_rows(sources)]


def _collect_source_rows(df: DataFrame) -> list[tuple]:
    rows = df.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return rows


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's word stream into one segment per document, epoch and ``block``."""
    size, source_size, stream_end = map(col, ("size", "source_size", "stream_end"))
    non_empty = sizes.where(size > 0).select(
        "doc_id", "source_no", size, source_size, stream_end
    )
    random_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    streams = SortedGroups.in_slices(non_empty, ["source_no"], random_order)
    with_offsets = streams.with_running_total("first_end", size).rows

    first_start = col("first_end") - size
    last_epoch = floor((stream_end - first_start - 1) / source_size)
    start = first_start + col("epoch") * source_size
    end = least(start + size, stream_end)
    blocks = sequence(floor(start / block_words), floor((end - 1) / block_words))
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    return (
        with_offsets.where(first_start < stream_end)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("block", explode(blocks))
        .select(
            "source_no",
            "block",
            "doc_id",
            "size",
            "epoch",
            (segment_start - start).alias("first_word"),
            (least(end, block_start + block_words) - segment_start).alias("n_words"),
            (segment_start - block_start).alias("offset"),
        )
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    def assign_blocks(batches):
        for batch in batches:
            for shard in batch["id"].to_pylist():
                sources, blocks = get_shard_blocks(shard, n_shards, quotas, seed)
                shard_columns = {
                    "shard": np.full_like(sources, shard),
                    "position": np.arange(len(blocks)),
                }
                yield pa.record_batch(
                    {"source_no": sources, "block": blocks, **shard_columns}
                )

    n_partitions = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shards = spark.range(n_shards, numPartitions=n_partitions)
    return shards.mapInArrow(
        assign_blocks, "source_no int, block bigint, shard int, position bigint"
    )
