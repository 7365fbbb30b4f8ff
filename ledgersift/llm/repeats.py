"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A corpus-wide suffix array would not fit on one machine, but only suffixes with a common prefix need
to be compared. Texts are therefore split into anchored segments (see `anchors`), and segments with
the same anchor are suffix-sorted together in blocks of a few hundred kilobytes:

- A segment with a unique anchor cannot contain a repeat, so its bytes are never shuffled.
- Identical segments are deduplicated before sorting and carry a copy count.
- A skewed anchor, such as that of a common line, is split across several blocks. Each block
  forwards one occurrence of every distinct window to the next round, which resegments them using
  longer n-grams. Eventually the n-gram spans the whole window, leaving one segment per anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from ledgersift.llm import corpus
from ledgersift.llm.anchors import split_segments
from ledgersift.llm.corpus import materialize_and_free_shuffle
from ledgersift.llm.suffix_array import compute_lcp_array, sort_suffixes
from ledgersift.operators.skew import lookup

# The initial n-grams are long enough to rarely repeat by chance. Each later round divides the
# reach (the number of n-grams per window) by _REACH_DIVISOR.
_FIRST_GRAM_BYTES = 32
_REACH_DIVISOR = 13

# A run of consecutive windows within a segment. ``text`` is null for a confirmed repeat and
# otherwise holds the bytes to forward to the next round.
_RUN_SCHEMA = "digest binary, holder struct<doc_id:bigint,start:int>, start int, end int, text binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 1 << 17
) -> DataFrame:
    """Remove repeated substrings and return ``(doc_id, n_bytes, spans, kept, text)`` per document.

    ``spans`` are the maximal UTF-8 byte ranges covered by substrings of ``min_bytes`` bytes that
    also occur at another position in any document. All occurrences are removed, including
    overlapping ones. ``kept`` holds the remaining bytes, and ``text`` decodes them, replacing split
    characters with U+FFFD. ``block_bytes`` sizes the suffix arrays and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Rows with a null id are
    ignored, and the rest are deduplicated by id (see `corpus.deduplicate_by_id`). Other columns are
    ignored. Empty input produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError("a repeat must have at least one byte")
    texts = corpus.get_unique_doc_texts(docs)
    spans = materialize_and_free_shuffle(
        corpus.merge_spans(_find_repeated_runs(texts, min_bytes, block_bytes), "doc_id")
    )
    with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    gaps = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", octet_length("text")),
        lambda start, end: substr("text", start + 1, end - start).cast("string"),
    )
    return with_spans.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        "spans",
        concat_ws("", gaps).cast("binary").alias("kept"),
    ).withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_repeated_runs(
    texts: DataFrame, window_bytes: int, block_bytes: int
) -> DataFrame:
    """Return ``(doc_id, start, end)`` for each run of repeated windows. Runs may overlap."""
    fragments = texts.select("doc_id", lit(0).alias("start"), "text")
    reach = max(1, window_bytes - _FIRST_GRAM_BYTES + 1)
    results = []
    while True:
        segments = _find_shared_segments(fragments, window_bytes, reach)
        runs = materialize_and_free_shuffle(
            _search_segments(segments, window_bytes, block_bytes, may_spread=reach > 1)
        )
        occurrences = segments.select("doc_id", col("start").alias("base"), "digest")
        repeated_runs = runs.where(col("text").isNull()).select(
            "digest", "start", "end"
        )
        bounds = ((col("base") + col(name)).alias(name) for name in ("start", "end"))
        results.append(
            lookup(occurrences, repeated_runs, "digest").select("doc_id", *bounds)
        )
        start = (col("holder.start") + col("start")).alias("start")
        fragments = runs.where(col("text").isNotNull()).select(
            "holder.doc_id", start, "text"
        )
        if fragments.isEmpty():
            return reduce(DataFrame.union, results)
        reach = max(1, reach // _REACH_DIVISOR)


def _find_shared_segments(
    fragments: DataFrame, window_bytes: int, reach: int
) -> DataFrame:
    """Return ``(doc_id, start, anchor, text, digest)`` for segments whose anchor is not unique.

    ``fragments`` are substrings of documents. Anchors are counted before segment text is fetched.
    """
    field_names = ("offset", "length", "anchor", "recurs")

    def segment_batches(batches):
        for batch in batches:
            splits = [
                split_segments(text.as_py(), window_bytes, reach)
                for text in batch["text"]
            ]
            row_indices = np.repeat(
                np.arange(len(splits)), [row_splits.shape[1] for row_splits in splits]
            )
            key_columns = {
                name: batch[name].take(row_indices) for name in ("doc_id", "start")
            }
            yield pa.record_batch(
                {**key_columns, **dict(zip(field_names, np.hstack(splits)))}
            )

    schema = "doc_id bigint, start int, " + ", ".join(
        f"{name} bigint" for name in field_names
    )
    splits = materialize_and_free_shuffle(
        corpus.prepare_for_arrow(fragments).mapInArrow(segment_batches, schema)
    )
    anchor_counts = splits.groupBy("anchor").agg(F.sum(1 + col("recurs")).alias("n"))
    shared_splits = lookup(
        splits,
        materialize_and_free_shuffle(anchor_counts.where("n > 1").select("anchor")),
        "anchor",
        "left_semi",
    )
    split_struct = struct(
        "anchor", *(col(name).cast("int").alias(name) for name in field_names[:2])
    )
    splits_by_fragment = materialize_and_free_shuffle(
        shared_splits.groupBy("doc_id", "start").agg(
            collect_list(split_struct).alias("cuts")
        )
    )
    segments = transform(
        "cuts",
        lambda split: struct(
            (col("start") + split.offset).alias("start"),
            split.anchor.alias("anchor"),
            substr("text", split.offset + 1, split.length).alias("text"),
        ),
    )
    segment_texts = fragments.join(splits_by_fragment, ["doc_id", "start"]).select(
        "doc_id", inline(segments)
    )
    return materialize_and_free_shuffle(
        segment_texts.withColumn("digest", corpus.digest(col("text")))
    )


def _search_segments(
    segments: DataFrame, window_bytes: int, block_bytes: int, may_spread: bool
) -> DataFrame:
    """Return `_RUN_SCHEMA` rows per distinct segment, with its first occurrence as ``holder``."""
    sizes = segments.select(
        "anchor", "digest", octet_length("text").alias("size")
    ).distinct()
    n_parts = ceil(F.sum("size") / block_bytes).alias("n_parts")
    skewed_anchors = materialize_and_free_shuffle(
        sizes.groupBy("anchor").agg(n_parts).where((col("n_parts") > 1) & may_spread)
    )
    distinct_segments = (
        lookup(segments, skewed_anchors, "anchor", "left")
        .groupBy("anchor", "n_parts", "digest", "text")
        .agg(
            F.min(struct("doc_id", "start")).alias("holder"),
            count("*").alias("n_copies"),
        )
        .withColumn("part", pmod(xxhash64("digest"), "n_parts"))
    )

    def search_partition(batches):
        for block in _iter_blocks(batches, block_bytes):
            yield from _search_block(block, window_bytes)

    partitioned = distinct_segments.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part"
    )
    return partitioned.withColumn("group", xxhash64("anchor", "part")).mapInArrow(
        search_partition, _RUN_SCHEMA
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of segments, split at the first ``group`` boundary at or past ``block_bytes``."""
    remainder = []
    for batch in batches:
        segments = pa.concat_batches([*remainder, batch])
        groups = segments["group"].to_numpy()
        byte_offsets = np.append(0, pc.binary_length(segments["text"])).cumsum()
        start = 0
        for end in np.flatnonzero(groups[1:] != groups[:-1]) + 1:
            if byte_offsets[end] - byte_offsets[start] >= block_bytes:
                yield segments[start:end]
                start = end
        remainder = [segments[start:]]
    yield from filter(len, remainder)


def _search_block(
    segments: pa.RecordBatch, window_bytes: int
) -> Iterator[pa.RecordBatch]:
    content = b"".join(segments["text"].to_pylist())
    text = np.frombuffer(content, np.uint8)
    lengths = pc.binary_length(segments["text"]).to_numpy()
    segment_indices = np.repeat(np.arange(len(segments)), lengths)
    offsets = np.arange(len(text)) - (lengths.cumsum() - lengths)[segment_indices]
    is_window_start = offsets + window_bytes <= lengths[segment_indices]

    suffix_array = sort_suffixes(text, window_bytes)
    suffix_array = suffix_array[is_window_start[suffix_array]]
    equals_next = compute_lcp_array(text, suffix_array, window_bytes) >= window_bytes
    is_repeated = (
        is_window_start & (segments["n_copies"].to_numpy() > 1)[segment_indices]
    )
    is_repeated[suffix_array[:-1][equals_next]] = is_repeated[
        suffix_array[1:][equals_next]
    ] = True
    is_first = np.zeros_like(is_repeated)
    is_first[
        np.minimum.reduceat(suffix_array, np.flatnonzero(np.append(True, ~equals_next)))
    ] = True
    is_skewed = (
        segments["part"].is_valid().to_numpy(zero_copy_only=False)[segment_indices]
    )

    for mask, should_forward in ((is_repeated, False), (is_first & is_skewed, True)):
        continues_run = mask & np.append(False, mask[:-1]) & (offsets > 0)
        run_starts = np.flatnonzero(mask & ~continues_run)
        run_ends = np.flatnonzero(mask & ~np.append(continues_run[1:], False))
        texts = [
            content[a : b + window_bytes] if should_forward else None
            for a, b in zip(run_starts, run_ends)
        ]
        yield (
            segments.select(["digest", "holder"])
            .take(segment_indices[run_starts])
            .append_column("start", pa.array(offsets[run_starts], pa.int32()))
            .append_column(
                "end", pa.array(offsets[run_ends] + window_bytes, pa.int32())
            )
            .append_column("text", pa.array(texts, pa.binary()))
        )
