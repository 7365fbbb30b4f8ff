"""Assemble CSV lines into records, with any number of parallel tasks per file.

Spark's text reader splits large files into blocks of lines. Quoted fields can contain newlines, so
a block may start mid-record. The first pass parses each such block from both initial quote states.
Linking these summaries per file resolves each block's actual state and assembles the few records
that span blocks. The second pass assembles records within each block. Only summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift import runtime
from ledgersift.functions import csv_text
from ledgersift.sources import csv_blocks
from ledgersift.sources.csv_blocks import BlockBoundaries

_PARSE_RESULT_TYPE = "struct<in_quotes:boolean,in_head:boolean,head:binary,tail:binary>"
_BLOCK_TYPE = "struct<file:string,start:bigint,key:bigint,is_whole:boolean>"
_SUMMARY_SCHEMA = f"block {_BLOCK_TYPE}, has_text boolean, outside {_PARSE_RESULT_TYPE}, inside {_PARSE_RESULT_TYPE}"
_LINK_SCHEMA = f"key bigint, {', '.join(f'{name} boolean' for name in vars(BlockBoundaries()))}, record binary"


def with_blocks(text_df: DataFrame) -> DataFrame:
    """Add the file size and ``block`` metadata to each ``line`` of a batch or streaming read."""
    path = col("_metadata.file_path")
    size = col("_metadata.file_size")
    start = col("_metadata.file_block_start")
    length = col("_metadata.file_block_length")
    block = struct(path, start, xxhash64(path, start, length), length >= size).cast(
        _BLOCK_TYPE
    )
    return text_df.select(size, block.alias("block"), col("value").alias("line"))


def records(
    lines_df: DataFrame, columns: Sequence[str], max_record_bytes: int
) -> DataFrame:
    """Assemble lines into ``record`` rows with an ``is_unclosed`` flag, skipping file headers."""
    links_df = _link_blocks(lines_df, max_record_bytes)
    # Safe to collect: four flags per block, and the driver already lists every block to plan tasks.
    flags_by_block = {
        key: tuple(flags) for key, *flags in links_df.drop("record").collect()
    }
    broadcast_flags = lines_df.sparkSession.sparkContext.broadcast(flags_by_block)

    def assemble_records(batches):
        for block, block_batches in csv_blocks.iter_blocks(batches):
            if not block["is_whole"] and block["key"] not in broadcast_flags.value:
                raise RuntimeError(
                    f"the split size changed while {block['file']} was being read"
                )
            boundaries = BlockBoundaries(*broadcast_flags.value.get(block["key"], ()))
            if not boundaries.is_past_header:
                block_batches = csv_blocks.skip_header(
                    block_batches, list(columns), block["file"]
                )
            yield from csv_blocks.iter_records(
                block_batches, boundaries, max_record_bytes
            )

    in_block_df = _with_quote_flags(lines_df).mapInArrow(
        assemble_records, "record binary, is_unclosed boolean"
    )
    cross_block_df = links_df.select("record", lit(False)).dropna()
    return in_block_df.union(cross_block_df).withColumn(
        "record", col("record").cast("string")
    )


def _with_quote_flags(lines_df: DataFrame) -> DataFrame:
    line = col("line")
    return lines_df.select(
        "block",
        make_valid_utf8(line).cast("binary").alias("line"),
        csv_text.opens_quoted_field(line).alias("opens"),
        csv_text.leaves_field_open(line).alias("stays_open"),
    )


def _link_blocks(lines_df: DataFrame, max_bytes: int) -> DataFrame:
    """Apply `csv_blocks.link` to each file that is split into multiple blocks."""
    spark = lines_df.sparkSession
    large_files_df = lines_df.where(
        col("file_size") > runtime.get_min_split_bytes(lines_df)
    )
    if large_files_df.isEmpty():
        return runtime.create_small_dataframe(spark, [], _LINK_SCHEMA)
    runtime.pin_file_splits(spark)
    summary_schema, link_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_SUMMARY_SCHEMA, _LINK_SCHEMA)
    )

    def summarise_blocks(batches):
        for block, block_batches in csv_blocks.iter_blocks(batches):
            summary = {
                "block": block,
                **csv_blocks.summarise_block(block_batches, max_bytes),
            }
            yield pa.RecordBatch.from_pylist([summary], summary_schema)

    def link_summaries(batches):
        summaries = (summary for batch in batches for summary in batch.to_pylist())
        for _, file_summaries in groupby(
            summaries, lambda summary: summary["block"]["file"]
        ):
            yield pa.RecordBatch.from_pylist(
                csv_blocks.link(file_summaries, max_bytes), link_schema
            )

    summaries_df = _with_quote_flags(
        large_files_df.where("NOT block.is_whole")
    ).mapInArrow(summarise_blocks, _SUMMARY_SCHEMA)
    sorted_df = summaries_df.repartition("block.file").sortWithinPartitions(
        "block.file", "block.start"
    )
    return runtime.materialize(sorted_df.mapInArrow(link_summaries, _LINK_SCHEMA))
