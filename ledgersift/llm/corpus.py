"""Shared helpers for corpus operators: text, ids, spans and materialized intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    regexp_count,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    zip_with,
)

from ledgersift.functions.columns import named, unique_column_name
from ledgersift.operators.skew import lookup
from ledgersift.runtime import materialize, repartition_small_input

WORD = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting a table of ids or hashes, assuming at most 16 bytes per row.
MAX_BROADCAST_ROWS = 2_000_000

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and clean up its shuffle files as soon as the write completes.

    A multi-step job then needs only the disk space of its largest step, not of all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def materialize_join_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize fixed-width keys for a join with the corpus, with a broadcast hint if small.

    Shuffling a corpus is so expensive that broadcasting pays off well above Spark's auto-broadcast
    threshold. Larger key tables are returned without a hint.
    """
    stored_df = materialize_and_free_shuffle(keys_df)
    return (
        broadcast(stored_df) if stored_df.count() <= MAX_BROADCAST_ROWS else stored_df
    )


def prepare_for_arrow(texts_df: DataFrame) -> DataFrame:
    """Prepare texts for an Arrow UDF: partition across all cores and cap batches at a few MB.

    Spark's default batch size assumes narrow rows, and several copies of each batch are held
    outside the JVM heap. The limit is a session config and is not overridden if already set.
    """
    conf = texts_df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, "2m")
    return repartition_small_input(texts_df)


def text() -> Column:
    """Return the document text, coalescing null to an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text().cast("binary")


def word_count(pattern: str = WORD) -> Column:
    return regexp_count(text(), lit(pattern)).cast("bigint")


def digest(content: Column) -> Column:
    """Return the first 16 bytes of the content's SHA-256, for use as a join or grouping key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first. Null ids are all kept.

    The duplicate check reads only the ids, so text is not scanned when there are no duplicates.
    """
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = id_counts.where("count > 1").select("doc_id")
    if duplicate_ids.count() == 0:
        return docs
    columns = list(map(named, docs.columns))
    rank_col = unique_column_name("_rank", docs)
    window = Window.partitionBy("doc_id").orderBy(
        text(), struct(*columns).cast("string")
    )
    ranked_df = lookup(docs, duplicate_ids, "doc_id").withColumn(
        rank_col, row_number().over(window)
    )
    deduped_df = ranked_df.where(col(rank_col) == 1).select(*columns)
    return lookup(docs, duplicate_ids, "doc_id", "left_anti").union(deduped_df)


def get_unique_docs(docs: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id` and drop rows with a null id, which results cannot reference."""
    return deduplicate_by_id(docs).where(col("doc_id").isNotNull())


def get_unique_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as UTF-8 bytes from `get_unique_docs`."""
    texts_df = get_unique_docs(docs).select(col("doc_id").cast("bigint"), text_bytes())
    return texts_df.toDF("doc_id", "text")


def merge_spans(spans_df: DataFrame, by: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into ``spans``, grouped by ``by``.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the
    previous end.
    """
    starts, ends = col("starts"), col("ends")
    bounds_df = spans_df.groupBy(by).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    span_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    span_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    merged = zip_with(
        span_starts, span_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return bounds_df.withColumn("spans", merged).drop("starts", "ends")


def total_span_length(spans: Column | str) -> Column:
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
