"""Predefined corpus queries over a directory of tables. Each takes ``(spark, data_dir)``.

The queries read ``documents``, ``labels``, ``benchmark`` and ``embeddings``, and return a per-row
summary of an operator's output. Those expressible in SQL have an equivalent DuckDB statement.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgersift import storage
from ledgersift.llm import corpus, mixing, neighbours, sharding
from ledgersift.llm.corpus import read_table
from ledgersift.llm.decontamination import find_contamination
from ledgersift.llm.near_duplicates import find_near_duplicates
from ledgersift.llm.repeats import remove_repeats
from ledgersift.llm.secret_scans import BASE_RULES, SecretScanStore
from ledgersift.llm.token_counts import count_tokens
from ledgersift.llm.toxicity import ToxicityModel, fit_toxicity

N_SHARDS = 8
CONTEXT_TOKENS = 512
TOKENIZER_FILE = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for testing."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 1, 2 and 3."""
    return mixing.plan_mix(docs, dict(zip(mixing.list_sources(docs), cycle((1, 2, 3)))))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte, word and row count."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        sharding.size_in_bytes().alias("size"),
        crc32(corpus.text_bytes()).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, similarity=0.85, shingle_words=3)


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM worded WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached(doc_id, peer) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = peer)
SELECT doc_id, n AS n_shingles, min(peer) AS component_id, doc_id = min(peer) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document using the tokenizer in ``TOKENIZER_DIR``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return counts.drop("text").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = train_toxicity_model(spark, data_dir).score(docs)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets with a new store and return counts, a digest and all spans per document."""
    scan_store = SecretScanStore(spark, storage.new_scratch_folder(spark, "ledger"))
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*selected_kinds))

    def format_findings(findings: Column) -> Column:
        formatted = transform(
            findings, lambda f: concat_ws(":", f.kind, f.start, f.end)
        )
        return array_join(formatted, ",")

    return scan_store.scan(read_table(spark, data_dir, "documents")).select(
        "origin.doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under `plan_standard_mix`."""
    sampled = plan_standard_mix(read_table(spark, data_dir, "documents")).taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and return statistics per document."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        corpus.total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matched benchmark items, using 10-grams."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        corpus.total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM items WHERE n > 0),
phrases AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word_no
    FROM phrases JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=10)
