"""Near-duplicate detection using min-max hash LSH, verified by exact Jaccard similarity.

Buckets are never capped or expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node in a bucket is compared with a representative pivot, so a cluster of near-duplicates
   needs only one comparison per member.
3. For buckets that still span multiple components, an exact prefix filter on the rarest shingles
   selects the few remaining candidate pairs. Shared boilerplate alone produces no candidates.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    row_number,
    struct,
    when,
)

from ledgersift.functions.columns import named
from ledgersift.llm import corpus
from ledgersift.llm.corpus import materialize_and_free_shuffle
from ledgersift.llm.minmax import MinMaxHasher, required_band_count, shingle_set
from ledgersift.operators.graphs import connected_components
from ledgersift.operators.skew import HotKeys, lookup


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` per document.

    Two documents share an edge if the Jaccard similarity of their `shingle_set` is at least
    ``similarity``. The smallest id in each connected component is its ``component_id``, and that
    document is kept. LSH banding misses a pair at exactly the threshold with probability at most
    ``miss_rate``, and more similar pairs far less often.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated.
    Rows with a null id are ignored, and the rest are deduplicated by id (see
    `corpus.deduplicate_by_id`). Other columns are ignored. Empty input produces an empty result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = corpus.get_unique_doc_texts(docs).toDF("node", "text")
    hasher = MinMaxHasher(required_band_count(similarity, miss_rate))
    signatures = materialize_and_free_shuffle(
        _compute_signatures(corpus.prepare_for_arrow(texts), shingle_words, hasher)
    )
    nodes = materialize_and_free_shuffle(
        signatures.groupBy("set_digest").agg(
            F.min("doc_id").alias("node"), any_value("buckets").alias("buckets")
        )
    )
    components = _find_components(nodes, texts, threshold, shingle_words)
    labels = nodes.join(components, "node", "left").select(
        "set_digest", coalesce("component", "node").alias("component_id")
    )
    labelled = lookup(signatures.drop("buckets"), labels, "set_digest").drop(
        "set_digest"
    )
    return labelled.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return one row per document kept by `find_near_duplicates`, plus all rows with a null id."""
    clusters = find_near_duplicates(docs, similarity, shingle_words)
    duplicate_ids = corpus.materialize_join_keys(
        clusters.where(~col("kept")).select("doc_id")
    )
    deduplicated = corpus.deduplicate_by_id(docs).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.select(*map(named, docs.columns))


def _compute_signatures(
    texts: DataFrame, shingle_words: int, hasher: MinMaxHasher
) -> DataFrame:
    def hash_batches(batches):
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                buckets.append(hasher.buckets(shingles))
            columns = {"n_shingles": sizes, "set_digest": digests, "buckets": buckets}
            yield pa.record_batch({"doc_id": batch["node"], **columns})

    schema = (
        "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>"
    )
    # Give empty shingle sets unique digests so they are not treated as duplicates.
    fallback_digest = col("doc_id").cast("string").cast("binary")
    digest = when(col("n_shingles") > 0, col("set_digest")).otherwise(fallback_digest)
    return texts.mapInArrow(hash_batches, schema).withColumn("set_digest", digest)


def _find_components(
    nodes: DataFrame, texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return ``(node, component)`` for each node that shares a bucket with another node."""
    members = _members_with_pivots(nodes)
    texts = materialize_and_free_shuffle(
        texts.join(members.select("node").distinct(), "node", "left_semi")
    )
    non_pivots = members.where(col("node") != col("pivot"))
    edges = _confirm(
        non_pivots.select("node", "pivot"), texts, threshold, shingle_words
    )
    components = materialize_and_free_shuffle(
        _merge_components(texts.select("node", col("node").alias("component")), edges)
    )

    labelled = non_pivots.join(components, "node")
    spans_components = F.min("component") != F.max("component")
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg(spans_components.alias("is_mixed"))
        .where("is_mixed")
    )
    unresolved_members = lookup(
        labelled,
        unresolved_buckets,
        "bucket",
        "left_semi",
        hot=HotKeys(non_pivots, "bucket"),
    )
    unresolved_nodes = materialize_and_free_shuffle(
        unresolved_members.select("node", "component").distinct()
    )
    pairs = _find_candidate_pairs(
        texts.join(unresolved_nodes, "node"), threshold, shingle_words
    )
    extra_edges = materialize_and_free_shuffle(
        _confirm(pairs, texts, threshold, shingle_words)
    )
    if extra_edges.isEmpty():
        return components
    for endpoint in extra_edges.columns:
        extra_edges = extra_edges.join(
            components.toDF(endpoint, f"{endpoint}_component"), endpoint
        ).drop(endpoint)
    return _merge_components(components, extra_edges)


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``."""
    merged = connected_components(edges).toDF("component", "merged")
    labelled = lookup(components, merged, "component", "left")
    return labelled.select("node", coalesce("merged", "component").alias("component"))


def _members_with_pivots(nodes: DataFrame) -> DataFrame:
    """Return ``(node, bucket, pivot)`` for buckets with more than one node.

    The pivot is the member with the most collisions across all its buckets. Among edited copies of
    a document, this is the one closest to the original.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().where("count > 1")
    popularity = F.sum("count").over(Window.partitionBy("node")).alias("popularity")
    members = materialize_and_free_shuffle(
        lookup(members, materialize_and_free_shuffle(shared_buckets), "bucket").select(
            "node", "bucket", popularity
        )
    )
    pivot = F.min(struct(-col("popularity"), "node"))["node"].alias("pivot")
    return materialize_and_free_shuffle(
        lookup(
            members.drop("popularity"), members.groupBy("bucket").agg(pivot), "bucket"
        )
    )


def _confirm(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return distinct ``(node, peer)`` pairs whose exact Jaccard similarity meets ``threshold``."""

    def filter_similar_pairs(batches):
        for batch in batches:
            is_similar = []
            for text_pair in zip(batch["node_text"], batch["peer_text"]):
                left, right = (
                    shingle_set(text.as_py(), shingle_words) for text in text_pair
                )
                n_shared = len(np.intersect1d(left, right, assume_unique=True))
                is_similar.append(
                    n_shared >= threshold * (len(left) + len(right) - n_shared)
                )
            yield batch.select(["node", "peer"]).filter(is_similar)

    a, b = pairs.columns
    pairs = materialize_and_free_shuffle(
        pairs.select(greatest(a, b), least(a, b)).toDF("node", "peer").distinct()
    )
    with_texts = pairs
    for endpoint in pairs.columns:
        with_texts = lookup(
            with_texts,
            texts.toDF(endpoint, f"{endpoint}_text"),
            endpoint,
            hot=HotKeys(pairs, endpoint),
        )
    return with_texts.mapInArrow(filter_similar_pairs, pairs.schema)


def _find_candidate_pairs(
    texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return a superset of the cross-component node pairs that meet ``threshold``.

    Applies the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008). The overlap of two sets is bounded by the shingles remaining in
    either, counting from their rarest common shingle. For each shingle, nodes in the largest
    component are never joined with each other.
    """
    num, den = threshold.as_integer_ratio()
    prefixes = _select_prefix_shingles(texts, threshold, shingle_words)
    by_shingle = prefixes.groupBy("shingle", "component").count().groupBy("shingle")
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    cross_component_shingles = (
        by_shingle.agg(largest_component, count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    prefixes = materialize_and_free_shuffle(
        lookup(prefixes, cross_component_shingles, "shingle")
    )
    hot_keys = HotKeys(prefixes, "shingle")

    def join_candidates(nodes: DataFrame, peers: DataFrame) -> DataFrame:
        peer = struct("node", "component", "size", "n_left").alias("peer")
        max_overlap = least("n_left", "peer.n_left")
        return (
            lookup(
                nodes,
                peers.select("shingle", peer),
                "shingle",
                hot=hot_keys,
                spread_by=["node"],
            )
            .where(col("component") != col("peer.component"))
            .where(max_overlap * (num + den) >= (col("size") + col("peer.size")) * num)
            .select("node", col("peer.node").alias("peer"))
        )

    # In the smaller set of a similar pair, the rarest common shingle lies in a shorter prefix.
    in_short_prefix = col("n_left") * (num + den) >= col("size") * 2 * num
    outside_largest = col("component") != col("largest")
    return join_candidates(
        prefixes, prefixes.where(outside_largest & in_short_prefix)
    ).union(
        join_candidates(
            prefixes.where(~outside_largest & in_short_prefix),
            prefixes.where(outside_largest & ~in_short_prefix),
        )
    )


def _select_prefix_shingles(
    texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return each node's rarest shared shingles. Any similar node must contain at least one.

    ``n_left`` counts the node's shingles from the current one to its most frequent, inclusive.
    """

    def compute_shingles(batches):
        for batch in batches:
            shingle_sets = [
                shingle_set(text.as_py(), shingle_words).view("i8")
                for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets)
            )

    shingle_sets = texts.mapInArrow(
        compute_shingles, "node bigint, component bigint, shingles array<bigint>"
    )
    size = F.size("shingles").cast("bigint")
    shingle = explode("shingles")
    shingles = materialize_and_free_shuffle(
        shingle_sets.select(
            "node", "component", size.alias("size"), shingle.alias("shingle")
        )
    )
    shared_shingles = shingles.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    n_left = row_number().over(frequency_window).cast("bigint")
    ranked = (
        lookup(shingles, shared_shingles, "shingle")
        .withColumn("n_left", n_left)
        .drop("count")
    )
    num, den = threshold.as_integer_ratio()
    return materialize_and_free_shuffle(
        ranked.where(col("n_left") * den >= col("size") * num)
    )
