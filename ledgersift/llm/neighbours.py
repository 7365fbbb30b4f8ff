"""Euclidean nearest-neighbour search using one vantage-point tree per shard.

Vectors are hash-partitioned, so shards stay balanced even with clustered vectors or duplicate ids.
Queries are broadcast in fixed-size blocks. For each block, the materialized trees are scanned
without being shuffled, and each task emits only the top k per query across its trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from ledgersift.functions.amounts import is_finite
from ledgersift.llm.corpus import materialize_and_free_shuffle
from ledgersift.llm.vantage_tree import (
    NearestNeighbours,
    TreeSearch,
    VantageTree,
    build_tree,
)
from ledgersift.operators.ordering import SortedGroups
from ledgersift.runtime import create_small_dataframe

_TREE_SCHEMA = (
    "dim int, shard int, ids array<bigint>, vectors binary, radii array<double>"
)
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Parquet buffers 100 rows before checking their size, so write only a few trees per file.
_TREES_PER_FILE = 8
# Total vector components per chunk of queries searched together, sized to fit in the CPU cache.
_CHUNK_VALUES = 1 << 16


def build_index(vectors: DataFrame, shard_values: int = 1 << 19) -> DataFrame:
    """Build a materialized index of valid ``(vec_id, embedding)`` rows, with one tree per row.

    Each tree holds about ``shard_values`` vector components. Rows with a null id are dropped, as
    are vectors that are null, all zero, or contain a null or non-finite value. Duplicate rows are
    removed, but distinct vectors with the same id are all indexed. Other columns are ignored.
    """

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(shard["vec_id"].to_numpy(), _to_matrix(shard))
        tree_columns = {
            "ids": [tree.ids],
            "vectors": [tree.vectors.tobytes()],
            "radii": [tree.radii],
        }
        return pa.table(
            {"dim": shard["dim"][:1], "shard": shard["shard"][:1], **tree_columns}
        )

    valid_vectors = _filter_valid_vectors(vectors)
    n_shards = (valid_vectors.agg(F.sum("dim")).first()[0] or 0) // shard_values + 1
    shard = pmod(xxhash64("vec_id", "embedding"), lit(n_shards)).cast("int")
    n_files = max(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_shards // _TREES_PER_FILE,
    )
    shards = (
        valid_vectors.distinct()
        .withColumn("shard", shard)
        .repartition(n_files, "dim", "shard")
    )
    return materialize_and_free_shuffle(
        shards.groupBy("dim", "shard").applyInArrow(build_shard_tree, _TREE_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 4.0,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` nearest neighbours per query.

    ``queries`` follows the same schema and validation rules as the input to `build_index`.
    Candidates are vectors with the same dimension as the query and a different id. The score is the
    exact distance in double precision, with ties broken by the smaller id. A ``relaxation`` of 1
    gives an exact search; higher values prune more and may miss neighbours, as measured by
    `recall`. The result is empty if there are no queries or no vectors.

    Each query block holds at most ``block_values`` components plus one vector, which bounds the
    broadcast size. The block size does not affect the result.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("k and the relaxation must be at least 1")
    spark = index.sparkSession
    blocks = _assign_query_blocks(
        _filter_valid_vectors(queries).distinct(), block_values
    )
    results = [create_small_dataframe(spark, [], _PAIR_SCHEMA)]
    for dim, block_id in blocks.select("dim", "block").distinct().collect():
        matches_dim = col("dim") == dim
        block = blocks.where(matches_dim & (col("block") == block_id)).toArrow()
        broadcast_block = spark.sparkContext.broadcast(
            (block["vec_id"].to_numpy(), _to_matrix(block))
        )
        pairs = _search_block(index.where(matches_dim), broadcast_block, k, relaxation)
        results.append(materialize_and_free_shuffle(_rank_top_k(pairs, k).drop("rank")))
        broadcast_block.destroy()
    return _rank_top_k(reduce(DataFrame.union, results), k)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, "rank"), join_keys, "left"
    )
    n_matched, n_exact = joined.agg(count("rank"), count("*")).first()
    return n_matched / n_exact if n_exact else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id and add their dimension as ``dim``."""
    embedding = col("embedding")
    all_finite = forall(embedding, lambda value: coalesce(is_finite(value), lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & all_finite & exists(embedding, lambda v: v != 0)
    )
    return vectors.where(is_valid).select(
        col("vec_id").cast("bigint"), embedding, size(embedding).alias("dim")
    )


def _assign_query_blocks(queries: DataFrame, block_values: int) -> DataFrame:
    """Assign each query a ``block`` within its dimension and materialize the result."""
    sorted_queries = SortedGroups.in_slices(
        queries, ["dim"], ["vec_id", xxhash64("embedding")]
    )
    with_offsets = sorted_queries.with_running_total("end", col("dim")).rows
    return materialize_and_free_shuffle(
        with_offsets.withColumn("block", ceil(col("end") / block_values)).drop("end")
    )


def _search_block(
    index: DataFrame, block: Broadcast, k: int, relaxation: float
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours per index partition as `_PAIR_SCHEMA` rows."""

    def search_trees(batches):
        query_ids, query_vectors = block.value
        chunks = np.array_split(
            np.arange(len(query_vectors)), query_vectors.size // _CHUNK_VALUES + 1
        )
        top_k = NearestNeighbours(len(query_vectors), k)
        for tree in _deserialize_trees(batches):
            for chunk in chunks:
                result = TreeSearch(
                    tree, query_ids[chunk], query_vectors[chunk], k, relaxation
                )
                top_k.offer(chunk, result.ids, result.distances)
        scores = top_k.distances.ravel()
        pairs = {
            "query_id": query_ids.repeat(k),
            "vec_id": top_k.ids.ravel(),
            "score": scores,
        }
        yield pa.record_batch(pairs).filter(np.isfinite(scores))

    return index.mapInArrow(search_trees, _PAIR_SCHEMA)


def _deserialize_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[VantageTree]:
    for batch in batches:
        for ids, vectors, radii in zip(batch["ids"], batch["vectors"], batch["radii"]):
            matrix = np.frombuffer(vectors.as_py()).reshape(len(ids), -1)
            yield VantageTree(ids.values.to_numpy(), matrix, radii.values.to_numpy())


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    components = vectors["embedding"].combine_chunks().flatten().to_numpy()
    return components.astype(np.float64).reshape(len(vectors), -1)
