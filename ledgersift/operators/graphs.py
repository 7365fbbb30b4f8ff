"""Graph algorithms as iterative joins. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from ledgersift.operators.skew import HotKeys, lookup
from ledgersift.runtime import materialize
from ledgersift.storage import RollingScratch

# Jump pointers in a cycle of degree-2 vertices would double forever; cap them above any real path.
_MAX_RAY_STEPS = 1 << 40


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand a two-column edge list into ``(node, peer)`` rows in both directions."""
    src, dst = map(col, edges.columns)
    directions = [
        struct(node.alias("node"), peer.alias("peer"))
        for node, peer in ((src, dst), (dst, src))
    ]
    return edges.select(inline(array(*directions)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` per non-isolated node; a component's id is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither adds edges, and each iteration roughly halves a chain.
    """
    src, dst = edges.columns
    current_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("peer")
    )
    scratch = RollingScratch(edges.sparkSession)
    current_edges = materialize(
        current_edges.where(col("node") != col("peer")).distinct(), scratch
    )
    while not _is_star_forest(current_edges):
        hot = HotKeys(_symmetrize_edges(current_edges), "node")
        current_edges = materialize(
            _small_star(_large_star(current_edges, hot), hot), scratch
        )
    roots = current_edges.select("peer", "peer").distinct()
    return current_edges.union(roots).toDF("node", "component")


def _with_min_neighbour(edges: DataFrame, hot: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("lowest"))
    return lookup(edges, min_neighbours, "node", hot=hot)


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), hot).where(
        col("peer") > col("node")
    )
    return larger_neighbours.select("peer", least("node", "lowest")).toDF(
        "node", "peer"
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src = when(col("peer") == col("lowest"), col("node")).otherwise(col("peer"))
    return (
        _with_min_neighbour(edges, hot)
        .select(src, "lowest")
        .toDF("node", "peer")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = _symmetrize_edges(edges).groupBy("node").agg(count("*"), F.min("peer"))
    return (
        degrees.toDF("node", "degree", "lowest")
        .where("degree > 1 AND lowest < node")
        .isEmpty()
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each reachable node's nearest source and return ``(node, hops, source)``.

    Ties go to the smallest source. ``edges`` are distinct (node, hub) pairs, and nodes that share
    a hub are one hop apart. The graph is kept bipartite, so a hub's cost is linear in its degree.

    Uses edge relaxation with pointer jumping. Each vertex has one jump pointer (ray) per edge and
    takes the best label reachable through them. After each iteration, a pointer that ends at a
    degree-2 vertex is extended by that vertex's onward pointer. Pointer lengths therefore double,
    and a chain converges in logarithmically many iterations. A vertex is settled, and its pointers
    are dropped, once its distance is at most the smallest distance updated in an iteration.
    """
    node, hub = (
        _vertex(name, is_hub) for name, is_hub in zip(edges.columns, (False, True))
    )
    (source_col,) = sources.columns
    labels = sources.select(
        _vertex(source_col, False), lit(0).cast("bigint"), source_col
    )
    label_scratch, pointer_scratch = (
        RollingScratch(edges.sparkSession) for _ in range(2)
    )
    settled = labels = materialize(
        labels.toDF("vertex", "steps", "source"), label_scratch
    )
    directed_edges = _symmetrize_edges(
        materialize(edges.select(node.alias("a"), hub.alias("b")))
    )
    pointers = _init_jump_pointers(directed_edges)
    hot = HotKeys(directed_edges.toDF("vertex", "end"), "vertex")
    while True:
        active_pointers = lookup(
            pointers, settled, "vertex", "left_anti", hot=hot, spread_by=["end"]
        )
        pointers = materialize(active_pointers, pointer_scratch)
        labels = materialize(_relax(labels, pointers), label_scratch)
        min_updated_distance = (
            labels.where("is_improved").agg(F.min("steps")).first()[0]
        )
        if min_updated_distance is None:
            break
        settled = labels.where(col("steps") <= min_updated_distance)
        pointers, hot = _double_jump_pointers(pointers), HotKeys(pointers, "vertex")
    nodes = labels.where("NOT vertex.is_hub")
    return nodes.selectExpr("vertex.id AS node", "int(steps / 2) AS hops", "source")


def _vertex(name: str, is_hub: bool) -> Column:
    return struct(lit(is_hub).alias("is_hub"), col(name).cast("bigint").alias("id"))


def _init_jump_pointers(edges: DataFrame) -> DataFrame:
    """Create a jump pointer of length 1 for each directed edge from ``node`` to ``peer``.

    ``by_way_of`` is the predecessor of ``end`` on the path. For a degree-2 vertex, ``continues``
    is its other neighbour: pointers arriving from there can be extended by this one.
    """
    peer = col("peer")
    neighbour_stats = edges.groupBy("node").agg(count("*"), F.min(peer), F.max(peer))
    degree_two_nodes = neighbour_stats.toDF("node", "degree", "low", "high").where(
        "degree = 2"
    )
    other_neighbour = when(peer == col("low"), col("high")).otherwise(col("low"))
    pointers = lookup(
        edges, degree_two_nodes, "node", "left", spread_by=["peer"]
    ).select("node", other_neighbour, peer, "node", lit(1).cast("bigint"))
    return pointers.toDF("vertex", "continues", "end", "by_way_of", "length")


def _relax(labels: DataFrame, rays: DataFrame) -> DataFrame:
    """Relax vertex labels along the jump pointers in ``rays``, flagging updates ``is_improved``."""
    reached = lookup(
        rays, labels.withColumnRenamed("vertex", "end"), "end", spread_by=["vertex"]
    )
    candidates = reached.select(
        "vertex", col("steps") + col("length"), "source", lit(True)
    )
    all_labels = labels.withColumn("is_improved", lit(False)).union(candidates)
    best = F.min(struct("steps", "source", "is_improved")).alias("best")
    return all_labels.groupBy("vertex").agg(best).select("vertex", "best.*")


def _double_jump_pointers(rays: DataFrame) -> DataFrame:
    can_extend = col("continues").isNotNull() & (col("length") < _MAX_RAY_STEPS)
    next_pointers = rays.where(can_extend).select(
        col("vertex").alias("end"),
        col("continues").alias("by_way_of"),
        struct("end", "by_way_of", "length").alias("onward"),
    )
    join_keys = ["end", "by_way_of"]
    return lookup(rays, next_pointers, join_keys, "left", spread_by=["vertex"]).select(
        "vertex",
        "continues",
        *(coalesce(f"onward.{name}", name).alias(name) for name in join_keys),
        (col("length") + coalesce("onward.length", lit(0))).alias("length"),
    )
