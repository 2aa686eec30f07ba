"""Connected components for records that are transitively linked by shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.relational.joins import anti_join, lookup_join, skew_join
from dealmeter.scratch import materialize


def find_connected_components(member_keys: DataFrame) -> DataFrame:
    """Find the connected components of ``member`` nodes linked by a shared ``link_key``.

    Returns ``member`` and ``group_id``, the smallest node in its component. The smallest node
    itself gets no row.

    Nodes that share a key are connected only to that key's smallest node, not pairwise. The edges
    are then flattened with the alternating large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). These never increase the edge count, and
    in practice the number of iterations is logarithmic in the length of the longest path.
    """
    key_stats = member_keys.groupBy("link_key").agg(
        F.min("member").alias("low"), F.count("*").alias("size")
    )
    shared_keys = key_stats.where(F.col("size") > 1)
    edges = skew_join(member_keys, shared_keys, "link_key").select(
        F.col("member").alias("high"), "low"
    )
    edges = materialize(edges.where(F.col("high") != F.col("low")).distinct())

    # Most nodes are leaves with one edge to a smaller node. Skip them here and reattach them after.
    inner_edges = materialize(
        skew_join(edges, _find_junction_nodes(edges), "high", "left_semi")
    )
    star_edges = inner_edges
    while not _find_junction_nodes(star_edges).isEmpty():
        star_edges = materialize(_small_star(_large_star(star_edges)))
    leaf_edges = anti_join(edges, inner_edges, "high")
    return star_edges.unionByName(_shortcut_edges(leaf_edges, star_edges)).toDF(
        "member", "group_id"
    )


def _find_junction_nodes(edges: DataFrame) -> DataFrame:
    """Return, as ``high``, the nodes with a smaller neighbour and a degree greater than one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("links"), F.max("is_high").alias("up")
    )
    return degrees.where((F.col("up") == 1) & (F.col("links") > 1)).selectExpr(
        "member AS high"
    )


def _shortcut_edges(edges: DataFrame, parent_edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with its smallest parent in ``parent_edges``, if any."""
    parents = parent_edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("parent")
    )
    return lookup_join(edges, parents, "low").select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _shortcut_edges(edges, edges).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join(edges, parents, "high")
    return joined.select(child.alias("high"), F.col("parent").alias("low")).distinct()
