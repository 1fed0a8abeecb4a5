"""Compute connected components with a distributed union-find built on DataFrame operations.

The forest is a ``(node, root)`` table of non-root nodes. Each iteration hooks every root to its
smallest neighbor with a lower id, applies path compression, and keeps only the edges that still
connect different trees. The number of unmerged trees at least halves every two iterations. Each
step is materialized to shared scratch storage.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from kerbside.llm.skew import attach, coalesce_by_row_count
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured


def with_root(
    df: DataFrame, node_col: str, forest: Measured, output_col: str = "root"
) -> DataFrame:
    """Add a column with each node's parent in the forest, defaulting to the node itself."""
    return attach(df, node_col, forest, output_col).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def union_find(edges: Measured, forest: Measured | None = None) -> Measured:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``edges`` has two node columns. If given, ``forest`` is a previous result to merge them into.
    """
    layers = [forest] if forest else []
    edges = edges.bounding(edges.frame.toDF("a", "b").where("a != b"))
    if forest and edges.rows:
        edges = _cross_tree_links(edges, forest)
    while edges.rows:
        by_larger_node = coalesce_by_row_count(edges.frame, edges.rows).groupBy(
            greatest("a", "b").alias("node")
        )
        min_neighbors = by_larger_node.agg(F.min(least("a", "b")).alias("root"))
        parents = materialize(coalesce_by_row_count(min_neighbors, edges.rows))
        if parents.rows == edges.rows:
            # Every edge became a parent pointer, so no cross-tree edges remain.
            return _compress_paths(reduce(Measured.union, layers, parents))
        layers.append(_compress_paths(parents))
        edges = _cross_tree_links(edges, layers[-1])
    if len(layers) > 1:
        return _compress_paths(reduce(Measured.union, layers))
    return layers[0] if layers else edges.bounding(edges.frame.toDF("node", "root"))


def _cross_tree_links(edges: Measured, forest: Measured) -> Measured:
    edges_with_roots = with_root(
        with_root(edges.frame, "a", forest, "root_a"), "b", forest, "root_b"
    )
    endpoints = least("root_a", "root_b").alias("a"), greatest(
        "root_a", "root_b"
    ).alias("b")
    cross_edges = (
        coalesce_by_row_count(edges_with_roots, edges.rows)
        .select(*endpoints)
        .where("a != b")
    )
    return materialize(coalesce_by_row_count(cross_edges.distinct(), edges.rows))


def _compress_paths(forest: Measured) -> Measured:
    """Point every node directly at its root. Each iteration divides the tree depth by three."""
    while True:
        ancestors = with_root(
            with_root(forest.frame, "root", forest, "next"), "next", forest, "top"
        )
        not_converged = (col("top") != col("next")).alias("rising")
        compressed = ancestors.select("node", col("top").alias("root"), not_converged)
        staged = materialize(coalesce_by_row_count(compressed, forest.rows))
        forest = staged.bounding(staged.frame.drop("rising"))
        if staged.frame.where("rising").isEmpty():
            return forest
