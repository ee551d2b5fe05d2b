"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with the longest path, the edge count never
increases, and no node's adjacency list is ever collected in one place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from lowtide.operators.joins import join_aggregate
from lowtide.workspace import materialize


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Build (node, parent) edges from each node to the minimum node with the same key, avoiding all-pairs edges."""
    node_ranges = df.groupBy(*key_cols).agg(
        F.min(node_col).alias("parent"), F.max(node_col).alias("last")
    )
    joined = join_aggregate(
        df, node_ranges.where(col("parent") < col("last")), key_cols
    )
    return joined.where(col(node_col) > col("parent")).select(
        col(node_col).alias("node"), "parent"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given (node, parent) edges with parent < node.

    Every connected node except those roots appears exactly once as ``node`` in the result.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _find_min_parents(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(node_alias)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = join_aggregate(
        edges, _find_min_parents(edges, "parent"), ["parent"], "left"
    )
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    source_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined = join_aggregate(edges, _find_min_parents(edges, "node"), ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select("node", lit(True).alias("has_parent")).union(
        edges.select("parent", lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("has_parent") & (count("*") > 1)).alias("is_tangled")
    )
    return node_flags.where("is_tangled").isEmpty()
