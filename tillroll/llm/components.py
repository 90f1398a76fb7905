"""Connected components of a graph whose nodes are longs, by repeated contraction (Bögeholz et al. 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillroll.sources.scratch import materialize


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops, and materialize the result."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _node_priority(node: Column, iteration: int) -> Column:
    """Return the node's priority as a merge target; lower values take precedence.

    Each ordering is used for two iterations, which is enough to contract a star graph. New random orderings then
    shorten long chains by a constant fraction, regardless of how their nodes are numbered.
    """
    return node if iteration < 2 else xxhash64(node, lit(iteration // 2))


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to its target ``into``: the node or neighbour with the lowest priority value."""
    a, b = col("a"), col("b")
    target = when(
        _node_priority(a, iteration) < _node_priority(b, iteration), a
    ).otherwise(b)
    candidates = edges.select(explode(array(a, b)).alias("node"), target.alias("into"))
    return materialize(
        candidates.groupBy("node").agg(
            min_by("into", _node_priority(col("into"), iteration)).alias("into")
        )
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets."""
    mapping = merges.select(col("node").alias(column), col("into").alias("moved"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("moved", column))
        .drop("moved")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component`` (a representative node), given edges from ``a`` to ``b``.

    The graph is contracted and materialized on every iteration. Adjacency lists are never collected: neighbours are
    combined through partial aggregation and joins that Spark can split.
    """
    edges = _materialize_distinct_edges(edges)
    merge_history = []
    while not edges.isEmpty():
        merges = _find_merge_targets(edges, len(merge_history))
        edges = _materialize_distinct_edges(
            _apply_merges(_apply_merges(edges, "a", merges), "b", merges)
        )
        merge_history.append(merges)
    components = merge_history.pop() if merge_history else edges.toDF("node", "into")
    for earlier_merges in reversed(merge_history):
        components = _apply_merges(earlier_merges, "into", components)
    return components.select("node", col("into").alias("component"))
