"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, lit

from scorehall.operators.joins import join_hot_keys
from scorehall.sources.scratch import iterate, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with the minimum node in its `component`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even for long chains. Neighbours
    are only ever aggregated to their minimum, so high-degree nodes are not a bottleneck.
    """

    def run_star_steps(edges: DataFrame) -> DataFrame | None:
        return (
            None
            if _is_star_forest(edges)
            else _small_star(materialize(_large_star(edges)))
        )

    oriented_edges = edge_list.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = iterate(_deduplicate_edges(oriented_edges), run_star_steps)
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("high", "low").filter(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = join_hot_keys(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return _deduplicate_edges(joined.select("high", coalesce("lowest", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, "high")
    rewired_edges = join_hot_keys(edges, min_neighbours, ["high"]).select(
        "low", "lowest"
    )
    return _deduplicate_edges(rewired_edges.union(min_neighbours))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select("high", lit(True)).union(edges.select("low", lit(False)))
    nodes = endpoints.toDF("node", "is_high").groupBy("node")
    violates_star = bool_or("is_high") & (count("*") > 1)
    return nodes.agg(violates_star.alias("is_tangled")).filter("is_tangled").isEmpty()
