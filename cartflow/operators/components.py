"""Connected components by alternating star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge list never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators.aggregate import summarize
from cartflow.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with its smallest reachable node, as (node, component)."""
    non_loop_edges = edges.toDF("a", "b").filter("a <> b")
    edges = checkpoint(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while True:
        nodes = checkpoint(
            summarize(
                _symmetrize_edges(edges),
                "node",
                smallest=F.min(F.least("node", "neighbor")),
                degree=F.count("neighbor"),
            )
        )
        # The graph has converged to stars once every node with a smaller neighbor has degree 1.
        if nodes.filter("smallest < node AND degree > 1").isEmpty():
            return nodes.selectExpr("node", "smallest AS component")
        edges = checkpoint(_small_star(_large_star(edges, nodes)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbor)")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    return edges.join(nodes.withColumnRenamed("node", "low"), "low").selectExpr(
        "high", "smallest AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbors to the smallest of those neighbors."""
    min_neighbors = summarize(edges, "high", smallest=F.min("low"))
    reconnected = edges.join(min_neighbors, "high").selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )
    return reconnected.distinct()
