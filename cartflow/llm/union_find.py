"""Union-find over an edge list, using only DataFrame operations.

Each iteration hooks every root under its smallest adjacent root, compresses paths by pointer
jumping and contracts the edges (after Shiloach and Vishkin, 1982). A tree merges with another
within two iterations, so the iteration count is logarithmic, and the edge list never grows. Every
join uses a ``Lookup``, which prevents skew on the root of a giant component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators.aggregate import summarize
from cartflow.operators.lookup import Lookup
from cartflow.session import checkpoint


class UnionFind:
    """Disjoint sets of nodes, each represented by its smallest node. ``links`` is a two-column edge list."""

    def __init__(self, links: DataFrame):
        self._roots: Lookup | None = None
        self.unite(links)

    def unite(self, links: DataFrame) -> None:
        """Merge the sets containing the two endpoints of each edge."""
        links = self._between_roots(links)
        while self._roots is None or not links.isEmpty():
            new_roots = _compress_paths(
                summarize(links, F.col("high").alias("node"), root=F.min("low"))
            )
            if self._roots is not None:
                new_roots = Lookup(
                    _replace_with_roots(
                        self._roots.table, "root", new_roots
                    ).unionByName(new_roots.table),
                    ["node"],
                )
            self._roots = new_roots
            links = self._between_roots(links)

    def find(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add the root of each row's ``node_col`` as ``output_col``. An isolated node is its own root."""
        return _replace_with_roots(
            df.withColumn(output_col, F.col(node_col)), output_col, self._roots
        )

    def find_linked(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Like ``find``, but the root is null for isolated nodes."""
        members = self._roots.table.selectExpr(
            f"stack(2, node, root, root, root) AS (`{node_col}`, `{output_col}`)"
        )
        return Lookup(members.distinct(), [node_col]).join(df)

    def _between_roots(self, links: DataFrame) -> DataFrame:
        edges = links.toDF("a", "b")
        if self._roots is not None:
            edges = self.find(self.find(edges, "a", "a"), "b", "b")
        return checkpoint(
            edges.filter("a <> b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
            .distinct()
        )


def _compress_paths(parents: DataFrame) -> Lookup:
    """Point every node at its root by pointer jumping, halving the longest path each iteration."""
    while True:
        current = Lookup(parents, ["node"])
        if current.join(
            current.table.selectExpr("root AS node"), "left_semi"
        ).isEmpty():
            return current
        parents = _replace_with_roots(current.table, "root", current)


def _replace_with_roots(df: DataFrame, node_col: str, roots: Lookup) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots."""
    joined = roots.join(
        df.select(F.col(node_col).alias("node"), F.struct("*").alias("row"))
    )
    root = F.coalesce("root", "node").alias(node_col)
    return joined.select(
        *(
            root if column == node_col else F.col("row")[column].alias(column)
            for column in df.columns
        )
    )
