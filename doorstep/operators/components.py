"""Find connected components by iterative graph contraction.

Each iteration links every node to its smallest neighbour, contracts each resulting tree into its
root, and passes the edges between different trees to the next iteration. The number of nodes with
an edge at least halves every two iterations, so long chains take logarithmic time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.skew import Lookup, join_lookups
from doorstep.scratch import materialize_with_metrics


def find_connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no entry.

    ``edges`` has columns ``a`` and ``b``. Edges are undirected and may be duplicated.
    """
    edges, edge_count = _canonicalize_edges(edges)
    roots = tree_roots = _find_tree_roots(edges)
    while edge_count:
        edges, edge_count = _canonicalize_edges(
            _resolve_pointers(edges, tree_roots, "a", "b")
        )
        if edge_count:
            tree_roots = _find_tree_roots(edges)
            updated_roots = _resolve_pointers(roots.table, tree_roots, "root")
            roots = Lookup.of(updated_roots.unionByName(tree_roots.table), ["node"])
    return roots


def _canonicalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct edges, directed from larger to smaller node, and their count."""
    directed = edges.where("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    materialized, metrics = materialize_with_metrics(
        directed.distinct(), edges=F.count("*")
    )
    return materialized, metrics["edges"]


def _find_tree_roots(edges: DataFrame) -> Lookup:
    """Link nodes to their smallest neighbour, then find their roots by pointer jumping."""
    parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    pointers = Lookup.of(parents, ["node"])
    while True:
        updated = _resolve_pointers(
            pointers.table.withColumn("was", F.col("root")), pointers, "root"
        )
        materialized, metrics = materialize_with_metrics(
            updated, moved=F.count_if(F.expr("root != was"))
        )
        if not metrics["moved"]:
            return pointers
        pointers = pointers.part(materialized.drop("was"), ["node"])


def _resolve_pointers(df: DataFrame, pointers: Lookup, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` with its pointer target, if it has one."""
    lookups = [
        pointers.part(
            pointers.table.selectExpr(f"node AS {name}", f"root AS {name}_to"), [name]
        )
        for name in columns
    ]
    resolved = {name: F.coalesce(f"{name}_to", name) for name in columns}
    return join_lookups(df, *lookups).withColumns(resolved).select(df.columns)
