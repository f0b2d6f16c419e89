"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.llm.runtime import checkpoint_ids, with_group_aggregate


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list (two id columns) to its ``root``, the smallest id in its component.

    The result omits roots and nodes whose only edges are self-loops or have a null endpoint. The number of
    iterations is logarithmic in path length. A node's neighbours are only ever aggregated to their minimum, so
    they do not have to be collected in a single task.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        edges = checkpoint_ids(edges.filter("node != root").distinct(), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(
        edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")
    )
    return symmetric_edges.filter("root > node").selectExpr(
        "root AS node", "least(smallest, node) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    return _with_min_neighbour(edges).selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, "node", "smallest", F.min, F.col("root"), spread_by="root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
