"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, least, posexplode

from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _get_min_parents(edges), ["node"], "inner")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    return (
        endpoints.groupBy("end")
        .agg(expr("min(side) = 0 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map every connected non-root ``node`` to its ``root``, the minimum node in its component.

    Nodes may be of any orderable type. The number of iterations is roughly logarithmic in the component
    size. Each iteration is materialized in the shared folder, and joins are salted for high-degree nodes.
    """
    oriented = edges_df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(oriented.filter("node != parent").distinct())
    steps = (_large_star, _small_star)
    while not _is_star_forest(edges):
        edges = materialize(steps[0](edges))
        steps = steps[::-1]
    return edges.withColumnRenamed("parent", "root")
