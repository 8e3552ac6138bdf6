"""Operators for hierarchies defined by parent-child links or code prefixes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, substring

from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize


def inherit_from_parent(
    df: DataFrame, parents_df: DataFrame, parent_key: Column, key_col: str
) -> DataFrame:
    """Overwrite columns with non-null values from the parent row whose ``key_col`` matches ``parent_key``.

    Each non-key column of ``parents_df`` is inherited independently.
    """
    aliases = {name: f"_parent_{name}" for name in parents_df.columns}
    children_df = df.withColumn(aliases[key_col], parent_key)
    join_keys = [aliases[key_col]]
    return (
        salted_join(
            children_df, parents_df.withColumnsRenamed(aliases), join_keys, "left"
        )
        .withColumns(
            {
                name: coalesce(alias, name)
                for name, alias in aliases.items()
                if name != key_col
            }
        )
        .drop(*aliases.values())
    )


def find_roots(edges_df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Return the ``root`` and ``depth`` of every node, for trees of any depth.

    A root is a node whose parent is null or does not exist. Both outputs are null for nodes in a cycle
    and their descendants. Pointer jumping advances each unresolved node to its ancestor's ancestor, so
    depth d takes about log2(d) iterations. If an iteration resolves no nodes, only cycles remain.
    """
    nodes_df = edges_df.select(
        col(key_col).alias("node"), col(parent_col).alias("ancestor")
    )
    node_ids_df = nodes_df.selectExpr("node AS ancestor", "true AS known")
    initial_df = salted_join(nodes_df, node_ids_df, ["ancestor"], "left").selectExpr(
        "node",
        "IF(known, ancestor, node) AS ancestor",
        "IF(known, 1L, 0L) AS steps",
        "known IS NULL AS settled",
    )
    resolved_dfs: list[DataFrame] = []
    current_df, counts = _materialize_with_metrics(initial_df)
    while counts["settled"] and counts["unsettled"]:
        ancestors_df = union_by_name([current_df, *resolved_dfs]).toDF(
            "ancestor", "next_ancestor", "next_steps", "next_settled"
        )
        next_df = salted_join(
            current_df.filter("NOT settled"), ancestors_df, ["ancestor"], "inner"
        ).selectExpr(
            "node",
            "next_ancestor AS ancestor",
            "steps + next_steps AS steps",
            "next_settled AS settled",
        )
        resolved_dfs.append(current_df.filter("settled"))
        current_df, counts = _materialize_with_metrics(next_df)
    return union_by_name([current_df, *resolved_dfs]).select(
        col("node").alias(key_col),
        expr("IF(settled, ancestor, NULL) AS root"),
        expr("CAST(IF(settled, steps, NULL) AS int) AS depth"),
    )


def _materialize_with_metrics(df: DataFrame) -> tuple[DataFrame, dict]:
    observation = Observation()
    metrics = expr("count_if(settled) AS settled"), expr(
        "count_if(NOT settled) AS unsettled"
    )
    return materialize(df.observe(observation, *metrics)), observation.get


def with_prefix_headings(
    df: DataFrame, code: Column, headings_df: DataFrame, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Add ``level1``, ``level2``, ... by looking up the heading for ``code`` at each of the ``prefix_lengths``.

    ``headings_df`` has one row per ``prefix`` with its ``heading``.
    """
    for level, length in enumerate(prefix_lengths, start=1):
        lookup_df = headings_df.filter(F.length("prefix") == length).selectExpr(
            "prefix AS _prefix", f"heading AS level{level}"
        )
        df = df.join(
            lookup_df, substring(code, 1, length) == col("_prefix"), "left"
        ).drop("_prefix")
    return df
