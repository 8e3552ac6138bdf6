"""Top-k rows and distinct counts per group, without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_distinct, row_number, struct

from fleetwatt.functions import ColumnLike
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import apply_defaults


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    k: int,
    keys: Sequence[str] = (),
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, per key or overall, with a 1-based rank in ``rank_col``.

    Ties are broken deterministically by the other columns, ascending with nulls first. Null keys form
    their own group. Each task emits at most ``k`` rows per key, which avoids a full shuffle of hot keys.
    """
    apply_defaults(df.sparkSession)
    sort_cols = [
        *order_by,
        *(df[f"`{name}`"] for name in df.columns if name not in keys),
    ]
    candidates_df = df if keys else df.orderBy(*sort_cols).limit(k)
    ranked_df = candidates_df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    )
    return ranked_df.filter(col(rank_col) <= k)


def with_distinct_count(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add the exact count of distinct non-null ``value_col`` values for each row's key, or 0 if there are none.

    If ``among`` is given, values are counted there instead, e.g. in the detail rows that ``df`` aggregates.
    Null keys form their own group. Values are deduplicated by a shuffle on key and value, after which
    only counts are shuffled, so no task holds all of a group's distinct values.
    """
    group_key = struct(*keys).alias("_group")
    counts_df = (
        (df if among is None else among)
        .groupBy(group_key)
        .agg(count_distinct(value_col).alias(output_col))
    )
    return (
        salted_join(
            df.drop(output_col).select("*", group_key), counts_df, ["_group"], "left"
        )
        .drop("_group")
        .fillna(0, [output_col])
    )
