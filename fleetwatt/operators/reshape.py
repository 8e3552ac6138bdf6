"""Helpers for reshaping DataFrames between nested, wide and long formats."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, posexplode, struct

from fleetwatt.functions import ColumnLike


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, without re-evaluating them in filters and join keys.

    Spark inlines a regular column's expression into every filter on it. The optimizer cannot inline
    through a generator, so these columns are produced by a single-row generator.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def entries(
    df: DataFrame,
    array_col: ColumnLike,
    *keep_cols: ColumnLike,
    position: str | None = None
) -> DataFrame:
    """Explode an array of structs into one row per non-null element, with ``keep_cols`` followed by its fields.

    ``position`` optionally names a column for the element's 0-based array index.
    """
    exploded_df = df.select(
        *keep_cols, posexplode(array_col).alias(position or "_position", "_entry")
    )
    return (
        exploded_df.filter("_entry IS NOT NULL")
        .select("*", "_entry.*")
        .drop("_entry", "_position")
    )


def attach_column_headers(
    cells_df: DataFrame, keys: Sequence[str], header_label: str
) -> DataFrame:
    """Convert labelled report rows to series by joining each cell to its column's ``heading``.

    ``cells_df`` contains the report ``keys``, row ``label``, ``column`` and cell ``text``. The row labelled
    ``header_label`` may appear anywhere in the report. Cells in columns without a heading are dropped.
    """
    is_header = col("label") == header_label
    headers_df = (
        cells_df.filter(is_header)
        .groupBy(*keys, "column")
        .agg(F.min("text").alias("heading"))
    )
    return cells_df.filter(~is_header).join(headers_df, [*keys, "column"])
