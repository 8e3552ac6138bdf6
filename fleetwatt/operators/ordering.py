"""Per-key deduplication, lag and rank, without sorting an entire group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from fleetwatt.functions import ColumnLike
from fleetwatt.operators.skew import salted_join


def _keep(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
) -> DataFrame:
    sort_names = [column for column in order_by if isinstance(column, str)]
    sort_cols = [
        column
        for column in order_by
        if not (isinstance(column, str) and column in keys)
    ]
    value_cols = [name for name in df.columns if name not in keys]
    candidate = struct(
        *sort_cols, *(name for name in value_cols if name not in sort_names)
    )
    deduplicated_df = df.groupBy(*keys).agg(agg_func(candidate).alias("_row"))
    return deduplicated_df.selectExpr(*keys, *(f"_row.`{name}`" for name in value_cols))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls first. Other columns break ties deterministically.

    Implemented as an aggregation, so each task shuffles only one candidate per key.
    """
    return _keep(F.min, df, keys, order_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using the same ordering as :func:`keep_first`."""
    return _keep(F.max, df, keys, order_by)


def deduplicate_by_batch(
    df: DataFrame, keys: Sequence[str], batch_cols: Sequence[str], latest: bool = False
) -> DataFrame:
    """Keep all rows from each key's earliest batch, or from its latest if ``latest`` is set.

    A batch is an extract or a file, identified and ordered by ``batch_cols``.
    """
    agg_func = F.max if latest else F.min
    selected_batches_df = (
        df.groupBy(*keys)
        .agg(agg_func(struct(*batch_cols)).alias("_delivery"))
        .select(*keys, "_delivery.*")
    )
    return df.join(selected_batches_df, [*keys, *batch_cols], "left_semi")


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    stretch: Column,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each key as ``output_col``, or null for the first row.

    ``stretch`` is a non-null, order-preserving bucket, such as the date of a timestamp. Rows are sorted
    per key and bucket, and the first row of each bucket takes the last value of the previous bucket.
    """
    df = df.withColumn("_stretch", stretch)
    carry_df = (
        df.groupBy(*keys, "_stretch")
        .agg(max_by(value_col, struct(*order_by)).alias("_opening"))
        .withColumn(
            "_opening",
            lag("_opening").over(Window.partitionBy(*keys).orderBy("_stretch")),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    lag_value = when(row_number().over(bucket_window) == 1, col("_opening")).otherwise(
        lag(value_col).over(bucket_window)
    )
    return (
        df.join(carry_df, [*keys, "_stretch"], "left")
        .withColumn(output_col, lag_value)
        .drop("_stretch", "_opening")
    )


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count: Column, output_col: str
) -> DataFrame:
    """Rank rows within each key by descending ``count``, giving ties the same rank.

    Only distinct counts are sorted, and n events produce at most about sqrt(2n) distinct counts.
    """
    df = df.withColumn("_count", count)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = (
        df.groupBy(*keys, "_count")
        .agg(F.count("*").alias(output_col))
        .withColumn(
            output_col, coalesce(F.sum(output_col).over(preceding_window), lit(0)) + 1
        )
    )
    return salted_join(df, ranks_df, [*keys, "_count"], "inner").drop("_count")
