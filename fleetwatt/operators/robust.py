"""Median and median absolute deviation (MAD) for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
)

from fleetwatt.functions.rules import is_true
from fleetwatt.session import materialize

# Quantile sketch accuracy: the relative rank error is at most 1/ACCURACY.
ACCURACY = 20_000

# Relative tolerance so that floating-point rounding does not exclude values exactly on a bound.
_ROUNDING_TOLERANCE = 1e-13


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str = "median",
    repeats: str | None = None,
) -> DataFrame:
    """Compute the exact median of non-null values per key, or globally if ``keys`` is empty.

    ``repeats`` optionally names a frequency weight column, such as the number of days in a month.

    Spark's built-in ``median`` holds an entire group in one task's memory. This function first bounds
    the median with a quantile sketch. Values outside the bounds are only counted, and only the distinct
    values within them, about 0.03% of the group, are sorted.
    """
    weight = (col(repeats) if repeats else lit(1)).cast("int").alias("_rows")
    values_df = df.dropna(subset=[*keys, value_col]).select(
        *keys, col(value_col).cast("double").alias("_value"), weight
    )
    sketch_input_df = (
        values_df.withColumn("_value", explode(array_repeat("_value", "_rows")))
        if repeats
        else values_df
    )
    margin = 3 / ACCURACY
    bounds = percentile_approx("_value", [0.5 - margin, 0.5 + margin], ACCURACY).alias(
        "_bracket"
    )
    if keys:
        with_bounds_df = values_df.join(
            materialize(sketch_input_df.groupBy(*keys).agg(bounds)), list(keys)
        )
    else:
        with_bounds_df = values_df.withColumn(
            "_bracket", sketch_input_df.agg(bounds).scalar()
        )
    # Represent each tail by its value closest to the bounds, because in a small group
    # that value can be one of the two middle values.
    counts_df = (
        with_bounds_df.groupBy(
            *keys,
            expr("_value > _bracket[1] AS _above"),
            expr(
                "IF(_value BETWEEN _bracket[0] AND _bracket[1], _value, NULL) AS _inside"
            ),
        )
        .agg(
            F.sum("_rows").alias("_rows"),
            F.min("_value").alias("_least"),
            F.max("_value").alias("_greatest"),
        )
        .withColumn("_value", expr("IF(_above, _least, _greatest)"))
    )
    window = Window.partitionBy(*keys)
    cumulative_df = counts_df.withColumns(
        {
            "_through": F.sum("_rows").over(window.orderBy("_value")),
            "_total": F.sum("_rows").over(window),
        }
    )
    lower = expr("min(IF(2 * _through >= _total, _value, NULL))")
    upper = expr("min(IF(2 * _through > _total, _value, NULL))")
    return cumulative_df.groupBy(*keys).agg(((lower + upper) / 2).alias(output_col))


def impute_median(df: DataFrame, value_col: str) -> DataFrame:
    """Fill nulls in ``value_col`` with the exact median of its non-null values."""
    return df.withColumn(
        value_col, coalesce(value_col, exact_median(df, [], value_col).scalar())
    )


def flag_inliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    num_mads: float = 2.0,
    repeats: str | None = None,
) -> DataFrame:
    """Flag values within ``num_mads`` unscaled median absolute deviations of their key's median.

    The threshold is inclusive, and rows with a null key or value are not inliers. ``df`` is scanned five
    times, so materialize it first and collapse duplicate values into ``repeats`` (see :func:`exact_median`).
    """
    deviations_df = df.join(
        materialize(exact_median(df, keys, value_col, "_centre", repeats)),
        list(keys),
        "left",
    )
    deviations_df = deviations_df.withColumn(
        "_distance", F.abs(col(value_col) - col("_centre"))
    )
    threshold = num_mads * col("_spread") + _ROUNDING_TOLERANCE * F.abs("_centre")
    return (
        deviations_df.join(
            materialize(
                exact_median(deviations_df, keys, "_distance", "_spread", repeats)
            ),
            list(keys),
            "left",
        )
        .withColumn(output_col, is_true(col("_distance") <= threshold))
        .drop("_centre", "_distance", "_spread")
    )


def approximate_mad_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, num_mads: float = 2.0
) -> DataFrame:
    """Return each key's count (``rows``) and approximate ``median``, MAD (``deviation``), ``low`` and ``high`` bounds."""
    medians_df = df.groupBy(*keys).agg(
        percentile_approx(value_col, 0.5, ACCURACY).alias("median")
    )
    abs_deviation = F.abs(col(value_col) - col("median"))
    margin = num_mads * col("deviation")
    # Materialize the medians before use, since recomputing a sketch may return a different value.
    return (
        df.join(materialize(medians_df), list(keys))
        .groupBy(*keys, "median")
        .agg(
            count(value_col).alias("rows"),
            percentile_approx(abs_deviation, 0.5, ACCURACY).alias("deviation"),
        )
        .withColumns({"low": col("median") - margin, "high": col("median") + margin})
    )
