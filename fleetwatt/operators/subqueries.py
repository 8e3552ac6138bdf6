"""``NOT IN`` and ``EXISTS`` between tables that may both be large and skewed."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
)

from fleetwatt.operators.skew import balance, salted_join


def not_in(
    rows: DataFrame, others: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``value`` is ``NOT IN`` ``others``, correlated on ``by``, with SQL null semantics.

    A null value in the subquery rejects every row of that group. A row whose subquery is empty is
    kept even if its own value is null; a null in ``by`` matches nothing.

    Spark would broadcast the subquery regardless of size, or compare all pairs. Here a per-group flag
    handles the nulls, which leaves a regular anti join on distinct values.
    """
    has_null = bool_or(isnull(value)).alias("_has_null")
    unmatched = salted_join(
        rows, others.select(*by, value).distinct(), [*by, value], "left_anti"
    )
    if by:
        flagged = salted_join(
            unmatched, others.groupBy(*by).agg(has_null), by, "left", counted=rows
        )
    else:
        flagged = unmatched.withColumn("_has_null", others.agg(has_null).scalar())
    return flagged.filter(
        isnull("_has_null") | ~col("_has_null") & isnotnull(value)
    ).drop("_has_null")


def merge_periods(
    periods: DataFrame, by: Sequence[str], first: str | None, last: str | None
) -> DataFrame:
    """Merge each key's periods into disjoint date ranges, from ``first_day`` to ``last_day`` inclusive.

    A null or unspecified bound is unbounded. Reversed periods are dropped. Only one row per key and
    start date is sorted, so the work per key is limited by the number of distinct dates.
    """
    bounds = {"first_day": (first, date.min), "last_day": (last, date.max)}
    limits = {
        name: lit(limit.isoformat()).cast("date") for name, (_, limit) in bounds.items()
    }
    bound_cols = [
        coalesce(column or limits[name], limits[name]).alias(name)
        for name, (column, _) in bounds.items()
    ]
    window = Window.partitionBy(*by).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.select(*by, *bound_cols)
        .filter("first_day <= last_day")
        .groupBy(*by, "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("_after_gap", datediff("first_day", previous_max_end) > 1)
        .withColumn("_gaps", count_if("_after_gap").over(window))
        .groupBy(*by, "_gaps")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("_gaps")
    )


def exists_period(
    rows: DataFrame,
    periods: DataFrame,
    by: Sequence[str],
    day: str,
    first: str | None = None,
    last: str | None = None,
    *,
    negate: bool = False,
) -> DataFrame:
    """Return the rows that have a period with equal ``by`` columns and ``first <= day <= last``.

    With ``negate``, return the rows that have none. Bounds follow :func:`merge_periods`, so passing only
    one gives a simple inequality. A null key or day never matches. Rows are never duplicated, since this
    is a semi or anti join. Periods are merged first, so a row is compared only with its key's disjoint
    ranges, and hot keys are salted to distribute them across tasks.
    """
    rows, merged, join_keys = balance(rows, merge_periods(periods, by, first, last), by)
    key_conditions = (
        col(f"periods.{key}") == col(f"asking.{key}").outer() for key in join_keys
    )
    in_period = (
        col(f"asking.{day}")
        .outer()
        .between(col("periods.first_day"), col("periods.last_day"))
    )
    has_match = (
        merged.alias("periods").filter(reduce(and_, key_conditions, in_period)).exists()
    )
    return (
        rows.alias("asking")
        .filter(~has_match if negate else has_match)
        .drop(*join_keys[len(by) :])
    )
