"""Merging overlapping intervals, with any number of intervals per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fleetwatt.operators.scan import RunningMax, NearestNonNull, OrderedScan


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, *aggregations: Column
) -> DataFrame:
    """Merge each key's overlapping or touching intervals, applying ``aggregations`` to each merged group.

    ``previous_end`` is the end of the key's previous merged interval, or null for the first. Intervals with
    a null bound, or that end before they start, are dropped. Null keys are grouped like any other key.

    An interval starts a new group if it starts after the running maximum of all earlier ends. This lets
    a large key be distributed across tasks, even when one long interval covers all the others.
    """
    starts_group = coalesce(col(start) > col("_reach"), lit(True))
    group_marker = when(
        starts_group,
        struct(col(start).alias("start"), col("_reach").alias("previous_end")),
    )
    return (
        OrderedScan.over(df.filter(col(start) <= col(end)), keys, [start])
        .running({"_reach": RunningMax(end, exclusive=True)})
        .running({"_stretch": NearestNonNull(group_marker)})
        .rows()
        .groupBy(*keys, "_stretch")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregations)
        .withColumn("previous_end", col("_stretch.previous_end"))
        .drop("_stretch")
    )
