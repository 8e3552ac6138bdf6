"""Range partitioning that reads only the key column to compute partition boundaries.

Spark's ``repartitionByRange`` reads all columns when sampling, and uses a seed that differs
between runs.
"""

import json
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

_SAMPLES_PER_RANGE = 32
_MIN_LONG = -(1 << 63)


class KeyRanges(NamedTuple):
    """Boundaries of ``count`` key ranges. ``starts`` is a constant array of lower bounds for all but the first."""

    starts: Column
    count: int

    def number_of(self, key: Column) -> Column:
        """Return the index of the range containing ``key``, using binary search."""

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(self.starts, index + step - 1) <= key, index + step
            ).otherwise(index)

        steps = [1 << power for power in reversed(range(self.count.bit_length()))]
        return aggregate(lit(steps), lit(0), advance)


def compute_key_ranges(df: DataFrame, key_col: str, max_ranges: int) -> KeyRanges:
    """Split a non-null key column into at most ``max_ranges`` non-empty ranges of roughly equal size.

    Keys are sampled by hash, so the same keys always produce the same ranges regardless of row order
    or partitioning.
    """
    stride = max(df.count() // (max_ranges * _SAMPLES_PER_RANGE), 1)
    sampled_df = df.select(key_col).filter(pmod(xxhash64(key_col), lit(stride)) == 0)
    sampled_keys = json.loads(
        sampled_df.agg(to_json(sort_array(collect_set(key_col)))).first()[0]
    )
    n_ranges = max(min(max_ranges, len(sampled_keys)), 1)
    starts = [
        sampled_keys[i * len(sampled_keys) // n_ranges] for i in range(1, n_ranges)
    ]
    return KeyRanges(
        from_json(lit(json.dumps(starts)), ArrayType(df.schema[key_col].dataType)),
        n_ranges,
    )


def sort_by_id(
    df: DataFrame, id_col: str, tie_hash: Column, n_partitions: int
) -> DataFrame:
    """Sort rows across ``n_partitions`` partitions by a long column, nulls first, breaking ties by a 64-bit hash.

    A skewed id that spans several partitions is split across them by equal-width hash ranges.
    """
    non_null_id = coalesce(id_col, lit(_MIN_LONG)).alias("id")
    quantiles = df.select(non_null_id).approxQuantile(
        "id", [i / n_partitions for i in range(n_partitions)], 0.1 / n_partitions
    )
    starts = [
        {"id": min(int(start_id), ~_MIN_LONG), "tie": _MIN_LONG + (i << 64) // count}
        for start_id, count in Counter(quantiles[1:]).items()
        for i in range(count)
    ]
    ranges = KeyRanges(
        from_json(lit(json.dumps(starts)), "array<struct<id: long, tie: long>>"),
        len(starts) + 1,
    )
    keyed_df = df.withColumn("_key", struct(non_null_id, tie_hash.alias("tie")))
    partitioned_df = keyed_df.repartitionById(
        ranges.count, ranges.number_of(col("_key"))
    )
    return partitioned_df.sortWithinPartitions("_key.id", "_key.tie").drop("_key")
