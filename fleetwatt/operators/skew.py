"""Skew handling: salting hot join keys based on row counts.

Adaptive query execution detects skew by compressed size. A million duplicates of one row compress to
almost nothing, so they all end up in one task. The same applies to narrow rows with a null key.
Here a first pass counts rows per hash bucket of the key, and only skewed buckets are salted.
Whether a bucket is skewed depends on its fraction of the rows, never on the size of the input.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

# Number of hash buckets per shuffle partition used to count keys, capped at _MAX_BUCKETS in total.
_BUCKETS_PER_PARTITION = 32
_MAX_BUCKETS = 1 << 18

# Maximum JSON-serialized size at which a dimension table is broadcast.
LOOKUP_BYTES = 16 << 20


def _estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the salt count for each row's key, at a quarter of an average task per salt. None if no key is hot."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cast so that equal keys get the same hash on the other side of a join, where their type may be wider.
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    bucket = pmod(
        key_hash, lit(min(num_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS))
    ).cast("int")
    counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = math.ceil(sum(counts.values()) / num_partitions / 4)
    hot_buckets = {
        i: math.ceil(count / rows_per_salt)
        for i, count in counts.items()
        if count > 2 * rows_per_salt
    }
    if not hot_buckets:
        return None
    salt_counts_json = json.dumps(
        [hot_buckets.get(i, 1) for i in range(max(hot_buckets) + 1)]
    )
    return coalesce(get(from_json(lit(salt_counts_json), "array<int>"), bucket), lit(1))


def _add_salt(df: DataFrame, salt_count: Column) -> DataFrame:
    """Add a ``_salt`` column that distributes a hot key's rows, even if they are identical and in one partition.

    Sorting by row hash first keeps the salt deterministic: a retried task assigns the same salts to
    the same rows, regardless of input order.
    """
    row_hash = xxhash64(*(struct(df[name].isNull(), df[name]) for name in df.columns))
    sorted_df = df.sortWithinPartitions(when(salt_count > 1, row_hash))
    return sorted_df.withColumn(
        "_salt", pmod(xxhash64(monotonically_increasing_id()), salt_count).cast("int")
    )


def join_by(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *conditions: Column
) -> DataFrame:
    """Equi-join on the ``on`` columns and any extra conditions, keeping the left side's join keys."""
    aliases = {key: f"_right_{key}" for key in on}
    key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    return left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
    ).drop(*aliases.values())


def balance(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    counted: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a :func:`salted_join` and its join keys, which end with a salt column if any key is hot."""
    salt_count = _estimate_salt_counts(left if counted is None else counted, on)
    if salt_count is None:
        return left, right, list(on)
    return (
        _add_salt(left, salt_count),
        right.withColumn("_salt", explode(sequence(lit(0), salt_count - 1))),
        [*on, "_salt"],
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *conditions: Column,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`join_by` with salting, for a large left side that may be arbitrarily skewed.

    Only right-side rows in hot buckets are replicated. Without a hot key this is a regular join.
    Skew detection scans the key columns of ``left``. If ``left`` is itself the result of a join, pass
    the source scan with the same keys as ``counted``, to avoid running that join just to count keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how!r} join would return the repeated right rows")
    return join_by(*balance(left, right, on, counted), how, *conditions).drop("_salt")


def lookup_join(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a dimension table that is usually small, such as a code list, checking its size first.

    A small table is broadcast, so ``df`` is not counted, sorted or shuffled. Falls back to
    :func:`salted_join` if the table is too large or the session disables broadcast joins.
    """
    size_bytes = (
        dimension.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if (
        size_bytes > LOOKUP_BYTES
        or df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    ):
        return salted_join(df, dimension, on, how)
    return join_by(df, broadcast(dimension), on, how)
