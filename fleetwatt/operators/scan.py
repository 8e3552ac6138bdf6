"""Running totals, fills and change detection for groups of any size, using a parallel prefix scan.

A regular window sorts an entire group in one task. This module uses sampling to range-partition each
large group into chunks. Each chunk is aggregated without sorting, and a scan over these few partial
aggregates gives each chunk its carry-in from the preceding chunks. The chunks are then sorted and
scanned in parallel. A group too small to split is a single chunk with no carry-in.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetwatt.functions import ColumnLike, as_column
from fleetwatt.operators.reshape import with_columns_evaluated_once
from fleetwatt.session import materialize

# Each chunk is about a quarter of an average shuffle partition, with its boundary chosen from this many samples.
_CHUNKS_PER_PARTITION = 4
_SAMPLES_PER_CHUNK = 64


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate over preceding rows, or over following rows if ``backward`` is set.

    ``exclusive`` excludes the current row. Nulls are ignored; with no non-null values the result is null.
    """

    value: ColumnLike
    exclusive: bool = False
    backward: bool = False

    @abstractmethod
    def aggregate(self, values: ColumnLike) -> Column:
        """Return the window function to apply to sorted values or per-chunk partial aggregates."""

    @abstractmethod
    def summarize(self, sort_key: Column) -> Column:
        """Return the partial aggregate for an entire unsorted chunk."""

    @abstractmethod
    def combine(self, carry: Column, local_result: Column) -> Column:
        """Merge the carry-in from other chunks with the result within the current chunk."""

    def frame(
        self, keys: Sequence[str], order_by: Sequence[str], exclusive: bool
    ) -> WindowSpec:
        """Build the window spec. Backward scans sort descending, as Spark recomputes unbounded-following frames per row."""
        window = Window.partitionBy(*keys).orderBy(
            *map(desc if self.backward else asc, order_by)
        )
        return window.rowsBetween(Window.unboundedPreceding, -exclusive)


class Total(RunningAggregate):
    """Running sum."""

    def aggregate(self, values: ColumnLike) -> Column:
        return F.sum(values)

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, carry: Column, local_result: Column) -> Column:
        return coalesce(carry + local_result, carry, local_result)


class RunningMax(RunningAggregate):
    """Running maximum."""

    def aggregate(self, values: ColumnLike) -> Column:
        return F.max(values)

    def summarize(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def combine(self, carry: Column, local_result: Column) -> Column:
        return greatest(carry, local_result)


class NearestNonNull(RunningAggregate):
    """Last non-null value (forward fill), or the next one if ``backward`` is set (backward fill)."""

    def aggregate(self, values: ColumnLike) -> Column:
        return last(values, ignorenulls=True)

    def summarize(self, sort_key: Column) -> Column:
        return (min_by if self.backward else max_by)(
            self.value, when(isnotnull(self.value), sort_key)
        )

    def combine(self, carry: Column, local_result: Column) -> Column:
        return coalesce(local_result, carry)


def row_number() -> Total:
    """Return an aggregate for the 1-based row number within each key."""
    return Total(lit(1))


def previous_row(*columns: str) -> NearestNonNull:
    """Lag ``columns`` by one row as a struct, preserving nulls. The struct is null only for a key's first row."""
    return NearestNonNull(struct(*columns), exclusive=True)


def next_row(*columns: str) -> NearestNonNull:
    """Lead ``columns`` by one row as a struct, preserving nulls. The struct is null only for a key's last row."""
    return NearestNonNull(struct(*columns), exclusive=True, backward=True)


def differs_from(previous: ColumnLike, *columns: str) -> Column:
    """Check whether ``columns`` differ from their :func:`previous_row`. Null-safe, and true for a key's first row."""
    return ~as_column(previous).eqNullSafe(struct(*columns))


@dataclass(frozen=True)
class OrderedScan:
    """A builder for chaining running aggregates over rows ordered within each key.

    All steps share one shuffle, and steps in the same direction share a sort. A step that depends on an
    earlier step's columns requires an extra pass over the groups that were split.
    """

    _rows: DataFrame
    _order: tuple[str, ...]

    @classmethod
    def over(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Create a scan partitioned by ``keys`` and sorted ascending by ``order_by``, nulls first.

        Null keys form their own group, and empty ``keys`` treats all rows as one group. Ties are broken
        arbitrarily but consistently across steps. Rows are materialized with their tiebreaker, so even
        duplicate rows are distributed across tasks, and a retried task sees the same chunks.
        """
        group_key = struct(*keys or [lit(0)]).alias("_key")
        sort_key = struct(*order_by, "_tie").alias("_place")
        keyed_df = materialize(
            df.withColumn("_tie", monotonically_increasing_id())
        ).select("*", group_key, sort_key)
        num_chunks = _CHUNKS_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        # Binary search for the number of boundaries before each row. There are always fewer than 2 * num_chunks.
        search_df = keyed_df.join(
            broadcast(_compute_chunk_boundaries(keyed_df, num_chunks)), "_key", "left"
        ).withColumn("_passed", lit(0))
        for power in reversed(range(num_chunks.bit_length() + 1)):
            step_sql = (
                f"IF(get(_cuts, _passed + {2**power - 1}) < _place, {2**power}, 0)"
            )
            search_df = search_df.withColumn("_passed", expr(f"_passed + {step_sql}"))
        # Prevent Spark from inlining the join key, which would triple the expression size at each search step.
        chunked_df = with_columns_evaluated_once(
            search_df.withColumn("_is_cut", isnotnull("_cuts")), _piece=col("_passed")
        )
        return cls(chunked_df.drop("_cuts", "_place", "_passed"), (*order_by, "_tie"))

    def running(self, columns: Mapping[str, RunningAggregate]) -> Self:
        """Add or replace running aggregate columns, all computed from the column values before this call."""
        # _is_cut is determined by the key. Including it lets later partial aggregations skip unsplit groups.
        chunk_keys = ["_key", "_is_cut", "_piece"]
        aggs = {f"_inherited_{i}": agg for i, agg in enumerate(columns.values())}
        carry_cols = {
            name: agg.aggregate(name).over(
                agg.frame(["_key"], ["_piece"], exclusive=True)
            )
            for name, agg in aggs.items()
        }
        carry_df = materialize(
            self._rows.filter("_is_cut")
            .groupBy(*chunk_keys)
            .agg(
                *(
                    agg.summarize(struct(*self._order)).alias(name)
                    for name, agg in aggs.items()
                )
            )
            .withColumns(carry_cols)
        )

        def build_running_column(name: str, agg: RunningAggregate) -> Column:
            local_result = agg.aggregate(agg.value).over(
                agg.frame(chunk_keys, self._order, agg.exclusive)
            )
            return agg.combine(col(name), local_result)

        df = self._rows.join(broadcast(carry_df), chunk_keys, "left")
        running_cols = dict(
            zip(columns, map(build_running_column, aggs, aggs.values()), strict=True)
        )
        return replace(self, _rows=df.withColumns(running_cols).drop(*aggs))

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add or replace regular columns. These must not be key or sort columns."""
        return replace(self, _rows=self._rows.withColumns(dict(columns)))

    def rows(self, piece: str | None = None) -> DataFrame:
        """Return the DataFrame with all added columns. ``piece`` names an optional column for the ascending chunk index."""
        df = self._rows.withColumn(piece, col("_piece")) if piece else self._rows
        return df.drop("_key", "_is_cut", "_piece", "_tie")


def _compute_chunk_boundaries(df: DataFrame, num_chunks: int) -> DataFrame:
    """Return the sorted, inclusive upper chunk boundaries for each key with enough rows to fill a chunk."""
    stride = max(-(-df.count() // (num_chunks * _SAMPLES_PER_CHUNK)), 1)
    sample_df = df.filter(pmod(xxhash64("_tie"), lit(stride)) == 0).select(
        "_key", "_place"
    )
    ranked_df = sample_df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_key").orderBy("_place"))
    )
    boundaries_df = ranked_df.filter(col("_rank") % _SAMPLES_PER_CHUNK == 0)
    return materialize(
        boundaries_df.groupBy("_key").agg(
            sort_array(collect_list("_place")).alias("_cuts")
        )
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, ColumnLike],
) -> DataFrame:
    """Add a running sum for each entry in ``columns``. Nulls are ignored; the sum is null until the first value."""
    return (
        OrderedScan.over(df, keys, order_by)
        .running({name: Total(value) for name, value in columns.items()})
        .rows()
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Carry each column's last non-null value forward."""
    return (
        OrderedScan.over(df, keys, order_by)
        .running({name: NearestNonNull(name) for name in columns})
        .rows()
    )


def mark_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    flag_col: str,
    run_id_col: str,
) -> DataFrame:
    """Flag each key's first row and every change in ``columns``, and number the resulting runs in ``run_id_col``."""
    return (
        OrderedScan.over(df, keys, order_by)
        .running({flag_col: previous_row(*columns)})
        .with_columns({flag_col: differs_from(flag_col, *columns)})
        .running({run_id_col: Total(col(flag_col).cast("int"))})
        .rows()
    )
