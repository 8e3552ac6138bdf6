"""Gap-based sessionization of events.

Events are bucketed into time slots as wide as the session gap. Events in the same slot always belong
to the same session, so they are pre-aggregated before any shuffle and only the aggregates are sorted.
The window therefore processes at most one row per slot, however many events a key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, lit, when

from fleetwatt.functions.times import to_epoch_seconds
from fleetwatt.operators.skew import salted_join


def _number_slots(
    slots_df: DataFrame, keys: Sequence[str], max_gap: Column, output_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_slot")
    is_same_session = col("_first") - lag("_last").over(window) <= max_gap
    flagged_df = slots_df.withColumn(output_col, when(is_same_session, 0).otherwise(1))
    return flagged_df.withColumn(
        output_col,
        F.sum(output_col).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def assign_session_numbers(
    events_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    gap_seconds: Column,
    output_col: str,
) -> DataFrame:
    """Add a session number that starts at 1 per key and increments after a gap of at least ``gap_seconds``.

    Timestamps are truncated to whole seconds. ``gap_seconds`` may vary between keys but must be
    constant within a key. Events where it is null get a null session number.
    """
    epoch_seconds = to_epoch_seconds(timestamp_col)
    slotted_df = events_df.withColumn("_slot", floor(epoch_seconds / gap_seconds))
    slots_df = (
        slotted_df.filter(gap_seconds.isNotNull())
        .groupBy(*keys, "_slot")
        .agg(F.min(epoch_seconds).alias("_first"), F.max(epoch_seconds).alias("_last"))
    )
    slot_sessions_df = _number_slots(slots_df, keys, gap_seconds - 1, output_col).drop(
        "_first", "_last"
    )
    return salted_join(slotted_df, slot_sessions_df, [*keys, "_slot"], "left").drop(
        "_slot"
    )


def summarize_sessions(
    events_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    gap_seconds: int,
    least: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate events to one row per session. A gap greater than ``gap_seconds`` starts a new session.

    Returns the keys, ``started_at``, ``ended_at``, the ``events`` count and the minimum of each ``least`` column.
    """
    least = least or {}
    slots_df = events_df.groupBy(
        *keys, floor(to_epoch_seconds(timestamp_col) / gap_seconds).alias("_slot")
    ).agg(
        F.min(timestamp_col).alias("_first"),
        F.max(timestamp_col).alias("_last"),
        count("*").alias("events"),
        *(F.min(value).alias(name) for name, value in least.items()),
    )
    return (
        _number_slots(
            slots_df, keys, lit(gap_seconds).cast("interval second"), "_session"
        )
        .groupBy(*keys, "_session")
        .agg(
            F.min("_first").alias("started_at"),
            F.max("_last").alias("ended_at"),
            F.sum("events").alias("events"),
            *(F.min(name).alias(name) for name in least),
        )
        .drop("_session")
    )
