"""Temporal operators: as-of, interval and effective-date joins, and overlap counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    lead,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from fleetwatt.functions import ColumnLike, as_column
from fleetwatt.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    second_of_day,
    to_epoch_seconds,
)
from fleetwatt.operators.skew import salted_join, join_by


def asof_join(
    events: DataFrame,
    states: DataFrame,
    by: Sequence[str],
    event_time_col: str,
    state_time_col: str,
    value_cols: Sequence[str],
    *,
    how: str = "left",
    same_day: bool = True,
    slot_seconds: int = 1800,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the ``value_cols`` of its key's latest state at or before the event time.

    All values come from one state row: nulls are never filled from older rows. Ties on key and time
    are broken by the greatest ``value_cols``, with nulls lowest. With ``same_day``, states are not
    carried forward past midnight. ``how`` is ``left`` or ``inner``.

    Each state is exploded into the time slots in which it is valid, and events join on key and slot.
    Events are therefore never sorted per key, and each is compared with the states of one slot only.
    Choose ``slot_seconds`` so that a slot usually contains only a few states. Event keys and times
    are scanned first to detect hot slots; if ``events`` comes from a join, pass its source scan as
    ``counted``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    updates = (
        states.dropna(subset=[*by, state_time_col])
        .groupBy(*by, col(state_time_col).cast("timestamp_ntz").alias("_from"))
        .agg(F.max(struct(*value_cols)).alias("_state"))
        .selectExpr("*", "CAST(_from AS date) AS _day")
    )
    event_time = col(event_time_col).cast("timestamp_ntz")

    def to_slot(time: ColumnLike) -> Column:
        return floor(second_of_day(time) / slot_seconds)

    slot_cols = {"_day": event_time.cast("date"), "_slot": to_slot(event_time)}
    event_slots = (events if counted is None else counted).withColumns(slot_cols)
    if not same_day:
        updates = updates.unionByName(
            _get_opening_states(updates, event_slots.select(*by, "_day"), by)
        )
    first_slot = when(expr("_from < _day"), 0).otherwise(to_slot("_from"))
    last_slot = coalesce(to_slot("_until"), lit((SECONDS_PER_DAY - 1) // slot_seconds))
    intervals = updates.withColumn(
        "_until", lead("_from").over(Window.partitionBy(*by, "_day").orderBy("_from"))
    )
    state_slots = intervals.withColumn(
        "_slot", explode(sequence(first_slot, last_slot))
    )
    is_valid = (event_time >= col("_from")) & (
        col("_until").isNull() | (event_time < col("_until"))
    )
    joined = salted_join(
        events.withColumns(slot_cols),
        state_slots,
        [*by, *slot_cols],
        how,
        is_valid,
        counted=event_slots,
    )
    return joined.select("*", "_state.*").drop("_state", "_from", "_until", *slot_cols)


def _get_opening_states(
    updates: DataFrame, event_days: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the latest state from any earlier day, for each key and day that has events.

    Both sides are reduced to one row per key and day first, so the cost is independent of gap length.
    """
    preceding_days = (
        Window.partitionBy(*by)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        updates.select(*by, "_day", struct("_from", "_state").alias("_step"))
        .unionByName(event_days.dropna().distinct(), allowMissingColumns=True)
        .groupBy(*by, "_day")
        .agg(
            F.max("_step").alias("_closing"),
            bool_or(isnull("_step")).alias("_has_events"),
        )
        .withColumn("_opening", F.max("_closing").over(preceding_days))
        .filter("_has_events AND _opening IS NOT NULL")
        .select(*by, "_day", "_opening.*")
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    time_col: str,
    start: str,
    end: str,
    *,
    how: str = "inner",
    slot_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Join each point to every interval with the same key that contains it, bounds inclusive.

    The join is on key and time slot, so a point is compared only with intervals that overlap its slot.
    """

    def to_slot(time: str) -> Column:
        return floor(to_epoch_seconds(col(time).cast("timestamp_ntz")) / slot_seconds)

    slots = intervals.filter(col(start) <= col(end)).withColumn(
        "_slot", explode(sequence(to_slot(start), to_slot(end)))
    )
    in_range = col(time_col).between(col(start), col(end))
    return salted_join(
        points.withColumn("_slot", to_slot(time_col)),
        slots,
        [*by, "_slot"],
        how,
        in_range,
    ).drop("_slot")


def effective_date_join(
    df: DataFrame,
    parameters: DataFrame,
    by: Sequence[str],
    date_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each row to the parameter row in effect on its ``date_col``.

    ``parameters`` has the inclusive bounds ``valid_from`` and ``valid_to``; null means unbounded.
    """
    day = col(date_col)
    is_valid = day.between(coalesce("valid_from", day), coalesce("valid_to", day))
    return join_by(df, parameters, by, how, is_valid).drop("valid_from", "valid_to")


def date_range(start: ColumnLike, end: ColumnLike) -> Column:
    """Return an array of the dates from start to end inclusive, or null if the interval is reversed."""
    return when(as_column(start) <= as_column(end), sequence(start, end))


def explode_date_range(
    df: DataFrame, start: str, end: str, day: str = "day"
) -> DataFrame:
    """Explode each inclusive date range into one row per day. Reversed and unbounded ranges produce no rows."""
    return df.withColumn(day, explode(date_range(start, end)))


def count_overlaps(
    intervals: DataFrame, by: Sequence[str], start: ColumnLike, end: ColumnLike
) -> DataFrame:
    """Count each key's ``active`` intervals between consecutive boundaries, ``since`` and ``until``.

    Intervals are end-exclusive, so one that ends as another starts does not overlap it. A key's last row
    has a null ``until`` and a count of zero. This sweep-line approach avoids a self-join but sorts each
    key's distinct boundaries, so include an hour or a day in the key.
    """
    boundaries = stack(lit(2), as_column(start), lit(1), as_column(end), lit(-1)).alias(
        "since", "active"
    )
    window = Window.partitionBy(*by).orderBy("since")
    return (
        intervals.select(*by, boundaries)
        .groupBy(*by, "since")
        .agg(F.sum("active").alias("active"))
        .withColumns(
            {
                "until": lead("since").over(window),
                "active": F.sum("active").over(window),
            }
        )
    )
