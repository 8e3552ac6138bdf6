"""Track each bus's overnight charging state so that staff can restart failed charges."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, last, lit, row_number, when

from fleetwatt.functions.times import (
    SECONDS_PER_DAY,
    add_seconds_to_date,
    operating_day,
)
from fleetwatt.operators.ordering import keep_last
from fleetwatt.plans.charging.readings import (
    CONNECTOR_FEED,
    DISCONNECTED,
    POLL_FEED,
    STOPPED,
    merge_readings,
)
from fleetwatt.sources.responses import read_feed
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# A night runs from 18:01:00 through 06:00:00. Both bounds are in seconds since the preceding midnight.
NIGHT_START = 18 * 3600 + 60
NIGHT_END = SECONDS_PER_DAY + 6 * 3600

FINISHED = "Finished"
FAILED = "Failed"
NIGHT_KEY = ["vehicle", "night"]

_STATE_COLUMNS = """vehicle string, polled_at timestamp_ntz, night date, state string, soc double,
    dispenser string, bay string, connected boolean"""
NIGHT_CHARGE_STATE = TableSpec("night_charge_state", _STATE_COLUMNS, day="night")
CURRENT_CHARGE_STATE = TableSpec("current_charge_state", _STATE_COLUMNS, day="night")


def end_of_night() -> Column:
    """Return the inclusive end timestamp of the row's ``night``."""
    return add_seconds_to_date("night", lit(NIGHT_END))


def filter_night_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings polled at night and add ``night``, the date on which that night started."""
    return (
        readings.withColumn("night", operating_day("polled_at", NIGHT_START))
        .filter(col("polled_at") <= end_of_night())
        .select(
            *NIGHT_KEY, "polled_at", "state", "soc", "target_soc", "dispenser", "bay"
        )
    )


def derive_charge_states(polls: DataFrame) -> DataFrame:
    """Derive each poll's charging ``state`` from its reported state and the night's earlier polls.

    The night's first poll keeps its reported state. After that, a charge ends when the charger stops
    or the bus is unplugged: it is finished if the target was reached and failed otherwise. Finished
    is terminal for the rest of the night. A bus counts as unplugged only if it previously reported
    another state. This depends only on the input rows, so cumulative windows suffice without recursion.
    """
    night_window = Window.partitionBy(*NIGHT_KEY).orderBy("polled_at")
    cumulative_window = night_window.rowsBetween(Window.unboundedPreceding, 0)
    state = col("state")
    is_after_first_poll = row_number().over(night_window) > 1
    is_unplugged = (state == DISCONNECTED) & bool_or(state != DISCONNECTED).over(
        cumulative_window
    )
    outcome = when(col("soc") >= col("target_soc"), FINISHED).otherwise(FAILED)
    classified_polls = polls.withColumns(
        {
            "state": when(
                is_after_first_poll & ((state == STOPPED) | is_unplugged), outcome
            ).otherwise(state),
            "connected": is_after_first_poll & col("dispenser").isNotNull(),
        }
    )
    charge_states = classified_polls.withColumn(
        "state",
        when(bool_or(state == FINISHED).over(cumulative_window), FINISHED).otherwise(
            state
        ),
    )
    return charge_states.withColumns(
        {
            name: last(name, ignorenulls=True).over(cumulative_window)
            for name in ("dispenser", "bay")
        }
    )


def night_charge_state(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the overnight state history and write each vehicle's latest state to ``current_charge_state``."""
    warehouse = Warehouse(spark, warehouse_dir, "night_charge_state")
    with warehouse.load(NIGHT_CHARGE_STATE) as history:
        feeds = (
            read_feed(spark, source_dir, feed) for feed in (POLL_FEED, CONNECTOR_FEED)
        )
        history.replace(
            derive_charge_states(
                filter_night_readings(
                    merge_readings(*feeds, read_table(spark, source_dir, "assets"))
                )
            )
        )
    with warehouse.load(CURRENT_CHARGE_STATE) as current:
        current.replace(keep_last(history.read(), ["vehicle"], ["polled_at"]))
    return history.read()
