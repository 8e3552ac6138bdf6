"""Load technician shifts from roster workbooks with one row per person and one column per day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from fleetwatt.functions.times import (
    SECONDS_PER_DAY,
    add_seconds_to_date,
    clock_seconds,
    day_first_day,
)
from fleetwatt.operators.reshape import entries
from fleetwatt.operators.temporal import effective_date_join
from fleetwatt.plans.workbook_loads import WorkbookFeed, load_workbooks
from fleetwatt.sources.tables import literal_table
from fleetwatt.sources.workbooks import get_cell
from fleetwatt.warehouse import TableSpec, Warehouse

FEED = WorkbookFeed("roster", "Turnos", header_row=1)
PERSON_HEADER = "Cedula"

# Default shift definitions. An end time before the start time marks an overnight shift; D is a rest day.
SHIFT_COLUMNS = (
    "shift string, starts string, ends string, valid_from date, valid_to date"
)
SHIFTS = [
    ("T1A", "06:00:00", "14:00:00", date(2022, 4, 1), date(2037, 12, 31)),
    ("T2A", "14:00:00", "22:00:00", date(2022, 4, 1), date(2037, 12, 31)),
    ("T3A", "22:00:00", "06:00:00", date(2022, 4, 1), date(2037, 12, 31)),
    ("D", "00:00:00", "00:00:00", date(2022, 4, 1), date(2037, 12, 31)),
    ("T4", "07:00:00", "16:00:00", date(2022, 4, 1), date(2024, 2, 29)),
    ("T4", "08:00:00", "17:00:00", date(2024, 3, 1), date(2037, 12, 31)),
]

SHIFT_ROSTER = TableSpec(
    "shift_roster",
    "person string, day date, shift string, start_at timestamp_ntz, end_at timestamp_ntz",
    day="day",
)


def resolve_shift_times(roster_df: DataFrame, shifts: DataFrame) -> DataFrame:
    """Unpivot the roster and add shift start and end times, dropping cells with no shift definition valid that day."""
    people_df = roster_df.select(
        get_cell(PERSON_HEADER)["text"].alias("person"), "cells"
    )
    assignments_df = entries(people_df, "cells", "person").select(
        "person",
        day_first_day(trim("name"), short_day=True).alias("day"),
        trim("text").alias("shift"),
    )
    shift_times_df = shifts.withColumns(
        {"starts": clock_seconds("starts"), "ends": clock_seconds("ends")}
    )
    end_seconds = col("ends") + when(
        col("ends") < col("starts"), SECONDS_PER_DAY
    ).otherwise(0)
    return effective_date_join(
        assignments_df, shift_times_df, ["shift"], "day", how="inner"
    ).withColumns(
        {
            "start_at": add_seconds_to_date("day", "starts"),
            "end_at": add_seconds_to_date("day", end_seconds),
        }
    )


def shift_roster(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    shifts: DataFrame | None = None
) -> DataFrame:
    """Rebuild the technician roster with start and end times from the ``shifts`` definitions."""
    shifts_df = (
        literal_table(spark, SHIFT_COLUMNS, SHIFTS) if shifts is None else shifts
    )
    warehouse = Warehouse(spark, warehouse_dir, "shift_roster")
    return load_workbooks(
        warehouse,
        source_dir,
        FEED,
        SHIFT_ROSTER,
        lambda df: resolve_shift_times(df, shifts_df),
    )
