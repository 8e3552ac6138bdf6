"""Planned and actual running times of trips."""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, hour, lit, substring

from fleetwatt.functions.numbers import EXACT_DECIMAL_TYPE, measured_number, round_ratio
from fleetwatt.functions.text import digits, null_if, nth_word
from fleetwatt.functions.times import (
    SECONDS_PER_HOUR,
    day_first_day,
    duration_seconds,
    second_of_day,
)
from fleetwatt.operators.reshape import with_columns_evaluated_once
from fleetwatt.sources.files import list_dated_files, read_parquet_files
from fleetwatt.sources.tables import SCHEMAS
from fleetwatt.warehouse import TableSpec, Warehouse

# A trip is complete if it covered more than this fraction of its route.
TRIP_COMPLETION_THRESHOLD = Decimal("0.905")

DAILY_TRIPS = TableSpec(
    "daily_trips",
    f"{SCHEMAS['trip_details']}, file_day date",
    day="file_day",
    by_day=True,
)
TRIP_CYCLE_TIMES = TableSpec(
    "trip_cycle_times",
    """day date, route string, start_hour int, planned_seconds bigint, actual_seconds bigint, metres double,
    speed_kmh double""",
    day="day",
)
OPERATING_HOURS = TableSpec(
    "operating_hours",
    "day date, company string, seconds bigint, hours double",
    day="day",
    by_day=True,
)


def read_trip_files(
    spark: SparkSession, trips_dir: str, skip: Collection[date | None] = ()
) -> DataFrame:
    """Read trips from ``<trips_dir>/<yyyyMMdd>*.parquet``, excluding files for the dates in ``skip``."""
    return read_parquet_files(
        spark, list_dated_files(spark, trips_dir, skip=skip), SCHEMAS["trip_details"]
    )


def complete_trips(trips: DataFrame) -> DataFrame:
    """Return parsed trips above the completion threshold. Partial trips do not reflect a route's running time."""
    trips_with_distances = with_columns_evaluated_once(
        trips,
        metres=measured_number("distancia_computable"),
        length=measured_number("longitud_ruta"),
    )
    distance = col("metres")
    route_length = col("length")
    # Distances that overflow the decimal type are compared as doubles.
    exceeds_threshold = (
        distance.try_cast(EXACT_DECIMAL_TYPE)
        > route_length.try_cast(EXACT_DECIMAL_TYPE) * TRIP_COMPLETION_THRESHOLD
    )
    complete_trips = trips_with_distances.filter(
        (route_length > 0)
        & coalesce(
            exceeds_threshold, distance > route_length * TRIP_COMPLETION_THRESHOLD
        )
    )
    return with_columns_evaluated_once(
        complete_trips, day=day_first_day("fecha"), route=nth_word("linea", 2)
    ).select(
        digits("vehiculo").alias("vehicle"),
        "day",
        "route",
        col("sentido").alias("direction"),
        hour("d_hora_real").alias("start_hour"),
        duration_seconds("dur_teor").alias("planned_seconds"),
        duration_seconds("dur_real").alias("actual_seconds"),
        "metres",
    )


def compute_cycle_times(trips: DataFrame) -> DataFrame:
    """Return complete trips with their average speed and a direction-suffixed route label, such as ``BM701-I``."""
    direction_suffix = null_if(substring("direction", 1, 1), "")
    return complete_trips(trips).withColumns(
        {
            "route": concat("route", lit("-"), direction_suffix),
            "speed_kmh": round_ratio(
                col("metres") * Decimal("3.6"), "actual_seconds", 2
            ),
        }
    )


def compute_operating_hours(trips: DataFrame) -> DataFrame:
    """Sum actual trip durations per company and day, including incomplete trips."""
    return (
        trips.groupBy("fecha", col("operador").alias("company"))
        .agg(coalesce(F.sum(second_of_day("dur_real")), lit(0)).alias("seconds"))
        .select(day_first_day("fecha").alias("day"), "company", "seconds")
        .dropna()
        .withColumn("hours", round_ratio("seconds", lit(SECONDS_PER_HOUR), 2))
    )


def trip_cycle_times(
    spark: SparkSession, trips_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the planned duration, actual duration and speed of all complete trips.

    Source files for new days are compacted first so that they are included in the current run.
    """
    warehouse = Warehouse(spark, warehouse_dir, "trip_cycle_times")
    with warehouse.load(DAILY_TRIPS) as daily_trips_table:
        daily_trips_table.append_new_days(
            read_trip_files(spark, trips_dir, skip=daily_trips_table.days())
        )
    with warehouse.load(TRIP_CYCLE_TIMES) as table:
        table.replace(compute_cycle_times(daily_trips_table.read()))
    return table.read()


def operating_hours(
    spark: SparkSession, trips_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append operating hours per company for days not yet loaded, reading only the files for those days."""
    with Warehouse(spark, warehouse_dir).load(OPERATING_HOURS) as table:
        table.append_new_days(
            compute_operating_hours(
                read_trip_files(spark, trips_dir, skip=table.days())
            )
        )
    return table.read()
