"""Detect destination signs that do not match the bus's route. The authority issues fines for these mismatches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetwatt.functions.times import combine_date_and_time
from fleetwatt.operators.temporal import asof_join, interval_join
from fleetwatt.plans.telemetry.activity import (
    read_activity_files,
    normalize_vehicle_code,
)
from fleetwatt.plans.telemetry.frames import (
    MINUTE_FRAME,
    find_valid_frame_files,
    read_frame_files,
    parse_frames,
)
from fleetwatt.session import materialize
from fleetwatt.warehouse import TableSpec, Warehouse

ROUTE_SIGN_MISMATCHES = TableSpec(
    "route_sign_mismatches",
    "vehicle string, read_at timestamp_ntz, shown_route string, planned_route string, stop string, driver string",
    day="read_at",
)


def find_route_sign_mismatches(frames: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the 60-second frames whose displayed route differs from the planned route at the most recent stop.

    Each frame appears once per trip that contains it. Mismatches are excluded if the stop has a
    control order. A frame within a trip always has a preceding arrival on the same day, so a
    same-day as-of join finds every relevant match.
    """
    arrivals = activity.dropna(subset=["codigo_bus", "hora_llegada"]).withColumns(
        {
            "vehicle": normalize_vehicle_code(),
            "arrived_at": combine_date_and_time("fecha", "hora_llegada"),
        }
    )
    trips = (
        arrivals.groupBy("vehicle", "fecha", "codigo_bus", "coche", "viaje_linea")
        .agg(
            F.min("arrived_at").alias("trip_start"),
            F.max("arrived_at").alias("trip_end"),
        )
        .select("vehicle", "trip_start", "trip_end")
    )
    column_mapping = {
        "descripcion": "stop",
        "sentido_ruta": "planned_route",
        "conductor": "driver",
        "acciones_regulatorias": "orders",
    }
    signs = frames.filter(col("frame_type") == MINUTE_FRAME).selectExpr(
        "vehicle", "read_at", "route AS shown_route"
    )
    stops = arrivals.withColumnsRenamed(column_mapping)
    mismatches = (
        asof_join(
            signs,
            stops,
            ["vehicle"],
            "read_at",
            "arrived_at",
            list(column_mapping.values()),
            how="inner",
        )
        .filter(
            "(shown_route = planned_route) IS NOT TRUE AND coalesce(trim(orders), '') = ''"
        )
        .drop("orders")
    )
    return interval_join(
        materialize(mismatches), trips, ["vehicle"], "read_at", "trip_start", "trip_end"
    )


def route_sign_mismatches(
    spark: SparkSession,
    frames_dir: str,
    activity_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rebuild the table of frames in which a bus displayed the wrong route during a trip."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load(ROUTE_SIGN_MISMATCHES) as table:
        raw_frames = read_frame_files(
            spark,
            find_valid_frame_files(warehouse, frames_dir, start, end, [MINUTE_FRAME]),
        )
        frames = parse_frames(raw_frames)
        first_day, last_day = frames.agg(F.min("day"), F.max("day")).first()
        activity = read_activity_files(
            warehouse, activity_dir, first_day or date.max, last_day or date.min
        )
        table.replace(find_route_sign_mismatches(frames, activity))
    return table.read()
