"""Vehicle state at each telemetry frame, and state of charge (SOC) consumption by route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    unix_millis,
    when,
)

from fleetwatt.functions.times import SECONDS_PER_HOUR, to_instant
from fleetwatt.operators.scan import (
    NearestNonNull,
    OrderedScan,
    Total,
    differs_from,
    next_row,
    previous_row,
    row_number,
)
from fleetwatt.plans.telemetry.frames import read_frames
from fleetwatt.warehouse import TableSpec, Warehouse

FRAME_ORDER = ("read_at", "frame_type", "route", "reported_soc")

# A longer gap between readings may include an unobserved charging session.
MAX_READING_GAP_SECONDS = SECONDS_PER_HOUR

VEHICLE_STATE_TRACE = TableSpec(
    "vehicle_state_trace",
    """vehicle string, seq bigint, read_at timestamp_ntz, frame_type string, route string, soc double,
    soc_used double, route_changed boolean, route_run bigint""",
    day="read_at",
)
ROUTE_CHARGE_USE = TableSpec(
    "route_charge_use",
    "route string, day date, buses bigint, hours double, soc_used double, soc_per_hour double",
    day="day",
)


def build_state_trace(frames: DataFrame) -> DataFrame:
    """Add a sequence number, forward-filled SOC, cumulative SOC used and route run ID to each vehicle's frames.

    Only some frames report SOC. Consumption sums only the decreases, so recharging does not reduce it.
    A run is a series of consecutive frames with the same route, including null. State is not reset at
    midnight or after a gap.
    """
    valid_df = (
        frames.filter("vehicle IS NOT NULL")
        .withColumnRenamed("soc", "reported_soc")
        .select("vehicle", *FRAME_ORDER)
    )
    soc_drop = greatest(col("earlier_soc") - col("reported_soc"), lit(0.0))
    return (
        OrderedScan.over(valid_df, ["vehicle"], FRAME_ORDER)
        .running(
            {
                "earlier_soc": NearestNonNull("reported_soc", exclusive=True),
                "earlier_sign": previous_row("route"),
            }
        )
        .with_columns({"route_changed": differs_from("earlier_sign", "route")})
        .running(
            {
                "seq": row_number(),
                "soc_used": Total(soc_drop),
                "route_run": Total(expr("int(route_changed)")),
            }
        )
        .rows()
        .withColumn("soc", coalesce("reported_soc", "earlier_soc"))
        .drop("reported_soc", "earlier_soc", "earlier_sign")
    )


def aggregate_charge_by_route(
    frames: DataFrame, longest_gap_seconds: int = MAX_READING_GAP_SECONDS
) -> DataFrame:
    """Aggregate distinct buses, hours and SOC percentage points used by displayed route and day.

    The interval up to a bus's next frame is attributed to the current frame's route and day. SOC is
    linearly interpolated between readings. Intervals before the first reading, after the last, during
    an SOC increase or in a gap over ``longest_gap_seconds`` are excluded. Frames without a route are
    grouped under null.
    """
    valid_df = frames.filter("vehicle IS NOT NULL")
    timestamped = valid_df.select(
        "vehicle", "day", unix_millis(to_instant("read_at")).alias("at"), "route", "soc"
    )
    reading = when(isnotnull("soc"), struct("at", "soc"))
    nearest_readings = {
        "last": NearestNonNull(reading),
        "next": NearestNonNull(reading, exclusive=True, backward=True),
    }
    intervals = (
        OrderedScan.over(timestamped, ["vehicle"], ["at", "route", "soc"])
        .running(nearest_readings | {"successor": next_row("at")})
        .rows()
        .selectExpr(
            "*",
            "successor.at - at AS length",
            "next.at - last.at AS gap",
            "last.soc - next.soc AS fall",
        )
        .filter(f"length > 0 AND fall >= 0 AND gap <= {1000 * longest_gap_seconds}")
    )
    totals = intervals.groupBy("route", "day").agg(
        count_distinct("vehicle").alias("buses"),
        (F.sum("length") / (1000 * SECONDS_PER_HOUR)).alias("hours"),
        expr("sum(fall * length / gap) AS soc_used"),
    )
    return totals.withColumn("soc_per_hour", expr("soc_used / hours"))


def vehicle_state_trace(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of last known SOC, cumulative SOC used and route run ID for every frame."""
    with Warehouse(spark, warehouse_dir).load(VEHICLE_STATE_TRACE) as table:
        table.replace(build_state_trace(read_frames(spark, source_dir)))
    return table.read()


def route_charge_use(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    longest_gap_seconds: int = MAX_READING_GAP_SECONDS,
) -> DataFrame:
    """Rebuild the table of SOC used per hour by route, including days on which a bus served several routes."""
    with Warehouse(spark, warehouse_dir).load(ROUTE_CHARGE_USE) as table:
        table.replace(
            aggregate_charge_by_route(
                read_frames(spark, source_dir), longest_gap_seconds
            )
        )
    return table.read()
