"""Unsafe driving events, grouped into bursts and attributed to drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    trunc,
    when,
)

from fleetwatt.functions.numbers import whole_number
from fleetwatt.functions.rules import decode
from fleetwatt.operators.ordering import keep_last, rank_by_count
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.sessions import assign_session_numbers
from fleetwatt.operators.temporal import asof_join
from fleetwatt.plans.telemetry.activity import build_timeline
from fleetwatt.plans.telemetry.frames import MINUTE_FRAME, read_frames
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# Frame types, and the behaviour code that does not indicate an anomaly.
ACCIDENT = "EV10"
ANOMALOUS_BEHAVIOUR = "EV19"
HARSH_ACCELERATION = "ALA1"
HARSH_BRAKING = "ALA2"
SPEEDING = "ALA3"
WORN_BRAKES = "ALA10"
HARMLESS_BEHAVIOUR = 4
SAFETY_FEEDS = (
    ACCIDENT,
    ANOMALOUS_BEHAVIOUR,
    HARSH_ACCELERATION,
    HARSH_BRAKING,
    SPEEDING,
    MINUTE_FRAME,
)

# A bus repeats these alarms while the condition lasts; a gap of this many seconds ends the burst.
BURST_GAP_SECONDS = {HARSH_BRAKING: 10, SPEEDING: 5}

# Unit of the value column for each event kind.
UNITS = {
    HARSH_ACCELERATION: "ms2",
    HARSH_BRAKING: "ms2",
    SPEEDING: "kmh",
    WORN_BRAKES: "pct",
}

# A brake pad with at most this percentage remaining raises an alarm of this level.
WORN_PAD_PERCENT = 15
WORN_PAD_LEVEL = "NIV5"

SAFETY_EVENTS = TableSpec(
    "safety_events",
    """vehicle string, day date, read_at timestamp_ntz, kind string, value double, burst string, driver bigint,
    line string, driver_name string, route string, latitude double, longitude double, hour int, unit string,
    alarm_level string""",
    day="day",
)

_CONTEXT_COLUMNS = ["vehicle", "day", "read_at", "route", "latitude", "longitude"]


def _extract_candidate_events(frames: DataFrame) -> DataFrame:
    """Filter to frames that report an unsafe condition and derive their ``kind`` and ``value``."""
    frame_type = col("frame_type")
    kind = when(frame_type == MINUTE_FRAME, WORN_BRAKES).otherwise(frame_type)
    value_by_kind = {
        ANOMALOUS_BEHAVIOUR: col("behaviour_code"),
        HARSH_ACCELERATION: col("acceleration"),
        HARSH_BRAKING: F.round("acceleration"),
        SPEEDING: F.round("speed"),
        WORN_BRAKES: col("brake_pad"),
    }
    is_unsafe = (
        frame_type.isin(ACCIDENT, HARSH_ACCELERATION, HARSH_BRAKING, SPEEDING)
        | (
            (frame_type == ANOMALOUS_BEHAVIOUR)
            & (col("behaviour_code") != HARMLESS_BEHAVIOUR)
        )
        | ((frame_type == MINUTE_FRAME) & (col("brake_pad") <= WORN_PAD_PERCENT))
    )
    unsafe_frames = frames.filter(is_unsafe & col("vehicle").isNotNull()).withColumn(
        "kind", kind
    )
    return unsafe_frames.select(
        *_CONTEXT_COLUMNS,
        "kind",
        decode("kind", value_by_kind).alias("value"),
        "alarm_level"
    )


def detect_unsafe_events(frames: DataFrame, timeline: DataFrame) -> DataFrame:
    """Detect all six kinds of unsafe event and add the line and driver from the bus's most recent stop that day.

    Worn brake events are deduplicated to the latest reading per vehicle and day. Unknown drivers get
    ID 0. The frames are scanned once for all kinds, and the timeline is joined once.
    """
    candidates = materialize(_extract_candidate_events(frames))
    is_worn = col("kind") == WORN_BRAKES
    gap = decode("kind", BURST_GAP_SECONDS)
    alarms = assign_session_numbers(
        candidates.filter(~is_worn), ["kind", "vehicle", "day"], "read_at", gap, "burst"
    )
    worn_brake_events = keep_last(
        candidates.filter(is_worn), ["vehicle", "day"], ["read_at", -col("value")]
    )
    events = union_by_name(
        [
            alarms.withColumn("burst", expr("concat(vehicle, '-', day, '-', burst)")),
            worn_brake_events.withColumn("alarm_level", lit(WORN_PAD_LEVEL)),
        ]
    )
    driver_columns = ["driver", "driver_name", "line"]
    enriched = asof_join(
        events,
        timeline,
        ["vehicle"],
        "read_at",
        "arrived_at",
        driver_columns,
        counted=candidates,
    )
    return enriched.withColumns(
        {
            "driver": coalesce(whole_number("driver"), lit(0)),
            "hour": hour("read_at"),
            "unit": decode("kind", UNITS),
        }
    )


def aggregate_monthly_bursts(events: DataFrame) -> DataFrame:
    """Aggregate speeding bursts, harsh braking bursts, other events and top speed by month and known driver."""
    bursts = (
        events.filter("driver <> 0")
        .groupBy(trunc("day", "month").alias("month"), "driver", "kind", "burst")
        .agg(count("*").alias("events"), F.max("value").alias("top"))
    )
    kind = col("kind")
    return bursts.groupBy("month", "driver").agg(
        count_if(kind == SPEEDING).alias("speeding_bursts"),
        count_if(kind == HARSH_BRAKING).alias("braking_bursts"),
        F.sum(when(kind.isin(*BURST_GAP_SECONDS), 0).otherwise(col("events"))).alias(
            "other_events"
        ),
        F.max(when(kind == SPEEDING, col("top"))).alias("top_speed"),
    )


def _read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return detect_unsafe_events(
        read_frames(spark, source_dir),
        build_timeline(read_table(spark, source_dir, "bus_activity")),
    )


def safety_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of unsafe driving events, with their bursts and drivers.

    The stored table also has each event's position, hour, unit and alarm level.
    """
    with Warehouse(spark, warehouse_dir).load(SAFETY_EVENTS) as table:
        table.replace(_read_events(spark, source_dir))
    return table.read().select(
        "vehicle", "day", "read_at", "kind", "value", "burst", "driver", "line"
    )


def driver_burst_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank drivers by monthly speeding and harsh braking bursts to identify candidates for coaching."""
    totals = materialize(aggregate_monthly_bursts(_read_events(spark, source_dir)))
    return rank_by_count(
        totals, ["month"], expr("speeding_bursts + braking_bursts"), "place"
    )
