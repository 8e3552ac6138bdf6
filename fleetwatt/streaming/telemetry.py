"""Live metrics from telemetry frames.

Frames can arrive days late and must still be counted, so neither stream has a watermark. State remains
small nonetheless: one row per frame type and day, and one row per vehicle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetwatt.operators.ordering import keep_last
from fleetwatt.plans.telemetry.frames import MINUTE_FRAME, parse_frames
from fleetwatt.plans.telemetry.latency import compute_daily_latency
from fleetwatt.session import materialize
from fleetwatt.streaming.runner import AVAILABLE_NOW, Pace, read_inbox, run_stream
from fleetwatt.warehouse import Table, TableSpec, Warehouse

LIVE_LATENCY = TableSpec(
    "live_latency",
    "frame_type string, day date, frames bigint, on_time bigint, on_time_share double",
    day="day",
)
LATEST_READINGS = TableSpec(
    "latest_charge_readings",
    "vehicle string, read_at timestamp_ntz, soc double",
    day="read_at",
)


def get_latest_readings(frames: DataFrame) -> DataFrame:
    """Return each vehicle's state of charge from its latest 60-second frame by read time."""
    readings = frames.filter(col("frame_type") == MINUTE_FRAME).select(
        "vehicle", "read_at", "soc"
    )
    return keep_last(
        readings.filter("vehicle IS NOT NULL"), ["vehicle"], ["read_at", "soc"]
    )


def stream_latency(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update the daily frame counts and on-time shares as frames arrive."""
    warehouse = Warehouse(spark, warehouse_dir, "stream_latency")
    frames = parse_frames(read_inbox(spark, inbox_dir, "telemetry_frames", pace))
    return run_stream(
        compute_daily_latency(frames),
        warehouse,
        LIVE_LATENCY,
        Table.replace,
        pace,
        mode="complete",
    )


def stream_latest_reading(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest charge reading for each bus. A late frame never overwrites a newer one."""

    def write_batch(table: Table, updates: DataFrame) -> None:
        table.upsert(materialize(updates), ["vehicle"])

    warehouse = Warehouse(spark, warehouse_dir, "stream_latest_reading")
    frames = parse_frames(read_inbox(spark, inbox_dir, "telemetry_frames", pace))
    return run_stream(
        get_latest_readings(frames),
        warehouse,
        LATEST_READINGS,
        write_batch,
        pace,
        mode="update",
    )
