"""The nightly telemetry job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.plans.monitoring.control import record_last_run
from fleetwatt.plans.telemetry.activity import build_timeline, read_activity_files
from fleetwatt.plans.telemetry.frames import (
    POSITION_FRAME,
    find_valid_frame_files,
    read_frame_files,
    parse_frames,
)
from fleetwatt.plans.telemetry.latency import (
    COVERAGE_SHADOWS,
    LATENCY_STATS,
    compute_daily_latency,
    filter_late_positions,
)
from fleetwatt.plans.telemetry.safety import (
    SAFETY_EVENTS,
    SAFETY_FEEDS,
    detect_unsafe_events,
)
from fleetwatt.session import run_concurrently
from fleetwatt.warehouse import Warehouse


def telemetry_daily_run(
    spark: SparkSession,
    frames_dir: str,
    activity_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rebuild the latency, safety and coverage tables from dated files, and return their run log entries.

    Files are validated once, and each load reads only the directories and columns it needs. A failed
    load leaves its table unchanged and records the error in the run log; the other loads still run.
    """
    warehouse = Warehouse(spark, warehouse_dir, "telemetry_daily_run")
    # Listing errors are raised by result(), so they fail only the loads that depend on that source.
    frame_files_future, activity_future = run_concurrently(
        spark,
        lambda: find_valid_frame_files(warehouse, frames_dir, start, end),
        lambda: read_activity_files(warehouse, activity_dir, start, end),
    )

    def load_frames(*frame_types: str) -> DataFrame:
        return parse_frames(
            read_frame_files(spark, frame_files_future.result(), frame_types)
        )

    table_builders = {
        LATENCY_STATS: lambda: compute_daily_latency(load_frames()),
        SAFETY_EVENTS: lambda: detect_unsafe_events(
            load_frames(*SAFETY_FEEDS), build_timeline(activity_future.result())
        ),
        COVERAGE_SHADOWS: lambda: filter_late_positions(load_frames(POSITION_FRAME)),
    }
    warehouse.replace_all(table_builders, raise_failures=False)
    record_last_run(warehouse)
    return warehouse.this_run().drop("process")
