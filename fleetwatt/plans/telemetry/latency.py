"""Measure frame transmission latency and locate mobile coverage gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hour,
    percentile_approx,
    when,
)

from fleetwatt.functions.numbers import whole_number
from fleetwatt.plans.telemetry.frames import (
    POSITION_FRAME,
    read_frames,
    transmission_delay,
)
from fleetwatt.warehouse import TableSpec, Warehouse

# A frame is on time if it is sent within this many seconds of its read timestamp.
TOLERANCE_SECONDS = 5

LATENCY_STATS = TableSpec(
    "telemetry_latency_stats",
    """frame_type string, day date, frames bigint, on_time bigint, on_time_share double, min_delay bigint,
    max_delay bigint""",
    day="day",
)
COVERAGE_SHADOWS = TableSpec(
    "coverage_shadows",
    """vehicle bigint, day date, hour int, route string, latitude double, longitude double, delay bigint,
    delay_bin bigint""",
    day="day",
)


def compute_daily_latency(
    frames: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Compute frame counts, on-time rate and min/max delay by frame type and read date. Supports streaming input."""
    return (
        frames.withColumn("delay", transmission_delay())
        .groupBy("frame_type", "day")
        .agg(
            count("*").alias("frames"),
            count_if(F.abs("delay") <= tolerance_seconds).alias("on_time"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
        )
        .withColumn("on_time_share", expr("on_time / frames"))
    )


def filter_late_positions(
    frames: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return the 20-second position frames that were sent late and have a known location."""
    vehicle_number = when(
        col("vehicle").startswith("Z"), whole_number(expr("substr(vehicle, 2)"))
    )
    return (
        frames.filter(col("frame_type") == POSITION_FRAME)
        .withColumn("delay", transmission_delay())
        .filter((col("delay") > tolerance_seconds) & (col("latitude") > 0))
        .withColumns(
            {
                "vehicle": vehicle_number,
                "hour": hour("read_at"),
                "delay_bin": expr("delay - delay % 10"),
            }
        )
    )


def compute_delay_quantiles(frames: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 delay by frame type and hour, with a relative rank error of at most 1/accuracy.

    Each task pre-aggregates its frames into one small sketch per group, so raw delays are not shuffled.
    """
    return (
        frames.select(
            "frame_type",
            hour("read_at").alias("hour"),
            transmission_delay().alias("delay"),
        )
        .groupBy("frame_type", "hour")
        .agg(
            count("delay").alias("frames"),
            percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("p"),
        )
        .filter("frames > 0")
        .selectExpr(
            "frame_type", "hour", "frames", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99"
        )
    )


def telemetry_latency_stats(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily transmission latency statistics for each frame type."""
    with Warehouse(spark, warehouse_dir).load(LATENCY_STATS) as table:
        table.replace(compute_daily_latency(read_frames(spark, source_dir)))
    return table.read()


def coverage_shadows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of delayed frame locations, used to map mobile coverage gaps."""
    with Warehouse(spark, warehouse_dir).load(COVERAGE_SHADOWS) as table:
        table.replace(filter_late_positions(read_frames(spark, source_dir)))
    return table.read()


def approx_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail transmission latency by frame type and hour of day."""
    return compute_delay_quantiles(read_frames(spark, source_dir))
