"""Battery cycle depths. Deep cycles degrade cells far more than shallow cycles with the same throughput."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from fleetwatt.functions.numbers import exact_difference
from fleetwatt.operators.cycles import count_cycles
from fleetwatt.plans.telemetry.frames import read_frames
from fleetwatt.warehouse import TableSpec, Warehouse

DEPTH_BIN_WIDTH = 10

BATTERY_CYCLE_DEPTHS = TableSpec(
    "battery_cycle_depths",
    "vehicle string, depth_from int, cycles double, full_cycles double, mean_soc double, lowest_soc double",
)


def summarize_cycle_depths(
    frames: DataFrame, band_points: int = DEPTH_BIN_WIDTH
) -> DataFrame:
    """Compute cycle count, equivalent full cycles and state of charge (SoC) statistics per vehicle and depth bin.

    A top-up during a long discharge counts as a separate shallow cycle and does not split the deep one.
    An SoC of 0 means that the sensor is off, so only readings in (0, 100] are used.
    """
    readings = frames.filter("vehicle IS NOT NULL AND soc > 0 AND soc <= 100")
    depth = exact_difference("high", "low")
    return (
        count_cycles(readings, ["vehicle"], ["read_at"], "soc")
        .groupBy(
            "vehicle", (floor(depth / band_points) * band_points).alias("depth_from")
        )
        .agg(
            F.sum("cycles").alias("cycles"),
            (F.sum(col("cycles") * depth) / 100).alias("full_cycles"),
            expr("sum(cycles * (low + high) / 2) / sum(cycles) AS mean_soc"),
            F.min("low").alias("lowest_soc"),
        )
    )


def battery_cycle_depths(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    band_points: int = DEPTH_BIN_WIDTH
) -> DataFrame:
    """Rebuild each battery's cycle counts by depth from its reported SoC, to find buses that discharge too deeply."""
    with Warehouse(spark, warehouse_dir).load(BATTERY_CYCLE_DEPTHS) as table:
        table.replace(
            summarize_cycle_depths(read_frames(spark, source_dir), band_points)
        )
    return table.read()
