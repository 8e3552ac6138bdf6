"""Battery degradation, estimated from each battery's energy throughput."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from fleetwatt.functions.numbers import exact_sum, round_ratio
from fleetwatt.functions.rules import decode
from fleetwatt.functions.times import truncate_to_month
from fleetwatt.operators.robust import impute_median
from fleetwatt.plans.charging.sessions import read_bus_sessions
from fleetwatt.plans.fleet import get_buses, get_odometer_readings
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# Nominal capacity by bus class, and the fraction of it used in one cycle.
CAPACITY_KWH = {"BUSETON": 282}
DEFAULT_CAPACITY_KWH = 383
USABLE_SHARE = 0.8

# State of health lost over the rated number of cycles, in percent.
RATED_LOSS_PERCENT = 20
RATED_CYCLES = 3500

# Sessions before this time were not metered reliably.
METERED_SINCE = "2023-01-01"

BATTERY_HEALTH = TableSpec(
    "battery_health",
    """assetnum string, month date, km double, total_km double, rate double, throughput_kwh double, soh double,
    cycles bigint""",
    day="month",
)


def compute_monthly_health(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute cumulative energy throughput, state of health and cycles per bus and month with odometer readings.

    Distance is known for a bus's whole lifetime but energy is not, so distance is converted using the
    bus's own cumulative kWh per km. Months without sessions are imputed with the median of all such rates.
    """
    monthly_energy = (
        sessions.filter(col("start_at") >= lit(METERED_SINCE).cast("timestamp_ntz"))
        .groupBy("assetnum", truncate_to_month("start_at").alias("month"))
        .agg(exact_sum("kwh").alias("kwh"))
    )
    cumulative_window = (
        Window.partitionBy("assetnum")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_metered = col("kwh").isNotNull()
    bus_rate = try_divide(
        exact_sum("kwh", cumulative_window),
        exact_sum(when(is_metered, col("km")), cumulative_window),
    )
    monthly_usage = (
        get_odometer_readings(assets)
        .groupBy("assetnum", truncate_to_month("readingdate").alias("month"))
        .agg(exact_sum("delta").alias("km"))
        .join(monthly_energy, ["assetnum", "month"], "left")
        .join(get_buses(assets).select("assetnum", "bus_class"), "assetnum")
        .withColumns(
            {
                "total_km": exact_sum("km", cumulative_window),
                "rate": when(is_metered, bus_rate),
            }
        )
    )
    usable_kwh = USABLE_SHARE * decode("bus_class", CAPACITY_KWH, DEFAULT_CAPACITY_KWH)
    return (
        impute_median(materialize(monthly_usage), "rate")
        .withColumn(
            "throughput_kwh", F.sum(col("km") * col("rate")).over(cumulative_window)
        )
        .withColumn(
            "soh",
            100
            - RATED_LOSS_PERCENT * col("throughput_kwh") / (usable_kwh * RATED_CYCLES),
        )
        .withColumn("cycles", round_ratio("throughput_kwh", usable_kwh))
    )


def battery_health(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild each battery's monthly state of health and number of charge cycles."""
    with Warehouse(spark, warehouse_dir).load(BATTERY_HEALTH) as table:
        table.replace(
            compute_monthly_health(
                read_bus_sessions(spark, source_dir),
                read_table(spark, source_dir, "assets"),
            )
        )
    return table.read()
