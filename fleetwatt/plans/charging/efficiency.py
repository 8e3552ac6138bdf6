"""Energy per kilometre, by bus and by route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    struct,
    try_divide,
)

from fleetwatt.functions.numbers import exact_difference, exact_sum, round_ratio
from fleetwatt.functions.times import truncate_to_month, operating_day
from fleetwatt.operators.robust import approximate_mad_bounds, flag_inliers
from fleetwatt.plans.charging.sessions import read_bus_sessions
from fleetwatt.plans.fleet import (
    KILOMETRES,
    get_bus_readings,
    get_buses,
    get_odometer_readings,
)
from fleetwatt.plans.operations.trips import complete_trips, read_trip_files
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# A session that starts before 06:01 replenishes the energy used on the previous day.
OPERATING_DAY_START = 6 * 3600 + 60

VEHICLE_EFFICIENCY = TableSpec(
    "vehicle_efficiency",
    """assetnum string, day date, bus_class string, kwh double, odometer double, km double, month_rate double,
    inlier boolean""",
    day="day",
)
ROUTE_CONSUMPTION = TableSpec(
    "route_consumption",
    "assetnum string, day date, route string, kwh double, km double, kwh_per_km double",
    day="day",
)


def aggregate_charging_days(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute energy, closing odometer and distance since the previous charging day, per bus and charging day."""
    closing_odometer = (
        get_odometer_readings(assets)
        .filter("reading IS NOT NULL")
        .groupBy("assetnum", col("readingdate").cast("date").alias("day"))
        .agg(F.max(struct("readingdate", "reading"))["reading"].alias("odometer"))
    )
    previous_odometer = lag("odometer").over(
        Window.partitionBy("assetnum").orderBy("day")
    )
    return (
        sessions.groupBy(
            "assetnum", col("start_at").cast("date").alias("day"), "bus_class"
        )
        .agg(exact_sum("kwh").alias("kwh"))
        .join(closing_odometer, ["assetnum", "day"], "left")
        .withColumn("km", exact_difference("odometer", previous_odometer))
    )


def flag_monthly_inliers(daily_usage: DataFrame) -> DataFrame:
    """Add each bus's monthly kWh per km, and flag whether it is an inlier for its class, weighted by day count.

    Medians are computed on one row per bus and month; the daily rows are exploded only at the end.
    """
    monthly_usage = daily_usage.groupBy(
        "assetnum", "bus_class", truncate_to_month("day").alias("month")
    ).agg(
        try_divide(exact_sum("kwh"), exact_sum("km")).alias("month_rate"),
        count("*").alias("day_count"),
        collect_list(struct("day", "kwh", "odometer", "km")).alias("days"),
    )
    flagged = flag_inliers(
        materialize(monthly_usage),
        ["bus_class"],
        "month_rate",
        "inlier",
        repeats="day_count",
    )
    return flagged.select(
        "assetnum", "bus_class", inline("days"), "month_rate", "inlier"
    )


def get_inlier_operating_days(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Return energy and distance per bus and operating day, where kWh per km is an inlier for the bus class."""
    daily_distance = (
        get_bus_readings(assets)
        .filter(col("measureunitid") == KILOMETRES)
        .groupBy("assetnum", col("readingdate").cast("date").alias("day"))
        .agg(exact_sum("delta").alias("km"))
    )
    daily_usage = (
        sessions.filter("bus_class IS NOT NULL")
        .groupBy(
            "assetnum",
            operating_day("start_at", OPERATING_DAY_START).alias("day"),
            "bus_class",
        )
        .agg(expr("coalesce(sum(IF(imputed, floor(kwh), kwh)), 0) AS kwh"))
        .join(daily_distance.filter("km > 0"), ["assetnum", "day"])
        .withColumn("rate", try_divide("kwh", "km"))
    )
    return (
        flag_inliers(materialize(daily_usage), ["bus_class"], "rate", "inlier")
        .filter("inlier")
        .drop("rate", "inlier")
    )


def assign_routes(
    daily_usage: DataFrame, trips: DataFrame, assets: DataFrame
) -> DataFrame:
    """Add the route to each bus-day, keeping only days whose completed trips share one route matching the bus class."""
    single_route_days = (
        complete_trips(trips)
        .groupBy("vehicle", "day")
        .agg(F.min("route").alias("route"), F.max("route").alias("last_route"))
        .filter("route = last_route")
    )
    return (
        daily_usage.join(get_buses(assets).select("assetnum", "vehicle"), "assetnum")
        .join(single_route_days, ["vehicle", "day"])
        .filter("startswith(route, left(bus_class, 1))")
        .select(
            "assetnum",
            "day",
            "route",
            "kwh",
            "km",
            round_ratio("kwh", "km", 3).alias("kwh_per_km"),
        )
    )


def _read_charging_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregate_charging_days(
        read_bus_sessions(spark, source_dir), read_table(spark, source_dir, "assets")
    )


def vehicle_efficiency(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild daily energy and distance per bus. ``inlier`` flags the months without odometer entry errors."""
    with Warehouse(spark, warehouse_dir).load(VEHICLE_EFFICIENCY) as table:
        table.replace(flag_monthly_inliers(_read_charging_days(spark, source_dir)))
    return table.read()


def approx_efficiency_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the inlier bounds of daily kWh per km for each bus class, using two approximate quantile passes."""
    daily_usage = _read_charging_days(spark, source_dir).filter(
        "bus_class IS NOT NULL AND km > 0"
    )
    bounds = approximate_mad_bounds(
        materialize(daily_usage.selectExpr("bus_class", "kwh / km AS rate")),
        ["bus_class"],
        "rate",
    )
    return bounds.selectExpr(
        "bus_class",
        "`rows` AS bus_days",
        "median AS median_rate",
        "deviation",
        "low",
        "high",
    )


def route_consumption(
    spark: SparkSession,
    source_dir: str,
    trips_dir: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild energy per kilometre by route, from inlier days on which a bus served a single route."""
    with Warehouse(spark, warehouse_dir).load(ROUTE_CONSUMPTION) as table:
        assets = read_table(spark, source_dir, "assets")
        inlier_days = get_inlier_operating_days(
            read_bus_sessions(spark, source_dir), assets
        )
        table.replace(
            assign_routes(inlier_days, read_trip_files(spark, trips_dir), assets)
        )
    return table.read()
