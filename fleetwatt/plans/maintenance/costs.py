"""Maintenance costs per root work order and per kilometre."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetwatt.functions.numbers import exact_sum
from fleetwatt.functions.times import truncate_to_month
from fleetwatt.operators.hierarchy import find_roots
from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.plans.charging.sessions import read_bus_sessions
from fleetwatt.plans.fleet import get_buses, get_odometer_readings
from fleetwatt.plans.maintenance.stock import negate_if_return
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

CYCLIC_ORDERS = TableSpec("cyclic_work_orders", "wonum bigint, parent bigint")


def roll_up_costs(orders: DataFrame, roots: DataFrame) -> DataFrame:
    """Compute the tree size, depth and total net cost for each root work order in ``roots``."""
    order_costs = (
        entries(orders, "cost_lines", "wonum")
        .groupBy("wonum")
        .agg(exact_sum(negate_if_return("linecost")).alias("cost"))
    )
    return (
        roots.filter("root IS NOT NULL")
        .join(order_costs, "wonum", "left")
        .groupBy("root")
        .agg(
            count("*").alias("members"),
            F.max("depth").alias("depth"),
            exact_sum("cost").alias("cost"),
        )
    )


def compute_monthly_operating_costs(
    assets: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute each bus's monthly distance, net maintenance cost and charged energy, plus cost and energy per km."""

    def select_measure(df: DataFrame, timestamp_col: str, value: Column) -> DataFrame:
        return df.select(
            "assetnum", truncate_to_month(timestamp_col).alias("month"), value
        )

    measures = [
        select_measure(
            get_odometer_readings(assets), "readingdate", col("delta").alias("km")
        ),
        select_measure(
            entries(orders, "cost_lines", "assetnum"),
            "actualdate",
            negate_if_return("linecost").alias("cost"),
        ),
        select_measure(sessions, "start_at", col("kwh")),
    ]
    return (
        union_by_name(measures)
        .filter("month IS NOT NULL")
        .groupBy("assetnum", "month")
        .agg(*(exact_sum(name).alias(name) for name in ("km", "cost", "kwh")))
        .join(get_buses(assets).select("assetnum"), "assetnum")
        .selectExpr(
            "*",
            "IF(km > 0, cost / km, NULL) AS cost_per_km",
            "IF(km > 0, kwh / km, NULL) AS kwh_per_km",
        )
    )


def work_order_tree_costs(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up costs to the root work order, including follow-up orders at any depth.

    Orders in a parent cycle and their descendants have no root and are written to ``cyclic_work_orders``.
    """
    with Warehouse(spark, warehouse_dir, "work_order_tree_costs").load(
        CYCLIC_ORDERS
    ) as table:
        orders = read_table(spark, source_dir, "work_orders")
        edges = orders.select("wonum", "parent")
        roots = find_roots(edges, "wonum", "parent")
        table.replace(roots.filter("root IS NULL").join(edges, "wonum"))
    return roll_up_costs(orders, roots)


def vehicle_cost_per_km(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return maintenance cost and energy per kilometre for each bus and month."""
    assets, orders = (
        read_table(spark, source_dir, name) for name in ("assets", "work_orders")
    )
    return compute_monthly_operating_costs(
        assets, orders, read_bus_sessions(spark, source_dir)
    )
