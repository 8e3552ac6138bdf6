"""Spare parts usage, reservations and inventory snapshots."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, when

from fleetwatt.functions.numbers import exact_difference, exact_sum
from fleetwatt.functions.times import date_key
from fleetwatt.operators.ordering import keep_last
from fleetwatt.operators.reshape import entries
from fleetwatt.operators.skew import salted_join
from fleetwatt.plans.maintenance.work_orders import APPROVED, MATERIAL
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# Source codes for the use type of a returned part and the status of a work order waiting for parts.
RETURN = "DEVOLVER"
WAITING_FOR_MATERIAL = "EMAT"

# Purchase order statuses that count as in transit: approved, and sent to the vendor.
LIVE_PURCHASE = (APPROVED, "ENVIADA")

STOCK_USAGE = TableSpec(
    "stock_usage",
    """wonum bigint, assetnum string, itemnum string, date_key int, is_return boolean, quantity double,
    unitcost double, linecost double""",
    day="date_key",
)
STOCK_RESERVATIONS = TableSpec(
    "stock_reservations",
    "wonum bigint, parent bigint, woclass string, siteid string, itemnum string, itemqty double, requiredate date",
)
INVENTORY_SNAPSHOTS = TableSpec(
    "inventory_snapshots",
    """item bigint, store int, snapshot_key int, balance double, stock_value double, available double,
    in_transit double""",
    day="snapshot_key",
    by_day=True,
)


def negate_if_return(amount_col: str) -> Column:
    """Return the amount column, negated for cost lines that are returns."""
    return when(col("usetype") == RETURN, 0 - col(amount_col)).otherwise(
        col(amount_col)
    )


def get_issued_parts(orders_df: DataFrame) -> DataFrame:
    """Return the material cost lines of all work orders, with amounts negated for returns."""
    material_lines_df = entries(orders_df, "cost_lines", "wonum", "assetnum").filter(
        col("kind") == MATERIAL
    )
    return material_lines_df.withColumns(
        {
            "date_key": date_key("actualdate"),
            "is_return": col("usetype").eqNullSafe(RETURN),
            **{
                name: negate_if_return(name)
                for name in ("quantity", "unitcost", "linecost")
            },
        }
    )


def get_pending_parts(orders_df: DataFrame) -> DataFrame:
    """Return the planned parts of work orders currently waiting for material, latest required date first."""
    waiting_orders_df = orders_df.filter(col("status") == WAITING_FOR_MATERIAL)
    parts_df = entries(
        waiting_orders_df, "planned", "wonum", "parent", "woclass", "siteid"
    )
    # Also sort by order number so that Spark can split a skewed date across several tasks.
    return parts_df.orderBy(desc_nulls_last("requiredate"), "wonum")


def compute_stock_position(
    stock: DataFrame, costs: DataFrame, purchases: DataFrame, open_lines: DataFrame
) -> DataFrame:
    """Compute the balance, value, available quantity and in-transit quantity per item and store.

    Each revision repeats its purchase order's lines, so only the latest revision is used, and only if it is active.
    """
    key_cols = ["item", "store"]
    latest_revisions_df = keep_last(
        purchases.select("purchase", "revision", "status"), ["purchase"], ["revision"]
    )
    active_purchases_df = latest_revisions_df.filter(
        col("status").isin(*LIVE_PURCHASE)
    ).drop("status")
    in_transit_df = (
        salted_join(
            open_lines, active_purchases_df, ["purchase", "revision"], "left_semi"
        )
        .groupBy(*key_cols)
        .agg(
            exact_sum(expr("coalesce(ordered, 0) - coalesce(received, 0)")).alias(
                "in_transit"
            )
        )
    )
    return (
        stock.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            exact_sum("quantity").alias("balance"),
            exact_sum("reserved").alias("reserved"),
        )
        .join(in_transit_df, key_cols, "left")
        .join(costs, [name for name in key_cols if name in costs.columns], "left")
        .withColumn("stock_value", expr("balance * unit_cost"))
        .withColumn("available", exact_difference("balance", "reserved"))
    )


def stock_usage(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the parts issued to work orders."""
    with Warehouse(spark, warehouse_dir).load(STOCK_USAGE) as table:
        table.replace(get_issued_parts(read_table(spark, source_dir, "work_orders")))
    return table.read()


def stock_reservations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the parts planned for work orders that are waiting for material."""
    with Warehouse(spark, warehouse_dir).load(STOCK_RESERVATIONS) as table:
        table.replace(get_pending_parts(read_table(spark, source_dir, "work_orders")))
    return table.read()


def inventory_snapshot(
    spark: SparkSession,
    stock: DataFrame,
    costs: DataFrame,
    purchases: DataFrame,
    open_lines: DataFrame,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write and return a snapshot of the stock position, dated the day before ``as_of``.

    The source keeps no history, so this table is the only historical record. A rerun overwrites only its own snapshot.

    * ``stock``: ``item``, ``store``, ``quantity`` and its ``reserved`` portion, per bin.
    * ``costs``: one ``unit_cost`` per ``item``, or per item and ``store``.
    * ``purchases``: the ``status`` of each ``purchase`` and ``revision``.
    * ``open_lines``: ``purchase``, ``revision``, ``item``, ``store``, ``ordered`` and ``received``.
    """
    snapshot_date = as_of - timedelta(days=1)
    snapshot_key = date_key(lit(snapshot_date))
    with Warehouse(spark, warehouse_dir, "inventory_snapshot").load(
        INVENTORY_SNAPSHOTS
    ) as table:
        position_df = compute_stock_position(stock, costs, purchases, open_lines)
        table.restate(
            position_df.withColumn("snapshot_key", snapshot_key),
            clear=lambda day: day == snapshot_date,
        )
    return table.read().filter(col("snapshot_key") == snapshot_key)
