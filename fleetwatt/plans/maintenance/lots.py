"""FIFO lot allocation, used to cost work at purchase prices and identify slow-moving stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, expr, isnull, lit, when

from fleetwatt.operators.allocation import allocate_fifo
from fleetwatt.plans.maintenance.valuation import Movement, read_stock_movements
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.warehouse import TableSpec, Warehouse

USED = "used"
IN_STOCK = "in stock"
TAKEN_EARLY = "taken before its receipt"
UNCOVERED = "never received"

STOCK_LOT_USAGE = TableSpec(
    "stock_lot_usage",
    """item string, state string, received_at timestamp_ntz, receipt_source string, receipt_document bigint,
    issued_at timestamp_ntz, issue_source string, issue_document bigint, quantity double, value double,
    days_held int""",
    day="issued_at",
)


def allocate_lots_fifo(movements: DataFrame, as_of: date) -> DataFrame:
    """Allocate stock issues to lots in FIFO order, with one row per allocation or unallocated remainder.

    Every inbound movement is a lot, so a part returned by the workshop becomes a new lot with no price.
    ``days_held`` is measured from receipt to issue, or to ``as_of`` for stock still on hand.
    Issues not covered by recorded receipts indicate opening stock or receipts that were posted late.
    """
    state = (
        when(isnull("demand"), IN_STOCK)
        .when(isnull("supply"), UNCOVERED)
        .when(expr("demand.moved_at < supply.moved_at"), TAKEN_EARLY)
        .otherwise(USED)
    )
    receipt_date, issue_date = (
        col(f"{side}.moved_at").cast("date") for side in ("supply", "demand")
    )
    allocations = allocate_fifo(movements, ["item"], Movement._fields, "change")
    classified = allocations.withColumns(
        {
            "state": state,
            "days_held": datediff(coalesce(issue_date, lit(as_of)), receipt_date),
        }
    )
    return classified.selectExpr(
        "item",
        "state",
        "supply.moved_at AS received_at",
        "supply.source AS receipt_source",
        "supply.document AS receipt_document",
        "demand.moved_at AS issued_at",
        "demand.source AS issue_source",
        "demand.document AS issue_document",
        "quantity",
        "quantity * supply.price AS value",
        "days_held",
    )


def stock_lot_usage(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the FIFO allocation of stock issues to receipts, including the age of the remaining stock."""
    with Warehouse(spark, warehouse_dir).load(STOCK_LOT_USAGE) as table:
        table.replace(
            allocate_lots_fifo(read_stock_movements(spark, source_dir), as_of)
        )
    return table.read()
