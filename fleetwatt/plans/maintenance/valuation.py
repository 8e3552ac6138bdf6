"""Stock ledger of each item's receipts and issues in chronological order, with a configurable valuation rule."""

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fleetwatt.functions.numbers import exact_difference
from fleetwatt.operators.apply import stream_groups
from fleetwatt.operators.conform import column_types
from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.plans.maintenance.procurement import RECEIPT, RETURN
from fleetwatt.session import register_pickle_by_value
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

register_pickle_by_value(__name__)

_MOVEMENT_COLUMNS = (
    "moved_at timestamp_ntz, source string, document bigint, change double"
)
_LEDGER_COLUMNS = (
    f"seq bigint, {_MOVEMENT_COLUMNS}, balance double, average_cost double"
)
STOCK_LEDGER = TableSpec(
    "stock_ledger", f"item string, {_LEDGER_COLUMNS}", day="moved_at"
)


class Movement(NamedTuple):
    """A change in an item's stock. ``change`` is a decimal so that a zero balance has no floating-point error."""

    moved_at: datetime
    source: str
    document: int
    change: Decimal
    price: float | None


class Position(NamedTuple):
    """An item's running stock position. ``memory`` holds any extra state the valuation rule needs, such as lots."""

    balance: Decimal = Decimal(0)
    average_cost: float | None = None
    memory: object = None


ValuationRule = Callable[[Position, Movement], Position]


def moving_average(position: Position, movement: Movement) -> Position:
    """Apply a movement using the moving weighted average cost.

    Only priced receipts change the cost. With no stock on hand or no prior cost, the receipt's price becomes the cost.
    """
    balance = position.balance + movement.change
    cost = position.average_cost
    if movement.change <= 0 or movement.price is None:
        return Position(balance, cost)
    if cost is None or position.balance <= 0:
        return Position(balance, movement.price)
    stock_value = (
        float(position.balance) * cost + float(movement.change) * movement.price
    )
    return Position(balance, stock_value / float(balance))


def build_stock_movements(
    order_lines_df: DataFrame, work_orders_df: DataFrame
) -> DataFrame:
    """Return ``item`` and the :class:`Movement` fields for vendor receipts, workshop issues and returns of either.

    Duplicate movements within a purchase order line are dropped. Workshop lines are not deduplicated and have no price.
    """
    purchases_df = (
        entries(order_lines_df, "receipts", "polineid", "itemnum", "unitcost")
        .filter(col("issuetype").isin(RECEIPT, RETURN))
        .distinct()
        .withColumn(
            "change", exact_difference("quantity", coalesce("rejectqty", lit(0.0)))
        )
        .selectExpr(
            "*", "'purchase' AS source", "polineid AS document", "unitcost AS price"
        )
    )
    usage_df = (
        entries(work_orders_df, "cost_lines", "wonum")
        .filter("kind = 'MATERIAL'")
        .selectExpr(
            "*",
            "'workshop' AS source",
            "wonum AS document",
            f"IF(usetype = '{RETURN}', quantity, 0 - quantity) AS change",
        )
    )
    movements_df = union_by_name([purchases_df, usage_df]).withColumnsRenamed(
        {"itemnum": "item", "actualdate": "moved_at"}
    )
    return movements_df.select("item", *Movement._fields).dropna(
        subset=["item", "moved_at", "change"]
    )


def read_stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``purchase_order_lines`` and ``work_orders`` extracts and apply :func:`build_stock_movements`."""
    return build_stock_movements(
        *(
            read_table(spark, source_dir, name)
            for name in ("purchase_order_lines", "work_orders")
        )
    )


def value_stock(
    movements_df: DataFrame, rule: ValuationRule = moving_average
) -> DataFrame:
    """Apply ``rule`` to each item's movements in time order, adding a sequence number, running balance and cost.

    A worker holds only one batch and one position in memory, so an item may have any number of movements.
    """
    order_cols = list(column_types(_MOVEMENT_COLUMNS))

    def process_batch(
        state: tuple[int, Position] | None, batch: pa.RecordBatch
    ) -> tuple[tuple[int, Position], dict]:
        offset, position = state or (0, Position())
        balances, costs = [], []
        for moved_at, source, document, change, price in zip(
            *batch.to_pydict().values(), strict=True
        ):
            position = rule(
                position,
                Movement(moved_at, source, document, Decimal(repr(change)), price),
            )
            balances.append(float(position.balance))
            costs.append(position.average_cost)
        ledger_cols = {
            "seq": range(offset + 1, offset + len(batch) + 1),
            "balance": balances,
            "average_cost": costs,
        }
        return (offset + len(batch), position), ledger_cols | {
            name: batch[name] for name in order_cols
        }

    return stream_groups(
        movements_df.select("item", *Movement._fields),
        ["item"],
        order_cols,
        process_batch,
        _LEDGER_COLUMNS,
    )


def stock_ledger(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rule: ValuationRule = moving_average,
) -> DataFrame:
    """Rebuild each item's ledger of receipts and issues with running balance and cost (moving average by default)."""
    with Warehouse(spark, warehouse_dir).load(STOCK_LEDGER) as table:
        table.replace(value_stock(read_stock_movements(spark, source_dir), rule))
    return table.read()
