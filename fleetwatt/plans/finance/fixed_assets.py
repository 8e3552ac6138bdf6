"""Fixed assets and their depreciation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fleetwatt.functions.numbers import exact_sum, whole_number
from fleetwatt.functions.text import first_digits
from fleetwatt.operators.conform import cast_to_schema
from fleetwatt.plans.finance.ledgers import with_group_company
from fleetwatt.warehouse import TableSpec, Warehouse

# Asset numbers are unique only within a ledger.
ASSET_KEY = ["ledger", "asset"]

FIXED_ASSETS = TableSpec(
    "fixed_assets",
    "ledger int, asset bigint, company int, owner_id bigint, cost double",
)
ASSET_MOVEMENTS = TableSpec(
    "fixed_asset_movements",
    "ledger int, asset bigint, day date, amount double",
    day="day",
)


def consolidate_registers(registers: DataFrame) -> DataFrame:
    """Map assets to group-wide company IDs and extract ``owner_id`` from the ``owner`` string."""
    return with_group_company(registers).withColumn(
        "owner_id", whole_number(first_digits("owner"))
    )


def compute_depreciation_by_asset(assets: DataFrame, movements: DataFrame) -> DataFrame:
    """Return every asset with its movement count and total depreciation."""
    totals = movements.groupBy(*ASSET_KEY).agg(
        count("*").alias("movements"), exact_sum("amount").alias("depreciation")
    )
    return assets.join(totals, ASSET_KEY, "left").fillna(
        0, ["movements", "depreciation"]
    )


def fixed_asset_consolidation(
    spark: SparkSession,
    registers: DataFrame,
    movements: DataFrame,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild the group's asset register and deduplicated movements, and return total depreciation per asset.

    ``registers`` has columns ``ledger``, ``asset``, ``company``, ``owner`` and ``cost``; ``movements`` has
    ``ledger``, ``asset``, ``day`` and ``amount``.
    """
    warehouse = Warehouse(spark, warehouse_dir, "fixed_asset_consolidation")
    warehouse.replace_all(
        {
            FIXED_ASSETS: lambda: consolidate_registers(registers),
            ASSET_MOVEMENTS: lambda: cast_to_schema(
                movements, ASSET_MOVEMENTS.columns
            ).distinct(),
        }
    )
    return compute_depreciation_by_asset(
        warehouse.read(FIXED_ASSETS), warehouse.read(ASSET_MOVEMENTS)
    )
