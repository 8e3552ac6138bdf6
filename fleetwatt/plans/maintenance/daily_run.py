"""The daily maintenance extract."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetwatt.functions.times import date_key
from fleetwatt.plans.maintenance.assets import (
    MAINTENANCE_FORECAST,
    METER_READINGS,
    forecast_maintenance,
    extract_meter_readings,
)
from fleetwatt.plans.maintenance.stock import (
    STOCK_RESERVATIONS,
    STOCK_USAGE,
    get_pending_parts,
    get_issued_parts,
)
from fleetwatt.plans.maintenance.work_orders import (
    WORK_ORDER_COSTS,
    WORK_ORDER_FACTS,
    cost_lines,
    build_order_facts,
)
from fleetwatt.plans.monitoring.control import record_last_run
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse


def maintenance_daily_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    extra_loads: Mapping[TableSpec, Callable[[], DataFrame]] | None = None,
) -> DataFrame:
    """Reload the six maintenance tables and any ``extra_loads``, and return the status of each load.

    A failed load leaves its table unchanged and does not stop the other loads.
    """
    read_orders, read_assets = (
        partial(read_table, spark, source_dir, name)
        for name in ("work_orders", "assets")
    )
    loads = {
        **(extra_loads or {}),
        WORK_ORDER_FACTS: lambda: build_order_facts(read_orders()),
        WORK_ORDER_COSTS: lambda: cost_lines(read_orders()),
        STOCK_USAGE: lambda: get_issued_parts(read_orders()),
        STOCK_RESERVATIONS: lambda: get_pending_parts(read_orders()),
        METER_READINGS.spec: lambda: extract_meter_readings(read_assets(), as_of),
        MAINTENANCE_FORECAST: lambda: forecast_maintenance(read_assets(), as_of),
    }
    warehouse = Warehouse(spark, warehouse_dir, "maintenance_daily_run")
    warehouse.replace_all(loads, raise_failures=False)
    record_last_run(warehouse)
    return warehouse.this_run().select(
        col("table_name").alias("load_name"),
        col("error").isNotNull().alias("failed"),
        "row_count",
        date_key("max_day").alias("max_date_key"),
        "error",
    )
