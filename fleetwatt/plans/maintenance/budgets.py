"""Budget versus actuals for fleet distance and maintenance cost."""

import string
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    translate,
    trim,
)

from fleetwatt.functions.numbers import exact_difference, exact_sum
from fleetwatt.functions.text import null_if
from fleetwatt.functions.times import day_first_day, truncate_to_month
from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.plans.fleet import get_buses, get_odometer_readings
from fleetwatt.plans.maintenance.stock import negate_if_return
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

DISTANCE_SHEET = "distancia"

_KEY = ["month", "company", "bus_class"]
_LINE_COLUMNS = "day date, month date, company string, bus_class string, depot string, inserted_at timestamp_ntz"

DISTANCE_BUDGET = TableSpec(
    "fleet_distance_budget",
    f"{_LINE_COLUMNS}, budget_buses int, budget_km bigint",
    day="day",
)
COST_BUDGET = TableSpec(
    "fleet_cost_budget",
    f"{_LINE_COLUMNS}, heading string, budget_cost bigint",
    day="day",
)
BUDGET_VARIANCE = TableSpec(
    "fleet_budget_variance",
    """month date, company string, bus_class string, buses bigint, km double, cost double, budget_buses bigint,
    budget_km bigint, budget_cost bigint, km_variance double, cost_variance double, cost_per_km double,
    budget_cost_per_km double""",
    day="month",
)


def _normalize_label(col_name: str) -> Column:
    """Trim and ASCII-uppercase a label so the budget sheets match the asset register. Blanks become null."""
    return null_if(
        translate(trim(col_name), string.ascii_lowercase, string.ascii_uppercase), ""
    )


def parse_budget_lines(budget: DataFrame, as_of: date) -> DataFrame:
    """Parse distance and cost budget lines and add ``inserted_at``. Drop lines without a parsable month."""
    return (
        budget.withColumn("day", day_first_day("mes", short_day=True))
        .filter("day IS NOT NULL")
        .withColumnsRenamed({"hoja": "sheet", "patio": "depot", "rubro": "heading"})
        .withColumnsRenamed(
            {
                "ctdad_bus": "budget_buses",
                "kilometros": "budget_km",
                "presupuesto": "budget_cost",
            }
        )
        .withColumns(
            {
                "month": truncate_to_month("day"),
                "company": _normalize_label("empresa"),
                "bus_class": _normalize_label("tipologia"),
            }
        )
        .withColumn("inserted_at", lit(as_of).cast("timestamp_ntz"))
    )


def compute_monthly_actuals(assets: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute distance and net cost per bus and month, with company, class and whether the odometer was read."""
    distances = get_odometer_readings(assets).selectExpr(
        "assetnum", "readingdate AS at", "delta AS km", "true AS was_read"
    )
    costs = entries(orders, "cost_lines", "assetnum").select(
        "assetnum",
        col("actualdate").alias("at"),
        negate_if_return("linecost").alias("cost"),
    )
    buses = get_buses(assets).select(
        "assetnum",
        _normalize_label("siteid").alias("company"),
        _normalize_label("bus_class").alias("bus_class"),
    )
    return (
        union_by_name([distances, costs.filter("at IS NOT NULL")])
        .groupBy("assetnum", truncate_to_month("at").alias("month"))
        .agg(
            exact_sum("km").alias("km"),
            exact_sum("cost").alias("cost"),
            bool_or("was_read").alias("was_read"),
        )
        .join(buses, "assetnum")
    )


def compute_budget_variance(
    actuals: DataFrame, distance_budget: DataFrame, cost_budget: DataFrame
) -> DataFrame:
    """Compare actuals with both budgets. Use a union instead of a join so null companies and classes match."""
    totals = (
        union_by_name([actuals, distance_budget, cost_budget])
        .groupBy(*_KEY)
        .agg(
            count_if("was_read").alias("buses"),
            *(exact_sum(name).alias(name) for name in ("km", "cost")),
            *(
                F.sum(name).alias(name)
                for name in ("budget_buses", "budget_km", "budget_cost")
            ),
        )
    )
    return totals.withColumns(
        {
            "km_variance": exact_difference("km", "budget_km"),
            "cost_variance": exact_difference("cost", "budget_cost"),
            "cost_per_km": expr("IF(km > 0, cost / km, NULL)"),
            "budget_cost_per_km": expr(
                "IF(budget_km > 0, budget_cost / budget_km, NULL)"
            ),
        }
    )


def fleet_budget_variance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Reload both budgets and compare them with monthly distance and cost per company and bus class.

    Values entered on the wrong budget sheet are routed to the correct budget table.
    """
    warehouse = Warehouse(spark, warehouse_dir, "fleet_budget_variance")
    with warehouse.logging_failure(DISTANCE_BUDGET.name, COST_BUDGET.name):
        budget_lines = parse_budget_lines(
            read_table(spark, source_dir, "fleet_budget"), as_of
        )
    is_distance = col("sheet") == DISTANCE_SHEET
    warehouse.replace_all(
        {
            DISTANCE_BUDGET: lambda: budget_lines.filter(
                is_distance | coalesce("budget_buses", "budget_km").isNotNull()
            ),
            COST_BUDGET: lambda: budget_lines.filter(
                ~is_distance | col("budget_cost").isNotNull()
            ),
        }
    )
    with warehouse.load(BUDGET_VARIANCE) as table:
        actuals = compute_monthly_actuals(
            *(read_table(spark, source_dir, name) for name in ("assets", "work_orders"))
        )
        table.replace(
            compute_budget_variance(
                actuals, warehouse.read(DISTANCE_BUDGET), warehouse.read(COST_BUDGET)
            )
        )
    return table.read()
