"""Fact and cost tables for work orders and their activities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, when

from fleetwatt.functions.text import null_if, squish
from fleetwatt.functions.times import date_key
from fleetwatt.operators.hierarchy import inherit_from_parent
from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import Table, TableSpec, Warehouse

# ``woclass`` values for a work order and its child activities, and the status code of an approved order.
ORDER = "ORDENTRABAJO"
ACTIVITY = "ACTIVIDAD"
APPROVED = "APROB"

SERVICE, MATERIAL, LABOR = LINE_KINDS = ("SERVICE", "MATERIAL", "LABOR")
OTHER_LINES = "OTHER"

WORK_ORDER_FACTS = TableSpec(
    "work_order_facts",
    """wonum bigint, parent bigint, woclass string, date_key int, work_type string, system_class string,
    odometer double, odometer_at timestamp_ntz, description string""",
    day="date_key",
)
WORK_ORDER_COSTS = TableSpec(
    "work_order_costs",
    """wonum bigint, woclass string, worktype string, system_class string, kind string, linecost double,
    date_key int, root_order bigint, approved_on date""",
    day="date_key",
)
COST_TABLES = {
    TableSpec(f"{kind.lower()}_costs", WORK_ORDER_COSTS.columns, day="date_key"): kind
    for kind in (*LINE_KINDS, OTHER_LINES)
}


def build_order_facts(orders_df: DataFrame) -> DataFrame:
    """Build one fact row per work order or activity.

    Technicians enter type, class and odometer only on the parent order, so activities inherit them.
    An order's odometer of 0 means that no reading was taken, and is not inherited.
    """
    parents_df = orders_df.filter(col("woclass") == ORDER).select(
        "wonum",
        "worktype",
        "descriptionclass",
        null_if("lectodom", 0).alias("lectodom"),
        "fechalectodom",
    )
    return inherit_from_parent(
        orders_df, parents_df, when(col("woclass") == ACTIVITY, col("parent")), "wonum"
    ).select(
        "wonum",
        "parent",
        "woclass",
        date_key("reportdate").alias("date_key"),
        col("worktype").alias("work_type"),
        col("descriptionclass").alias("system_class"),
        col("lectodom").alias("odometer"),
        col("fechalectodom").alias("odometer_at"),
        squish("description").alias("description"),
    )


def cost_lines(orders_df: DataFrame) -> DataFrame:
    """Return one row per cost line with the attributes of its work order or activity.

    Service lines also include the root order and its first approval date.
    """
    approval_dates = F.filter("history", lambda change: change["status"] == APPROVED)[
        "changedate"
    ]
    with_approval_df = orders_df.withColumn(
        "approved_on", array_min(approval_dates).cast("date")
    )
    is_order = col("woclass") == ORDER
    is_service = col("kind") == SERVICE
    # The inherited class and the approval date both come from the parent, so a single join is enough.
    parents_df = with_approval_df.select(
        col("wonum").alias("parent"),
        when(is_order, col("descriptionclass")).alias("parent_class"),
        col("approved_on").alias("parent_approved_on"),
    )
    inherited_class = when(col("woclass") == ACTIVITY, col("parent_class"))
    enriched_df = salted_join(
        with_approval_df, parents_df, ["parent"], "left"
    ).withColumns(
        {
            "system_class": coalesce(inherited_class, "descriptionclass"),
            "root_order": when(is_order, col("wonum")).otherwise(col("parent")),
            "approved_on": when(is_order, col("approved_on")).otherwise(
                col("parent_approved_on")
            ),
        }
    )
    lines_df = entries(
        enriched_df,
        "cost_lines",
        "wonum",
        "woclass",
        "worktype",
        "system_class",
        "root_order",
        "approved_on",
    )
    service_cols = {
        name: when(is_service, col(name)) for name in ("root_order", "approved_on")
    }
    return lines_df.withColumns({"date_key": date_key("actualdate"), **service_cols})


def work_order_facts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the work orders, with activities inheriting type, class and odometer from their parent order."""
    with Warehouse(spark, warehouse_dir).load(WORK_ORDER_FACTS) as table:
        table.replace(build_order_facts(read_table(spark, source_dir, "work_orders")))
    return table.read()


def work_order_costs(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the service, material and labor cost tables, and return the union of all cost tables.

    Lines of any other kind are written to ``other_costs``, so that no cost is dropped.
    """
    warehouse = Warehouse(spark, warehouse_dir, "work_order_costs")
    with warehouse.logging_failure(*(spec.name for spec in COST_TABLES)):
        lines_df = materialize(cost_lines(read_table(spark, source_dir, "work_orders")))
    cost_category = when(col("kind").isin(*LINE_KINDS), col("kind")).otherwise(
        OTHER_LINES
    )

    def reload_table(table: Table) -> None:
        table.replace(lines_df.filter(cost_category == COST_TABLES[table.spec]))

    warehouse.load_all(dict.fromkeys(COST_TABLES, reload_table))
    return union_by_name(map(warehouse.read, COST_TABLES))
