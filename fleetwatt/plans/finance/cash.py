"""The group's cash budget."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetwatt.functions.numbers import exact_sum, whole_number
from fleetwatt.functions.text import first_digits
from fleetwatt.functions.times import from_date_key
from fleetwatt.plans.finance.ledgers import with_group_company
from fleetwatt.warehouse import TableSpec, Warehouse

CASH_BUDGET = TableSpec(
    "cash_budget",
    "company int, plan string, concept bigint, month date, lines bigint, amount double",
    day="month",
)


def compute_monthly_cash_budget(lines: DataFrame) -> DataFrame:
    """Deduplicate budget lines and aggregate them by company, plan, cash-flow concept and month."""
    return (
        with_group_company(lines)
        .select("company", "plan", "concept", "period", "amount")
        .distinct()
        .groupBy(
            "company",
            "plan",
            whole_number(first_digits("concept")).alias("concept"),
            "period",
        )
        .agg(count("*").alias("lines"), exact_sum("amount").alias("amount"))
        .withColumn("month", from_date_key(col("period") * 100 + 1))
    )


def cash_budget(
    spark: SparkSession, lines: DataFrame, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the consolidated cash budget.

    ``lines`` has columns ``ledger``, ``company``, ``plan``, ``concept`` (a label containing the concept ID),
    ``period`` (``yyyyMM``) and ``amount``.
    """
    with Warehouse(spark, warehouse_dir).load(CASH_BUDGET) as table:
        table.replace(compute_monthly_cash_budget(lines))
    return table.read()
