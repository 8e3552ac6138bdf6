"""Overtime payments and vacation liability."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, when

from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.plans.people.workforce import PROJECT_COST_CENTRES
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# Payroll concepts for overtime and for unpaid days. Unpaid days do not accrue vacation.
OVERTIME_CONCEPTS = (121, 122, 123, 124, 125, 126, 127, 141, 184)
UNPAID_CONCEPTS = (492, 519, 522)

# Apprentices do not accrue vacation. Other employees accrue one day per 24 days, based on a 360-day year.
APPRENTICE_PREFIX = "APRENDIZ"
DAILY_VACATION_ACCRUAL = 360 / 365 / 24

OVERTIME_LINES = TableSpec(
    "overtime_lines",
    "cod_empl bigint, company string, concept int, paid_on date, worked_on date, hours double, amount double",
    day="paid_on",
)
VACATION_LIABILITY = TableSpec(
    "vacation_liability",
    "cod_empl bigint, company string, hired_on date, unpaid_days bigint, taken_days bigint, days_owed double",
    day="hired_on",
)


def extract_overtime_lines(employees: DataFrame) -> DataFrame:
    """Extract overtime lines from the payroll. Overtime is paid in the month after it was worked."""
    overtime = entries(employees, "payroll", "cod_empl").filter(
        col("cod_conc").isin(*OVERTIME_CONCEPTS)
    )
    return overtime.selectExpr(
        "cod_empl",
        "cod_empr AS company",
        "cod_conc AS concept",
        "fec_acum AS paid_on",
        "add_months(fec_acum, -1) AS worked_on",
        "can_acum AS hours",
        "val_acum AS amount",
    )


def compute_vacation_liability(employees: DataFrame, as_of: date) -> DataFrame:
    """Compute accrued, unused vacation days per active employment.

    Unpaid days are counted from the employee's first contract with the company, and days taken or paid out
    from their first active contract. Employments without a hire date are included with null ``days_owed``.
    """
    key_cols = ["cod_empl", "cod_empr"]
    contracts = entries(employees, "contracts", "cod_empl").dropna(subset="cod_empr")
    is_active = col("ind_acti") == "A"
    start_dates = contracts.groupBy(*key_cols).agg(
        F.min("fec_cont").alias("first_hired"),
        F.min(when(is_active, col("fec_cont"))).alias("active_since"),
    )
    unpaid_absences = entries(employees, "absences", "cod_empl").filter(
        col("cod_conc").isin(*UNPAID_CONCEPTS)
    )
    vacations_taken = entries(employees, "vacations", "cod_empl").filter(
        "tip_liqu = 'N'"
    )
    days_off = (
        union_by_name([unpaid_absences, vacations_taken])
        .join(start_dates, key_cols)
        .groupBy(*key_cols)
        .agg(
            expr("sum(can_ause) FILTER (WHERE fec_desd >= first_hired) AS unpaid_days"),
            expr(
                "sum(bigint(dia_tomt) + dia_tomd) FILTER (WHERE fec_cau1 >= active_since) AS taken_days"
            ),
        )
    )
    accrues_vacation = (
        is_active
        & ~col("nom_carg").startswith(APPRENTICE_PREFIX)
        & ~col("cod_ccos").isin(*PROJECT_COST_CENTRES)
    )
    paid_days = datediff(lit(as_of), "fec_cont") - col("unpaid_days")
    return (
        contracts.filter(accrues_vacation)
        .select(*key_cols, "fec_cont")
        .distinct()
        .join(days_off, key_cols, "left")
        .fillna(0, ["unpaid_days", "taken_days"])
        .withColumn(
            "days_owed",
            F.round(paid_days * DAILY_VACATION_ACCRUAL - col("taken_days"), 2),
        )
        .withColumnsRenamed({"cod_empr": "company", "fec_cont": "hired_on"})
    )


def overtime_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the overtime lines, each attributed to the month before its payment."""
    with Warehouse(spark, warehouse_dir).load(OVERTIME_LINES) as table:
        table.replace(
            extract_overtime_lines(read_table(spark, source_dir, "employees"))
        )
    return table.read()


def vacation_liability(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reload the vacation days owed to each active employee."""
    with Warehouse(spark, warehouse_dir).load(VACATION_LIABILITY) as table:
        table.replace(
            compute_vacation_liability(
                read_table(spark, source_dir, "employees"), as_of
            )
        )
    return table.read()
