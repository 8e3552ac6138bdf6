"""Monthly headcount, turnover and absence metrics for bus drivers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from fleetwatt.functions.times import truncate_to_month
from fleetwatt.plans.people.attendance import build_daily_attendance
from fleetwatt.plans.people.workforce import (
    WORKFORCE_PROFILE,
    age_range,
    compute_demographics,
)
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

ABSENCE_RATES = TableSpec(
    "workforce_absence_rates",
    """month date, company string, age_range string, drivers bigint, absent_drivers bigint, joiners bigint,
    leavers bigint, scheduled_hours bigint, absent_hours bigint, absence_rate double""",
    day="month",
)


def compute_monthly_rates(
    attendance: DataFrame, employees: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate daily attendance by month, company and age range.

    Employees count as joiners on their first attendance date and as leavers on their last, if it is before
    ``as_of``. Contract renewals and company transfers therefore do not count as turnover.
    """
    hour_totals = [
        F.sum(col_name).alias(col_name)
        for col_name in ("scheduled_hours", "absent_hours")
    ]
    employee_window = Window.partitionBy("cod_empl")
    return (
        attendance.groupBy(
            "cod_empl", truncate_to_month("day").alias("month"), "company"
        )
        .agg(
            *hour_totals,
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumns(
            {
                "joined_on": F.min("first_day").over(employee_window),
                "left_on": F.max("last_day").over(employee_window),
            }
        )
        .join(
            employees.select(
                "cod_empl", age_range("fec_naci", as_of).alias("age_range")
            ),
            "cod_empl",
        )
        .groupBy("month", "company", "age_range")
        .agg(
            count("*").alias("drivers"),
            count_if(col("absent_hours") > 0).alias("absent_drivers"),
            count_if(expr("first_day = joined_on")).alias("joiners"),
            count_if(expr("last_day = left_on") & (col("left_on") < as_of)).alias(
                "leavers"
            ),
            *hour_totals,
        )
        .withColumn("absence_rate", expr("absent_hours / scheduled_hours"))
    )


def workforce_absence_rates(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild monthly driver headcount, joiners, leavers and absence rate per company and age range.

    The workforce profile is rebuilt in the same run to keep age ranges consistent across both tables.
    """
    warehouse = Warehouse(spark, warehouse_dir, "workforce_absence_rates")
    with warehouse.logging_failure(ABSENCE_RATES.name, WORKFORCE_PROFILE.name):
        employees = read_table(spark, source_dir, "employees")
    warehouse.replace_all(
        {
            ABSENCE_RATES: lambda: compute_monthly_rates(
                build_daily_attendance(employees, as_of), employees, as_of
            ),
            WORKFORCE_PROFILE: lambda: compute_demographics(employees, as_of),
        }
    )
    return warehouse.read(ABSENCE_RATES)
