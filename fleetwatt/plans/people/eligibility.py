"""Audit bus driver eligibility against personnel records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fleetwatt.functions.numbers import whole_number
from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.operators.subqueries import exists_period, not_in
from fleetwatt.session import materialize, run_concurrently
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

DRIVER_ELIGIBILITY = TableSpec(
    "driver_eligibility_audit",
    "driver string, company string, day date, finding string, arrivals bigint",
    day="day",
)


def aggregate_driving_days(activity: DataFrame) -> DataFrame:
    """Count stop arrivals per driver, company and day, excluding unparseable driver numbers."""
    valid_activity = activity.filter(whole_number("conductor").isNotNull())
    arrivals = valid_activity.selectExpr(
        "conductor AS driver", "fragmento AS company", "fecha AS day"
    )
    return arrivals.groupBy(*arrivals.columns).agg(count("*").alias("arrivals"))


def audit_driver_eligibility(
    driving_days: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per driving day and ``finding``. Materialize ``driving_days`` first, as it is read several times.

    The "not on staff" check reports nothing for a company if any of its employees has a null driver number,
    since that employee could be any driver. Contracts, licences and absences are matched regardless of
    company, and a contract or licence without an end date never expires.
    """

    def explode_records(array_col: str, *required_cols: str) -> DataFrame:
        records = entries(employees, array_col, col("cod_inte").alias("driver"))
        return records.dropna(subset=list(required_cols)) if required_cols else records

    staff = explode_records("contracts").withColumnRenamed("cod_empr", "company")
    filter_by_period = partial(exists_period, driving_days, by=["driver"], day="day")
    contracts = explode_records("contracts", "fec_cont")
    absences = explode_records("absences", "fec_desd", "fec_hast")
    checks = {
        "not on staff": partial(not_in, driving_days, staff, "driver", by=["company"]),
        "no contract": partial(
            filter_by_period, contracts, first="fec_cont", last="fec_venc", negate=True
        ),
        "no licence": partial(
            filter_by_period, explode_records("licences"), last="fec_venc", negate=True
        ),
        "absent": partial(
            filter_by_period, absences, first="fec_desd", last="fec_hast"
        ),
    }
    check_futures = zip(
        checks,
        run_concurrently(driving_days.sparkSession, *checks.values()),
        strict=True,
    )
    return union_by_name(
        future.result().withColumn("finding", lit(finding))
        for finding, future in check_futures
    )


def driver_eligibility_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the audit of days driven while not on staff, without a contract or licence, or while absent."""
    with Warehouse(spark, warehouse_dir).load(DRIVER_ELIGIBILITY) as table:
        driving_days = materialize(
            aggregate_driving_days(read_table(spark, source_dir, "bus_activity"))
        )
        table.replace(
            audit_driver_eligibility(
                driving_days, read_table(spark, source_dir, "employees")
            )
        )
    return table.read()
