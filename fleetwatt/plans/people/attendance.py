"""Scheduled working hours and employee absences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lit,
    map_from_entries,
    struct,
    trim,
    try_element_at,
    when,
)

from fleetwatt.functions.times import SECONDS_PER_DAY, truncate_to_month
from fleetwatt.operators.reshape import entries
from fleetwatt.operators.temporal import explode_date_range, interval_join
from fleetwatt.plans.extracts.plain import LOAD_SPECS
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

HOURS_PER_DAY = 8

# The cost centre for bus drivers, and the payroll concept that does not count as an absence.
DRIVER_COST_CENTRE = 2001
NON_ABSENCE_CONCEPT = 522

ATTENDANCE_LEDGER = TableSpec(
    "attendance_ledger",
    "cod_empl bigint, day date, company string, scheduled_hours int, absent_hours int, concept int",
    day="day",
)
ABSENCE_HISTORY = TableSpec(
    "absence_history",
    """cod_empl bigint, company string, concept int, starts_on date, ends_on date, days int, hours bigint,
    diagnosis string""",
    day="starts_on",
)


def build_driver_contract_spans(employees: DataFrame, as_of: date) -> DataFrame:
    """Build non-overlapping date ranges from each employee's driver contracts.

    Renewals repeat the original hire date, so each span after the first starts the day after the
    previous one ends. Open-ended contracts run through ``as_of``.
    """
    end_date_window = Window.partitionBy("cod_empl").orderBy(
        asc_nulls_last("fec_venc"), "place"
    )
    return (
        entries(employees, "contracts", "cod_empl", position="place")
        .filter((col("cod_ccos") == DRIVER_COST_CENTRE) & col("fec_cont").isNotNull())
        .withColumn("last_day", coalesce("fec_venc", lit(as_of)))
        .withColumn(
            "first_day", coalesce(lag("last_day").over(end_date_window) + 1, "fec_cont")
        )
        .filter("first_day <= last_day")
        .selectExpr("cod_empl", "cod_empr AS company", "first_day", "last_day")
    )


def explode_absence_days(employees: DataFrame, spans: DataFrame) -> DataFrame:
    """Explode absences fully contained in one span into days, keeping the lowest ``concept`` per employee and day."""
    absences = entries(employees, "absences", "cod_empl").withColumnRenamed(
        "cod_empr", "company"
    )
    matched_absences = interval_join(
        absences.filter(~col("cod_conc").eqNullSafe(NON_ABSENCE_CONCEPT)),
        spans,
        ["cod_empl", "company"],
        "fec_desd",
        "first_day",
        "last_day",
        slot_seconds=180 * SECONDS_PER_DAY,
    )
    absence_days = explode_date_range(
        matched_absences.filter("fec_hast <= last_day"), "fec_desd", "fec_hast"
    )
    return absence_days.groupBy("cod_empl", "day").agg(
        F.min("cod_conc").alias("concept")
    )


def build_daily_attendance(employees: DataFrame, as_of: date) -> DataFrame:
    """Return one row per bus driver and day of employment, with scheduled and absent hours.

    Absences are joined at the monthly grain, at most 31 per row, before months are exploded into days.
    This avoids shuffling the daily ledger, which is by far the largest dataset here.
    """
    spans = build_driver_contract_spans(employees, as_of)
    monthly_absences = (
        explode_absence_days(employees, spans)
        .groupBy("cod_empl", truncate_to_month("day").alias("month"))
        .agg(map_from_entries(collect_list(struct("day", "concept"))).alias("absent"))
    )
    return (
        spans.selectExpr(
            "*",
            "explode(sequence(trunc(first_day, 'month'), last_day, INTERVAL '1' MONTH)) AS month",
        )
        .join(monthly_absences, ["cod_empl", "month"], "left")
        .withColumn(
            "day",
            expr(
                "explode(sequence(greatest(first_day, month), least(last_day, last_day(month))))"
            ),
        )
        .select(
            "cod_empl",
            "day",
            "company",
            lit(HOURS_PER_DAY).alias("scheduled_hours"),
            when(expr("map_contains_key(absent, day)"), HOURS_PER_DAY)
            .otherwise(0)
            .alias("absent_hours"),
            try_element_at("absent", "day").alias("concept"),
        )
    )


def join_absence_diagnoses(employees: DataFrame) -> DataFrame:
    """Left-join distinct absences to medical leaves with the same concept and dates, one row per diagnosis."""
    join_keys = ["cod_empl", "cod_empr", "cod_conc", "fec_desd", "fec_hast"]
    absences = entries(employees, "absences", "cod_empl").distinct()
    leaves = (
        entries(employees, "leaves", "cod_empl")
        .select(*join_keys, trim("cod_diar").alias("diagnosis"))
        .distinct()
    )
    return absences.join(leaves, join_keys, "left").selectExpr(
        "cod_empl",
        "cod_empr AS company",
        "cod_conc AS concept",
        "fec_desd AS starts_on",
        "fec_hast AS ends_on",
        "can_ause AS days",
        f"can_ause * {HOURS_PER_DAY}L AS hours",
        "diagnosis",
    )


def attendance_ledger(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the bus drivers' daily scheduled and absent hours, used to calculate absence rates."""
    with Warehouse(spark, warehouse_dir).load(ATTENDANCE_LEDGER) as table:
        table.replace(
            build_daily_attendance(read_table(spark, source_dir, "employees"), as_of)
        )
    return table.read()


def absence_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload all absences with their diagnoses, and export the diagnosed ones for occupational health.

    The export includes diagnosis names if the ``diagnosis_codes`` table has been loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load(ABSENCE_HISTORY) as table:
        table.replace(
            join_absence_diagnoses(read_table(spark, source_dir, "employees"))
        )
        diagnosis_names = warehouse.read(LOAD_SPECS["diagnosis_codes"].spec).selectExpr(
            "diagnosis", "name AS diagnosis_name"
        )
        medical_absences = table.read().filter("diagnosis IS NOT NULL")
        warehouse.export_csv(
            "medical_absences",
            medical_absences.join(diagnosis_names, "diagnosis", "left"),
        )
    return table.read()
