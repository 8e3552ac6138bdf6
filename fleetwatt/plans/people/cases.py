"""Disciplinary cases and workplace accidents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, trim

from fleetwatt.functions.numbers import whole_number
from fleetwatt.functions.rules import yes_no
from fleetwatt.functions.text import squish, strip_accents, title_case
from fleetwatt.functions.times import (
    day_first_day,
    iso_day,
    iso_time,
    from_excel_serial_date,
)
from fleetwatt.operators.ordering import keep_first
from fleetwatt.plans.workbook_loads import WorkbookFeed, load_workbooks
from fleetwatt.sources.responses import parse_json_records, read_feed_lists
from fleetwatt.sources.workbooks import get_cell
from fleetwatt.warehouse import Table, TableSpec, Warehouse

# Schema of live cases. Archived cases lack the last two fields, which are read as null.
CASE_RECORD_COLUMNS = """idPdMaestro bigint, identificacion string, fechaApertura string, fechaCierre string,
    estado string, gestion string, asistencia string, fechaCitacion string"""

ACCIDENT_FEED = WorkbookFeed("work_accidents", "Reporte", header_row=3)

DISCIPLINARY_CASES = TableSpec(
    "disciplinary_cases",
    """origin string, case_id bigint, person bigint, opened_on date, closed_on date, summoned_at timestamp_ntz,
    status string, outcome string, attended boolean""",
    day="opened_on",
)
WORK_ACCIDENTS = TableSpec(
    "work_accidents",
    "report string, company string, person string, occurred_on date, injury string, file_path string",
    day="occurred_on",
)


def parse_case_records(files: DataFrame) -> DataFrame:
    """Parse live and archived cases into a common schema, with ``origin`` identifying the source."""
    return parse_json_records(files, CASE_RECORD_COLUMNS).select(
        col("site").alias("origin"),
        col("idPdMaestro").alias("case_id"),
        whole_number("identificacion").alias("person"),
        iso_day("fechaApertura").alias("opened_on"),
        iso_day("fechaCierre").alias("closed_on"),
        iso_time("fechaCitacion").alias("summoned_at"),
        strip_accents(squish("estado")).alias("status"),
        strip_accents(squish("gestion")).alias("outcome"),
        yes_no("asistencia").alias("attended"),
    )


def first_reports(rows: DataFrame) -> DataFrame:
    """Deduplicate accident reports, keeping the first occurrence. Each workbook repeats all earlier reports."""
    reports = rows.withColumn("date", get_cell("Fecha Accidente")).select(
        "fetched_at",
        "file_path",
        "row",
        get_cell("No. Reporte")["text"].alias("report"),
        get_cell("Empresa")["text"].alias("company"),
        get_cell("Cédula")["text"].alias("person"),
        coalesce(
            day_first_day("date.text"), from_excel_serial_date("date.number")
        ).alias("occurred_on"),
        strip_accents(title_case(trim(get_cell("Tipo de Lesión")["text"]))).alias(
            "injury"
        ),
    )
    return keep_first(
        reports.filter("report IS NOT NULL"),
        ["report"],
        ["fetched_at", "file_path", "row"],
    )


def disciplinary_cases(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the disciplinary cases from the live system and its archive."""
    with Warehouse(spark, warehouse_dir).load(DISCIPLINARY_CASES) as table:
        table.replace(
            parse_case_records(read_feed_lists(spark, source_dir, "disciplinary").files)
        )
    return table.read()


def work_accidents_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append workplace accident reports whose report number is not already in the table."""
    warehouse = Warehouse(spark, warehouse_dir, "work_accidents_load")
    append_new_reports = partial(Table.append_new_keys, keys=["report"])
    return load_workbooks(
        warehouse,
        source_dir,
        ACCIDENT_FEED,
        WORK_ACCIDENTS,
        first_reports,
        append_new_reports,
    )
