"""Crew and vehicle schedules, and deviations from planned service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    upper,
    when,
)

from fleetwatt.functions.rules import Rules, classify_by_rules
from fleetwatt.functions.text import first_match, null_if, title_case
from fleetwatt.functions.times import (
    SECONDS_PER_DAY,
    add_seconds_to_date,
    day_first_day,
    iso_day,
    span_seconds,
    timetable_seconds,
)
from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.operators.skew import lookup_join
from fleetwatt.session import materialize
from fleetwatt.sources.responses import (
    MALFORMED,
    parse_json_records,
    read_feed_envelopes,
    read_feed_lists,
    parse_xml_documents,
)
from fleetwatt.warehouse import Table, TableSpec, Warehouse
from fleetwatt.warehouse.rejects import get_rejects_spec

# Planners enter duty names as free text. These patterns map the uppercased names to canonical values.
DUTY_RULES: Rules = (
    ("MANTENI|MTTO", "MANTENIMIENTO"),
    ("ALISTAMI", "ALISTAMIENTO"),
    ("APOYO", "APOYO TECNICO"),
    ("^F[CE]", "SERCON"),
    ("^DISPONIBLE OPE", "DISPONIBLE"),
    ("CAPACI", "CAPACITACION"),
)

# Service states that count as deviations: cancelled, partially completed and added.
DEVIATION_STATES = ("Eliminado", "Ejecutado Parcial", "Adicional")

# Time field suffixes per record kind. A summary has three pieces of work.
PIECE_SUFFIXES = {"Task": ("",), "Block": ("",), "Summary": ("1", "2", "3")}
_TIME_FIELDS = ("StartTime", "EndTime", "Duration")

_SCHEDULE_COLUMNS = """kind string, piece int, site string, day date, service string, driver string,
    start_at timestamp_ntz, end_at timestamp_ntz, seconds bigint, driver_code string"""
SCHEDULE_KINDS = {
    TableSpec("crew_tasks", _SCHEDULE_COLUMNS, day="day", by_day=True): "Task",
    TableSpec("vehicle_blocks", _SCHEDULE_COLUMNS, day="day", by_day=True): "Block",
    TableSpec("driver_summaries", _SCHEDULE_COLUMNS, day="day", by_day=True): "Summary",
}

PLANNED_TASK_COLUMNS = """idPrgTc bigint, fecha string, codigoBus string, tipoTarea string, timeOrigin string,
    timeDestiny string, km double, estadoOperacion string"""
SERVICE_DEVIATIONS = TableSpec(
    "service_deviations",
    """task_id bigint, day date, vehicle string, route string, state string, km double, start_second int,
    end_second int""",
    day="day",
    by_day=True,
)


def _record_type(kind: str) -> str:
    driver_fields = [] if kind == "Block" else ["CodeDriver", "Driver"]
    time_fields = [
        field + suffix for suffix in PIECE_SUFFIXES[kind] for field in _TIME_FIELDS
    ]
    return f"struct<{', '.join(f'{field}: string' for field in ['Date', 'Service', *driver_fields, *time_fields])}>"


def parse_schedule_documents(files: DataFrame) -> DataFrame:
    """Parse the scheduling system's XML responses. ``Body`` holds one array per record kind."""
    body_schema = ", ".join(
        f"{kind}: array<{_record_type(kind)}>" for kind in PIECE_SUFFIXES
    )
    return parse_xml_documents(files, f"Body struct<{body_schema}>")


def extract_work_pieces(
    documents: DataFrame, kind: str, duty_rules: Rules = DUTY_RULES
) -> DataFrame:
    """Explode records of the given ``kind`` into one row per piece of work.

    Times are offsets from midnight and may exceed 24 hours. Zero-duration pieces are placeholders
    and get null start and end timestamps.
    """
    piece_structs = [
        struct(
            lit(piece_number).alias("piece"),
            *(col(field + suffix).alias(field) for field in _TIME_FIELDS),
        )
        for piece_number, suffix in enumerate(PIECE_SUFFIXES[kind], start=1)
    ]
    service = upper(null_if("Service", ""))
    driver, driver_code = (
        lit(None).cast("string") if kind == "Block" else null_if(field, "")
        for field in ("Driver", "CodeDriver")
    )
    work_pieces = entries(
        documents.filter(~col(MALFORMED)), f"Body.{kind}", "site"
    ).select(
        lit(kind).alias("kind"),
        "site",
        day_first_day("Date").alias("day"),
        classify_by_rules(
            service, duty_rules if kind == "Task" else (), default=service
        ).alias("service"),
        title_case(driver).alias("driver"),
        driver_code.alias("driver_code"),
        inline(array(piece_structs)),
    )
    is_not_placeholder = expr("seconds IS DISTINCT FROM 0")
    return (
        work_pieces.filter("day IS NOT NULL")
        .withColumn("seconds", span_seconds("Duration"))
        .withColumn(
            "start_at",
            when(
                is_not_placeholder,
                add_seconds_to_date("day", span_seconds("StartTime")),
            ),
        )
        .withColumn(
            "end_at",
            when(
                is_not_placeholder, add_seconds_to_date("day", span_seconds("EndTime"))
            ),
        )
        .drop(*_TIME_FIELDS)
    )


def extract_service_deviations(files: DataFrame) -> DataFrame:
    """Extract cancelled, partially completed and added services, with times wrapped at midnight."""
    tasks = parse_json_records(files, PLANNED_TASK_COLUMNS).filter(
        col("estadoOperacion").isin(*DEVIATION_STATES)
    )
    return tasks.select(
        col("idPrgTc").alias("task_id"),
        iso_day("fecha").alias("day"),
        col("codigoBus").alias("vehicle"),
        coalesce(first_match("tipoTarea", "[A-Z]{2}[0-9]{3}"), "tipoTarea").alias(
            "route"
        ),
        col("estadoOperacion").alias("state"),
        (col("km") / 100).alias("km"),
        (timetable_seconds("timeOrigin") % SECONDS_PER_DAY).alias("start_second"),
        (timetable_seconds("timeDestiny") % SECONDS_PER_DAY).alias("end_second"),
    ).filter("day IS NOT NULL")


def schedule_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new days of crew tasks, vehicle blocks and driver summaries, and return the union of the three tables.

    Malformed responses are skipped entirely and recorded in ``schedule_rejected_files``. Standalone response
    files are read record by record, so they have no size limit.
    """
    warehouse = Warehouse(spark, warehouse_dir, "schedule_load")
    with warehouse.logging_failure(*(spec.name for spec in SCHEDULE_KINDS)):
        parsed_fragments = materialize(
            parse_schedule_documents(
                read_feed_envelopes(spark, source_dir, "schedule", [*PIECE_SUFFIXES])
            )
        )
    malformed_files = (
        parsed_fragments.filter(MALFORMED)
        .select("file_path", lit(MALFORMED).alias("reason"))
        .distinct()
    )
    valid_documents = lookup_join(
        parsed_fragments, malformed_files, ["file_path"], "left_anti"
    )

    def append_work_pieces(table: Table) -> None:
        table.append_new_days(
            extract_work_pieces(valid_documents, SCHEDULE_KINDS[table.spec])
        )

    warehouse.load_all(
        dict.fromkeys(SCHEDULE_KINDS, append_work_pieces)
        | {get_rejects_spec("schedule"): lambda table: table.replace(malformed_files)}
    )
    return union_by_name(map(warehouse.read, SCHEDULE_KINDS)).drop("driver_code")


def service_deviations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append cancelled, partially completed and added services for days not yet loaded."""
    with Warehouse(spark, warehouse_dir).load(SERVICE_DEVIATIONS) as table:
        table.append_new_days(
            extract_service_deviations(
                read_feed_lists(spark, source_dir, "planned_tasks").files
            )
        )
    return table.read()
