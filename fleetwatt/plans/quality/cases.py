"""Deduplicate service-quality cases, keeping each at its most advanced review stage.

The authority exports every family of cases at three stages. A draft may be withdrawn, an open case
can be contested, and a final case never changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    date_add,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fleetwatt.functions.rules import decode
from fleetwatt.functions.text import squish
from fleetwatt.operators.conform import column_types, conform_to_schema
from fleetwatt.operators.increments import unseen
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.session import materialize
from fleetwatt.sources.tables import SCHEMAS, read_table
from fleetwatt.warehouse import TableSpec, Warehouse

BREAKDOWNS, INFRACTIONS, ROAD_SAFETY, COMPLIANCE, ONBOARD_SYSTEMS = FAMILIES = (
    "DPV",
    "ICO",
    "ISV",
    "ICS",
    "ITS",
)

# Stage codes used in the exports, most advanced first.
FINAL, OPEN, DRAFT = "final", "open", "draft"
STAGES = {4: FINAL, 1: OPEN, 0: DRAFT}

# Default review duration when the closing date is missing.
REVIEW_DAYS = 5

# On-board measurements keep the authority's abbreviations: 20- and 60-second frames received and
# expected, passenger counts and door events, videos, panic events and cameras, completed maintenance,
# tickets resolved and raised, and four flags indicating which measurements apply to a case.
ONBOARD_MEASURES = (
    "trv",
    "tev",
    "trs",
    "tes",
    "ecp",
    "ep",
    "vr",
    "pe",
    "cc",
    "me",
    "te",
    "ttr",
)
ONBOARD_FLAGS = ("falgie", "falgcpas", "falgbpan", "falgim")

# Family-specific columns, mapping each target column name to its source column in the export.
FAMILY_COLUMNS = {
    BREAKDOWNS: {"note": "descripcion"},
    INFRACTIONS: {"note": "descripcion", "code": "tipo_novedad", "points": "puntos"},
    ROAD_SAFETY: {"severity": "gravedad_evento"},
    COMPLIANCE: {
        "outcome": "cumplimiento",
        "punctuality": "eval_puntualidad",
        "first_dispatch": "despacho_inicial",
        "planned_km": "km_programado",
        "run_km": "km_definitivo",
    },
    ONBOARD_SYSTEMS: {name: name for name in ONBOARD_MEASURES + ONBOARD_FLAGS},
}

CASE_KEY = ["family", "case_id"]
CASE_COLUMNS = """family string, case_id bigint, stage string, source_row bigint, status string, company string,
    occurred_at timestamp_ntz, closes_on date"""
_STORED_COLUMNS = f"""{CASE_COLUMNS}, exported_on date, note string, code string, points int, severity string,
    outcome string, punctuality string, first_dispatch int, planned_km double, run_km double,
    {", ".join(f"{name} int" for name in FAMILY_COLUMNS[ONBOARD_SYSTEMS])}"""
FINAL_CASES = TableSpec("final_cases", _STORED_COLUMNS, day="occurred_at")
OPEN_CASES = TableSpec("open_cases", _STORED_COLUMNS, day="occurred_at")


def conform_exports(exports: DataFrame, *families: str) -> DataFrame:
    """Conform export records to their family's schema, adding any missing columns.

    If ``families`` is given, only their rows and columns are kept. Records without a case ID are dropped.
    """
    records = (
        conform_to_schema(exports, SCHEMAS["quality_cases"])
        .filter("id_caso IS NOT NULL")
        .filter(col("etapa").isin(*STAGES))
    )
    if families:
        records = records.filter(col("familia").isin(*families))
    source_cols = {
        name: source
        for family in families or FAMILIES
        for name, source in FAMILY_COLUMNS[family].items()
    }
    families_by_col = {
        name: [family for family in FAMILIES if name in FAMILY_COLUMNS[family]]
        for name in source_cols
    }
    return records.select(
        col("familia").alias("family"),
        col("id_caso").alias("case_id"),
        decode("etapa", STAGES).alias("stage"),
        col("exportado").alias("exported_on"),
        col("fila").alias("source_row"),
        col("estado").alias("status"),
        squish("empresa").alias("company"),
        col("fecha").alias("occurred_at"),
        coalesce("f_cierre_dp", date_add("f_inicio_dp", REVIEW_DAYS)).alias(
            "closes_on"
        ),
        *(
            when(col("familia").isin(families_by_col[name]), col(source)).alias(name)
            for name, source in source_cols.items()
        ),
    )


def get_current_cases(records: DataFrame) -> DataFrame:
    """Return each case's first record at its most advanced stage, equivalent to applying the exports in order.

    Only the latest draft export per family is used, so withdrawn drafts are dropped. Open infractions
    take their latest status, because it changes as the appeal progresses.
    """
    stage = col("stage")
    latest_draft_dates = (
        records.filter(stage == DRAFT)
        .groupBy("family")
        .agg(F.max("exported_on").alias("newest_draft"))
    )
    is_current = (stage != DRAFT) | expr("exported_on = newest_draft")
    current_records = records.join(
        materialize(latest_draft_dates), "family", "left"
    ).filter(is_current)
    export_order = struct("exported_on", "source_row")
    precedence = struct(array_position(lit(list(STAGES.values())), stage), export_order)
    is_status_update = (
        (col("family") == INFRACTIONS) & (stage == OPEN) & col("status").isNotNull()
    )
    return (
        current_records.groupBy(*CASE_KEY)
        .agg(
            min_by(
                struct(*(name for name in records.columns if name not in CASE_KEY)),
                precedence,
            ).alias("line"),
            max_by("status", when(is_status_update, export_order)).alias(
                "latest_status"
            ),
        )
        .select(*CASE_KEY, "line.*", "latest_status")
        .withColumn(
            "status", coalesce(when(stage == OPEN, col("latest_status")), "status")
        )
        .drop("latest_status")
    )


def read_cases(spark: SparkSession, source_dir: str, *families: str) -> DataFrame:
    """Read the current cases for the given families from the ``quality_cases`` extract."""
    return get_current_cases(
        conform_exports(read_table(spark, source_dir, "quality_cases"), *families)
    )


def merge_exports(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Merge any number of exports into the final and open case tables, and return all stored cases.

    Final cases are appended before they are removed from the open table, so a run interrupted between
    the two writes loses no data, and the next run completes the move.
    """
    with warehouse.load(FINAL_CASES) as final_table:
        records = union_by_name([warehouse.read(OPEN_CASES), conform_exports(exports)])
        cases_to_merge = materialize(
            unseen(get_current_cases(records), final_table.read(), CASE_KEY)
        )
        final_table.append(cases_to_merge.filter(col("stage") == FINAL))
    with warehouse.load(OPEN_CASES) as open_table:
        open_table.replace(cases_to_merge.filter(col("stage") != FINAL))
    return union_by_name([final_table.read(), open_table.read()])


def case_stage_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the draft, open and final exports of all families, so that each case is stored once."""
    warehouse = Warehouse(spark, warehouse_dir, "case_stage_merge")
    with warehouse.logging_failure(FINAL_CASES.name, OPEN_CASES.name):
        exports = read_table(spark, source_dir, "quality_cases")
    return merge_exports(warehouse, exports).select(*column_types(CASE_COLUMNS))
