"""Build the transit authority's review history for each case from bulk exports of all case records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    max_by,
    struct,
    when,
)

from fleetwatt.functions.rules import decode
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.scan import OrderedScan, differs_from, previous_row
from fleetwatt.plans.quality.cases import FINAL, OPEN, STAGES
from fleetwatt.sources.byte_ranges import require_valid_file
from fleetwatt.sources.delimited import Dialect, has_columns
from fleetwatt.sources.files import read_delimited
from fleetwatt.warehouse import TableSpec, Warehouse

_LINE_COLUMNS = """fila bigint, familia string, etapa int, exportado date, id_caso bigint, estado string,
    descripcion string"""
_CASE = ["familia", "id_caso"]
_ORDER = ["exportado", "fila"]

CASE_REVIEW_HISTORY = TableSpec(
    "case_review_history",
    """family string, case_id bigint, row_count bigint, first_seen_on date, opened_on date, finalised_on date,
    review_days int, status_changes bigint, status string, note string, note_chars bigint""",
    day="first_seen_on",
)


def build_review_history(records: DataFrame) -> DataFrame:
    """Return each case's first-seen, opened and finalised dates, status change count, and latest status and note."""
    cases = records.filter("id_caso IS NOT NULL").select(
        *_CASE, *_ORDER, "etapa", "estado", "descripcion"
    )
    stage = decode("etapa", STAGES)
    status_changed = isnotnull("before") & differs_from("before", "estado")
    return (
        OrderedScan.over(cases, _CASE, _ORDER)
        .running({"before": previous_row("estado")})
        .rows()
        .groupBy(col("familia").alias("family"), col("id_caso").alias("case_id"))
        .agg(
            count("*").alias("row_count"),
            F.min("exportado").alias("first_seen_on"),
            F.min(when(stage == OPEN, col("exportado"))).alias("opened_on"),
            F.min(when(stage == FINAL, col("exportado"))).alias("finalised_on"),
            count_if(status_changed).alias("status_changes"),
            max_by(
                expr("struct(estado AS status, descripcion AS note)"), struct(*_ORDER)
            ).alias("last"),
            F.sum(coalesce(length("descripcion"), lit(0))).alias("note_chars"),
        )
        .selectExpr(
            "* EXCEPT (last)",
            "last.*",
            "datediff(finalised_on, first_seen_on) AS review_days",
        )
    )


def case_review_history(
    spark: SparkSession,
    final_export: str,
    pending_export: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild the case review history table from two bulk CSV exports of any size.

    ``final_export`` is UTF-8 and ``pending_export`` (draft and open records) is UTF-16LE. Both are
    semicolon-delimited, have a header and may contain multiline notes. A file without the expected
    header, such as an error page, fails the load and leaves the existing table unchanged.
    """

    def read_export(path: str, encoding: str) -> DataFrame:
        require_valid_file(
            spark,
            path,
            partial(has_columns, Dialect(";", encoding), _CASE + _ORDER),
            "not a case export",
        )
        return read_delimited(spark, [path], _LINE_COLUMNS, ";", encoding)

    with Warehouse(spark, warehouse_dir).load(CASE_REVIEW_HISTORY) as table:
        table.replace(
            build_review_history(
                union_by_name(
                    [
                        read_export(final_export, "UTF-8"),
                        read_export(pending_export, "UTF-16LE"),
                    ]
                )
            )
        )
    return table.read()
