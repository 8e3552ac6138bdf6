"""Read and summarize downloaded case exports, named ``<family>_<stage>_<yyyyMMdd>.csv``."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    expr,
    size,
    split,
    substring,
)

from fleetwatt.functions.times import compact_day
from fleetwatt.operators.conform import column_types, filled_columns
from fleetwatt.plans.quality.cases import FAMILIES, STAGES
from fleetwatt.session import materialize
from fleetwatt.sources.files import (
    file_name,
    find_latest_files,
    list_files,
    read_delimited,
)
from fleetwatt.sources.tables import SCHEMAS, literal_table
from fleetwatt.warehouse import TableSpec, Warehouse

EXPORT_NAME = r"(.+)_(-?\d+)_\d{8}\.csv"
EXPECTED_EXPORTS = [(family, stage) for family in FAMILIES for stage in STAGES]

_LINE_COLUMNS = SCHEMAS["quality_cases"]
_SUMMARY_COLUMNS = """family string, stage int, exported_on date, row_count bigint, cases bigint,
    filled_columns string, is_current boolean"""
EXPORT_PROBLEMS = TableSpec(
    "case_export_problems", "family string, stage int, problem string, exported_on date"
)


def list_export_files(spark: SparkSession, exports_dir: str) -> list[str]:
    """List the files in ``exports_dir`` that match the export naming pattern."""
    return [
        path
        for path in list_files(spark, exports_dir, ".csv")
        if re.fullmatch(EXPORT_NAME, file_name(path))
    ]


def read_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read export files using the ``quality_cases`` schema.

    Null family, stage and export date values are filled from the file name.
    """
    name_parts = split("file_name", "_")
    file_name_defaults = {
        "familia": array_join(F.slice(name_parts, 1, size(name_parts) - 2), "_"),
        "etapa": element_at(name_parts, -2).try_cast("int"),
        "exportado": compact_day(substring("file_name", -len("yyyyMMdd.csv"), 8)),
    }
    return (
        read_delimited(spark, paths, _LINE_COLUMNS, separator=";")
        .withColumns(
            {
                column: coalesce(column, default)
                for column, default in file_name_defaults.items()
            }
        )
        .select(*column_types(_LINE_COLUMNS))
    )


def read_latest_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Read the latest export for each family and stage. Older files are not opened."""
    latest_files = find_latest_files(list_export_files(spark, exports_dir), EXPORT_NAME)
    return read_exports(
        spark, [path for paths in latest_files.values() for path in paths]
    )


def summarize_exports(records: DataFrame) -> DataFrame:
    """Return each export's row count, case count and populated columns, and whether it has the latest export date."""
    export_stats = records.groupBy("familia", "etapa", "exportado").agg(
        count("*"), count_distinct("id_caso"), array_join(filled_columns(records), ",")
    )
    is_current = col("exportado") == records.agg(F.max("exportado")).scalar()
    return export_stats.select("*", is_current).toDF(*column_types(_SUMMARY_COLUMNS))


def find_missing_or_stale_exports(summary: DataFrame) -> DataFrame:
    """Return the expected exports that are missing or older than the latest export date."""
    expected = literal_table(
        summary.sparkSession, "family string, stage int", EXPECTED_EXPORTS
    )
    return (
        expected.join(summary, ["family", "stage"], "left")
        .filter("is_current IS NOT TRUE")
        .withColumn("problem", expr("IF(exported_on IS NULL, 'missing', 'stale')"))
    )


def latest_case_exports(
    spark: SparkSession, exports_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest export for each family and stage, and return a summary per export.

    Each family's records are written to ``latest_export_<family>``, omitting entirely empty
    columns. Missing and stale exports are recorded in ``case_export_problems``.
    """
    warehouse = Warehouse(spark, warehouse_dir, "latest_case_exports")
    with warehouse.logging_failure(EXPORT_PROBLEMS.name):
        records = materialize(read_latest_exports(spark, exports_dir))
        summary_rows = summarize_exports(records).collect()
    summary = literal_table(spark, _SUMMARY_COLUMNS, summary_rows)
    table_builders = {EXPORT_PROBLEMS: lambda: find_missing_or_stale_exports(summary)}
    for family in {row.family for row in summary_rows} & set(FAMILIES):
        populated = {
            name
            for row in summary_rows
            if row.family == family
            for name in row.filled_columns.split(",")
        }
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in column_types(_LINE_COLUMNS).items()
            if name in populated
        )
        spec = TableSpec(f"latest_export_{family.lower()}", schema, day="exportado")
        table_builders[spec] = lambda family=family: records.filter(
            col("familia") == family
        )
    warehouse.replace_all(table_builders)
    return summary
