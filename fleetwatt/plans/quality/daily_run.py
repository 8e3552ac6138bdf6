"""Daily service-quality job that merges downloaded exports and computes grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fleetwatt.functions.times import truncate_to_month
from fleetwatt.plans.quality.cases import FINAL_CASES, OPEN_CASES, STAGES, merge_exports
from fleetwatt.plans.quality.exports import list_export_files, read_exports
from fleetwatt.plans.quality.indices import MONTH_KEY, filter_valid_days
from fleetwatt.plans.quality.scorecard import (
    SCORE_COLUMNS,
    ScoringCriteria,
    grade_cases,
)
from fleetwatt.sources.files import get_relative_names, find_unloaded_files
from fleetwatt.warehouse import TableSpec, Warehouse

MERGED_EXPORTS = TableSpec("case_export_files", "name string")
QUALITY_RESULTS = TableSpec(
    "quality_results",
    f"month date, company string, final_cases bigint, open_cases bigint, draft_cases bigint, {SCORE_COLUMNS}",
    day="month",
)


def with_case_counts(grades: DataFrame, cases: DataFrame) -> DataFrame:
    """Add monthly case counts per stage, which indicate how much each grade may still change."""
    counts = cases.groupBy(
        truncate_to_month("occurred_at").alias("month"), "company"
    ).agg(
        *(
            count_if(col("stage") == stage).alias(f"{stage}_cases")
            for stage in STAGES.values()
        )
    )
    return grades.join(counts, MONTH_KEY)


def quality_daily_run(
    spark: SparkSession,
    exports_dir: str,
    warehouse_dir: str | None = None,
    *,
    calendar: DataFrame | None = None,
    surveys: DataFrame | None = None,
) -> DataFrame:
    """Merge the new CSV exports into the case tables, and rebuild each company's monthly grade and case counts.

    ``calendar`` lists each ``day`` to score; cases on other days are stored but excluded from the results.
    ``surveys`` holds the ``survey`` result per ``month`` and ``company``. If omitted, the defaults of
    ``service_scorecard`` apply. Exports are marked as processed after they are merged, and the merge
    is idempotent, so the job can safely be interrupted at any point.
    """
    warehouse = Warehouse(spark, warehouse_dir, "quality_daily_run")
    with warehouse.logging_failure(FINAL_CASES.name, OPEN_CASES.name):
        merged_exports_table = warehouse.table(MERGED_EXPORTS)
        new_paths = find_unloaded_files(
            exports_dir,
            list_export_files(spark, exports_dir),
            merged_exports_table.read(),
        )
        exports = read_exports(spark, new_paths)
    cases = filter_valid_days(merge_exports(warehouse, exports), calendar)
    merged_exports_table.append(
        get_relative_names(spark, exports_dir, new_paths).coalesce(1)
    )
    with warehouse.load(QUALITY_RESULTS) as table:
        table.replace(
            with_case_counts(
                grade_cases(warehouse, cases, ScoringCriteria(surveys=surveys)), cases
            )
        )
    return table.read()
