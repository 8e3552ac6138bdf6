"""Convert quality indices into scores, a weighted total and a grade.

The authority periodically revises thresholds, weights and grade bands, so all three are effective-dated
tables with ``valid_from`` and ``valid_to``, where null means unbounded. The values below are the defaults.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    expr,
    least,
    lit,
    struct,
    when,
)

from fleetwatt.operators.temporal import effective_date_join
from fleetwatt.plans.quality.cases import FINAL_CASES, OPEN_CASES, merge_exports
from fleetwatt.plans.quality.indices import (
    MONTH_KEY,
    compute_monthly_indices,
    filter_valid_days,
    aggregate_onboard_totals,
    aggregate_service_totals,
)
from fleetwatt.sources.tables import literal_table, read_table
from fleetwatt.warehouse import TableSpec, Warehouse

INDICATORS = (
    "safety",
    "compliance",
    "punctuality",
    "reliability",
    "conduct",
    "systems",
    "survey",
)

# An index scores ``top`` at ``standard`` or better, decreases linearly to ``bottom`` at ``critical``
# and scores 0 if worse. ``passes_at_critical`` makes the critical bound inclusive. ``if_unknown`` is
# the score for a null index, such as reliability in a month without breakdowns.
THRESHOLD_COLUMNS = """indicator string, standard double, critical double, top double, bottom double,
    passes_at_critical boolean, if_unknown double, valid_from date, valid_to date"""
THRESHOLDS = [
    ("safety", 0.63, 0.85, 100, 60, False, 0, None, None),
    ("compliance", 0.98, 0.95, 100, 60, True, 0, None, None),
    ("punctuality", 0.9, 0.75, 100, 60, True, 0, None, None),
    ("reliability", 10000, 7000, 100, 60, True, 100, None, None),
    ("conduct", 11, 30, 100, 60, True, 0, None, None),
    ("systems", 0.95, 0.85, 100, 60, True, 0, None, None),
    ("survey", 0.86, 0.8, 5, 1, True, 0, None, None),
]

# Weights for each validity period, in INDICATORS order. The survey score is added as a bonus.
WEIGHT_COLUMNS = "indicator string, weight double, valid_from date, valid_to date"
WEIGHT_PERIODS = {
    (date(2022, 4, 1), date(2023, 9, 30)): (
        0.1579,
        0.3158,
        0.1579,
        0.1579,
        0.2105,
        0,
        1,
    ),
    (date(2023, 10, 1), date(2024, 2, 29)): (0.15, 0.3, 0.15, 0.15, 0.2, 0.05, 1),
    (date(2024, 3, 1), date(2025, 9, 30)): (
        0.1765,
        0.3529,
        0,
        0.1765,
        0.2353,
        0.0588,
        1,
    ),
    (date(2025, 10, 1), date(2026, 12, 31)): (0.15, 0.3, 0.15, 0.15, 0.2, 0.05, 1),
}
WEIGHTS = [
    (indicator, weight, *period)
    for period, weights in WEIGHT_PERIODS.items()
    for indicator, weight in zip(INDICATORS, weights, strict=True)
]

# Total score range for each grade. A total on a boundary gets the better grade.
GRADE_COLUMNS = (
    "lowest double, highest double, grade string, valid_from date, valid_to date"
)
GRADES = [
    (0, 60, "E", None, None),
    (60, 70, "D", None, None),
    (70, 80, "C", None, None),
    (80, 90, "B", None, None),
    (90, 120, "A", None, None),
]

# Passenger satisfaction rate for each surveyed month.
SURVEY_COLUMNS = "month date, survey double"
SURVEYS = [(date(2023, 12, 1), 0.83)]

SCORE_COLUMNS = (
    f"{', '.join(f'{name} double' for name in INDICATORS)}, total double, grade string"
)
SERVICE_SCORECARD = TableSpec(
    "service_scorecard", f"month date, company string, {SCORE_COLUMNS}", day="month"
)
SCORECARD_THRESHOLDS = TableSpec(
    "scorecard_thresholds",
    """month date, company string, indicator string, value double, standard double, critical double,
    weight double, score double""",
    day="month",
)


def _score() -> Column:
    # Round to 12 decimal places so floating-point error cannot shift an index that is exactly on a threshold.
    normalized = expr("round((value - critical) / (standard - critical), 12)")
    is_passing = (normalized > 0) | ((normalized == 0) & col("passes_at_critical"))
    interpolated = col("bottom") + (col("top") - col("bottom")) * least(
        normalized, lit(1.0)
    )
    return (
        when(col("value").isNull(), col("if_unknown"))
        .when(is_passing, interpolated)
        .when(~is_passing, 0.0)
    )


def score_indices(
    indices: DataFrame, surveys: DataFrame, thresholds: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return one row per month, company and indicator, with its score and the effective thresholds and weight.

    Survey results are averaged by month, and also by company if ``surveys`` has that column.
    """
    join_keys = [name for name in MONTH_KEY if name in surveys.columns]
    survey_means = surveys.groupBy(*join_keys).agg(
        avg(col("survey").cast("double")).alias("survey")
    )
    unpivoted = indices.join(survey_means, join_keys, "left").unpivot(
        MONTH_KEY, list(INDICATORS), "indicator", "value"
    )
    for lookup in (thresholds, weights):
        unpivoted = effective_date_join(unpivoted, lookup, ["indicator"], "month")
    return unpivoted.withColumn("score", _score())


def grade_months(scores: DataFrame, grades: DataFrame) -> DataFrame:
    """Pivot scores by indicator and add the total and grade. Both are null if a weight or threshold is missing."""
    score_columns = (
        F.max(when(col("indicator") == name, col("score"))).alias(name)
        for name in INDICATORS
    )
    total = expr(
        "IF(count(score * weight) = count(*), round(sum(score * weight), 9), NULL) AS total"
    )
    matching_bands = expr(
        """filter(grades, g -> total BETWEEN g.lowest AND g.highest
            AND month BETWEEN coalesce(g.valid_from, month) AND coalesce(g.valid_to, month))"""
    )
    grade_bands = grades.agg(
        collect_list(struct("lowest", "highest", "grade", "valid_from", "valid_to"))
    )
    return (
        scores.groupBy(*MONTH_KEY)
        .agg(*score_columns, total)
        .withColumn("grades", grade_bands.scalar())
        .withColumn("grade", array_max(matching_bands)["grade"])
        .drop("grades")
    )


class ScoringCriteria(NamedTuple):
    """Reference tables for monthly scoring. Fields left as None use the module defaults."""

    thresholds: DataFrame | None = None
    weights: DataFrame | None = None
    grades: DataFrame | None = None
    surveys: DataFrame | None = None


def grade_cases(
    warehouse: Warehouse, cases: DataFrame, criteria: ScoringCriteria
) -> DataFrame:
    """Compute monthly scores, totals and grades from cases, writing score details to ``scorecard_thresholds``."""

    def get_or_default(
        df: DataFrame | None, schema: str, default_rows: list
    ) -> DataFrame:
        return (
            literal_table(warehouse.spark, schema, default_rows) if df is None else df
        )

    with warehouse.load(SCORECARD_THRESHOLDS) as scores_table:
        scores_table.replace(
            score_indices(
                compute_monthly_indices(
                    aggregate_service_totals(cases), aggregate_onboard_totals(cases)
                ),
                get_or_default(criteria.surveys, SURVEY_COLUMNS, SURVEYS),
                get_or_default(criteria.thresholds, THRESHOLD_COLUMNS, THRESHOLDS),
                get_or_default(criteria.weights, WEIGHT_COLUMNS, WEIGHTS),
            )
        )
    return grade_months(
        scores_table.read(), get_or_default(criteria.grades, GRADE_COLUMNS, GRADES)
    )


def service_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    thresholds: DataFrame | None = None,
    weights: DataFrame | None = None,
    grades: DataFrame | None = None,
    surveys: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Merge the case exports and rebuild every company's monthly scores, total and grade.

    ``calendar`` lists each ``day`` to score. The index value, thresholds and weight for each score
    are written to ``scorecard_thresholds``.
    """
    warehouse = Warehouse(spark, warehouse_dir, "service_scorecard")
    with warehouse.logging_failure(FINAL_CASES.name, OPEN_CASES.name):
        exports = read_table(spark, source_dir, "quality_cases")
    cases = filter_valid_days(merge_exports(warehouse, exports), calendar)
    with warehouse.load(SERVICE_SCORECARD) as table:
        table.replace(
            grade_cases(
                warehouse, cases, ScoringCriteria(thresholds, weights, grades, surveys)
            )
        )
    return table.read()
