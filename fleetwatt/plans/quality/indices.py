"""Compute each company's six monthly quality indices from case records."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lower,
    signum,
    try_divide,
    when,
)

from fleetwatt.functions.numbers import exact_sum
from fleetwatt.functions.rules import decode, classify_by_rules, is_true
from fleetwatt.functions.times import truncate_to_month
from fleetwatt.plans.quality.cases import (
    BREAKDOWNS,
    COMPLIANCE,
    INFRACTIONS,
    ONBOARD_FLAGS,
    ONBOARD_MEASURES,
    ONBOARD_SYSTEMS,
    ROAD_SAFETY,
    read_cases,
)

MONTH_KEY = ["month", "company"]
SERVICE_FAMILIES = (COMPLIANCE, BREAKDOWNS, INFRACTIONS, ROAD_SAFETY)

# Days excluded from scoring because of outages in the authority's own systems.
EXCLUDED_DAYS = (date(2024, 1, 9), date(2024, 2, 20))

# Status of a case that the operator successfully contested.
OVERTURNED_STATUS = "Contestado Contundente"

# Outcomes of trips that the authority removed from the plan.
UNPLANNED_OUTCOMES = ("DESCARTADO", "NO APLICA")

# Accident weights as (pattern, weight) pairs, matched against the lowercased severity.
SEVERITY_WEIGHTS = (("con lesionado", 3), ("simple", 1), ("con victima mortal", 18))

# Required monthly maintenance visits for on-board systems, by company.
PLANNED_MAINTENANCE = {"OPA": 193}
DEFAULT_PLANNED_MAINTENANCE = 213

# The four terms of the systems index. Each sums weighted ratios, given as (weight, actual, expected).
SYSTEM_TERMS = (
    ((0.2, "trv", "tev"), (0.3, "trs", "tes")),
    ((0.2, "ecp", "ep"),),
    ((0.03, "me", "planned_maintenance"), (0.07, "te", "ttr")),
    ((0.2, "vr", "expected_videos"),),
)

_ONBOARD_TOTALS = [
    "trv",
    "tev",
    "trs",
    "tes",
    "ecp",
    "ep",
    "vr",
    "me",
    "te",
    "ttr",
    "expected_videos",
]


def filter_valid_days(cases: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Keep cases that occurred on a ``day`` in ``calendar``, or outside :data:`EXCLUDED_DAYS` if it is None."""
    day = col("occurred_at").cast("date")
    if calendar is None:
        return cases.filter(~day.isin(*EXCLUDED_DAYS))
    return cases.join(
        calendar.selectExpr("CAST(day AS date) AS valid_day"),
        day == col("valid_day"),
        "left_semi",
    )


def _filter_scorable_cases(cases: DataFrame) -> DataFrame:
    """Keep cases eligible for scoring and add ``month``. Compliance cases (trips) are kept regardless of status."""
    return (
        cases.dropna(subset=["company", "occurred_at"])
        .filter((col("family") == COMPLIANCE) | (col("status") != OVERTURNED_STATUS))
        .withColumn("month", truncate_to_month("occurred_at"))
    )


def aggregate_service_totals(cases: DataFrame) -> DataFrame:
    """Aggregate trips, kilometres, punctuality, breakdowns, penalty points and accidents by month and company.

    Each family uses separate columns, so a single aggregation covers all four.
    """
    is_planned = (col("family") == COMPLIANCE) & ~is_true(
        col("outcome").isin(*UNPLANNED_OUTCOMES)
    )
    return (
        _filter_scorable_cases(cases.filter(col("family").isin(*SERVICE_FAMILIES)))
        .groupBy(*MONTH_KEY)
        .agg(
            count_if(is_planned).alias("planned_trips"),
            exact_sum(when(is_planned, col("planned_km"))).alias("planned_km"),
            exact_sum("run_km").alias("run_km"),
            expr("count_if(startswith(outcome, 'CUMPLIDO')) AS done_trips"),
            expr(
                "count_if(first_dispatch = 1 AND punctuality = 'Puntual') AS punctual"
            ),
            expr(
                "count_if(first_dispatch = 1 AND punctuality IN ('Puntual', 'No puntual')) AS departures"
            ),
            count_if(col("family") == BREAKDOWNS).alias("breakdowns"),
            expr("coalesce(sum(points), 0) AS points"),
            F.sum(
                classify_by_rules(lower("severity"), SEVERITY_WEIGHTS, default=0)
            ).alias("safety_weight"),
        )
        .filter("planned_trips > 0")
    )


def _ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns. Division by zero returns signed infinity, except that 0 / 0 returns null."""
    signed_infinity = when(col(numerator) != 0, signum(numerator) * float("inf"))
    return coalesce(try_divide(numerator, denominator), signed_infinity)


def aggregate_onboard_totals(cases: DataFrame) -> DataFrame:
    """Sum valid on-board measurements by month and company.

    The first flag set on a case determines its measurement type. Actual values above the expected
    value are treated as counting errors and set to zero. Cases with a nonzero actual value and an
    expected value of zero are dropped, except for frame measurements.
    """
    is_frame, is_count, is_video, is_maintenance = (
        col("subject") == flag for flag in ONBOARD_FLAGS
    )
    maintenance_ratio = when(expr("te = 0 AND ttr = 0"), col("me")).otherwise(
        (col("me") + _ratio("te", "ttr")) / 2
    )
    ratio = (
        when(is_count, _ratio("ecp", "ep"))
        .when(is_video, _ratio("vr", "expected_videos"))
        .when(is_maintenance, maintenance_ratio)
    )
    exceeds_expected = col("ratio") > 1
    overcount_checks = {
        "trv": is_frame & (_ratio("trv", "tev") > 1),
        "trs": is_frame & (_ratio("trs", "tes") > 1),
        "ecp": is_count & exceeds_expected,
        "vr": is_video & exceeds_expected,
        "me": is_maintenance & exceeds_expected,
        "te": is_maintenance & exceeds_expected,
    }
    return (
        _filter_scorable_cases(cases.filter(col("family") == ONBOARD_SYSTEMS))
        .fillna(0, ONBOARD_MEASURES)
        .withColumn(
            "subject", coalesce(*(when(col(flag) == 1, flag) for flag in ONBOARD_FLAGS))
        )
        .withColumn("expected_videos", expr("2L * cc * pe"))
        .withColumn("ratio", ratio)
        .filter(~F.abs("ratio").eqNullSafe(float("inf")))
        .withColumns(
            {
                name: when(condition, 0).otherwise(col(name))
                for name, condition in overcount_checks.items()
            }
        )
        .groupBy(*MONTH_KEY)
        .agg(*(F.sum(name).alias(name) for name in _ONBOARD_TOTALS))
    )


def _systems_index() -> Column:
    """Build the systems index expression. A term contributes only if all its inputs are non-null and nonzero."""
    terms = []
    for components in SYSTEM_TERMS:
        all_nonzero = " AND ".join(
            f"{actual} <> 0 AND {expected} <> 0" for _, actual, expected in components
        )
        weighted_sum = " + ".join(
            f"{weight}D * {actual} / {expected}"
            for weight, actual, expected in components
        )
        terms.append(f"IF({all_nonzero}, {weighted_sum}, 0)")
    return expr(" + ".join(terms))


def compute_monthly_indices(
    service_totals: DataFrame,
    onboard_totals: DataFrame,
    planned_maintenance: Mapping[str, int] = PLANNED_MAINTENANCE,
) -> DataFrame:
    """Compute the six monthly indices. Safety and conduct are per 10,000 km; reliability is km between breakdowns."""
    return (
        service_totals.join(onboard_totals, MONTH_KEY, "left")
        .withColumn(
            "planned_maintenance",
            decode("company", planned_maintenance, DEFAULT_PLANNED_MAINTENANCE),
        )
        .withColumn("systems", _systems_index())
        .withColumn("trip_share", expr("done_trips / planned_trips"))
        .selectExpr(
            *MONTH_KEY,
            "try_divide(safety_weight * 10000, run_km) AS safety",
            "coalesce((trip_share + try_divide(run_km, planned_km)) / 2, trip_share) AS compliance",
            "try_divide(run_km, breakdowns) AS reliability",
            "coalesce(try_divide(punctual, departures), 1) AS punctuality",
            "try_divide(points * 10000, run_km) AS conduct",
            "systems",
        )
    )


def scorecard_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate trips, kilometres, breakdowns, infractions and accidents by company and month."""
    return aggregate_service_totals(
        filter_valid_days(read_cases(spark, source_dir, *SERVICE_FAMILIES))
    )


def onboard_system_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate actual and expected on-board system measurements by company and month."""
    return aggregate_onboard_totals(
        filter_valid_days(read_cases(spark, source_dir, ONBOARD_SYSTEMS))
    )


def quality_indices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the six monthly service-quality indices for each company."""
    return compute_monthly_indices(
        scorecard_inputs(spark, source_dir), onboard_system_inputs(spark, source_dir)
    )
