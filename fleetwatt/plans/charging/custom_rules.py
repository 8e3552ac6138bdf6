"""Charger statistics computed by plain pandas functions.

Analysts often write a rule in Python long before it is ported to SQL. This job runs one function of
each kind that :mod:`fleetwatt.operators.apply` supports, and callers can replace any of them with
their own.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetwatt.operators.apply import (
    map_groups,
    map_rows,
    map_to_columns,
    reduce_groups,
)
from fleetwatt.plans.charging.errors import parse_errors
from fleetwatt.plans.charging.sessions import parse_sessions
from fleetwatt.session import materialize, register_pickle_by_value
from fleetwatt.sources.tables import read_table

register_pickle_by_value(__name__)

# Hours of the day with peak grid demand.
PEAK_HOURS = (18, 19, 20)


def mean_power(kwh: pd.Series, seconds: pd.Series) -> pd.Series:
    """Return each session's average power in kW (scalar function)."""
    return kwh * 3600 / seconds


def split_by_peak(kwh: pd.Series, start_hour: pd.Series) -> pd.DataFrame:
    """Classify each session's energy as peak or off-peak by its start hour (multi-column function)."""
    peak_kwh = kwh.where(start_hour.isin(PEAK_HOURS), 0)
    return pd.DataFrame(
        {"peak_kwh": peak_kwh, "off_peak_kwh": kwh - peak_kwh}, dtype="float64"
    )


def total_usage(rows: pd.DataFrame) -> dict:
    """Aggregate a group's usage. Input and output share a schema, so it handles partial and final aggregation."""
    totals = {
        name: rows[name].sum() for name in ("sessions", "peak_kwh", "off_peak_kwh")
    }
    return totals | {"top_kw": rows["top_kw"].max()}


def error_streaks(days: pd.DataFrame) -> pd.DataFrame:
    """Return the length of each streak of consecutive error days for a charger (grouped map function)."""
    sorted_days = days["day_number"].sort_values()
    streak_id = (sorted_days.diff() != 1).cumsum()
    return sorted_days.groupby(streak_id).size().to_frame("days")


def build_charger_profiles(
    transactions: DataFrame,
    errors: DataFrame,
    power_func: Callable = mean_power,
    split_func: Callable = split_by_peak,
    usage_func: Callable = total_usage,
    streaks_func: Callable = error_streaks,
) -> DataFrame:
    """Compute each charger's session count, peak and off-peak energy, maximum power and error streaks."""
    sessions = parse_sessions(transactions).where(
        "charger IS NOT NULL AND seconds > 0 AND kwh IS NOT NULL"
    )
    sessions = sessions.selectExpr(
        "charger",
        "CAST(kwh AS double) AS kwh",
        "seconds",
        "hour(start_at) AS start_hour",
        "1L AS sessions",
    )
    sessions = map_rows(sessions, power_func, ["kwh", "seconds"], "top_kw double")
    sessions = map_to_columns(
        sessions,
        split_func,
        ["kwh", "start_hour"],
        "peak_kwh double, off_peak_kwh double",
    )
    totals = reduce_groups(
        sessions.drop("kwh", "seconds", "start_hour"),
        ["charger"],
        summarize=usage_func,
        combine=usage_func,
        outputs="sessions bigint, peak_kwh double, off_peak_kwh double, top_kw double",
    )
    # Deduplicate to one row per charger and day, so groups stay small even for a flapping charger.
    error_days = (
        parse_errors(errors)
        .selectExpr("charger", "unix_date(day) AS day_number")
        .dropna()
        .distinct()
    )
    streak_stats = (
        map_groups(materialize(error_days), ["charger"], streaks_func, "days bigint")
        .groupBy("charger")
        .agg(
            count("*").alias("error_streaks"),
            F.max("days").alias("longest_streak_days"),
        )
    )
    return totals.join(streak_stats, "charger", "full")


def caller_function_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every charger using scalar, multi-column, aggregate and grouped map pandas functions."""
    transactions, errors = (
        read_table(spark, source_dir, name)
        for name in ("charge_transactions", "charger_errors")
    )
    return build_charger_profiles(transactions, errors)
