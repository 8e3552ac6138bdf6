"""Expected load counts and load freshness checks."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    dayofmonth,
    explode,
    expr,
    lag,
    lit,
    weekday,
    when,
)

from fleetwatt.functions.numbers import number_list
from fleetwatt.operators.skew import salted_join
from fleetwatt.operators.temporal import date_range
from fleetwatt.warehouse import TableSpec, Warehouse

EXPECTED_LOADS = TableSpec("expected_loads", "day date, tables_due bigint", day="day")

# Sentinel schedule keys for the ``occasion`` column. Keys 1 to 31 are days of the month.
_EVERY_DAY = 0
_MONDAYS = -1


def is_business_day(day: Column, holidays: Collection[date]) -> Column:
    """Check whether ``day`` falls on Monday to Friday and is not a holiday."""
    return (weekday(day) < 5) & ~day.isin(list(holidays))


def _with_run_history(runs: DataFrame, processes: DataFrame) -> DataFrame:
    """Add each run's schedule, ``day`` and ``previous_day``, the date of its table's last strictly earlier run.

    The window sorts only one row per table and day, regardless of how often a process retries.
    """
    key_cols = ["process", "table_id"]
    runs = runs.withColumn("day", col("ran_at").cast("date"))
    daily_runs = (
        runs.groupBy(*key_cols, "day")
        .agg(F.min("ran_at").alias("first_at"))
        .withColumn(
            "day_before", lag("day").over(Window.partitionBy(*key_cols).orderBy("day"))
        )
        .join(processes, "process", "left")
    )
    previous_day = expr("IF(ran_at > first_at, day, day_before)")
    return salted_join(runs, daily_runs, [*key_cols, "day"], "left").withColumn(
        "previous_day", previous_day
    )


def load_freshness(
    runs: DataFrame, processes: DataFrame, *, holidays: Collection[date] = ()
) -> DataFrame:
    """Compute each run's freshness indicator: 1 if on schedule, 0 if off schedule or failed, null on excluded days.

    * ``runs``: ``run_id``, ``process``, ``table_id``, ``ran_at`` and ``failed``.
    * ``processes``: the schedule per ``process``, as comma-separated ``month_days`` or, if null, ``every_days``.
    """
    day = col("day")
    on_business_day = is_business_day(day, holidays)
    on_scheduled_day = array_contains(number_list("month_days"), dayofmonth(day))
    within_interval = expr(
        "every_days = 1 OR previous_day IS NULL OR datediff(day, previous_day) <= every_days"
    )
    indicator = (
        when(col("failed"), when(on_business_day, False))
        .when(col("month_days").isNotNull(), on_scheduled_day)
        .when(on_business_day, within_interval)
    )
    runs_with_history = _with_run_history(
        runs.dropna(subset=["process", "ran_at"]), processes
    )
    return runs_with_history.select(
        "run_id",
        "process",
        "table_id",
        "ran_at",
        indicator.cast("int").alias("indicator"),
    )


def tables_due(
    runs: DataFrame, processes: DataFrame, holidays: Collection[date] = ()
) -> DataFrame:
    """Count the monitored tables due on each business day in the date range of ``runs``.

    Table counts are pre-aggregated by schedule key and each day is joined on its three keys, which avoids
    a cross join of tables and days. Processes that run neither daily nor on fixed dates are due on Mondays.
    """
    runs = runs.dropna(subset=["process", "ran_at"])
    default_schedule = array(
        when(col("every_days") == 1, _EVERY_DAY).otherwise(_MONDAYS)
    )
    due_counts = (
        runs.select("process", "table_id")
        .distinct()
        .join(processes.filter("active"), "process")
        .select(
            explode(
                coalesce(array_distinct(number_list("month_days")), default_schedule)
            ).alias("occasion")
        )
        .groupBy("occasion")
        .count()
    )
    day = col("day")
    schedule_keys = array(
        lit(_EVERY_DAY), when(weekday(day) == 0, _MONDAYS), dayofmonth(day)
    )
    return (
        runs.agg(
            date_range(
                F.min("ran_at").cast("date"), F.max("ran_at").cast("date")
            ).alias("days")
        )
        .select(explode("days").alias("day"))
        .filter(is_business_day(day, holidays))
        .withColumn("occasion", explode(schedule_keys))
        .join(due_counts, "occasion", "left")
        .groupBy("day")
        .agg(coalesce(F.sum("count"), lit(0)).alias("tables_due"))
    )


def expected_loads(
    spark: SparkSession,
    runs: DataFrame,
    processes: DataFrame,
    warehouse_dir: str | None = None,
    *,
    holidays: Collection[date] = (),
) -> DataFrame:
    """Append the expected load count for each new business day, used as the denominator of the on-time rate.

    Takes the same inputs as ``load_freshness``, with an additional ``active`` flag in ``processes``.
    """
    with Warehouse(spark, warehouse_dir).load(EXPECTED_LOADS) as table:
        table.append_new_keys(tables_due(runs, processes, holidays), ["day"])
    return table.read()
