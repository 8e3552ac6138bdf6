"""Daily driver schedule aggregates, used to detect double bookings and short rest periods in advance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lag, when

from fleetwatt.functions.text import null_if
from fleetwatt.functions.times import (
    add_seconds_to_date,
    day_first_day,
    elapsed_seconds,
    span_seconds,
)
from fleetwatt.operators.reshape import with_columns_evaluated_once
from fleetwatt.operators.temporal import count_overlaps
from fleetwatt.session import materialize
from fleetwatt.sources.byte_ranges import require_valid_file
from fleetwatt.sources.responses import ENVELOPE, MALFORMED
from fleetwatt.sources.xml_records import is_closed, read_xml_records
from fleetwatt.warehouse import TableSpec, Warehouse

TASK_COLUMNS = "Date string, CodeDriver string, StartTime string, EndTime string"

DRIVER_DUTY_DAYS = TableSpec(
    "driver_duty_days",
    """driver string, day date, tasks bigint, first_start timestamp_ntz, last_end timestamp_ntz,
    worked_seconds bigint, double_booked_seconds bigint, rest_seconds bigint""",
    day="day",
)
REJECTED_TASKS = TableSpec(
    "rejected_tasks", "file_name string, byte_offset bigint, reason string, xml string"
)


def validate_tasks(records: DataFrame) -> DataFrame:
    """Parse ``driver``, ``day`` and ``start``/``end`` in seconds, and set a rejection ``reason`` on invalid tasks."""
    parsed_tasks = with_columns_evaluated_once(
        records,
        driver=null_if("CodeDriver", ""),
        day=day_first_day("Date"),
        start=span_seconds("StartTime"),
        end=span_seconds("EndTime"),
    )
    rejection_reason = (
        when(col(MALFORMED), MALFORMED)
        .when(isnull("driver"), "no driver")
        .when(isnull("day"), "unreadable date")
        .when(isnull("start") | isnull("end"), "unreadable time")
        .when(col("end") <= col("start"), "does not end after its start")
    )
    validated_tasks = parsed_tasks.select(
        "driver",
        "day",
        "start",
        "end",
        "file_name",
        "byte_offset",
        rejection_reason.alias("reason"),
        "xml",
    )
    return validated_tasks.withColumn("xml", when(isnotnull("reason"), col("xml")))


def aggregate_duty_days(tasks: DataFrame) -> DataFrame:
    """Compute the distinct task count, worked time, double-booked time and preceding rest per driver and day.

    Task times are offsets from midnight of the service day. A task stays in that day even if it runs into the next.
    """
    key_cols = ["driver", "day"]
    distinct_tasks = tasks.select(*key_cols, "start", "end").distinct()
    interval_seconds = col("until") - col("since")
    daily_totals = (
        count_overlaps(distinct_tasks, key_cols, "start", "end")
        .groupBy(*key_cols)
        .agg(
            add_seconds_to_date("day", F.min("since")).alias("first_start"),
            add_seconds_to_date("day", F.max("since")).alias("last_end"),
            F.sum(when(col("active") >= 1, interval_seconds).otherwise(0)).alias(
                "worked_seconds"
            ),
            F.sum(when(col("active") >= 2, interval_seconds).otherwise(0)).alias(
                "double_booked_seconds"
            ),
        )
    )
    previous_end = lag("last_end").over(Window.partitionBy("driver").orderBy("day"))
    duty_days = daily_totals.join(
        distinct_tasks.groupBy(*key_cols).agg(count("*").alias("tasks")), key_cols
    )
    return duty_days.withColumn(
        "rest_seconds", elapsed_seconds(previous_end, "first_start")
    )


def driver_duty_days(
    spark: SparkSession, response_file: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild each driver's daily scheduled work, double bookings and rest from an XML response of any size.

    Malformed or invalid tasks are written to ``rejected_tasks`` with their byte offset. An empty,
    truncated or error response fails the load and leaves existing data unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir, "driver_duty_days")
    with warehouse.logging_failure(DRIVER_DUTY_DAYS.name):
        require_valid_file(
            spark, response_file, partial(is_closed, ENVELOPE), "not a whole response"
        )
        tasks = materialize(
            validate_tasks(
                read_xml_records(spark, [response_file], "Task", TASK_COLUMNS)
            )
        )
    warehouse.replace_all(
        {
            DRIVER_DUTY_DAYS: lambda: aggregate_duty_days(
                tasks.filter("reason IS NULL")
            ),
            REJECTED_TASKS: lambda: tasks.filter("reason IS NOT NULL"),
        }
    )
    return warehouse.read(DRIVER_DUTY_DAYS)
