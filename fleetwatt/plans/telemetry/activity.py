"""Load bus stop arrivals and build the vehicle timeline used to enrich telemetry events."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    lit,
    replace,
)

from fleetwatt.functions.times import add_seconds_to_date, second_of_day
from fleetwatt.operators.ordering import keep_last
from fleetwatt.sources.files import list_dated_files, read_parquet_files
from fleetwatt.sources.tables import SCHEMAS
from fleetwatt.warehouse import TableSpec, Warehouse
from fleetwatt.warehouse.rejects import filter_readable_files

VEHICLE_TIMELINE = TableSpec(
    "vehicle_timeline",
    """vehicle string, arrived_at timestamp_ntz, day date, line string, direction string, stop string,
    driver string, driver_name string""",
    day="day",
)
DAILY_ACTIVITY = TableSpec(
    "daily_activity", SCHEMAS["bus_activity"], day="fecha", by_day=True
)


def read_activity_fragments(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read arrivals from the given files, filling null date and company values from the file name."""
    company = expr("substring_index(substr(file_name, 10), '.parquet', 1)")
    return read_parquet_files(spark, paths, SCHEMAS["bus_activity"]).withColumns(
        {
            "fecha": coalesce("fecha", "file_day"),
            "fragmento": coalesce("fragmento", company),
        }
    )


def read_activity_files(
    warehouse: Warehouse,
    activity_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read arrivals from ``<activity_dir>/<yyyyMMdd>_<company>.parquet`` for a date range.

    Empty and unreadable files are skipped and recorded in ``activity_rejected_files``.
    """
    spark = warehouse.spark
    paths = list_dated_files(spark, activity_dir, start, end)
    return read_activity_fragments(
        spark, filter_readable_files(warehouse, "activity", paths)
    )


def normalize_vehicle_code() -> Column:
    """Remove hyphens from the bus code to match the telemetry format: ``Z10-0123`` becomes ``Z100123``."""
    return replace("codigo_bus", lit("-"))


def build_timeline(activity: DataFrame) -> DataFrame:
    """Deduplicate arrivals by vehicle and arrival second, keeping one whole row when records conflict."""
    arrivals = activity.dropna(
        subset=["numero_bus", "codigo_bus", "hora_llegada"]
    ).select(
        normalize_vehicle_code().alias("vehicle"),
        add_seconds_to_date("fecha", second_of_day("hora_llegada")).alias("arrived_at"),
        col("fecha").alias("day"),
        col("linea").alias("line"),
        col("sentido_ruta").alias("direction"),
        col("descripcion").alias("stop"),
        col("conductor").alias("driver"),
        col("nombre_conductor").alias("driver_name"),
    )
    return keep_last(
        arrivals,
        ["vehicle", "arrived_at"],
        ["stop", "line", "direction", "driver", "driver_name"],
    )


def vehicle_timeline(
    spark: SparkSession,
    activity_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rebuild the vehicle timeline table with the stop, line and driver for each arrival."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load(VEHICLE_TIMELINE) as table:
        table.replace(
            build_timeline(read_activity_files(warehouse, activity_dir, start, end))
        )
    return table.read()


def activity_compaction(
    spark: SparkSession,
    activity_dir: str,
    warehouse_dir: str | None = None,
    *,
    end: date | None = None,
) -> DataFrame:
    """Compact activity fragments into daily partitions and return statistics for every stored day.

    Fragments for already compacted days are not opened, and all source files are left in place. Each
    day is compacted only once, so an unreadable fragment fails the run instead of being skipped.
    """
    with Warehouse(spark, warehouse_dir, "activity_compaction").load(
        DAILY_ACTIVITY
    ) as table:
        fragments = read_activity_fragments(
            spark, list_dated_files(spark, activity_dir, end=end, skip=table.days())
        )
        table.append_new_days(fragments)
    compacted = table.read().withColumn("file", input_file_name())
    return compacted.groupBy(col("fecha").alias("day")).agg(
        count_distinct("fragmento").alias("fragments"),
        count("*").alias("row_count"),
        count_distinct("codigo_bus").alias("vehicles"),
        count_distinct("file").alias("files"),
    )
