"""Audit table sizes and detect days with missing data."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from fleetwatt import storage
from fleetwatt.functions.times import day_first_day
from fleetwatt.operators.increments import find_missing_days
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.plans.fares.demand import SYSTEMS
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import literal_table, read_table, table_path
from fleetwatt.warehouse import TableSpec, Warehouse

# The first date on which each source is expected to have rows.
EXPECTED_START_DATES = {
    "zonal": date(2024, 3, 1),
    "troncal": date(2024, 3, 1),
    "dual": date(2024, 3, 1),
    "bus_activity": date(2024, 3, 1),
    "trip_details": date(2024, 2, 15),
    "charger_errors": date(2023, 12, 1),
}

# The extracts whose growth is tracked by default.
AUDITED_EXTRACTS = (
    "telemetry_frames",
    "bus_activity",
    "trip_details",
    "fare_taps",
    "charge_transactions",
    "charger_errors",
    "quality_cases",
    "assets",
    "work_orders",
    "employees",
    "market_series",
    "landed_files",
)

SIZE_HISTORY = TableSpec(
    "table_size_history",
    "measured_on date, table_name string, row_count bigint, files bigint, bytes bigint, size_rank int",
    day="measured_on",
    by_day=True,
)


def compute_table_sizes(
    spark: SparkSession, paths_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute each table's row count, data file count and bytes from its Parquet paths, ranked by size.

    Sizes come from the file listing and row counts from the Parquet footers, so no column data is read.
    """
    zero_rows = [(name, 0, 0, 0) for name in paths_by_table]
    metric_dfs = [
        literal_table(
            spark,
            "table_name string, row_count bigint, files bigint, bytes bigint",
            zero_rows,
        )
    ]
    for name, paths in paths_by_table.items():
        if paths := list(map(storage.literal_path, paths)):
            reader = spark.read.option("recursiveFileLookup", True)
            name_col = lit(name).alias("table_name")
            files_df = reader.load(paths, "binaryFile")
            metric_dfs.append(
                files_df.select(name_col, expr("1L AS files"), expr("length AS bytes"))
            )
            metric_dfs.append(
                reader.schema("no_such_column int")
                .parquet(*paths)
                .select(name_col, expr("1L AS row_count"))
            )
    agg_exprs = (F.sum(name).alias(name) for name in ("row_count", "files", "bytes"))
    sizes_df = union_by_name(metric_dfs).groupBy("table_name").agg(*agg_exprs)
    # An unpartitioned window is safe here, as there is only one row per table.
    return sizes_df.withColumn(
        "size_rank", row_number().over(Window.orderBy(desc("bytes"), "table_name"))
    )


def table_sizes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    names: Collection[str] = AUDITED_EXTRACTS,
) -> DataFrame:
    """Compute the extract sizes and write them to the size history, overwriting any rows for the same date."""
    with Warehouse(spark, warehouse_dir, "table_sizes").load(SIZE_HISTORY) as history:
        sizes_df = compute_table_sizes(
            spark, {name: [table_path(source_dir, name)] for name in names}
        )
        history.restate(
            sizes_df.withColumn("measured_on", lit(as_of)),
            clear=lambda day: day == as_of,
        )
    return history.read().filter(col("measured_on") == as_of).drop("measured_on")


def missing_load_days(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    first_days: Mapping[str, date] = EXPECTED_START_DATES,
) -> DataFrame:
    """List the days before ``as_of`` for which a source has no rows, so that they can be backfilled."""
    taps_df, activity_df, trips_df, errors_df = (
        read_table(spark, source_dir, name)
        for name in ("fare_taps", "bus_activity", "trip_details", "charger_errors")
    )
    trip_days_df = (
        trips_df.select("fecha").distinct().select(day_first_day("fecha").alias("day"))
    )
    loaded_day_dfs = [
        taps_df.filter(col("sistema").isin(*SYSTEMS)).selectExpr(
            "sistema AS source", "fecha_clearing AS day"
        ),
        activity_df.selectExpr("'bus_activity' AS source", "fecha AS day"),
        trip_days_df.selectExpr("'trip_details' AS source", "day"),
        errors_df.selectExpr(
            "'charger_errors' AS source", "CAST(error_timestamp AS date) AS day"
        ),
    ]
    date_ranges = [
        (source, first_day, as_of - timedelta(days=1))
        for source, first_day in first_days.items()
    ]
    expected_df = literal_table(
        spark, "source string, first_day date, last_day date", date_ranges
    )
    return find_missing_days(union_by_name(loaded_day_dfs), expected_df, "source")


def warehouse_sizes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute the size of every warehouse table's current data, ranked largest first."""
    warehouse = Warehouse(spark, warehouse_dir)
    return compute_table_sizes(
        spark,
        {name: warehouse.table(name).folders() for name in warehouse.table_names()},
    )
