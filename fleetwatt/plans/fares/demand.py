"""Daily passenger demand, from the transit authority's fare files and the operator's own export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from fleetwatt.functions.numbers import exact_sum
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.plans.fares.taps import TAP_COLUMNS, deduplicate_taps, with_file_metadata
from fleetwatt.session import materialize
from fleetwatt.sources.files import (
    file_day,
    file_name,
    list_files,
    read_delimited,
    get_relative_names,
    find_unloaded_files,
)
from fleetwatt.warehouse import Table, TableSpec, Warehouse
from fleetwatt.warehouse.rejects import get_rejects_spec

# The fare systems. On the trunk system passengers tap at stations, so taps have a line but no vehicle.
ZONAL, TRUNK, DUAL = SYSTEMS = ("zonal", "troncal", "dual")
OTHER_SYSTEMS = "other"

_DEMAND_COLUMNS = """file_name string, system string, clearing_day date, travel_day date, party string,
    taps bigint, fares double, vehicles bigint, source_file string"""
DEMAND_TABLES = {
    TableSpec(f"fare_demand_{system}", _DEMAND_COLUMNS, day="clearing_day"): system
    for system in (*SYSTEMS, OTHER_SYSTEMS)
}
LOADED_FARE_FILES = TableSpec("fare_demand_files", "name string")

EXPORT_ARCHIVE = TableSpec(
    "fare_export_archive", TAP_COLUMNS, day="fecha_clearing", by_day=True, gather=False
)
VEHICLE_LINE_RIDERSHIP = TableSpec(
    "vehicle_line_ridership",
    "clearing_day date, vehicle string, line string, passengers bigint",
    day="clearing_day",
    by_day=True,
)
OPERATOR_RIDERSHIP = TableSpec(
    "operator_ridership",
    "clearing_day date, travel_day date, operator string, passengers bigint",
    day="clearing_day",
    by_day=True,
)


def compute_daily_demand(taps: DataFrame) -> DataFrame:
    """Deduplicate taps, then aggregate taps, fares and distinct vehicles per file, clearing day, travel day and party.

    ``party`` is the line for the trunk system and the operator otherwise. Groups with a null key
    are retained so that ``rows_read`` sums to each file's row count.
    """
    is_trunk = col("sistema") == TRUNK
    demand = (
        deduplicate_taps(taps)
        .groupBy(
            "source_file",
            "archivo",
            "sistema",
            col("fecha_clearing").alias("clearing_day"),
            col("fecha_transaccion").cast("date").alias("travel_day"),
            when(is_trunk, col("linea")).otherwise(col("operador")).alias("party"),
        )
        .agg(
            F.sum("copies").alias("rows_read"),
            count("*").alias("taps"),
            exact_sum("valor").alias("fares"),
            when(~is_trunk, count_distinct("id_vehiculo")).alias("vehicles"),
        )
    )
    return demand.withColumnsRenamed({"archivo": "file_name", "sistema": "system"})


def find_placeholder_files(demand: DataFrame) -> DataFrame:
    """Return the single-row placeholder files that the dual system publishes for days not yet cleared."""
    by_file = demand.filter(col("system") == DUAL).groupBy("file_name", "system")
    return by_file.agg(
        F.sum("rows_read").alias("size"), F.min("source_file").alias("found_in")
    ).filter("size = 1")


def count_passengers(taps: DataFrame, *keys: str) -> DataFrame:
    """Count taps, including duplicates, by clearing day and ``keys`` (SQL expressions). Null keys are excluded."""
    keyed = taps.selectExpr("fecha_clearing AS clearing_day", *keys).dropna()
    return keyed.groupBy(*keyed.columns).agg(count("*").alias("passengers"))


def fare_demand_load(
    spark: SparkSession, fares_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load daily demand from new fare files into one table per system, and return the union of those tables.

    When a file gains a volume, all its volumes are reprocessed. Rows are upserted by source file and
    files are marked as loaded last, so an interrupted run cannot lose or duplicate a file.
    Placeholder files are recorded in ``fares_rejected_files`` and retried on the next run.
    """
    warehouse = Warehouse(spark, warehouse_dir, "fare_demand_load")
    with warehouse.logging_failure(*(spec.name for spec in DEMAND_TABLES)):
        loaded_files = warehouse.table(LOADED_FARE_FILES)
        all_paths = list_files(spark, fares_dir, ".csv")
        changed_files = set(
            map(
                file_name,
                find_unloaded_files(fares_dir, all_paths, loaded_files.read()),
            )
        )
        paths = [path for path in all_paths if file_name(path) in changed_files]
        demand = materialize(
            compute_daily_demand(
                with_file_metadata(read_delimited(spark, paths, TAP_COLUMNS))
            )
        )
        placeholders = materialize(find_placeholder_files(demand))
    rejects = placeholders.selectExpr(
        "file_name AS file_path", "'holds a single row' AS reason"
    )
    complete_demand = demand.dropna(subset=["clearing_day", "travel_day", "party"])
    valid_demand = complete_demand.join(
        placeholders, ["file_name", "system"], "left_anti"
    )
    target_system = when(col("system").isin(*SYSTEMS), col("system")).otherwise(
        OTHER_SYSTEMS
    )

    def upsert_demand(table: Table) -> None:
        table.upsert(
            valid_demand.filter(target_system == DEMAND_TABLES[table.spec]),
            ["source_file"],
        )

    warehouse.load_all(
        dict.fromkeys(DEMAND_TABLES, upsert_demand)
        | {get_rejects_spec("fares"): lambda table: table.replace(rejects)}
    )
    retry_files = {
        row.found_in for row in placeholders.select("found_in").distinct().collect()
    }
    loaded_files.append(
        get_relative_names(
            spark, fares_dir, [p for p in paths if file_name(p) not in retry_files]
        ).coalesce(1)
    )
    return union_by_name(map(warehouse.read, DEMAND_TABLES)).drop("source_file")


def vehicle_line_ridership(
    spark: SparkSession, exports_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive new days of the operator's fare export and count their passengers per vehicle and line.

    The exports are semicolon-delimited files named by clearing day. They are parsed once; all counts,
    including the per-operator counts in ``operator_ridership``, are computed from the archive table.
    """
    warehouse = Warehouse(spark, warehouse_dir, "vehicle_line_ridership")
    with warehouse.load(EXPORT_ARCHIVE) as archive:
        archived_days = archive.days() - {None}
        paths = [
            path
            for path in list_files(spark, exports_dir, ".csv")
            if file_day(path) not in archived_days
        ]
        archive.append_new_days(
            read_delimited(spark, paths, TAP_COLUMNS, separator=";")
        )
    taps = archive.read()
    per_vehicle = count_passengers(taps, "id_vehiculo AS vehicle", "linea AS line")
    per_operator = count_passengers(
        taps, "CAST(fecha_transaccion AS date) AS travel_day", "operador AS operator"
    )
    warehouse.load_all(
        {
            VEHICLE_LINE_RIDERSHIP: lambda table: table.append_new_days(per_vehicle),
            OPERATOR_RIDERSHIP: lambda table: table.append_new_days(per_operator),
        }
    )
    return warehouse.read(VEHICLE_LINE_RIDERSHIP)
