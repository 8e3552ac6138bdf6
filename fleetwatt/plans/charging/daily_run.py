"""End-to-end charging pipeline: load sessions from the pulled pages and rebuild all derived tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fleetwatt.functions.numbers import exact_sum
from fleetwatt.operators.conform import cast_to_schema
from fleetwatt.operators.increments import filter_new_keys_pruned
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.plans.charging import battery, efficiency, sessions
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.files import list_dated_files, file_day
from fleetwatt.sources.pages import MALFORMED_PAGE, BrokenPages
from fleetwatt.warehouse import Table, TableSpec, Warehouse
from fleetwatt.warehouse.ledger import FileLedger
from fleetwatt.warehouse.rejects import record_rejected_files

CHARGE_TARGETS = TableSpec(
    "charge_targets",
    "vehicle string, fleet string, last_full_day date, days_since int, target_soc int, overdue boolean",
    day="last_full_day",
)

# Tables included in the run summary, keyed by the name of the standalone job that produces each.
REPORTED_TABLES = {
    "charging_sessions_load": sessions.CHARGING_SESSIONS,
    "vehicle_efficiency": efficiency.VEHICLE_EFFICIENCY,
    "route_consumption": efficiency.ROUTE_CONSUMPTION,
    "battery_health": battery.BATTERY_HEALTH,
    "charge_targets": CHARGE_TARGETS,
}


def load_complete_batches(warehouse: Warehouse, table: Table, pulls_dir: str) -> None:
    """Append new transactions from pages not yet loaded, skipping any daily batch with a malformed page.

    Skipped batches raise an error after the others are stored, and are retried on the next run.
    """
    ledger = FileLedger(warehouse, table, pulls_dir)
    paths = ledger.unloaded(
        list_dated_files(warehouse.spark, pulls_dir, suffix=".json")
    )
    pages = sessions.read_transaction_pages(warehouse.spark, pulls_dir, paths)
    failed_days = set(map(file_day, pages.broken))
    if valid_paths := [path for path in paths if file_day(path) not in failed_days]:
        parsed = sessions.parse_sessions(
            pages.records.filter(~col("pulled_on").isin(failed_days))
        )
        ledger.append(
            valid_paths,
            (
                filter_new_keys_pruned(parsed, table.read(), ["transaction_id"])
                if table.folders()
                else parsed
            ),
        )
    record_rejected_files(warehouse, "pulls", pages.broken, MALFORMED_PAGE)
    if failed_days:
        raise BrokenPages(pages.broken)


def _summarize_table(warehouse: Warehouse, name: str, spec: TableSpec) -> DataFrame:
    df = warehouse.read(spec)
    error = next(r.error for r in warehouse.records if r.table_name == spec.name)
    kwh = exact_sum("kwh") if "kwh" in df.columns else lit(None)
    metrics = df.agg(
        count("*").alias("row_count"),
        F.max(spec.day).alias("max_day"),
        kwh.alias("kwh"),
    )
    summary = metrics.withColumns({"table_name": lit(name), "error": lit(error)})
    return cast_to_schema(
        summary,
        "table_name string, row_count bigint, max_day date, kwh double, error string",
    )


def charging_daily_run(
    spark: SparkSession,
    pulls_dir: str,
    assets: DataFrame,
    trips: DataFrame,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load new batches, then rebuild efficiency, route consumption, battery health and charge limits.

    Derived tables are built from the stored sessions. ``assets`` and ``trips`` have the schemas of the
    ``assets`` and ``trip_details`` extracts. If a table fails to load, the error is logged, its existing
    rows are kept and the other tables are still loaded. Returns a summary of each table's current
    contents, with any load error.
    """
    warehouse = Warehouse(spark, warehouse_dir, "charging_daily_run")
    bus_codes = sessions.build_bus_code_lookup(assets)
    source_loaders = {
        sessions.CHARGING_SESSIONS: lambda table: load_complete_batches(
            warehouse, table, pulls_dir
        ),
        sessions.MODULE_VEHICLES: lambda table: table.replace(bus_codes),
    }
    warehouse.load_all(source_loaders, raise_failures=False)

    stored_sessions = warehouse.read(sessions.CHARGING_SESSIONS)
    bus_sessions = sessions.match_buses(stored_sessions, bus_codes)
    derived_builders = {
        efficiency.VEHICLE_EFFICIENCY: lambda: efficiency.flag_monthly_inliers(
            efficiency.aggregate_charging_days(bus_sessions, assets)
        ),
        efficiency.ROUTE_CONSUMPTION: lambda: efficiency.assign_routes(
            efficiency.get_inlier_operating_days(bus_sessions, assets), trips, assets
        ),
        battery.BATTERY_HEALTH: lambda: battery.compute_monthly_health(
            bus_sessions, assets
        ),
        CHARGE_TARGETS: lambda: sessions.compute_limits_from_sessions(
            stored_sessions, as_of
        ),
    }
    warehouse.replace_all(derived_builders, raise_failures=False)
    return union_by_name(
        _summarize_table(warehouse, name, spec)
        for name, spec in REPORTED_TABLES.items()
    )
