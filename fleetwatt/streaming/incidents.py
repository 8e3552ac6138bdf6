"""Daily incident totals, restated as the depots correct their logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetwatt.functions.numbers import exact_sum
from fleetwatt.operators.ordering import deduplicate_by_batch
from fleetwatt.plans.operations.incidents import FEED, INCIDENT_KINDS, parse_log_entries
from fleetwatt.streaming.runner import AVAILABLE_NOW, Pace, read_inbox, run_stream
from fleetwatt.warehouse import Table, TableSpec, Warehouse

DRIVER_LOG_ENTRIES = TableSpec(
    "driver_log_entries",
    "file_path string, site string, fetched_at timestamp_ntz, incident_id bigint, day date, kind string, points double",
    day="day",
    by_day=True,
)
DAILY_INCIDENTS = TableSpec(
    "daily_driver_incidents",
    "site string, day date, kind string, incidents bigint, points double, fetched_at timestamp_ntz",
    day="day",
    by_day=True,
)


def compute_latest_daily_totals(entries: DataFrame) -> DataFrame:
    """Aggregate incidents and points per site, day and kind, using the latest file with any entry for that day."""
    return (
        deduplicate_by_batch(
            entries, ["site", "day"], ["fetched_at", "file_path"], latest=True
        )
        .filter(col("kind").isin(*INCIDENT_KINDS))
        .groupBy("site", "day", "kind", "fetched_at")
        .agg(count("*").alias("incidents"), exact_sum("points").alias("points"))
    )


def stream_incident_restatement(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append each fetched log's entries and recompute the affected days. Logs may arrive in any order."""
    warehouse = Warehouse(spark, warehouse_dir, "stream_incident_restatement")

    def write_batch(totals_table: Table, entries: DataFrame) -> None:
        with warehouse.load(DRIVER_LOG_ENTRIES) as entries_table:
            if entries_table.batch < totals_table.batch:
                entries_table.batch = totals_table.batch
                entries_table.append(entries)
        affected_days = entries_table.days(after_version=entries_table.version - 1)
        daily_totals = compute_latest_daily_totals(
            entries_table.read().filter(col("day").isin(sorted(affected_days)))
        )
        totals_table.restate(daily_totals, clear=lambda day: day in affected_days)

    logs = read_inbox(spark, inbox_dir, "landed_files", pace).filter(
        (col("feed") == FEED) & col("site").isNotNull()
    )
    return run_stream(
        parse_log_entries(logs), warehouse, DAILY_INCIDENTS, write_batch, pace
    )
