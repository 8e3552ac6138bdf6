"""Incidents attributed to bus drivers in the depot logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetwatt.functions.rules import yes_no
from fleetwatt.functions.text import first_match
from fleetwatt.functions.times import iso_day
from fleetwatt.plans.operations.restatement import restate_from_fetches
from fleetwatt.sources.responses import (
    FILE_COLUMNS,
    parse_json_records,
    read_feed_lists,
)
from fleetwatt.warehouse import TableSpec, Warehouse

FEED = "driver_log"
RECORD_COLUMNS = """idNovedad bigint, fecha string, tipo_novedad string, operador string,
    puntos_pm_conciliados double, procede string"""

# Entry types that count as incidents: absence, vehicle damage, infraction and accident.
INCIDENT_KINDS = ("Ausentismo", "Daño a Flota", "Infracciones", "Accidentalidad")

DRIVER_INCIDENTS = TableSpec(
    "driver_incidents",
    "incident_id bigint, day date, kind string, driver int, points double, upheld boolean, loaded_on date",
    day="day",
    by_day=True,
)


def parse_log_entries(files: DataFrame) -> DataFrame:
    """Parse log entries of all types, dropping those without a valid date."""
    entries = parse_json_records(files, RECORD_COLUMNS).select(
        *FILE_COLUMNS,
        col("idNovedad").alias("incident_id"),
        iso_day("fecha").alias("day"),
        col("tipo_novedad").alias("kind"),
        first_match("operador", r"\A[0-9]{6}").cast("int").alias("driver"),
        col("puntos_pm_conciliados").alias("points"),
        yes_no("procede").alias("upheld"),
    )
    return entries.filter("day IS NOT NULL")


def incident_records(files: DataFrame) -> DataFrame:
    """Return incidents dated before the fetch date, so that only complete days are included."""
    return (
        parse_log_entries(files)
        .filter(col("kind").isin(*INCIDENT_KINDS))
        .filter("day < CAST(fetched_at AS date)")
    )


def driver_incident_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    window_days: int = 20
) -> DataFrame:
    """Incrementally load incidents, restating a lookback window because recent entries may still be disputed."""
    with Warehouse(spark, warehouse_dir, "driver_incident_refresh").load(
        DRIVER_INCIDENTS
    ) as table:
        restate_from_fetches(
            table,
            read_feed_lists(spark, source_dir, FEED).files,
            incident_records,
            window_days,
        )
    return table.read()
