"""Hourly charger and connector availability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from fleetwatt.operators.ordering import keep_last
from fleetwatt.operators.reshape import entries
from fleetwatt.sources.responses import parse_json_documents, read_feed
from fleetwatt.warehouse import TableSpec, Warehouse

_COUNT_COLUMNS = """total_chargers int, available_chargers int, total_connectors int, available_connectors int,
    error_connectors int, offline_connectors int"""
_UNIT_SCHEMA = f"struct<unit_name string, {_COUNT_COLUMNS}>"
HOUR_KEY = ["unit", "day", "hour"]

CHARGER_AVAILABILITY = TableSpec(
    "charger_availability",
    f"unit string, day date, hour int, {_COUNT_COLUMNS}, charger_pct double, connector_pct double",
    day="day",
)


def compute_hourly_availability(files: DataFrame) -> DataFrame:
    """Return the latest snapshot per charging unit and hour. Each response covers a depot's two units."""
    documents = parse_json_documents(
        files, f"fuunkpis struct<fuunkpi1 {_UNIT_SCHEMA}, fuunkpi2 {_UNIT_SCHEMA}>"
    )
    units = array("fuunkpis.fuunkpi1", "fuunkpis.fuunkpi2")
    snapshots = (
        entries(documents, units, "fetched_at", "file_path", position="place")
        .withColumnRenamed("unit_name", "unit")
        .filter("unit IS NOT NULL")
        .selectExpr("*", "CAST(fetched_at AS date) AS day", "hour(fetched_at) AS hour")
    )
    return keep_last(
        snapshots, HOUR_KEY, ["fetched_at", "file_path", "place"]
    ).selectExpr(
        "*",
        "try_divide(100D * available_chargers, total_chargers) AS charger_pct",
        "try_divide(100D * available_connectors, total_connectors) AS connector_pct",
    )


def charger_availability(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new hours to each charging unit's availability history."""
    with Warehouse(spark, warehouse_dir).load(CHARGER_AVAILABILITY) as table:
        table.append_new_keys(
            compute_hourly_availability(read_feed(spark, source_dir, "connectors")),
            HOUR_KEY,
        )
    return table.read()
