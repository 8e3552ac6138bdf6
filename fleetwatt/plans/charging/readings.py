"""Derive each bus's current state of charge (SoC) from vehicle and charger polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, coalesce, col, expr, flatten, get, lit

from fleetwatt.functions.numbers import plain_number
from fleetwatt.functions.rules import decode
from fleetwatt.functions.text import first_match
from fleetwatt.functions.times import SECONDS_PER_DAY, day_first_time
from fleetwatt.operators.conform import cast_to_schema
from fleetwatt.operators.ordering import keep_first
from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.operators.temporal import asof_join
from fleetwatt.plans.fleet import get_buses, get_odometer_readings
from fleetwatt.session import materialize
from fleetwatt.sources.responses import (
    FILE_COLUMNS,
    parse_json_documents,
    find_malformed_json,
    read_feed,
)
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import Warehouse
from fleetwatt.warehouse.rejects import get_rejects_spec

POLL_FEED = "vehicle_poll"
CONNECTOR_FEED = "connectors"

POLL_COLUMNS = """status bigint, periodic_60 array<struct<idVehiculo: string, fechaHoraLecturaDato: string,
    nivelRestanteEnergia: double, kilometrosOdometro: double, patio: string,
    localizacionVehiculo: array<struct<latitud: string, longitud: string>>>>"""
CONNECTOR_COLUMNS = """fuunit array<struct<chgr_details: array<struct<connectors: array<struct<
    connector_alias: string, status: string, max_timestamp: string, soc: string, placa: string,
    conn_location: string>>>>>>"""

READING_COLUMNS = """vehicle string, polled_at timestamp_ntz, soc double, read_at timestamp_ntz, state string,
    dispenser string, bay string, latitude double, target_soc int, odometer double"""

STOPPED = "Stopped"
DISCONNECTED = "Disconnected"


def parse_poll_records(files: DataFrame) -> DataFrame:
    """Parse the vehicle records from successful polls. Supports streaming DataFrames."""
    polls = parse_json_documents(files, POLL_COLUMNS).filter("status = 1")
    return entries(polls, "periodic_60", *FILE_COLUMNS, position="place").select(
        "file_path",
        "place",
        "site",
        col("fetched_at").alias("polled_at"),
        col("idVehiculo").alias("unit"),
        day_first_time("fechaHoraLecturaDato").alias("read_at"),
        col("nivelRestanteEnergia").alias("soc"),
        col("kilometrosOdometro").alias("odometer"),
        col("patio").eqNullSafe("true").alias("in_depot"),
        plain_number(get(array_compact("localizacionVehiculo"), 0)["latitud"]).alias(
            "latitude"
        ),
    )


def parse_bus_polls(files: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_poll_records` to buses and extract their ``vehicle`` number."""
    return (
        parse_poll_records(files)
        .withColumn("vehicle", first_match("unit", r"(?<=\AZ)[0-9]+\z"))
        .dropna(subset="vehicle")
    )


def parse_connector_records(files: DataFrame) -> DataFrame:
    """Parse connector records that have a vehicle; ``place`` is the position in the file. Supports streaming DataFrames."""
    chargers = flatten(array_compact("fuunit.chgr_details"))
    connectors = flatten(array_compact(chargers["connectors"]))
    records = entries(
        parse_json_documents(files, CONNECTOR_COLUMNS),
        connectors,
        *FILE_COLUMNS,
        position="place",
    )
    return records.filter("placa <> ''").select(
        "file_path",
        "place",
        "site",
        col("fetched_at").alias("polled_at"),
        col("placa").alias("vehicle"),
        day_first_time("max_timestamp").alias("read_at"),
        plain_number("soc").alias("soc"),
        decode("status", {"Finishing": STOPPED}, default=col("status")).alias("state"),
        col("connector_alias").alias("dispenser"),
        col("conn_location").alias("bay"),
    )


def get_first_connectors(files: DataFrame) -> DataFrame:
    """Return the first connector record for each site, poll and vehicle."""
    first_connectors = keep_first(
        parse_connector_records(files),
        ["site", "polled_at", "vehicle"],
        ["file_path", "place"],
    )
    return first_connectors.drop("file_path", "place").withColumnsRenamed(
        {"read_at": "charger_read_at", "soc": "charger_soc"}
    )


def get_target_soc(assets: DataFrame) -> DataFrame:
    """Return each vehicle's ``assetnum`` and ``target_soc``, keeping the lowest ``assetnum`` among duplicates."""
    buses = get_buses(assets).selectExpr(
        "vehicle", "assetnum", "batery_max_cap AS target_soc"
    )
    return keep_first(buses, ["vehicle"], ["assetnum"])


def merge_readings(
    poll_files: DataFrame, connector_files: DataFrame, assets: DataFrame
) -> DataFrame:
    """Merge both feeds into one reading per vehicle and poll, with the bus's ``assetnum`` and ``target_soc``.

    A parked bus stops sending telemetry, so the charger's reading is used whenever it is strictly newer.
    """
    polls = keep_first(
        parse_bus_polls(poll_files), ["vehicle", "polled_at"], ["file_path", "place"]
    )
    return (
        polls.join(
            get_first_connectors(connector_files),
            ["site", "polled_at", "vehicle"],
            "left",
        )
        .join(get_target_soc(assets), "vehicle", "left")
        .withColumns(
            {
                "soc": expr("IF(charger_read_at > read_at, charger_soc, soc)"),
                "read_at": expr(
                    "IF(charger_read_at > read_at, charger_read_at, read_at)"
                ),
                "state": coalesce("state", lit(DISCONNECTED)),
            }
        )
    )


def correct_odometers(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Clamp each odometer to at least the last workshop reading, as it under-reports after a unit is replaced."""
    workshop_readings = get_odometer_readings(assets).filter("reading IS NOT NULL")
    joined = asof_join(
        readings,
        workshop_readings,
        ["assetnum"],
        "polled_at",
        "readingdate",
        ["reading"],
        same_day=False,
        slot_seconds=SECONDS_PER_DAY,
    )
    return joined.withColumn(
        "odometer", expr("IF(odometer < reading, reading, odometer)")
    ).drop("reading")


def charge_reading_fusion(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge bus and charger telemetry into one reading per vehicle and poll.

    Malformed responses from either feed are recorded in ``charge_polls_rejected_files``.
    """
    with Warehouse(spark, warehouse_dir, "charge_reading_fusion").load(
        get_rejects_spec("charge_polls")
    ) as rejects_table:
        feeds = [
            read_feed(spark, source_dir, feed) for feed in (POLL_FEED, CONNECTOR_FEED)
        ]
        rejects_table.replace(find_malformed_json(union_by_name(feeds)))
    assets = read_table(spark, source_dir, "assets")
    merged_readings = materialize(
        cast_to_schema(
            merge_readings(*feeds, assets), f"{READING_COLUMNS}, assetnum string"
        )
    )
    return correct_odometers(merged_readings, assets).drop("assetnum")
