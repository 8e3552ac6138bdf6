"""Address normalization and geocode caching.

Geocoding is billed per request, so results are cached by normalized address. These jobs list the
uncached addresses, and an external geocoder client writes its responses to the ``geocodes`` feed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, substring_index, upper

from fleetwatt.functions import ColumnLike
from fleetwatt.functions.text import null_if, replace_words, squish
from fleetwatt.operators.ordering import keep_last
from fleetwatt.operators.reshape import with_columns_evaluated_once, union_by_name
from fleetwatt.operators.skew import salted_join
from fleetwatt.sources.responses import parse_json_records, read_feed_lists
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

CITY = "Villa Ejemplo"

# Street type abbreviations and their expansions.
STREET_TYPES = {
    "CR": "CARRERA",
    "AK": "CARRERA",
    "CL": "CALLE",
    "DG": "DIAGONAL",
    "AV": "AVENIDA",
    "TV": "TRANSVERSAL",
}

COORDINATES = TableSpec(
    "address_coordinates",
    "address string, latitude double, longitude double, fetched_at timestamp_ntz",
    day="fetched_at",
)
PENDING_ADDRESSES = TableSpec("pending_home_addresses", "address string")


def normalize_address(address: ColumnLike, city: str = CITY) -> Column:
    """Normalize the street part of an address and append the city. Return null if the street part is empty."""
    street = squish(replace(substring_index(upper(address), ",", 1), lit("#")))
    return concat(replace_words(null_if(street, ""), STREET_TYPES), lit(f", {city}"))


def parse_geocoder_responses(files: DataFrame) -> DataFrame:
    """Parse geocoder responses, normalizing addresses and dropping incomplete records."""
    records = parse_json_records(files, "address string, lat double, lng double")
    geocodes = records.selectExpr(
        "address AS typed", "lat AS latitude", "lng AS longitude", "fetched_at"
    )
    return (
        with_columns_evaluated_once(geocodes, address=normalize_address("typed"))
        .drop("typed")
        .dropna()
    )


def upsert_coordinates(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Upsert geocoder results, keeping the latest record per address, and return all stored coordinates."""
    with warehouse.load(COORDINATES) as table:
        updates = parse_geocoder_responses(
            read_feed_lists(warehouse.spark, source_dir, "geocodes").files
        )
        all_coordinates = union_by_name([table.read(), updates])
        table.replace(
            keep_last(
                all_coordinates, ["address"], ["fetched_at", "latitude", "longitude"]
            )
        )
    return table.read()


def with_coordinates(
    df: DataFrame, address_col: str, coordinates: DataFrame
) -> DataFrame:
    """Add ``latitude`` and ``longitude`` by normalized address. Salting handles skew from null or repeated keys."""
    lookup = coordinates.select(
        col("address").alias(address_col), "latitude", "longitude"
    )
    return salted_join(df, lookup, [address_col], "left")


def geocode_home_addresses(employees: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add each employee's normalized ``address`` and, if cached, its ``latitude`` and ``longitude``."""
    return with_coordinates(
        employees.withColumn("address", normalize_address("dir_resi")),
        "address",
        coordinates,
    )


def address_geocodes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Look up employees' home coordinates and write unmatched addresses to ``pending_home_addresses``."""
    warehouse = Warehouse(spark, warehouse_dir, "address_geocodes")
    coordinates = upsert_coordinates(warehouse, source_dir)
    with warehouse.load(PENDING_ADDRESSES) as pending_table:
        employees = read_table(spark, source_dir, "employees").select(
            "cod_empl", "dir_resi"
        )
        home_addresses = geocode_home_addresses(employees, coordinates).selectExpr(
            "cod_empl",
            "address",
            "latitude",
            "longitude",
            "address IS NOT NULL AND latitude IS NULL AS pending",
        )
        pending_table.replace(
            home_addresses.filter("pending").select("address").distinct()
        )
    return home_addresses
