"""Validate and load hourly readings from the supplier's billing meters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from fleetwatt.functions.numbers import exact_sum, plain_number
from fleetwatt.functions.times import iso_day
from fleetwatt.operators.ordering import deduplicate_by_batch, keep_first
from fleetwatt.operators.reshape import entries, union_by_name
from fleetwatt.operators.skew import lookup_join
from fleetwatt.session import materialize
from fleetwatt.sources.responses import (
    FILE_COLUMNS,
    MALFORMED,
    read_feed_envelopes,
    parse_xml_documents,
)
from fleetwatt.sources.tables import HOUR_COLUMNS
from fleetwatt.warehouse import TableSpec, Warehouse
from fleetwatt.warehouse.rejects import get_rejects_spec

FEED = "hourly_meter"

# The channels for active and reactive energy, and the role of the meter used for billing.
ACTIVE = "kWhD"
REACTIVE = "kVarhR"
MAIN_METER = "principal"

# Rejection reasons in priority order. If several apply to a response, the first is reported.
NO_SITE = "no site"
NO_DATE = "a reading has no readable date"
NO_HOUR = "a reading lacks an hour"
REJECTION_REASONS = [NO_SITE, MALFORMED, NO_DATE, NO_HOUR]

_READING_FIELDS = ", ".join(
    f"{name}: string" for name in ["fecha", "funcion", "canal", *HOUR_COLUMNS]
)

HOURLY_METER = TableSpec(
    "hourly_meter",
    "site string, day date, channel string, hour int, amount double",
    day="day",
    by_day=True,
)


def _parse_reading(reading: Column) -> Column:
    hourly_values = array([reading[name] for name in HOUR_COLUMNS])
    return struct(
        iso_day(reading["fecha"]).alias("day"),
        reading["funcion"].alias("role"),
        reading["canal"].alias("channel"),
        transform(hourly_values, lambda text: plain_number(text)).alias("hours"),
    )


def validate_responses(files: DataFrame) -> DataFrame:
    """Return one row per response with its typed ``readings`` and a rejection ``reason`` (null if valid).

    Bills must not be based on partial days, so one incomplete reading rejects the whole response.
    """
    readings = transform("reading", _parse_reading)
    reason = (
        when(col("site").isNull(), NO_SITE)
        .when(col(MALFORMED), MALFORMED)
        .when(expr("exists(readings.day, day -> day IS NULL)"), NO_DATE)
        .when(
            expr("exists(flatten(readings.hours), amount -> amount IS NULL)"), NO_HOUR
        )
    )
    documents = parse_xml_documents(files, f"reading array<struct<{_READING_FIELDS}>>")
    return documents.withColumn("readings", readings).select(
        *FILE_COLUMNS, "readings", reason.alias("reason")
    )


def read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and validate the meter feed's responses, materializing them so they are parsed only once.

    Standalone files are split by reading, so a single file can hold a multi-year backfill. An accepted
    file may therefore have many rows, while a rejected file has a single row without readings.
    """
    validated = materialize(
        validate_responses(
            read_feed_envelopes(spark, source_dir, FEED, ["reading"], ["response"])
        )
    )
    rejected = validated.filter("reason IS NOT NULL").drop("readings")
    accepted = lookup_join(
        validated, rejected.select("file_path").distinct(), ["file_path"], "left_anti"
    )
    return union_by_name(
        [
            accepted,
            keep_first(
                rejected,
                ["file_path"],
                [array_position(lit(REJECTION_REASONS), col("reason"))],
            ),
        ]
    )


def extract_hourly_amounts(responses: DataFrame) -> DataFrame:
    """Sum main meter amounts by site, day, channel and hour, using the first accepted response per site and day."""
    readings = entries(responses.filter("reason IS NULL"), "readings", *FILE_COLUMNS)
    return (
        deduplicate_by_batch(readings, ["site", "day"], ["fetched_at", "file_path"])
        .filter((col("role") == MAIN_METER) & (col("channel") != ""))
        .select("site", "day", "channel", posexplode("hours").alias("hour", "amount"))
        .groupBy("site", "day", "channel", "hour")
        .agg(exact_sum("amount").alias("amount"))
    )


def hourly_meter_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append hourly readings for each site's new days. Rejected responses go to ``hourly_meter_rejected_files``.

    A later response can backfill a rejected day, but never overwrites a day that is already loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir, "hourly_meter_load")
    with warehouse.logging_failure(HOURLY_METER.name):
        responses = read_responses(spark, source_dir)
    warehouse.load_all(
        {
            HOURLY_METER: lambda table: table.append_new_keys(
                extract_hourly_amounts(responses), ["site", "day"]
            ),
            get_rejects_spec(FEED): lambda table: table.replace(
                responses.filter("reason IS NOT NULL")
            ),
        }
    )
    return warehouse.read(HOURLY_METER)
