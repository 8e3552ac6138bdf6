"""Energy consumption measured at depot substations, used to cross-check the supplier's meters."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnull,
    regexp_extract,
    struct,
    when,
)

from fleetwatt.functions.numbers import EXACT_DECIMAL_TYPE, plain_number
from fleetwatt.functions.text import null_if
from fleetwatt.functions.times import (
    SECONDS_PER_HOUR,
    day_first_day,
    twelve_hour_seconds,
)
from fleetwatt.operators.ordering import with_lag
from fleetwatt.operators.reshape import with_columns_evaluated_once
from fleetwatt.sources.responses import read_feed_lines
from fleetwatt.warehouse import TableSpec, Warehouse

# Export line format: ``date;time;x:substation:y;nn - register;cumulative MWh;unit``.
FIELDS = ("date_text", "time_text", "place_text", "register_text", "value_text")

# The two registers that measure active energy.
ACTIVE_REGISTERS = ("Energia Activa en demanda", "Energia Activa en demanda Fase R")

# Maximum delta between consecutive readings, in MWh. Anything larger is a register jump or reset.
MAX_READING_DELTA = Decimal("1.5")

SUBSTATION_READINGS = TableSpec(
    "substation_readings",
    f"file_path string, day date, second int, substation string, register string, mwh double, exact_mwh {EXACT_DECIMAL_TYPE}",
    day="day",
    by_day=True,
)
SUBSTATION_CONSUMPTION = TableSpec(
    "substation_consumption",
    "day date, substation string, hour int, kwh double",
    day="day",
)


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse export lines into typed readings, dropping rows where any of :data:`FIELDS` fails to parse."""
    date_col, time_col, place_col, register_col, value_col = FIELDS
    readings = with_columns_evaluated_once(
        lines,
        day=day_first_day(date_col),
        second=twelve_hour_seconds(time_col),
        substation=null_if(regexp_extract(place_col, "^[^:]*:([^:]*):", 1), ""),
        register=null_if(regexp_extract(register_col, "- (.*)", 1), ""),
        mwh=plain_number(value_col),
        exact_mwh=plain_number(value_col, EXACT_DECIMAL_TYPE),
    )
    return readings.drop(*FIELDS).dropna(
        subset=["day", "second", "substation", "register", "mwh"]
    )


def compute_hourly_consumption(
    readings: DataFrame, max_delta: Decimal = MAX_READING_DELTA
) -> DataFrame:
    """Compute kWh per day, substation and hour from the deltas of the active energy registers.

    A delta whose magnitude exceeds ``max_delta`` is excluded, but its reading is still the baseline for the next.
    """
    partition_cols = ["day", "substation", "register"]
    deduplicated = (
        readings.filter(col("register").isin(*ACTIVE_REGISTERS))
        .groupBy(*partition_cols, "second", struct("mwh", "exact_mwh").alias("reading"))
        .agg(count("*").alias("copies"))
        .withColumn("hour", floor(col("second") / SECONDS_PER_HOUR))
    )
    # Readings that overflow the decimal type are subtracted as doubles.
    approx_delta = expr("reading.mwh - previous.mwh").try_cast(EXACT_DECIMAL_TYPE)
    delta = coalesce(
        expr("reading.exact_mwh - previous.exact_mwh"),
        approx_delta,
        when(isnull("previous"), 0),
    )
    is_valid_delta = F.abs(delta) <= max_delta
    return (
        with_lag(
            deduplicated,
            partition_cols,
            ["second", "reading"],
            "reading",
            "previous",
            stretch=col("hour"),
        )
        # A duplicate of an excluded reading has a delta of 0, so its hour is still reported.
        .filter(is_valid_delta | (col("copies") > 1))
        .groupBy("day", "substation", "hour")
        .agg(F.sum(when(is_valid_delta, delta * 1000).otherwise(0)).alias("kwh"))
    )


def substation_consumption(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest new substation exports as typed daily readings and rebuild the hourly consumption table.

    The exports are headerless UTF-16LE files of any size. A CSV copy of the result is written to ``exports``.
    """
    warehouse = Warehouse(spark, warehouse_dir, "substation_consumption")
    with warehouse.load(SUBSTATION_READINGS) as readings:
        loaded_files = readings.read().select("file_path").distinct()
        lines = read_feed_lines(
            spark, source_dir, "substation", FIELDS, ";", "UTF-16LE", skip=loaded_files
        )
        readings.append(parse_exports(lines))
    with warehouse.load(SUBSTATION_CONSUMPTION) as table:
        table.replace(compute_hourly_consumption(readings.read()))
        warehouse.export_csv(SUBSTATION_CONSUMPTION.name, table.read())
    return table.read()
