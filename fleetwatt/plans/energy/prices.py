"""Load published prices, tariffs and indices as long-format time series."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    posexplode,
    regexp_replace,
    when,
)

from fleetwatt.functions.numbers import comma_decimal
from fleetwatt.functions.rules import is_true
from fleetwatt.functions.times import iso_day, spanish_day
from fleetwatt.operators.increments import filter_after_watermark
from fleetwatt.session import materialize
from fleetwatt.sources.tables import HOUR_COLUMNS, empty_table, read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# Series names as published by the market: the spot price, the two contracted kWh blocks,
# the scarcity trigger price and the price paid when that trigger is exceeded.
SPOT, BLOCK1, BLOCK2 = HOURLY_SERIES = ("bolsa", "bloque1", "bloque2")
SCARCITY_TRIGGER = "escasez_activacion"
SCARCITY_PRICE = "escasez_ponderado"

# Exclusive lower bound for a series with no stored data.
INITIAL_WATERMARK = date(2021, 1, 1)

MARKET_PRICES = TableSpec(
    "market_prices", "series string, day date, hour int, value double", day="day"
)


def parse_published_day() -> Column:
    """Parse ``fecha`` as an ISO or Spanish date, since publishers use both formats."""
    return coalesce(iso_day("fecha"), spanish_day("fecha"))


def get_new_prices(market_series: DataFrame, existing_prices: DataFrame) -> DataFrame:
    """Return one row per series, day and hour for the days after each series' watermark.

    Later pulls never revise a day or backfill a gap. Daily and monthly series have a null hour.
    """
    parsed = market_series.withColumns(
        {"series": col("serie"), "day": parse_published_day()}
    )
    is_hourly = col("series").isin(*HOURLY_SERIES)
    values = when(is_hourly, array(HOUR_COLUMNS)).otherwise(
        array(comma_decimal("valor"))
    )
    return (
        filter_after_watermark(
            parsed, existing_prices, "series", "day", "pulled_on", INITIAL_WATERMARK
        )
        .select("series", "day", posexplode(values).alias("hour", "value"))
        .groupBy("series", "day", when(is_hourly, col("hour")).alias("hour"))
        .agg(F.max("value").alias("value"))
    )


def read_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the prices that a full load of the ``market_series`` extract would produce."""
    market_series = read_table(spark, source_dir, "market_series")
    return materialize(
        get_new_prices(market_series, empty_table(spark, MARKET_PRICES.columns))
    )


def series_value(name: str) -> Column:
    """Return an aggregate expression that selects one series' value from long-format prices."""
    return F.max(when(col("series") == name, col("value")))


def compute_effective_prices(prices: DataFrame) -> DataFrame:
    """Compute the hourly price paid: the scarcity price replaces any spot price above the day's trigger."""
    scarcity_prices = (
        prices.filter(col("series").isin(SCARCITY_TRIGGER, SCARCITY_PRICE))
        .groupBy("day")
        .agg(
            series_value(SCARCITY_TRIGGER).alias("trigger"),
            series_value(SCARCITY_PRICE).alias("scarcity"),
        )
    )
    return (
        prices.filter(col("series") == SPOT)
        .join(scarcity_prices, "day", "left")
        .withColumn("replaced", is_true(col("value") > col("trigger")))
        .withColumn("effective_price", expr("IF(replaced, scarcity, value)"))
        .selectExpr("day", "hour", "value AS spot_price", "effective_price", "replaced")
    )


def market_prices_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new days to every series and export each series as CSV under ``exports/market_prices``.

    Writes one run log entry for the table and one named ``market_prices/<series>`` per series.
    """
    warehouse = Warehouse(spark, warehouse_dir, "market_prices_load")
    with warehouse.load(MARKET_PRICES) as table:
        existing_prices = table.read()
        table.append(
            get_new_prices(
                read_table(spark, source_dir, "market_series"), existing_prices
            )
        )
        export_df = table.read().withColumn(
            "name", regexp_replace("series", r"\W", "_")
        )
        warehouse.export_csv(MARKET_PRICES.name, export_df, split_by=["name"])
    previous_counts = dict(existing_prices.groupBy("series").count().collect())
    for series, row_count, last_day in (
        table.read().groupBy("series").agg(count("*"), F.max("day")).collect()
    ):
        warehouse.log(
            f"{MARKET_PRICES.name}/{series}",
            row_count - previous_counts.get(series, 0),
            last_day,
        )
    return table.read()


def effective_spot_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hourly spot price with the scarcity rule applied."""
    return compute_effective_prices(read_prices(spark, source_dir))
