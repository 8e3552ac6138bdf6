"""Approximate distinct counts of cards and vehicles per line.

Daily distinct counts are not additive, but their theta sketches can be merged. The estimates are
exact up to about 16,000 values and within about 1% above that, regardless of row order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# A sketch retains at most 2 ** SKETCH_LG_NOM_ENTRIES hashes.
SKETCH_LG_NOM_ENTRIES = 14

_SKETCH_COLUMNS = {"cards": "numero_tarjeta", "vehicles": "id_vehiculo"}

DAILY_REACH = TableSpec(
    "daily_fare_reach",
    "system string, line string, day date, taps bigint, cards binary, vehicles binary",
    day="day",
)


def _build_theta_sketch(col_name: str) -> Column:
    # Hash values first, because theta sketches ignore empty strings.
    return theta_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), SKETCH_LG_NOM_ENTRIES
    )


def build_daily_sketches(taps: DataFrame) -> DataFrame:
    """Count taps and build card and vehicle sketches per system, line and travel day."""
    return (
        taps.dropna(subset=["linea", "fecha_transaccion"])
        .groupBy(
            col("sistema").alias("system"),
            col("linea").alias("line"),
            col("fecha_transaccion").cast("date").alias("day"),
        )
        .agg(
            count("*").alias("taps"),
            *(
                _build_theta_sketch(source_col).alias(name)
                for name, source_col in _SKETCH_COLUMNS.items()
            )
        )
    )


def estimate_reach(sketches: DataFrame, period: str) -> DataFrame:
    """Merge daily sketches into distinct count estimates per ``week``, ``month``, ``quarter`` or ``year``."""
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_LG_NOM_ENTRIES)).alias(name)
        for name in _SKETCH_COLUMNS
    )
    by_period = sketches.groupBy("system", "line", trunc("day", period).alias(period))
    return by_period.agg(F.sum("taps").alias("taps"), *estimates)


def approx_fare_reach(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily sketches and use them to estimate each line's monthly distinct cards and vehicles."""
    with Warehouse(spark, warehouse_dir, "approx_fare_reach").load(
        DAILY_REACH
    ) as table:
        table.replace(build_daily_sketches(read_table(spark, source_dir, "fare_taps")))
    return estimate_reach(table.read(), "month")
