"""Hourly charging load on each company's power supply."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from fleetwatt.functions.times import SECONDS_PER_HOUR, from_instant, to_instant
from fleetwatt.operators.skew import lookup_join
from fleetwatt.operators.temporal import count_overlaps
from fleetwatt.plans.charging.sessions import parse_sessions
from fleetwatt.plans.fleet import get_chargers
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

_MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

CHARGING_LOAD_PROFILE = TableSpec(
    "charging_load_profile",
    """company string, hour_start timestamp_ntz, sessions bigint, kwh double, peak_sessions bigint,
    peak_at timestamp_ntz""",
    day="hour_start",
)


def _truncate_to_hour(epoch_micros: Column) -> Column:
    return epoch_micros - pmod(epoch_micros, lit(_MICROS_PER_HOUR))


def compute_hourly_load(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute active sessions, energy, peak concurrency and time of the peak per company and clock hour.

    A session is active from its start (inclusive) to its end (exclusive), and its energy is prorated
    over that interval. Sessions at unknown chargers are grouped under a null company.
    """
    start = col("start")
    end = col("end")
    hour = col("hour_start")
    bound_cols = (
        unix_micros(to_instant(f"{name}_at")).alias(name) for name in ("start", "end")
    )
    intervals = materialize(
        sessions.filter("end_at > start_at").select("charger", "kwh", *bound_cols)
    )
    hourly_slices = lookup_join(intervals, get_chargers(assets), ["charger"]).select(
        "*",
        struct("company").alias("owner"),
        explode(
            sequence(
                _truncate_to_hour(start),
                _truncate_to_hour(end - 1),
                lit(_MICROS_PER_HOUR),
            )
        ).alias("hour_start"),
    )
    keys = ["owner", "hour_start"]
    slice_start = greatest(start, hour)
    slice_end = least(end, hour + _MICROS_PER_HOUR)
    prorated_kwh = coalesce("kwh", lit(0)) * ((slice_end - slice_start) / (end - start))
    totals = hourly_slices.groupBy(*keys).agg(
        count("*").alias("sessions"), F.sum(prorated_kwh).alias("kwh")
    )
    peaks = (
        count_overlaps(hourly_slices, keys, slice_start, slice_end)
        .groupBy(*keys)
        .agg(
            F.max("active").alias("peak_sessions"),
            max_by("since", struct("active", -col("since"))).alias("peak_at"),
        )
    )
    timestamp_cols = {
        name: from_instant(timestamp_micros(name)) for name in ("hour_start", "peak_at")
    }
    return (
        totals.join(peaks, keys)
        .withColumns(timestamp_cols)
        .select("owner.company", "*")
        .drop("owner")
    )


def charging_load_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild each company's hourly charging energy and peak concurrent sessions, for charger and supply planning."""
    with Warehouse(spark, warehouse_dir).load(CHARGING_LOAD_PROFILE) as table:
        sessions = parse_sessions(read_table(spark, source_dir, "charge_transactions"))
        table.replace(
            compute_hourly_load(sessions, read_table(spark, source_dir, "assets"))
        )
    return table.read()
