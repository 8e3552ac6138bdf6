"""Outage frequency and duration per bus, with overlapping outages merged to avoid double counting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    try_divide,
)

from fleetwatt.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, elapsed_seconds
from fleetwatt.operators.ordering import keep_last
from fleetwatt.operators.spans import merge_intervals
from fleetwatt.plans.maintenance.downtime import read_outages
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.responses import read_feed
from fleetwatt.warehouse import TableSpec, Warehouse

# A return to the workshop within this interval suggests the previous repair failed.
REPEAT_FAILURE_SECONDS = 3 * SECONDS_PER_DAY

WORKSHOP_STAYS = TableSpec(
    "workshop_stays",
    """plate string, opened_at timestamp_ntz, closed_at timestamp_ntz, outages bigint, is_open boolean,
    down_seconds bigint, service_seconds bigint""",
    day="opened_at",
)
FLEET_RELIABILITY = TableSpec(
    "fleet_reliability",
    """plate string, outages bigint, stays bigint, relapses bigint, is_down boolean, down_hours double,
    mean_repair_hours double, mean_service_hours double, availability double""",
)


def build_workshop_stays(outages: DataFrame, as_of: date) -> DataFrame:
    """Merge each bus's overlapping outages into workshop stays, as of the start of ``as_of``.

    An outage reported as open and later as closed is deduplicated, keeping the latest end time. Open
    outages are capped at ``as_of``. ``service_seconds`` is the uptime since the previous stay. Outages
    that have a null plate or end before they start are dropped.
    """
    as_of_ts = lit(as_of).cast("timestamp_ntz")
    outage_keys = ["plate", "outage_id", "opened_at"]
    started_outages = outages.filter(
        isnotnull("plate") & (col("opened_at") < as_of_ts)
    ).select(*outage_keys, "closed_at")
    intervals = keep_last(started_outages, outage_keys, ["closed_at"]).withColumns(
        {
            "is_open": coalesce(col("closed_at") > as_of_ts, lit(True)),
            "closed_at": least("closed_at", as_of_ts),
        }
    )
    stay_aggs = count("*").alias("outages"), bool_or("is_open").alias("is_open")
    return (
        merge_intervals(intervals, ["plate"], "opened_at", "closed_at", *stay_aggs)
        .withColumn("down_seconds", elapsed_seconds("opened_at", "closed_at"))
        .withColumn("service_seconds", elapsed_seconds("previous_end", "opened_at"))
    )


def compute_reliability_by_bus(
    stays: DataFrame, as_of: date, relapse_seconds: int = REPEAT_FAILURE_SECONDS
) -> DataFrame:
    """Compute reliability metrics per bus, including mean duration of closed stays and mean uptime between stays.

    ``availability`` is the fraction of time in service between the bus's first outage and ``as_of``.
    """
    observed_seconds = elapsed_seconds(
        F.min("opened_at"), lit(as_of).cast("timestamp_ntz")
    )
    return stays.groupBy("plate").agg(
        F.sum("outages").alias("outages"),
        count("*").alias("stays"),
        count_if(col("service_seconds") <= relapse_seconds).alias("relapses"),
        bool_or("is_open").alias("is_down"),
        (F.sum("down_seconds") / SECONDS_PER_HOUR).alias("down_hours"),
        (avg(expr("IF(is_open, NULL, down_seconds)")) / SECONDS_PER_HOUR).alias(
            "mean_repair_hours"
        ),
        (avg("service_seconds") / SECONDS_PER_HOUR).alias("mean_service_hours"),
        (1 - try_divide(F.sum("down_seconds"), observed_seconds)).alias("availability"),
    )


def fleet_reliability(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    relapse_seconds: int = REPEAT_FAILURE_SECONDS,
) -> DataFrame:
    """Rebuild the workshop stays and each bus's availability, mean time to repair and mean time between failures."""
    warehouse = Warehouse(spark, warehouse_dir, "fleet_reliability")
    with warehouse.load(WORKSHOP_STAYS) as stays_table:
        stays_table.replace(
            build_workshop_stays(
                read_outages(read_feed(spark, source_dir, "outages")), as_of
            )
        )
    with warehouse.load(FLEET_RELIABILITY) as reliability_table:
        reliability_table.replace(
            compute_reliability_by_bus(stays_table.read(), as_of, relapse_seconds)
        )
    return reliability_table.read()
