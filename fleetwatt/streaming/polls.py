"""Streaming jobs for bus and charger polls. Inbox files have the ``landed_files`` schema."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, hour, lit, max_by, struct, when

from fleetwatt.functions.rules import is_true
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.plans.charging.night import (
    FAILED,
    FINISHED,
    NIGHT_KEY,
    end_of_night,
    derive_charge_states,
    filter_night_readings,
)
from fleetwatt.plans.charging.readings import (
    CONNECTOR_FEED,
    POLL_FEED,
    merge_readings,
    parse_poll_records,
)
from fleetwatt.session import materialize
from fleetwatt.streaming.runner import AVAILABLE_NOW, Pace, read_inbox, run_stream
from fleetwatt.warehouse import Table, TableSpec, Warehouse

LOW_CHARGE_PERCENT = 30

# Units whose charge sensor is known to be faulty.
FAULTY_UNITS = ("Z100000", "Z100017")

# Outside service hours, a bus in the depot is expected to have a low charge while it waits for a charger.
SERVICE_HOURS = (4, 21)

LOW_CHARGE_ALERTS = TableSpec(
    "low_charge_alerts",
    "vehicle string, polled_at timestamp_ntz, read_at timestamp_ntz, soc double, soc_text string, place string",
    day="polled_at",
)

_NIGHT_COLUMNS = """vehicle string, night date, polls bigint, failed_polls bigint, last_polled_at timestamp_ntz,
    state string, soc double, dispenser string, finished_at timestamp_ntz, bay string"""
OPEN_NIGHTS = TableSpec("open_charge_nights", _NIGHT_COLUMNS, day="night")
PAST_NIGHTS = TableSpec("past_charge_nights", _NIGHT_COLUMNS, day="night", by_day=True)


def detect_low_charge(
    poll_files: DataFrame, excluded: Collection[str] = FAULTY_UNITS
) -> DataFrame:
    """Return poll records with a low state of charge. A value of 0 means the sensor is off and is ignored."""
    in_depot = col("in_depot")
    return (
        parse_poll_records(poll_files)
        .filter(
            (col("soc") > 0)
            & (col("soc") <= LOW_CHARGE_PERCENT)
            & ~is_true(col("unit").isin(list(excluded)))
        )
        .filter(hour("polled_at").between(*SERVICE_HOURS) | ~in_depot)
        .withColumnRenamed("unit", "vehicle")
        .withColumn("soc_text", expr("concat(CAST(rint(soc) AS int), '%')"))
        .withColumn("place", when(in_depot, "En Patio").otherwise("En Via"))
    )


def update_night_summaries(summaries: DataFrame, readings: DataFrame) -> DataFrame:
    """Update the summaries of open nights with newer readings, and create summaries for new nights.

    An existing summary is treated as its night's first poll. The first poll's state is preserved, so the
    batch transition rules resume exactly where they left off.
    """
    polls = union_by_name(
        [
            summaries.withColumnRenamed("last_polled_at", "polled_at"),
            filter_night_readings(readings),
        ]
    )
    state = col("state")
    return (
        derive_charge_states(polls)
        .groupBy(*NIGHT_KEY)
        .agg(
            F.sum(coalesce("polls", lit(1))).alias("polls"),
            F.sum(coalesce("failed_polls", (state == FAILED).cast("int"))).alias(
                "failed_polls"
            ),
            F.max("polled_at").alias("last_polled_at"),
            max_by(struct("state", "soc", "dispenser", "bay"), "polled_at").alias(
                "last"
            ),
            F.min(
                coalesce("finished_at", when(state == FINISHED, col("polled_at")))
            ).alias("finished_at"),
        )
        .select("*", "last.*")
        .drop("last")
    )


def low_charge_alerts(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str | None = None,
    *,
    excluded: Collection[str] = FAULTY_UNITS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append an alert whenever a poll shows a bus low on charge."""
    warehouse = Warehouse(spark, warehouse_dir)
    polls = read_inbox(spark, inbox_dir, "landed_files", pace).filter(
        col("feed") == POLL_FEED
    )
    return run_stream(
        detect_low_charge(polls, excluded),
        warehouse,
        LOW_CHARGE_ALERTS,
        Table.append,
        pace,
    )


def stream_charge_state(
    spark: SparkSession,
    inbox_dir: str,
    assets: DataFrame,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each bus's charge through the night, and return a summary per vehicle and night.

    Polls must arrive in order, each together with its connector report. State is stored in the
    ``open_charge_nights`` table, which depot dashboards can read directly. Once a fetch time passes the
    end of a night, that night's rows move to ``past_charge_nights`` and are never updated again.
    """
    warehouse = Warehouse(spark, warehouse_dir, "stream_charge_state")

    def write_batch(open_table: Table, files: DataFrame) -> None:
        feeds = (
            files.filter(col("feed") == feed) for feed in (POLL_FEED, CONNECTOR_FEED)
        )
        is_night_over = is_true(
            end_of_night() < files.agg(F.max("fetched_at")).scalar()
        )
        summaries = update_night_summaries(
            open_table.read(), merge_readings(*feeds, assets)
        )
        summaries = materialize(summaries.withColumn("is_over", is_night_over))
        with warehouse.load(PAST_NIGHTS) as past_table:
            past_table.append_new_days(summaries.filter("is_over"))
        open_table.replace(summaries.filter("NOT is_over"))

    files = read_inbox(spark, inbox_dir, "landed_files", pace).filter(
        col("feed").isin(POLL_FEED, CONNECTOR_FEED)
    )
    open_summaries = run_stream(
        files.drop("content"), warehouse, OPEN_NIGHTS, write_batch, pace
    )
    return union_by_name([warehouse.read(PAST_NIGHTS), open_summaries]).drop("bay")
