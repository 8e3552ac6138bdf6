"""Streaming jobs for charging sessions and charger errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, session_window

from fleetwatt.functions.times import elapsed_seconds, to_instant
from fleetwatt.plans.charging.errors import (
    FAULT_KEY,
    INCIDENT_GAP_SECONDS,
    parse_errors,
)
from fleetwatt.plans.charging.sessions import parse_sessions
from fleetwatt.streaming.runner import AVAILABLE_NOW, Pace, read_inbox, run_stream
from fleetwatt.warehouse import Table, TableSpec, Warehouse

# Maximum allowed lateness of an error message.
WATERMARK_DELAY = "2 days"

DELIVERED_SESSIONS = TableSpec(
    "delivered_sessions",
    "id bigint, pulled_on date, charger string, start_at timestamp_ntz, kwh int",
    day="pulled_on",
)
SETTLED_INCIDENTS = TableSpec(
    "settled_charger_incidents",
    """charger string, connector_id bigint, description string, started_at timestamp_ntz, ended_at timestamp_ntz,
    downtime_seconds bigint""",
    day="started_at",
)


def sessionize_charger_errors(
    errors: DataFrame, watermark_delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Group a stream of errors into session windows, each emitted once the watermark passes its end."""
    # A new stream's watermark starts at the Unix epoch. A constant offset keeps pre-1970 events from being dropped as late.
    event_time = to_instant(expr("occurred_at + INTERVAL '720000' DAY"))
    return (
        parse_errors(errors)
        .dropna(subset=FAULT_KEY)
        .select(*FAULT_KEY, "occurred_at", event_time.alias("event_time"))
        .withWatermark("event_time", watermark_delay)
        .groupBy(
            *FAULT_KEY, session_window("event_time", f"{INCIDENT_GAP_SECONDS} seconds")
        )
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
        )
        .withColumn("downtime_seconds", elapsed_seconds("started_at", "ended_at"))
    )


def stream_session_dedup(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate charging sessions, keeping the record from each session's earliest pull.

    A session can be redelivered at any time, so no watermark could safely evict its id. Duplicates are
    therefore checked against the output table's id column, which avoids an unbounded state store.
    """

    def write_batch(table: Table, transactions: DataFrame) -> None:
        table.append_new_keys(
            parse_sessions(transactions).withColumnRenamed("transaction_id", "id"),
            ["id"],
        )

    warehouse = Warehouse(spark, warehouse_dir, "stream_session_dedup")
    raw_transactions = read_inbox(spark, inbox_dir, "charge_transactions", pace)
    return run_stream(
        raw_transactions, warehouse, DELIVERED_SESSIONS, write_batch, pace
    )


def stream_charger_incidents(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each charger incident once its session window closes. Open incidents stay in the state store."""
    warehouse = Warehouse(spark, warehouse_dir, "stream_charger_incidents")
    incidents = sessionize_charger_errors(
        read_inbox(spark, inbox_dir, "charger_errors", pace)
    )
    return run_stream(incidents, warehouse, SETTLED_INCIDENTS, Table.append, pace)
