"""Streaming deduplication of telemetry frames, with state bounded by a watermark.

A bus can resend a frame for up to two days after the day it was read. The state store holds only the
keys of frames that can still be resent, and is used to mark the new frames in each micro-batch.
"""

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    datediff,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fleetwatt.functions.rules import is_true
from fleetwatt.functions.times import day_first_time, to_instant
from fleetwatt.operators.reshape import with_columns_evaluated_once, union_by_name
from fleetwatt.session import scratch
from fleetwatt.sources.tables import SCHEMAS
from fleetwatt.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    compact_small_loads,
    read_inbox,
    run_stream,
)
from fleetwatt.warehouse import Table, TableSpec, Warehouse

RESEND_DAYS = 2

PASSED = "passed"
LATE = "late"
UNUSABLE = "unusable"

_DEDUP_KEYS = ["id_vehiculo", "tipo_trama", "read_at"]
_ARRIVAL_DATE_COLUMN = "fecha_archivo"

# Keys are counted in this many hash buckets, which bounds the size of the aggregation and the broadcast.
_BUCKETS = 1 << 20

# A task writes up to a month of daily partitions concurrently. Beyond that, Spark sorts its remaining rows by day.
_OPEN_DAYS = 32

_COLUMNS = f"{SCHEMAS['telemetry_frames']}, read_at timestamp_ntz"
FRAME_TABLES = {
    PASSED: TableSpec("passed_frames", _COLUMNS, day=_ARRIVAL_DATE_COLUMN, by_day=True),
    LATE: TableSpec("late_frames", _COLUMNS, day=_ARRIVAL_DATE_COLUMN),
    UNUSABLE: TableSpec("unusable_frames", _COLUMNS, day=_ARRIVAL_DATE_COLUMN),
}


def _rejection_reason(resend_days: int, latest_arrival: date | None = None) -> Column:
    """Return why a row is rejected, or null. Files dated before ``latest_arrival`` are late: state may have expired."""
    age_days = datediff(_ARRIVAL_DATE_COLUMN, col("read_at").cast("date"))
    is_late = (age_days > resend_days) | (
        col(_ARRIVAL_DATE_COLUMN) < lit(latest_arrival)
    )
    return when(isnull("id_vehiculo") | ~is_true(age_days >= 0), UNUSABLE).when(
        is_late, LATE
    )


def deduplicate_frame_keys(
    frames: DataFrame, resend_days: int = RESEND_DAYS
) -> DataFrame:
    """Return a stream that emits each valid frame's key in the micro-batch where it first appears."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # A key expires one delay after its arrival, measured by a watermark that itself lags by one delay. A delay
    # of just over half the resend window therefore retains it for exactly the days on which it can be resent.
    watermark_delay = f"{12 * resend_days + 1} hours"
    valid_keys = frames.filter(_rejection_reason(resend_days).isNull()).select(
        *_DEDUP_KEYS, _ARRIVAL_DATE_COLUMN
    )
    # Avoid skew: the stateful operator has no map-side phase and would send all copies of a stuck frame to one task.
    pre_deduplicated = valid_keys.mapInArrow(deduplicate_batches, valid_keys.schema)
    arrivals = pre_deduplicated.select(
        *_DEDUP_KEYS,
        to_instant(col(_ARRIVAL_DATE_COLUMN).cast("timestamp_ntz")).alias("event_time"),
    )
    return (
        arrivals.withWatermark("event_time", watermark_delay)
        .dropDuplicatesWithinWatermark(_DEDUP_KEYS)
        .drop("event_time")
    )


def select_first_arrivals(df: DataFrame) -> DataFrame:
    """Return the earliest-arriving frame for each key that has an ``unseen`` marker row.

    Stateful deduplication alone would keep whichever copy a task saw first, even if a batch spans several
    days. Picking the earliest requires sorting full rows, so it is done only in hash buckets whose frames and
    markers do not match one-to-one. Frames in the other buckets are new and unique, and skip the shuffle.
    """
    is_frame = isnull("unseen")
    key_hash = xxhash64(*_DEDUP_KEYS)
    bucket = pmod(key_hash, lit(_BUCKETS))
    # A marker whose frame was quarantined could cancel out a duplicate in the count, but not in the checksum.
    bucket_aggs = F.sum(when(is_frame, 1).otherwise(-1)).alias("surplus"), bit_xor(
        key_hash
    ).alias("checksum")
    mismatched_buckets = (
        df.groupBy(bucket.alias("_bucket"))
        .agg(*bucket_aggs)
        .filter("surplus != 0 OR checksum != 0")
    )
    dedup_buckets = broadcast(mismatched_buckets.select("_bucket"))
    join_condition = bucket == col("_bucket")

    payload = struct(
        _ARRIVAL_DATE_COLUMN,
        *df.drop(*_DEDUP_KEYS, _ARRIVAL_DATE_COLUMN, "unseen").columns,
    )
    dedup_aggs = F.min(when(is_frame, payload)).alias("first"), F.max("unseen").alias(
        "new"
    )
    first_arrivals = (
        df.join(dedup_buckets, join_condition, "left_semi")
        .groupBy(*_DEDUP_KEYS)
        .agg(*dedup_aggs)
        .filter("new")
    )
    unique_frames = (
        df.join(dedup_buckets, join_condition, "left_anti")
        .filter(is_frame)
        .drop("unseen")
    )
    return union_by_name(
        [first_arrivals.select(*_DEDUP_KEYS, "first.*"), unique_frames]
    )


def stream_frame_dedup(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str | None = None,
    *,
    resend_days: int = RESEND_DAYS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate frames, keeping state only for the resend window, and quarantine late and unusable rows.

    The deduplication key is vehicle, frame type and read time. Files must arrive in date order. Full rows
    are written to ``passed_frames``, ``late_frames`` or ``unusable_frames``, and the run log records each
    table's row count per batch. Returns the key, arrival date and outcome of all stored rows.
    """
    warehouse = Warehouse(spark, warehouse_dir, "stream_frame_dedup")

    def quarantine_rows(outcome: str, df: DataFrame, batch_id: int) -> None:
        with warehouse.load(FRAME_TABLES[outcome]) as table:
            if table.batch < batch_id:
                table.batch = batch_id
                table.append(df.filter(col("flaw") == outcome))
                compact_small_loads(table)

    def write_batch(passed_table: Table, batch_df: DataFrame) -> None:
        # A stream runs in a cloned session, so this does not affect the caller's configuration.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _OPEN_DAYS
        )
        rejection_reason = when(
            isnull("unseen"),
            _rejection_reason(resend_days, max(passed_table.days(), default=None)),
        )
        with scratch(spark) as materialize_temp:
            classified = materialize_temp(batch_df.withColumn("flaw", rejection_reason))
            for outcome in (LATE, UNUSABLE):
                quarantine_rows(outcome, classified, passed_table.batch)
            passed_table.append(
                select_first_arrivals(classified.filter("flaw IS NULL").drop("flaw"))
            )

    raw_frames = read_inbox(spark, inbox_dir, "telemetry_frames", pace)
    frames = with_columns_evaluated_once(
        raw_frames, read_at=day_first_time("fecha_hora_lectura_dato", fraction=True)
    )
    frames_with_markers = union_by_name(
        [
            frames,
            deduplicate_frame_keys(frames, resend_days).withColumn("unseen", lit(True)),
        ]
    )
    run_stream(frames_with_markers, warehouse, FRAME_TABLES[PASSED], write_batch, pace)
    stored = union_by_name(
        warehouse.read(spec).withColumn("outcome", lit(name))
        for name, spec in FRAME_TABLES.items()
    )
    renamed = stored.withColumnsRenamed(
        {
            "id_vehiculo": "vehicle",
            "tipo_trama": "frame_type",
            _ARRIVAL_DATE_COLUMN: "arrived_on",
        }
    )
    return renamed.select("vehicle", "frame_type", "read_at", "arrived_on", "outcome")
