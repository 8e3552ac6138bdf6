"""Alerts for buses that stop reporting, detected with keyed state and event-time timeouts.

The latest signal across the fleet drives event time. A bus's state holds its recent *sessions*, runs of
signals without a long gap, and times out when the gap after the last session exceeds the maximum. Other
buses' signals therefore open the alert, and the bus's own next signal closes it.

Spark builds several pandas DataFrames for each key it processes, which costs far more than tracking one
bus. Buses are therefore grouped into hash buckets, and a bucket uses the earliest timeout of its buses.

Days must arrive in order, but a day's files may arrive in any order and across any number of batches. A
late file can then shorten or invalidate a silence, so alerts are stored as revisions.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetwatt.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_first_time,
    from_instant,
    to_instant,
)
from fleetwatt.operators.conform import column_types
from fleetwatt.operators.ordering import keep_last
from fleetwatt.operators.reshape import with_columns_evaluated_once
from fleetwatt.session import register_pickle_by_value
from fleetwatt.streaming.runner import AVAILABLE_NOW, Pace, read_inbox, run_stream
from fleetwatt.warehouse import Table, TableSpec, Warehouse

register_pickle_by_value(__name__)

MAX_GAP_SECONDS = SECONDS_PER_HOUR

# The watermark lags the latest event time by a day, so signals from that same day are never late.
_STATE_RETENTION_MS = 1000 * SECONDS_PER_DAY

# Maximum parallelism of the stateful operator. Changing this invalidates existing checkpoints.
_NUM_STATE_BUCKETS = 512

_SESSION_COLUMNS = "first long, last long, soc_at long, soc double"
_STATE_COLUMNS = f"buses array<struct<vehicle string, spells array<struct<{_SESSION_COLUMNS}>>, is_silent boolean>>"
_CHANGE_COLUMNS = (
    "vehicle string, last_heard_at long, back_at long, soc double, withdrawn boolean"
)

SILENCE_ALERTS = TableSpec(
    "silence_alerts",
    "vehicle string, last_heard_at timestamp_ntz, back_at timestamp_ntz, soc double, withdrawn boolean, revision long",
    day="last_heard_at",
)


class SignalSession(NamedTuple):
    """Signals from ``first`` to ``last``, in milliseconds, with the last known state of charge and its timestamp."""

    first: int
    last: int
    soc_at: int | None
    soc: float | None


def merge_sessions(
    sessions: Iterable[SignalSession], max_gap_ms: int
) -> list[SignalSession]:
    """Merge sessions at most ``max_gap_ms`` apart and forward-fill ``soc``. Order and duplicates do not matter."""
    merged, readings = [], []
    for session in sorted(sessions, key=lambda session: session.first):
        if session.soc is not None:
            readings = [max([*readings, (session.soc_at, session.soc)])]
        base = (
            merged.pop()
            if merged and session.first - merged[-1].last <= max_gap_ms
            else session
        )
        merged.append(
            SignalSession(
                base.first,
                max(base.last, session.last),
                *max(readings, default=(None, None)),
            )
        )
    return merged


def _find_silences(
    sessions: list[SignalSession], is_silent: bool
) -> dict[int, tuple[int | None, float | None]]:
    """Map each silence's start time to its end time (``None`` if ongoing) and the last known state of charge."""
    closed_silences = {
        session.last: (next_session.first, session.soc)
        for session, next_session in pairwise(sessions)
    }
    return closed_silences | {
        session.last: (None, session.soc) for session in sessions[-1:] if is_silent
    }


def _group_sessions_by_vehicle(batch: pd.DataFrame) -> dict[str, list[SignalSession]]:
    sessions = defaultdict(list)
    columns = (batch[name].tolist() for name in ("vehicle", *SignalSession._fields))
    for vehicle, first, last, soc_at, soc in zip(*columns, strict=True):
        soc_reading = (None, None) if pd.isna(soc) else (int(soc_at), soc)
        sessions[vehicle].append(SignalSession(first, last, *soc_reading))
    return sessions


def preaggregate_sessions(frames: DataFrame, max_gap_ms: int) -> DataFrame:
    """Pre-aggregate raw frames into sessions within tumbling windows of ``max_gap_ms``, before any shuffle.

    A frame counts as a signal at its send time if that falls on its file's date; other times are unreliable.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_signals = pa.table(batch).sort_by(
                [("at", "ascending"), ("soc", "ascending")]
            )
            grouped = sorted_signals.group_by(["vehicle", "slot"], use_threads=False)
            sessions = grouped.aggregate(
                [("at", "min"), ("at", "max"), ("soc_at", "max"), ("soc", "last")]
            )
            yield from sessions.drop_columns("slot").rename_columns(
                ["vehicle", *SignalSession._fields]
            ).to_batches()

    parsed = with_columns_evaluated_once(
        frames, sent_at=day_first_time("fecha_hora_envio_dato", fraction=True)
    )
    signals = parsed.where(
        "id_vehiculo IS NOT NULL AND date(sent_at) = fecha_archivo"
    ).select(
        col("id_vehiculo").alias("vehicle"),
        unix_millis(to_instant("sent_at")).alias("at"),
        col("nivel_restante_energia").alias("soc"),
    )
    windowed = signals.selectExpr(
        "*", f"floor(at / {max_gap_ms}) AS slot", "IF(soc IS NULL, NULL, at) AS soc_at"
    )
    return windowed.mapInArrow(aggregate_batches, f"vehicle string, {_SESSION_COLUMNS}")


def detect_silence_revisions(
    frames: DataFrame, longest_pause_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return a stream that emits a row whenever a silence begins, ends, is corrected, or is ``withdrawn``."""
    max_gap_ms = 1000 * longest_pause_seconds
    column_names = list(column_types(_CHANGE_COLUMNS))

    def get_timeout(sessions: list[SignalSession]) -> int:
        return sessions[-1].last + max_gap_ms - _STATE_RETENTION_MS

    def update_state(
        key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (stored_buses,), watermark = (
            state.getOption or ([],),
            state.getCurrentWatermarkMs(),
        )
        buses = {
            vehicle: ([SignalSession(*session) for session in sessions], silent)
            for vehicle, sessions, silent in stored_buses
        }
        # Only buses that have timed out or have new signals can change.
        to_update = {
            bus: sessions
            for bus, (sessions, silent) in buses.items()
            if not silent and get_timeout(sessions) < watermark
        }
        for batch in batches:
            for vehicle, new_sessions in _group_sessions_by_vehicle(batch).items():
                stored_sessions, _ = buses.setdefault(vehicle, ([], False))
                to_update[vehicle] = merge_sessions(
                    chain(to_update.get(vehicle, stored_sessions), new_sessions),
                    max_gap_ms,
                )

        changes = []
        for vehicle, sessions in to_update.items():
            is_silent = get_timeout(sessions) < watermark
            old_gaps, new_gaps = _find_silences(*buses[vehicle]), _find_silences(
                sessions, is_silent
            )
            changes += [
                (vehicle, start, *gap, False)
                for start, gap in new_gaps.items()
                if old_gaps.get(start) != gap
            ]
            changes += [
                (vehicle, start, None, None, True)
                for start in old_gaps.keys() - new_gaps.keys()
            ]
            # No new signal can precede the watermark, so of the sessions started by then, only the last is needed.
            expired_count = sum(
                next_session.first <= watermark for next_session in sessions[1:]
            )
            buses[vehicle] = sessions[expired_count:], is_silent

        state.update(
            (
                [
                    (vehicle, list(map(tuple, sessions)), silent)
                    for vehicle, (sessions, silent) in buses.items()
                ],
            )
        )
        if timeouts := [
            get_timeout(sessions) for sessions, silent in buses.values() if not silent
        ]:
            state.setTimeoutTimestamp(min(timeouts))
        if changes:
            yield pd.DataFrame(changes, columns=column_names, dtype=object)

    revisions = (
        preaggregate_sessions(frames, max_gap_ms)
        .withColumn("group", pmod(xxhash64("vehicle"), lit(_NUM_STATE_BUCKETS)))
        .withColumn("event_time", timestamp_millis("last"))
        .withWatermark("event_time", f"{_STATE_RETENTION_MS} milliseconds")
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            _CHANGE_COLUMNS,
            _STATE_COLUMNS,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    timestamp_columns = {
        name: from_instant(timestamp_millis(name))
        for name in ("last_heard_at", "back_at")
    }
    return revisions.withColumns(timestamp_columns)


def get_latest_silence_alerts(alerts: DataFrame) -> DataFrame:
    """Return each alert's latest revision, unless withdrawn. ``back_at`` is null while the bus is still silent."""
    latest = keep_last(alerts, ["vehicle", "last_heard_at"], ["revision"])
    return latest.where("NOT withdrawn").drop("withdrawn", "revision")


def stream_silent_buses(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str | None = None,
    *,
    longest_pause_seconds: int = MAX_GAP_SECONDS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Open an alert when a bus is silent for over ``longest_pause_seconds``, and close it when signals resume.

    Alerts include the last known state of charge. Every change is appended to ``silence_alerts``.
    Returns the latest revision of each silence.
    """

    def write_batch(table: Table, revisions: DataFrame) -> None:
        table.append(revisions.withColumn("revision", lit(table.batch)))

    warehouse = Warehouse(spark, warehouse_dir, "stream_silent_buses")
    revisions = detect_silence_revisions(
        read_inbox(spark, inbox_dir, "telemetry_frames", pace), longest_pause_seconds
    )
    return get_latest_silence_alerts(
        run_stream(revisions, warehouse, SILENCE_ALERTS, write_batch, pace)
    )
