"""Charge events for the night shift, detected with keyed state and event-time timeouts.

State is keyed by bus and night and holds the charge state as of the latest poll. A poll showing that
charging has ended emits an event immediately. A bus that stops appearing in polls while charging has no
input row to trigger an event, so its timeout emits one once fetches advance the watermark past its
deadline. A final timeout evicts the state when the night ends.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetwatt.functions.times import from_instant, operating_day, to_instant
from fleetwatt.operators.conform import column_types
from fleetwatt.operators.reshape import with_columns_evaluated_once, union_by_name
from fleetwatt.plans.charging.night import FAILED, FINISHED, NIGHT_START, end_of_night
from fleetwatt.plans.charging.readings import (
    CONNECTOR_FEED,
    DISCONNECTED,
    POLL_FEED,
    STOPPED,
    get_target_soc,
    parse_connector_records,
    parse_bus_polls,
)
from fleetwatt.session import register_pickle_by_value
from fleetwatt.streaming.runner import AVAILABLE_NOW, Pace, read_inbox, run_stream
from fleetwatt.warehouse import Table, TableSpec, Warehouse

register_pickle_by_value(__name__)

CHARGING = "Charging"
SILENT = "Silent"
UNFINISHED = "Unfinished"

# Polls are hourly, so a bus with no reading for longer than this has missed one.
TIMEOUT_SECONDS = 90 * 60

_STATE_COLUMNS = (
    "polled_at long, state string, soc double, dispenser string, overdue boolean"
)
_EVENT_COLUMNS = (
    "vehicle string, event string, happened_at long, soc double, dispenser string"
)

CHARGE_EVENTS = TableSpec(
    "charge_events",
    "vehicle string, night date, event string, happened_at timestamp_ntz, soc double, dispenser string",
    day="night",
)


class ChargeReading(NamedTuple):
    """The merged bus and charger reading for one poll. Timestamps are in microseconds."""

    polled_at: int
    state: str
    soc: float | None
    dispenser: str | None
    target_soc: float | None


class Charge(NamedTuple):
    """A bus's charge state as of its latest poll, and whether it has since been reported ``overdue``."""

    polled_at: int
    state: str
    soc: float | None
    dispenser: str | None
    overdue: bool = False

    def after(self, reading: ChargeReading) -> "Charge":
        """Return the next state, using the transition rules that ``derive_charge_states`` applies to a whole night."""
        state = reading.state
        if self.state == FINISHED:
            state = FINISHED
        elif state == STOPPED or state == DISCONNECTED != self.state:
            reached_target = (
                None not in (reading.soc, reading.target_soc)
                and reading.soc >= reading.target_soc
            )
            state = FINISHED if reached_target else FAILED
        dispenser = self.dispenser if reading.dispenser is None else reading.dispenser
        return Charge(reading.polled_at, state, reading.soc, dispenser)


class NightChargeTracker:
    """State machine that tracks one bus's charge over one night and collects its ``events``."""

    def __init__(self, charge: Charge | None, night_end: int, timeout_micros: int):
        self.charge = charge
        self.night_end = night_end
        self.patience = timeout_micros
        self.events: list[tuple] = []

    def _is_awaited(self) -> bool:
        return (
            self.charge is not None
            and self.charge.state == CHARGING
            and not self.charge.overdue
        )

    def _report(self, event: str, event_time: int) -> None:
        self.events.append((event, event_time, self.charge.soc, self.charge.dispenser))

    def deadline(self) -> int:
        """Return the event time after which the state times out unless another poll arrives."""
        return (
            min(self.charge.polled_at + self.patience, self.night_end)
            if self._is_awaited()
            else self.night_end
        )

    def wait_until(self, event_time: int) -> None:
        """Advance to ``event_time`` without a reading, recording an event if a charging bus is overdue."""
        if self._is_awaited() and event_time > self.deadline():
            self._report(
                SILENT if self.deadline() < self.night_end else UNFINISHED,
                self.deadline(),
            )
            self.charge = self.charge._replace(overdue=True)

    def see(self, reading: ChargeReading) -> None:
        """Apply a reading. The night's first sets the state as is; duplicate and out-of-order ones are ignored."""
        if self.charge and reading.polled_at <= self.charge.polled_at:
            return
        self.wait_until(reading.polled_at)
        previous_state = self.charge and self.charge.state
        self.charge = (
            self.charge.after(reading) if self.charge else Charge(*reading[:-1])
        )
        if (
            self.charge.state in (FINISHED, FAILED)
            and self.charge.state != previous_state
        ):
            self._report(self.charge.state, reading.polled_at)


def _iter_fused_readings(batches: Iterable[pd.DataFrame]) -> Iterator[ChargeReading]:
    """Yield a bus's readings in order, merged as in ``merge_readings``. Only each poll's first record is buffered."""
    polls, connectors = {}, {}
    for batch in batches:
        for values in batch.to_numpy(object):
            record = {
                name: None if pd.isna(value) else value
                for name, value in zip(batch, values, strict=True)
            }
            buffer, key = (
                (polls, record["at"])
                if record["is_poll"]
                else (connectors, (record["at"], record["site"]))
            )
            buffer[key] = min(
                buffer.get(key, record),
                record,
                key=lambda row: (row["file_path"], row["place"]),
            )
    for polled_at, poll in sorted(polls.items()):
        charger = connectors.get((polled_at, poll["site"]), {})
        is_charger_newer = (
            None not in (charger.get("read_at"), poll["read_at"])
            and charger["read_at"] > poll["read_at"]
        )
        soc = (charger if is_charger_newer else poll)["soc"]
        yield ChargeReading(
            int(polled_at),
            charger.get("state", DISCONNECTED),
            soc,
            charger.get("dispenser"),
            poll["target_soc"],
        )


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.sort_values(["file_path", "place"]).drop_duplicates(
            ["vehicle", "at", "site", "is_poll"]
        )


def read_night_records(files: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the records of both feeds that were polled at night, with a watermark that every fetch advances.

    Duplicates of a vehicle within a poll are partially removed before any shuffle.
    """
    polls = parse_bus_polls(files.where(col("feed") == POLL_FEED))
    connectors = parse_connector_records(
        files.where((col("feed") == CONNECTOR_FEED) & isnotnull("site"))
    )
    common_columns = (
        "vehicle",
        "polled_at",
        "site",
        "file_path",
        "place",
        "read_at",
        "soc",
    )
    records = union_by_name(
        [
            polls.select(*common_columns, lit(True).alias("is_poll")),
            connectors.select(*common_columns, "state", "dispenser").fillna(
                {"state": DISCONNECTED}
            ),
            files.where(col("feed").isin(POLL_FEED, CONNECTOR_FEED)).selectExpr(
                "fetched_at AS polled_at"
            ),
        ]
    )
    timestamped = (
        records.withColumn("at", unix_micros(to_instant("polled_at")))
        .drop("polled_at")
        .dropna(subset="at")
    )
    watermarked = (
        timestamped.mapInPandas(_deduplicate_batches, timestamped.schema)
        .withColumn("event_time", timestamp_micros("at"))
        .withWatermark("event_time", "0 seconds")
        .withColumn("night", operating_day(from_instant("event_time"), NIGHT_START))
    )
    # Spark must not push this filter below the watermark, or daytime fetches would not advance it past the night's end.
    with_night_end = with_columns_evaluated_once(
        watermarked,
        night_end=when(isnotnull("vehicle"), unix_micros(to_instant(end_of_night()))),
    )
    return (
        with_night_end.where("at <= night_end")
        .drop("night")
        .join(get_target_soc(assets).drop("assetnum"), "vehicle", "left")
    )


def charge_events(
    files: DataFrame, assets: DataFrame, patience_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Return a stream with one row per overnight charge event, with the last known state of charge and dispenser.

    ``Finished`` and ``Failed`` are emitted at the poll where a bus enters that state. A charging bus with
    no poll for longer than ``patience_seconds`` is ``Silent`` as of the timeout, or ``Unfinished`` if the
    night ended first. Tracking resumes if the bus reappears.
    """
    column_names = list(column_types(_EVENT_COLUMNS))

    def update_state(
        key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        tracker = NightChargeTracker(
            Charge(*state.get) if state.exists else None,
            int(key[1]),
            1_000_000 * patience_seconds,
        )
        for reading in () if state.hasTimedOut else _iter_fused_readings(batches):
            tracker.see(reading)
        tracker.wait_until(watermark_micros := 1000 * state.getCurrentWatermarkMs())
        if watermark_micros > tracker.night_end:
            state.remove()
        elif tracker.charge:
            state.update(tuple(tracker.charge))
            state.setTimeoutTimestamp(tracker.deadline() // 1000)
        if tracker.events:
            yield pd.DataFrame(
                [(key[0], *event) for event in tracker.events],
                columns=column_names,
                dtype=object,
            )

    return (
        read_night_records(files, assets)
        .groupBy("vehicle", "night_end")
        .applyInPandasWithState(
            update_state,
            _EVENT_COLUMNS,
            _STATE_COLUMNS,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("happened_at", from_instant(timestamp_micros("happened_at")))
        .withColumn("night", operating_day("happened_at", NIGHT_START))
    )


def stream_charge_events(
    spark: SparkSession,
    inbox_dir: str,
    assets: DataFrame,
    warehouse_dir: str | None = None,
    *,
    patience_seconds: int = TIMEOUT_SECONDS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an event when a charge finishes, fails, stops reporting, or is still running at the end of the night.

    Polls must arrive in order, and files with the same fetch time must arrive together; late ones are ignored.
    Each event is appended to ``charge_events`` exactly once, regardless of how the polls are batched.
    """
    warehouse = Warehouse(spark, warehouse_dir, "stream_charge_events")
    events = charge_events(
        read_inbox(spark, inbox_dir, "landed_files", pace), assets, patience_seconds
    )
    return run_stream(events, warehouse, CHARGE_EVENTS, Table.append, pace)
