"""Test watermarked stateful streams across micro-batches, restarts and replays."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwatt.streaming import resends
from fleetwatt.streaming.resends import select_first_arrivals, stream_frame_dedup
from fleetwatt.streaming.silences import (
    SignalSession,
    merge_sessions,
    stream_silent_buses,
)
from tests.inputs import at, day, frame
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_rows,
    crash_after_storing,
    write_inbox_batches,
    count_max_input_rows,
)


def make_signal_frame(vehicle: str, sent_at: str, soc: float | None = None) -> dict:
    return frame(
        "P60",
        None,
        sent_at,
        vehicle,
        fecha_archivo=at(sent_at).date(),
        nivel_restante_energia=soc,
    )


def read_state_store(warehouse, table_name: str):
    return warehouse.spark.read.format("statestore").load(
        f"{warehouse.root}/_checkpoints/{table_name}"
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.none() | st.integers(0, 3))),
    st.integers(0, 9),
)
def test_merged_sessions_are_independent_of_batching(signals, split_at):
    sessions = [
        SignalSession(time, time, None if soc is None else time, soc)
        for time, soc in signals
    ]
    assert merge_sessions(
        [*merge_sessions(sessions[:split_at], 5), *sessions[split_at:], *sessions[:2]],
        5,
    ) == merge_sessions(sessions, 5)


def test_silence_alert_fires_on_timeout_and_closes_after_restart(
    spark, source, warehouse
):
    def run_batch(*frames: dict):
        write_inbox_batches(source, "telemetry_frames", frames)
        return stream_silent_buses(spark, source.dir, warehouse.root)

    signals = [
        make_signal_frame("A", "2024-03-01 07:30", soc) for soc in (70.0, 80.0, None)
    ] + [make_signal_frame("A", "2024-03-01 08:00")]
    misdated = make_signal_frame("B", "2024-03-09 08:00") | {
        "fecha_archivo": day("2024-03-01")
    }
    assert_rows(
        run_batch(*signals, misdated, make_signal_frame("B", "2024-03-01 09:00")), []
    )
    with crash_after_storing("silence_alerts"):
        run_batch(make_signal_frame("B", "2024-03-01 09:00:00.001"))
    assert_rows(run_batch(), [("A", at("2024-03-01 08:00"), None, 80.0)])
    expected = [
        ("A", at("2024-03-01 08:00"), at("2024-03-05"), 80.0),
        ("B", at("2024-03-01 09:00:00.001"), None, None),
    ]
    assert_rows(run_batch(make_signal_frame("A", "2024-03-05")), expected)


def test_silences_match_reference_with_out_of_order_files_within_each_day(
    spark, source, warehouse
):
    rng, signals, expected = random.Random(3), [], []
    for day_start in (at("2024-03-01"), at("2024-03-02"), at("2024-03-04")):
        for _ in range(2):
            times = (
                day_start + timedelta(minutes=30 * rng.randrange(48)) for _ in range(30)
            )
            batch = [
                (rng.choice("AABC"), time, rng.choice([None, None, rng.random()]))
                for time in times
            ]
            write_inbox_batches(
                source,
                "telemetry_frames",
                [make_signal_frame(bus, str(time), soc) for bus, time, soc in batch],
            )
            signals += batch
    max_event_time = max(time for _, time, _ in signals)
    for bus in "ABC":
        for last_seen, resumed_at in pairwise(
            [*sorted({time for vehicle, time, _ in signals if vehicle == bus}), None]
        ):
            soc_readings = [
                (time, soc)
                for vehicle, time, soc in signals
                if vehicle == bus and time <= last_seen and soc is not None
            ]
            if (resumed_at or max_event_time) - last_seen > timedelta(hours=1):
                expected.append(
                    (
                        bus,
                        last_seen,
                        resumed_at,
                        max(soc_readings, default=(None, None))[1],
                    )
                )
    assert_rows(
        stream_silent_buses(spark, source.dir, warehouse.root, pace=ONE_FILE_PER_BATCH),
        expected,
    )
    assert warehouse.read("silence_alerts").filter("withdrawn").count() > 0


def test_buses_sharing_state_key_keep_separate_timeout_and_soc(
    spark, source, warehouse
):
    def run_batch(*frames: dict):
        write_inbox_batches(source, "telemetry_frames", frames)
        return stream_silent_buses(spark, source.dir, warehouse.root)

    soc_by_bus = {f"B{i}" if i else "": float(i) if i % 3 else None for i in range(600)}
    last_seen = {
        bus: at("2024-03-01 08:00") + timedelta(minutes=40 * (i % 2))
        for i, bus in enumerate(soc_by_bus)
    }
    signals = [
        make_signal_frame(bus, str(last_seen[bus]), soc)
        for bus, soc in soc_by_bus.items()
    ]
    invalid_frames = [
        make_signal_frame(None, "2024-03-01 23:00"),
        signals[1] | {"fecha_hora_envio_dato": None},
    ]
    silences = {
        bus: (bus, last_seen[bus], None, soc) for bus, soc in soc_by_bus.items()
    }
    watermark_frame = make_signal_frame("C", "2024-03-01 09:30")
    assert_rows(
        run_batch(*signals, *signals[:9], *invalid_frames, watermark_frame),
        list(silences.values())[::2],
    )
    assert read_state_store(warehouse, "silence_alerts").count() < len(soc_by_bus)

    silences["B2"] = ("B2", last_seen["B2"], at("2024-03-01 10:00"), 2.0)
    assert_rows(
        run_batch(make_signal_frame("B2", "2024-03-01 10:00")), silences.values()
    )
    assert warehouse.read("silence_alerts").count() == len(soc_by_bus) + 1


def test_frames_are_deduplicated_and_state_is_evicted_after_resend_window(
    spark, source, warehouse
):
    def make_frame(read_at: str | None, arrival_day: int, **columns) -> dict:
        return frame(
            "P20",
            read_at,
            fecha_archivo=day(f"2024-03-0{arrival_day}"),
            id_ruta=f"R{arrival_day}",
            **columns,
        )

    def run_batch(*frames: dict):
        write_inbox_batches(source, "telemetry_frames", frames)
        return stream_frame_dedup(spark, source.dir, warehouse.root).selectExpr(
            "day(arrived_on)", "outcome"
        )

    first_read_at = "2024-03-01 00:00:00.5"
    unique_frames = [
        make_frame(f"2024-03-01 09:{minute:02}", 1) for minute in range(20)
    ]
    invalid_frames = [
        make_frame(None, 1),
        make_frame(None, 1),
        make_frame(first_read_at, 1, vehicle=None),
        make_frame("2024-03-02", 1),
    ]
    with crash_after_storing("late_frames"):
        run_batch(
            make_frame(first_read_at, 2),
            make_frame(first_read_at, 1),
            *unique_frames,
            *invalid_frames,
            make_frame("2000-01-01", 1),
        )
    expected = (
        [(1, "passed")] * 21 + [(1, "unusable")] * 4 + [(1, "late"), (3, "passed")]
    )
    assert_rows(run_batch(make_frame("2024-03-03", 3)), expected)
    assert read_state_store(warehouse, "passed_frames").count() == 22

    resent_frames = [
        make_frame(first_read_at, 3)
        | {"fecha_hora_lectura_dato": "01/03/2024 00:00:00.5"},
        make_frame("2024-03-01 09:00", 3),
    ]
    assert_rows(run_batch(*resent_frames), expected)
    expected += [(5, "late"), (5, "late")]
    assert_rows(
        run_batch(
            make_frame(first_read_at, 5),
            make_frame(first_read_at, 5),
            make_frame("2024-03-03", 5),
        ),
        expected,
    )
    assert read_state_store(warehouse, "passed_frames").count() == 1

    assert_rows(run_batch(make_frame("2024-03-02 12:00", 2)), [*expected, (2, "late")])
    assert_rows(
        warehouse.read("passed_frames").select("id_ruta").distinct(), [("R1",), ("R3",)]
    )
    counts_df = warehouse.run_log().groupBy("table_name").sum("row_count")
    assert_rows(
        counts_df, [("passed_frames", 22), ("late_frames", 4), ("unusable_frames", 4)]
    )


def make_marked_frames_df(spark, frames: list[tuple], markers: list[tuple]):
    """Combine (vehicle, type, arrival day, route) frames and (vehicle, type) unseen markers, all with one read time."""
    schema = "id_vehiculo string, tipo_trama string, read_at int, fecha_archivo int, id_ruta string, unseen boolean"
    rows = [
        (bus, frame_type, 0, arrival_day, route, None)
        for bus, frame_type, arrival_day, route in frames
    ]
    return spark.createDataFrame(
        rows + [(*marker, 0, None, None, True) for marker in markers], schema
    )


def test_only_frames_with_duplicates_are_sorted(spark):
    frames = [(f"B{i}", "P20", 2, "R") for i in range(500)]
    deduped_df = select_first_arrivals(
        make_marked_frames_df(
            spark, [*frames, ("B7", "P20", 1, "R")], [row[:2] for row in frames]
        )
    )
    assert 0 < count_max_input_rows(deduped_df, "Sort") < 10
    assert_rows(deduped_df.groupBy("fecha_archivo").count(), [(1, 1), (2, 499)])


@pytest.mark.parametrize("buckets", [1, 1 << 20])
def test_deduplication_is_independent_of_bucket_collisions(spark, monkeypatch, buckets):
    def deduplicate(frames: list[tuple], markers: list[tuple]):
        return select_first_arrivals(
            make_marked_frames_df(spark, frames, markers)
        ).drop("read_at")

    monkeypatch.setattr(resends, "_BUCKETS", buckets)
    first_arrivals = [
        ("A", None, 1, "R"),
        ("A", "", 1, None),
        ("B", "P20", 1, None),
        ("C", "P20", 1, "R"),
    ]
    duplicates = [
        ("A", None, 2, "Q"),
        ("B", "P20", 1, "R"),
        *[first_arrivals[3]] * 2,
        *[("seen", "P20", 1, "R")] * 2,
    ]
    assert_rows(
        deduplicate(
            [*duplicates, *first_arrivals], [row[:2] for row in first_arrivals]
        ),
        first_arrivals,
    )
    assert_rows(
        deduplicate([("seen", "P20", 1, "R")], [("aside", "P20")]),
        [("aside", "P20", None, None)],
    )
    assert_rows(deduplicate([], []), [])
