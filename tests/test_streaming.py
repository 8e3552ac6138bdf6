"""Test streaming jobs across micro-batches, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException

from fleetwatt.operators.conform import column_types
from fleetwatt.plans.fares.taps import TAP_COLUMNS
from fleetwatt.streaming import chargers, fares, incidents, polls, telemetry
from fleetwatt.streaming.runner import compact_small_loads
from fleetwatt.warehouse import TableSpec
from tests.inputs import (
    at,
    make_bus,
    make_charge_poll,
    day,
    make_extract_df,
    frame,
    make_response,
)
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_rows,
    crash_after_storing,
    write_inbox_batches,
    failing_table,
)


def test_latency_includes_late_frames_without_double_counting_batches(
    spark, source, warehouse
):
    on_time = frame("P20", "2024-03-01 08:00", "2024-03-01 08:00:05.9")
    write_inbox_batches(
        source, "telemetry_frames", [on_time, frame("P20", "2024-03-30 08:00")]
    )
    with crash_after_storing("live_latency"):
        telemetry.stream_latency(spark, source.dir, warehouse.root)
    write_inbox_batches(
        source,
        "telemetry_frames",
        [frame("P20", "2024-03-01 08:00", "2024-03-31 08:00")],
    )
    expected = [
        ("P20", day("2024-03-01"), 2, 1, 0.5),
        ("P20", day("2024-03-30"), 1, 0, 0.0),
    ]
    assert_rows(telemetry.stream_latency(spark, source.dir, warehouse.root), expected)


def test_late_frame_never_replaces_a_newer_reading(spark, source, warehouse):
    def make_reading(vehicle: str, hour: int, soc: float | None) -> dict:
        return frame(
            "P60", f"2024-03-01 {hour}:00", vehicle=vehicle, nivel_restante_energia=soc
        )

    write_inbox_batches(
        source,
        "telemetry_frames",
        [
            make_reading("A", 12, None),
            make_reading("B", 12, 40.0),
            make_reading("C", 12, 1.0),
        ],
    )
    telemetry.stream_latest_reading(spark, source.dir, warehouse.root)
    write_inbox_batches(
        source,
        "telemetry_frames",
        [make_reading("A", 11, 80.0), make_reading("B", 12, 41.0)],
    )
    latest_df = telemetry.stream_latest_reading(spark, source.dir, warehouse.root)
    expected = [("A", 12, None), ("B", 12, 41.0), ("C", 12, 1.0)]
    assert_rows(latest_df.selectExpr("vehicle", "hour(read_at)", "soc"), expected)


def test_fare_files_are_ingested_exactly_once_after_crash(spark, source, warehouse):
    content = (
        ",".join(column_types(TAP_COLUMNS))
        + "\n"
        + ',,,,1,,,,"a\nb",10\n' * 2
        + ",,,,2,,,,,\n"
    )
    for name in ("20240301_zonal.csv", "20240302_dual.csv"):
        source.write(name, content)
    with crash_after_storing("streamed_taps"):
        fares.stream_tap_ingest(
            spark, source.dir, warehouse.root, pace=ONE_FILE_PER_BATCH
        )
    result_df = fares.stream_tap_ingest(
        spark, source.dir, warehouse.root, pace=ONE_FILE_PER_BATCH
    )
    assert_rows(
        result_df,
        [
            ("20240301_zonal.csv", "zonal", 3, 2, 10.0),
            ("20240302_dual.csv", "dual", 3, 2, 10.0),
        ],
    )


def test_fare_ingest_handles_multipart_files_and_schema_drift(spark, source, warehouse):
    source.write("20240301_zonal.part-1.csv", "Fecha_Clearing,Valor\n2024-03-01,10\n")
    source.write(
        "20240301_zonal.part-2 [b]%41.csv",
        "valor,nuevo,fecha_clearing\n10,x,2024-03-01\n5,y,\n",
    )
    with failing_table("streamed_taps"), pytest.raises(
        StreamingQueryException, match="simulated stop"
    ):
        fares.stream_tap_ingest(
            spark, source.dir, warehouse.root, pace=ONE_FILE_PER_BATCH
        )
    expected = [("20240301_zonal.csv", "zonal", 3, 2, 15.0)]
    assert_rows(
        fares.stream_tap_ingest(
            spark, source.dir, warehouse.root, pace=ONE_FILE_PER_BATCH
        ),
        expected,
    )
    assert_rows(fares.stream_tap_ingest(spark, source.dir), expected)


def test_compaction_limits_folder_count_for_streaming_appends(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("fleetwatt.streaming.runner._MERGED_LOADS", 3)
    table = warehouse.table(TableSpec("numbers", "id bigint"))
    folder_counts = []
    for batch_id in range(10):
        table.batch = batch_id
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1))
        compact_small_loads(table)
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_rows(table.read(), spark.range(10).collect())


def test_sessions_are_deduplicated_across_restarts(spark, source, warehouse):
    def make_transactions(pulled_on: str, session_ids: list[int]) -> list[dict]:
        return [
            {"id": session_id, "pulled_on": day(pulled_on)}
            for session_id in session_ids
        ]

    write_inbox_batches(
        source, "charge_transactions", make_transactions("2023-01-01", [1, 1])
    )
    chargers.stream_session_dedup(spark, source.dir, warehouse.root)
    write_inbox_batches(
        source,
        "charge_transactions",
        make_transactions("2024-01-01", [1, 2]),
        make_transactions("2025-01-01", [2]),
    )
    deduped_df = chargers.stream_session_dedup(spark, source.dir, warehouse.root)
    assert_rows(deduped_df.selectExpr("id", "year(pulled_on)"), [(1, 2023), (2, 2024)])


def test_incident_stays_open_until_no_message_can_extend_it(spark, source, warehouse):
    def run_batch(*times: str):
        base_error = {
            "id": "x",
            "charge_box_alias": "CH1",
            "connector_id": 1,
            "error_description": "Fault",
        }
        invalid_error = {"id": "y", "error_timestamp": at("2030-01-01")}
        write_inbox_batches(
            source,
            "charger_errors",
            [
                invalid_error,
                *(base_error | {"error_timestamp": at(f"2024-03-{t}")} for t in times),
            ],
        )
        return chargers.stream_charger_incidents(
            spark, source.dir, warehouse.root
        ).select("downtime_seconds")

    assert_rows(run_batch("10 01:00", "10 03:00", "10 04:00:01", "11 12:00"), [])
    assert_rows(run_batch("10 02:00", "12 04:00"), [(7200,)])


def test_incident_before_1970_is_not_lost(spark, source):
    base_error = {
        "id": "x",
        "charge_box_alias": "CH1",
        "connector_id": 1,
        "error_description": "Fault",
    }
    write_inbox_batches(
        source,
        "charger_errors",
        [
            base_error | {"error_timestamp": at(time)}
            for time in ("1969-12-31", "2024-03-01")
        ],
    )
    assert_rows(
        chargers.stream_charger_incidents(spark, source.dir).select("started_at"),
        [(at("1969-12-31"),)],
    )


def test_charge_state_is_independent_of_poll_batching(spark, source, warehouse):
    fleet_df = make_extract_df(spark, "assets", [make_bus("AAA111", batery_max_cap=92)])
    first_night = [
        ("20", "Charging", 50),
        ("21", "Finishing", 80),
        ("22", None, 93),
        ("23", "Charging", 94),
    ]
    batches = [
        make_charge_poll(f"2024-03-01 {hour}:00", state, soc)
        for hour, state, soc in first_night
    ]
    write_inbox_batches(source, "landed_files", *batches)
    polls.stream_charge_state(
        spark, source.dir, fleet_df, warehouse.root, pace=ONE_FILE_PER_BATCH
    )
    write_inbox_batches(
        source, "landed_files", make_charge_poll("2024-03-02 20:00", None, 30)
    )
    with crash_after_storing("past_charge_nights"):
        polls.stream_charge_state(spark, source.dir, fleet_df, warehouse.root)
    expected = [
        (
            "100001",
            day("2024-03-01"),
            4,
            1,
            at("2024-03-01 23:00"),
            "Finished",
            94.0,
            "CH1-1",
            at("2024-03-01 22:00"),
        ),
        (
            "100001",
            day("2024-03-02"),
            1,
            0,
            at("2024-03-02 20:00"),
            "Disconnected",
            30.0,
            None,
            None,
        ),
    ]
    for root in (warehouse.root, None):
        assert_rows(
            polls.stream_charge_state(spark, source.dir, fleet_df, root), expected
        )
    assert_rows(
        warehouse.read("open_charge_nights").select("night"), [(day("2024-03-02"),)]
    )


def test_low_charge_alerts_are_emitted_exactly_once(spark, source, warehouse):
    vehicles = [
        ("Z1", 30, "true"),
        ("Z2", 12.5, None),
        ("Z3", 0, "false"),
        ("Z4", 30.5, "false"),
        ("Z100017", 5, "false"),
    ]
    readings = [
        {"idVehiculo": vehicle, "nivelRestanteEnergia": soc, "patio": in_depot}
        for vehicle, soc, in_depot in vehicles
    ]
    fetches = [
        (1, "2024-03-01 21:59"),
        (1, "2024-03-01 22:00"),
        (0, "2024-03-01 12:00"),
    ]
    files = [
        make_response("vehicle_poll", {"status": status, "periodic_60": readings}, time)
        for status, time in fetches
    ]
    write_inbox_batches(source, "landed_files", files)
    with crash_after_storing("low_charge_alerts"):
        polls.low_charge_alerts(spark, source.dir, warehouse.root)
    alerts_df = polls.low_charge_alerts(spark, source.dir, warehouse.root).select(
        "vehicle", "soc_text", "place"
    )
    assert_rows(
        alerts_df,
        [("Z1", "30%", "En Patio"), ("Z2", "12%", "En Via"), ("Z2", "12%", "En Via")],
    )


def test_latest_log_overwrites_its_days_regardless_of_arrival_order(
    spark, source, warehouse
):
    def make_log(fetch_day: str, *entries: tuple[int, str]) -> list[dict]:
        records = [
            {"fecha": f"2024-03-0{n}", "tipo_novedad": kind, "puntos_pm_conciliados": 2}
            for n, kind in entries
        ]
        return [make_response("driver_log", records, f"2024-03-{fetch_day}")]

    write_inbox_batches(
        source,
        "landed_files",
        make_log("20", (1, "Ausentismo"), (2, "Ausentismo"), (2, "Ausentismo")),
    )
    incidents.stream_incident_restatement(spark, source.dir, warehouse.root)
    write_inbox_batches(
        source,
        "landed_files",
        make_log("30", (1, "Otro"))
        + make_log("10", (2, "Infracciones"), (3, "Infracciones")),
    )
    with crash_after_storing("driver_log_entries"):
        incidents.stream_incident_restatement(spark, source.dir, warehouse.root)
    totals_df = incidents.stream_incident_restatement(spark, source.dir, warehouse.root)
    expected = [(2, "Ausentismo", 2, 4.0), (3, "Infracciones", 1, 2.0)]
    assert_rows(
        totals_df.selectExpr("day(day)", "kind", "incidents", "points"), expected
    )


def test_resuming_table_without_checkpoint_raises(spark, source, warehouse):
    table = warehouse.table(polls.LOW_CHARGE_ALERTS)
    table.batch = 0
    table.append(table.read())
    with pytest.raises(RuntimeError, match="checkpoint"):
        polls.low_charge_alerts(spark, source.dir, warehouse.root)
