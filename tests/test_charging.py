"""Tests for charging sessions, battery health, charger errors and overnight charging."""

import json
import random
import statistics
from datetime import timedelta
from pathlib import Path

from fleetwatt.plans.charging import (
    availability,
    battery,
    custom_rules,
    efficiency,
    errors,
    night,
    readings,
    sessions,
)
from fleetwatt.sources.tables import literal_table
from tests.inputs import (
    at,
    make_bus,
    make_charge_poll,
    day,
    make_extract_df,
    make_response,
)
from tests.support import assert_rows


def make_charge_session(
    session_id: int, start: str = "2024-03-01T20:00", **overrides
) -> dict:
    defaults = {
        "id": session_id,
        "pulled_on": day("2024-04-01"),
        "start_event_timestamp": f"{start}:00.000Z",
        "start_value": "50",
        "stop_value": "100",
        "total_value": 100,
        "moduleid": "aaa111",
    }
    return defaults | overrides


def error(error_id: int, timestamp: str, **overrides) -> dict:
    defaults = {
        "charge_box_alias": "CH1",
        "connector_id": 1,
        "error_description": "Fault",
    }
    return (
        defaults | {"id": str(error_id), "error_timestamp": at(timestamp)} | overrides
    )


def odometer(timestamp: str, **overrides) -> dict:
    return {
        "metername": "ODOMKMS",
        "measureunitid": "KMS",
        "readingdate": at(timestamp),
    } | overrides


def test_sessions_load_deduplicates_overlapping_extracts(spark, source, warehouse):
    def write_page(name: str, session_ids: list[int], kwh: int) -> None:
        source.write(
            name,
            json.dumps(
                {"data": [{"id": i, "total_value": kwh} for i in session_ids]}, indent=1
            ),
        )

    write_page("20240301_1.json", [1, 1, 2], 10)
    sessions.charging_sessions_load(spark, source.dir, warehouse.root)
    write_page("20240302_1.json", [2, 3], 20)
    write_page("20240303_1.json", [3, 4], 5)
    source.write("20240303_2.json", '{"data": [{"id": 9}, {"id"')
    for _ in range(2):
        loaded_df = sessions.charging_sessions_load(spark, source.dir, warehouse.root)
        assert_rows(
            loaded_df.select("transaction_id", "kwh"),
            [(1, 10), (2, 10), (3, 20), (4, 5)],
        )


def test_bus_sessions_match_module_before_plate_and_impute_missing_energy(spark):
    fleet = [
        make_bus("AAA111"),
        make_bus("CCC333", modules=["0123456789ab-a"]),
        make_bus("BBB222", None, modules=["0123456789ab-b"]),
    ]
    fleet.append(make_bus("0123456789AB"))
    rows = [
        make_charge_session(1, moduleid=" 0123456789AB00", total_value=0),
        make_charge_session(2, total_value=0),
        make_charge_session(3, moduleid="-"),
        make_charge_session(4, stop_value="50"),
    ]
    lookup_df = sessions.build_bus_code_lookup(make_extract_df(spark, "assets", fleet))
    sessions_df = sessions.build_bus_sessions(
        make_extract_df(spark, "charge_transactions", rows), lookup_df
    )
    actual = (
        sessions_df.select("assetnum", "matched_by", "kwh", "imputed")
        .orderBy("transaction_id")
        .collect()
    )
    assert actual == [
        ("BBB222", "module", 0.0, False),
        ("AAA111", "plate", 141.0, True),
    ]


def test_charge_limit_increases_when_full_charge_is_due(spark):
    last_full_days = {
        "100003": 29,
        "100004": 28,
        "100005": 27,
        "LM4": 28,
        "LM5": 27,
        "UNKNOWN": 1,
    }
    rows = [
        make_charge_session(i, f"2024-03-{d:02}T20:00", vehicle_info=vehicle)
        for i, (vehicle, d) in enumerate(last_full_days.items())
    ]
    limits_df = sessions.compute_charge_limits(
        make_extract_df(spark, "charge_transactions", rows), day("2024-04-01")
    )
    expected = [
        (3, 92, False),
        (4, 100, False),
        (5, 100, True),
        (4, 90, False),
        (5, 100, False),
    ]
    assert_rows(limits_df.select("days_since", "target_soc", "overdue"), expected)


def test_battery_health_drops_ten_percent_at_half_of_rated_cycles(spark, source):
    odometer_readings = [
        odometer("2024-02-10", delta=394_700.0),
        odometer("2024-03-10", delta=100.0),
    ]
    source.add("assets", [make_bus("AAA111", readings=odometer_readings)])
    source.add("charge_transactions", [make_charge_session(1)])
    march_df = battery.battery_health(spark, source.dir).where("month = '2024-03-01'")
    assert_rows(
        march_df.select("rate", "throughput_kwh", "soh", "cycles"),
        [(1.0, 394_800.0, 90.0, 1750)],
    )


def test_route_consumption_requires_single_route_day_and_matching_bus_class(
    spark, source
):
    routes = {1: ["BM1", "BM1"], 2: ["BM1", "BM2"], 3: ["PM1"]}
    source.add(
        "assets",
        [
            make_bus(
                "AAA111",
                readings=[odometer(f"2024-03-0{d} 23:00", delta=64.0) for d in routes],
            )
        ],
    )
    source.add(
        "charge_transactions",
        [make_charge_session(d, f"2024-03-0{d + 1}T11:00") for d in routes],
    )
    trip = {"vehiculo": "Z10-0001", "longitud_ruta": "10", "distancia_computable": "10"}
    rows = [
        trip | {"fecha": f"0{d}/03/2024", "linea": f"1 {route}"}
        for d in routes
        for route in routes[d]
    ]
    source.add("trip_details", rows, "trips/20240301.parquet")
    consumption_df = efficiency.route_consumption(
        spark, source.dir, f"{source.dir}/trips"
    )
    assert_rows(
        consumption_df, [("AAA111", day("2024-03-01"), "BM1", 100.0, 64.0, 1.562)]
    )


def test_efficiency_band_matches_exact_medians(spark, source):
    rng = random.Random(1)
    dates = [str(day("2023-01-01") + timedelta(offset)) for offset in range(302)]
    daily_kwh = [rng.randint(80, 400) for _ in dates]
    odometer_readings = [
        odometer(f"{date} 23:00", reading=100.0 * i) for i, date in enumerate(dates)
    ]
    source.add(
        "assets",
        [
            make_bus("AAA111", readings=odometer_readings),
            make_bus("BBB222", None, readings=odometer_readings),
        ],
    )
    rows = [
        make_charge_session(i, f"{date}T20:00", total_value=daily_kwh[i])
        for i, date in enumerate(dates)
    ]
    source.add(
        "charge_transactions",
        rows + [row | {"id": -1 - row["id"], "moduleid": "bbb222"} for row in rows],
    )
    rates = [kwh / 100 for kwh in daily_kwh[1:]]
    median = statistics.median(rates)
    mad = statistics.median(abs(rate - median) for rate in rates)
    expected = ("BUSETON", 301, median, mad, median - 2 * mad, median + 2 * mad)
    assert_rows(efficiency.approx_efficiency_band(spark, source.dir), [expected])


def test_incidents_are_published_only_when_final(spark, source, warehouse):
    source.add(
        "assets", [{"assetnum": "CH1", "assettype": "CARGADOR", "siteid": "OPA"}]
    )
    messages = [
        error(1, "2024-03-29 23:30"),
        error(2, "2024-03-30 00:30", error_alarm="A", vendor_error_code=7),
    ] * 2
    source.add(
        "charger_errors",
        [*messages, error(3, "2024-03-30 01:30:01"), error(4, "2024-03-31 00:00")],
    )
    first_run_df = errors.charger_incidents(
        spark, source.dir, warehouse.root, as_of=day("2024-03-31")
    )
    second_run_df = errors.charger_incidents(
        spark, source.dir, warehouse.root, start=day("2024-03-30")
    )
    columns = (
        "incident_id",
        "downtime_seconds",
        "messages",
        "vendor_code",
        "alarm",
        "company",
    )
    first_incident = ("20240329233000CH1-1", 3600, 2, 0, "A", "OPA")
    assert_rows(first_run_df.select(*columns), [first_incident])
    assert_rows(
        second_run_df.select(*columns),
        [first_incident, ("20240330013001CH1-1", 0, 1, 0, None, "OPA")],
    )
    assert warehouse.read("charger_error_log").count() == 6


def test_odometer_never_falls_below_the_workshop_reading(spark, source, warehouse):
    odometer_readings = [
        odometer("2024-01-05", reading=500.0),
        odometer("2024-03-02", reading=900.0),
    ]
    source.add("assets", [make_bus("AAA111", readings=odometer_readings)])
    polls = {
        "2024-01-01": 1,
        "2024-03-01": 1,
        "2024-03-01 12:00": None,
        "2024-03-05": 1,
        "2024-03-06": 950,
    }
    for fetched_at, km in polls.items():
        report = {"idVehiculo": "Z100001", "kilometrosOdometro": km}
        source.land(
            make_response(
                "vehicle_poll", {"status": 1, "periodic_60": [report]}, fetched_at
            )
        )
    source.land(make_response("connectors", "", name="empty"))
    readings_df = readings.charge_reading_fusion(
        spark, source.dir, warehouse.root
    ).orderBy("polled_at")
    assert [row.odometer for row in readings_df.collect()] == [1, 500, None, 900, 950]
    assert_rows(
        warehouse.read("charge_polls_rejected_files"),
        [("connectors/empty", "malformed")],
    )


def test_charge_states_match_reference_state_machine_on_random_input(spark):
    rng, rows, expected = random.Random(2), [], []
    for vehicle in range(200):
        prev_state = None
        for minute in range(6):
            state = rng.choice(
                ["Disconnected"] * 4 + ["Charging", "Stopped", "Faulted", "Finished"]
            )
            soc = rng.choice([50.0, 50.0, 92.0, None])
            rows.append(
                (vehicle, 1, at(f"2024-03-01 20:0{minute}"), state, soc, 92, None, None)
            )
            if prev_state == "Finished":
                state = prev_state
            elif prev_state and (
                state == "Stopped"
                or (state == "Disconnected" and prev_state != "Disconnected")
            ):
                state = "Finished" if soc == 92 else "Failed"
            expected.append((vehicle, minute, prev_state := state))
    schema = "vehicle int, night int, polled_at timestamp_ntz, state string, soc double, target_soc int"
    polls_df = literal_table(spark, f"{schema}, dispenser string, bay string", rows)
    assert_rows(
        night.derive_charge_states(polls_df).selectExpr(
            "vehicle", "minute(polled_at)", "state"
        ),
        expected,
    )


def test_charge_state_resets_each_night(spark, source, warehouse):
    source.add("assets", [make_bus("AAA111", batery_max_cap=92)])
    for time in ("01 18:00:59", "01 18:01", "02 06:00", "02 06:00:01", "02 19:00"):
        source.land(*make_charge_poll(f"2024-03-{time}", "Finishing", 95))
    states_df = night.night_charge_state(spark, source.dir, warehouse.root)
    expected = [(1, "Stopped", False), (1, "Finished", True), (2, "Stopped", False)]
    assert_rows(states_df.selectExpr("day(night)", "state", "connected"), expected)
    assert_rows(
        warehouse.read("current_charge_state").select("polled_at"),
        [(at("2024-03-02 19:00"),)],
    )


def test_charger_profiles_from_pandas_functions(spark, source):
    rows = [
        make_charge_session(
            1, "2024-03-01T23:00", stop_event_timestamp="2024-03-02T01:00:00.000Z"
        ),
        make_charge_session(
            2,
            "2024-03-02T05:00",
            stop_event_timestamp="2024-03-02T05:30:00.000Z",
            total_value=40,
        ),
        make_charge_session(3),
    ]
    source.add(
        "charge_transactions", [row | {"charge_box_name": "CH1"} for row in rows * 2]
    )
    messages = [error(d, f"2024-03-0{d}") for d in (1, 2, 3, 7)]
    source.add(
        "charger_errors",
        [*messages, error(9, "2024-03-01", charge_box_alias="CH2"), {"id": "untimed"}],
    )
    expected = [
        ("CH1", 2, 100.0, 40.0, 80.0, 2, 3),
        ("CH2", None, None, None, None, 1, 1),
    ]
    assert_rows(custom_rules.caller_function_jobs(spark, source.dir), expected)


def test_incidents_load_incrementally_and_include_backfilled_days(
    spark, source, warehouse
):
    source.add("assets", [])
    source.add(
        "charger_errors", [error(1, "2024-03-10 08:00"), error(2, "2024-03-20 08:00")]
    )
    errors.charger_incidents(spark, source.dir, warehouse.root)
    source.add(
        "charger_errors", [error(3, "2024-03-15 08:00"), error(4, "2024-03-25 08:00")]
    )
    errors.charger_error_log(spark, source.dir, warehouse.root)
    for path in Path(warehouse.root).glob(
        "charger_error_log/*/day=2024-03-10/*.parquet"
    ):
        path.write_text("made-up garbage that would fail a read")
    incidents_df = errors.charger_incidents(spark, source.dir, warehouse.root)
    assert_rows(
        incidents_df.selectExpr("day(started_at)"), [(10,), (15,), (20,), (25,)]
    )


def test_faults_are_enriched_from_vendor_code_lookup(spark, source):
    source.add(
        "assets", [{"assetnum": "CH1", "assettype": "CARGADOR", "siteid": "OPA"}]
    )
    lookup_rows = [
        (0, "Warning", " "),
        (314, " Error", "Unplug,\nthen wait"),
        (9, "Error", "Never sent"),
    ]
    source.add(
        "charger_fault_codes",
        [{"code": c, "severity": s, "suggested_action": a} for c, s, a in lookup_rows],
    )
    codes = {"01 08:00": 314, "01 08:30": 7, "02 08:00": None, "31 23:59": 7}
    source.add(
        "charger_errors",
        [
            error(i, f"2024-03-{t}", vendor_error_code=codes[t])
            for i, t in enumerate(codes)
        ],
    )
    actions_df = errors.charger_fault_actions(spark, source.dir).drop(
        *errors.FAULT_KEY, "started_at"
    )
    expected = [
        (1800, "OPA", 314, "Error", "Unplug, then wait"),
        (0, "OPA", 0, "Warning", None),
    ]
    assert_rows(actions_df, [*expected, (0, "OPA", 7, None, None)])


def test_availability_uses_latest_snapshot_per_hour(spark, source):
    def make_poll(time: str, name: str, *units: tuple) -> dict:
        fields = (
            "unit_name",
            "total_chargers",
            "available_chargers",
            "total_connectors",
            "available_connectors",
        )
        snapshots = {
            f"fuunkpi{i}": dict(zip(fields, unit, strict=True))
            for i, unit in enumerate(units, 1)
        }
        return make_response(
            "connectors", {"fuunkpis": snapshots}, f"2024-03-01 {time}", name=name
        )

    source.land(
        make_poll("08:00", "z", ("U", 8, 8, 16, 16), (None, 1, 1, 1, 1)),
        make_poll("08:30", "a", ("U", 8, 7, 16, 16), ("V", 0, 0, 4, None)),
        make_poll("08:30", "b", ("U", 8, 6, 16, 16), ("U", 8, 2, 16, 12)),
    )
    hourly_df = availability.charger_availability(spark, source.dir)
    expected = [("U", 8, 2, None, 25.0, 75.0), ("V", 8, 0, None, None, None)]
    columns = (
        "unit",
        "hour",
        "available_chargers",
        "error_connectors",
        "charger_pct",
        "connector_pct",
    )
    assert_rows(hourly_df.select(*columns), expected)


def test_vehicle_efficiency_flags_monthly_outliers_within_bus_class(spark, source):
    # The rates are 1, 1.1, 1.2 and 5, so the median is 1.15 and the median absolute deviation is 0.1.
    kwh_by_plate = {"A": 50, "B": 55, "C": 60, "D": 250}
    odometer_readings = [
        odometer(f"2024-03-0{t}", reading=km)
        for t, km in (("1 09:00", 5.0), ("1 23:00", 9.0), ("2", 109.0))
    ]
    source.add(
        "assets",
        [make_bus(plate, readings=odometer_readings) for plate in kwh_by_plate]
        + [make_bus("E")],
    )
    plate_days = [(plate, d) for plate in [*kwh_by_plate, "E"] for d in (1, 2)]
    rows = [
        make_charge_session(
            i, f"2024-03-0{d}T20:00", moduleid=p, total_value=kwh_by_plate.get(p)
        )
        for i, (p, d) in enumerate(plate_days)
    ]
    source.add("charge_transactions", rows)
    expected = [("E", 0.0, None, None, None, False)] * 2
    for plate, kwh in kwh_by_plate.items():
        expected += [
            (plate, float(kwh), *mileage, kwh / 50, plate != "D")
            for mileage in ((9.0, None), (109.0, 100.0))
        ]
    assert_rows(
        efficiency.vehicle_efficiency(spark, source.dir).drop("day", "bus_class"),
        expected,
    )
