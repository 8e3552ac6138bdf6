"""End-to-end tests for the charging and tire jobs, including failed downloads. Error responses are synthetic."""

import json

import pytest

from fleetwatt.plans.charging.daily_run import charging_daily_run
from fleetwatt.plans.charging.load_profile import charging_load_profile
from fleetwatt.plans.maintenance.tire_run import tire_daily_run
from tests.inputs import at, make_bus, day, make_extract_df, make_response
from tests.support import assert_rows, failing_table


def test_charging_run_defers_extract_with_malformed_page_and_isolates_table_failures(
    spark, source, warehouse
):
    def write_page(name: str, *ids: int) -> None:
        defaults = {
            "start_value": "50",
            "stop_value": "100",
            "moduleid": "aaa111",
            "vehicle_info": "100001",
        }
        start_times = {i: f"2024-03-0{i}T20:00:00.000Z" for i in ids}
        records = [
            defaults
            | {"id": i, "total_value": 10 * i, "start_event_timestamp": start_times[i]}
            for i in ids
        ]
        source.write(name, json.dumps({"data": records}))

    def run_job() -> dict:
        assets_df = make_extract_df(spark, "assets", [make_bus("AAA111")])
        trips_df = make_extract_df(spark, "trip_details", [])
        report = charging_daily_run(
            spark, source.dir, assets_df, trips_df, warehouse.root
        ).collect()
        return {
            name: (*metrics, error and error.partition(":")[0])
            for name, *metrics, error in report
        }

    write_page("20240301_1.json", 1)
    write_page("20240302_1.json", 1, 2)
    source.write("20240302_2.json", "502 Bad Gateway")
    assert run_job() == {
        "charging_sessions_load": (1, day("2024-03-01"), 10.0, "BrokenPages"),
        "vehicle_efficiency": (1, day("2024-03-01"), 10.0, None),
        "route_consumption": (0, None, 0.0, None),
        "battery_health": (0, None, None, None),
        "charge_targets": (1, day("2024-03-01"), None, None),
    }
    write_page("20240302_2.json", 3)
    with failing_table("charge_targets"):
        report = run_job()
    assert (
        report["charging_sessions_load"]
        == report["vehicle_efficiency"]
        == (3, day("2024-03-03"), 60.0, None)
    )
    assert report["charge_targets"] == (1, day("2024-03-01"), None, "OSError")
    assert warehouse.read("pulls_rejected_files").count() == 0


def test_load_profile_prorates_energy_by_hour_and_finds_earliest_peak(spark, source):
    def make_session(
        session_id: int, start: str, stop: str, kwh: int | None, charger: str = "CH1"
    ) -> dict:
        times = {"start_event_timestamp": start, "stop_event_timestamp": stop}
        utc_timestamps = {
            name: f"2024-03-01T{time}:00.000Z" for name, time in times.items()
        }
        return {
            "id": session_id,
            "charge_box_name": charger,
            "total_value": kwh,
        } | utc_timestamps

    def make_hourly_row(company: str | None, peak_at: str, *metrics) -> tuple:
        return (
            company,
            at(f"2024-03-01 {peak_at[:2]}"),
            *metrics,
            at(f"2024-03-01 {peak_at}"),
        )

    rows = [
        make_session(1, "05:30", "07:00", 90),
        make_session(2, "06:10", "06:20", None),
        make_session(3, "06:20", "06:40", 5),
    ]
    source.add(
        "charge_transactions",
        [
            *rows,
            make_session(4, "06:00", "06:00", 9),
            make_session(5, "06:20", "06:40", 5, "CH9"),
        ],
    )
    source.add(
        "assets", [{"assetnum": "CH1", "assettype": "CARGADOR", "siteid": "OPA"}]
    )
    expected = [
        make_hourly_row("OPA", "00:30", 1, 30.0, 1),
        make_hourly_row("OPA", "01:10", 3, 65.0, 2),
        make_hourly_row(None, "01:20", 1, 5.0, 1),
    ]
    assert_rows(charging_load_profile(spark, source.dir), expected)


def test_tire_run_retains_site_records_when_downloads_fail(spark, source, warehouse):
    def make_page(feed: str, day_of_month: int, body, site: str | None = "S1") -> dict:
        return make_response(
            feed,
            {"results": body} if isinstance(body, list) else body,
            f"2024-03-0{day_of_month}",
            site,
        )

    def make_moves(*codes: str) -> list[dict]:
        defaults = {
            "id": 1,
            "vida": 0,
            "tipo_eje": "Direccional",
            "km_recorrido_acumulado_total": 5,
        }
        return [
            defaults
            | {"codigo": code, "fecha_ultima_inspeccion": "2024-02-01 08:00:00"}
            for code in codes
        ]

    def run_job(**options):
        runs_df = tire_daily_run(spark, source.dir, warehouse.root, **options)
        return runs_df.selectExpr(
            "site", "day(day)", *runs_df.columns[2:-1], "error IS NOT NULL"
        )

    source.land(
        make_page("tire_moves", 1, make_moves("T1", "T1", "T2", "B3")),
        make_page("tire_moves", 2, make_moves("T9")),
        make_page("tire_moves", 2, '{"results": [{"id"'),
        make_page("tires", 2, [{"codigo": "T2", "fecha_desecho": "2024-03-02"}]),
        make_page("tires", 1, {"detail": "denied"}, site=None),
        make_page("tire_moves", 2, make_moves("T7"), site=None),
    )
    expected = [
        ("S1", 1, 1, 0, False, False, 4, 0, 2, False),
        ("S1", 2, 3, 1, True, False, 4, 1, 1, True),
    ]
    expected += [
        (None, 1, 1, 1, False, True, 0, 0, 0, True),
        (None, 2, 1, 0, False, False, 1, 0, 1, False),
    ]
    with failing_table("site_tires"), pytest.raises(OSError, match="simulated stop"):
        run_job()
    assert_rows(run_job(), expected)
    assert_rows(warehouse.read("tire_durability").select("tire"), [("T1",), ("T7",)])
    assert warehouse.read("tire_pages_rejected_files").count() == 2

    source.land(
        make_page("tire_moves", 3, None),
        make_page("tires", 3, []),
        make_page("tire_moves", 3, [], site=None),
    )
    expected += [
        ("S1", 3, 2, 1, True, False, 4, 0, 2, True),
        (None, 3, 1, 0, False, False, 0, 0, 0, False),
    ]
    assert_rows(run_job(start=day("2024-03-03")), expected)
    assert_rows(warehouse.read("tire_durability").select("tire"), [("T1",), ("T2",)])
