"""Tests for the schedule, trip, accident and incident jobs."""

import random
from datetime import timedelta

from fleetwatt.plans.operations import (
    accidents,
    incidents,
    running_times,
    schedules,
    trips,
)
from tests.inputs import make_arrival, at, parse_clock_time, day, make_response
from tests.support import assert_rows


def make_trip(
    fecha: str | None, actual_duration: str | None = "00:30:00", **columns
) -> dict:
    defaults = {
        "fecha": fecha,
        "operador": "OPA",
        "linea": " 40110  BM701",
        "sentido": "Ida",
        "d_hora_real": parse_clock_time("07:15"),
        "dur_teor": parse_clock_time("00:25"),
        "dur_real": actual_duration and parse_clock_time(actual_duration),
        "longitud_ruta": "10,000 m",
        "distancia_computable": "10000",
    }
    return defaults | columns


def test_incident_refresh_overwrites_window_and_preserves_older_days(
    spark, source, warehouse
):
    def make_log_response(fetched_on: str, points: float, days: list[str]) -> dict:
        entry = {"tipo_novedad": "Ausentismo", "puntos_pm_conciliados": points}
        return make_response(
            "driver_log",
            [entry | {"fecha": f"2024-{month_day}"} for month_day in days],
            fetched_on,
        )

    source.land(
        make_log_response("2024-03-10", 1, ["02-01", "03-01", "03-02", "03-10"])
    )
    incidents.driver_incident_refresh(spark, source.dir, warehouse.root)
    source.land(
        make_log_response("2024-03-21", 2, ["01-15", "02-01", "03-02"]),
        make_response("driver_log", "[{", "2024-03-22"),
    )
    expected = [
        (day("2024-01-15"), 2.0),
        (day("2024-02-01"), 1.0),
        (day("2024-03-02"), 2.0),
    ]
    for root in (warehouse.root, warehouse.root, None):
        assert_rows(
            incidents.driver_incident_refresh(spark, source.dir, root).select(
                "day", "points"
            ),
            expected,
        )
    source.land(make_response("driver_log", [], "2024-03-22"))
    refreshed_df = incidents.driver_incident_refresh(spark, source.dir, warehouse.root)
    assert_rows(refreshed_df.select("day", "points"), expected[:2])


def test_accident_is_matched_to_latest_preceding_scheduled_stop(spark, source):
    timetable = [("08:00", "A"), ("08:00", "B"), ("09:00", "C")]
    stops = [
        make_arrival(
            "2024-03-01 12:00", hora_referencia=parse_clock_time(time), descripcion=stop
        )
        for time, stop in timetable
    ]
    source.add("bus_activity", stops)
    defaults = {"fecha": "2024-03-01", "codigo": "Z10-0001", "hora": "08:59:59"}
    records = [
        defaults
        | {"id": 1, "tipo_evento": "TM16 - x", "causalidad": "CONDUCTOR TERCERO"},
        defaults | {"id": 2, "hora": ""},
        defaults | {"id": 3, "codigo_operador": 0},
        defaults | {"id": 4, "tipo_evento": "TM18 - Vandalismo"},
        defaults | {"id": 5, "fecha": "2024-03-02"},
    ]
    source.land(make_response("accidents", records))
    locations_df = accidents.accident_locations(spark, source.dir).drop(
        "day", "vehicle"
    )
    assert_rows(
        locations_df,
        [
            (1, "Victima Mortal", 16, True, True, "B"),
            (2, None, None, False, False, None),
        ],
    )


def test_schedule_times_roll_over_past_midnight(spark, source, warehouse):
    times_template = "<StartTime{0}>PT23H</StartTime{0}><EndTime{0}>P1DT1H</EndTime{0}><Duration{0}>{1}</Duration{0}>"
    common_xml = "<Date>01/03/2024</Date><Service>Mtto patio</Service>"
    task = f"<Task>{common_xml}{times_template.format('', 'PT2H')}</Task><Task><Date/></Task>"
    summary = f"<Summary>{common_xml}{times_template.format(1, 'P1DT')}{times_template.format(2, 'PT0S')}</Summary>"
    body = f"<Envelope><Body>{task}{summary}</Body></Envelope>"
    source.land(
        make_response("schedule", body),
        make_response("schedule", body[:-3], name="cut"),
    )
    interval = at("2024-03-01 23:00"), at("2024-03-02 01:00")
    expected = [
        (1, "MANTENIMIENTO", *interval, 7200),
        (1, "MTTO PATIO", *interval, 86400),
    ]
    expected += [(2, "MTTO PATIO", None, None, 0), (3, "MTTO PATIO", None, None, None)]
    for _ in range(2):
        schedule_df = schedules.schedule_load(spark, source.dir, warehouse.root)
        assert_rows(
            schedule_df.select("piece", "service", "start_at", "end_at", "seconds"),
            expected,
        )
    assert_rows(
        warehouse.read("schedule_rejected_files"), [("schedule/cut", "malformed")]
    )


def test_cycle_times_require_distance_above_threshold_and_round_half_to_even(
    spark, source
):
    rows = [
        make_trip("01/03/2024", distancia_computable="9050"),
        make_trip("01/03/2024", distancia_computable="9062.5"),
        make_trip("31/02/2024", "00:00:00", sentido=""),
        make_trip("01/03/2024", longitud_ruta="0"),
    ]
    source.add("trip_details", rows, "20240301_OPA.parquet")
    expected = [
        (day("2024-03-01"), "BM701-I", 7, 1500, 1800, 9062.5, 18.12),
        (None, None, 7, 1500, 0, 10000.0, None),
    ]
    assert_rows(trips.trip_cycle_times(spark, source.dir), expected)


def test_operating_hours_skips_already_loaded_days(spark, source, warehouse):
    source.add(
        "trip_details",
        [make_trip("01/03/2024", "01:01:30"), make_trip("01/03/2024", None)],
        "20240301.parquet",
    )
    trips.operating_hours(spark, source.dir, warehouse.root)
    source.write("20240301.parquet", "made-up garbage that would fail a read")
    assert_rows(
        trips.operating_hours(spark, source.dir, warehouse.root),
        [(day("2024-03-01"), "OPA", 3690, 1.02)],
    )
    assert_rows(warehouse.run_log().select("row_count"), [(1,), (0,)])


def test_trip_duration_model_outperforms_timetable_on_holdout_trips(
    spark, source, warehouse
):
    rng = random.Random(1)
    rows = [
        make_trip(None),
        make_trip("20/03/2024", None),
        make_trip("20/03/2024", linea="1 NEW"),
    ]
    for _ in range(2000):
        route = rng.randrange(10)
        hour = rng.randrange(5, 22)
        factor = (
            (0.9 + route / 25) * (1.3 if hour in (7, 17) else 1) * rng.gauss(1, 0.03)
        )
        columns = {
            "linea": f"1 R{route}",
            "d_hora_real": parse_clock_time(f"{hour:02}:00"),
        }
        actual_duration = parse_clock_time("00:00") + timedelta(
            seconds=round(1500 * factor)
        )
        rows.append(
            make_trip(
                f"{rng.randint(1, 28):02}/03/2024", dur_real=actual_duration, **columns
            )
        )
    source.add("trip_details", rows)
    predictions_df = running_times.trip_duration_model(
        spark, source.dir, warehouse.root
    )
    metrics = warehouse.read("trip_duration_errors").first()
    assert metrics.model_error < 0.3 * metrics.timetable_error
    assert (
        predictions_df.filter("predicted_seconds > 0 AND day >= '2024-03-18'").count()
        == metrics.trips
    )


def test_predictions_fall_back_to_timetable_without_training_data(spark, source):
    source.add("trip_details", [make_trip("18/03/2024")])
    assert_rows(
        running_times.trip_duration_model(spark, source.dir).select(
            "predicted_seconds"
        ),
        [(1500.0,)],
    )


def test_loads_only_service_deviations_and_wraps_times_at_midnight(spark, source):
    defaults = {
        "idPrgTc": 1,
        "fecha": "2024-03-01",
        "codigoBus": "Z10-0001",
        "estadoOperacion": "Adicional",
    }
    extra = defaults | {
        "tipoTarea": "Ruta BM701 a PK100",
        "km": 1587,
        "timeOrigin": "7:05:00",
        "timeDestiny": "25:10:00",
    }
    cancelled = defaults | {
        "tipoTarea": "Vacio bm701",
        "estadoOperacion": "Eliminado",
        "timeOrigin": "7:65:00",
    }
    ignored = [
        defaults | {"estadoOperacion": "Ejecutado"},
        defaults | {"fecha": "01/03/2024"},
    ]
    source.land(make_response("planned_tasks", [extra, extra, cancelled, *ignored]))
    task = (1, day("2024-03-01"), "Z10-0001")
    expected = [(*task, "BM701", "Adicional", 15.87, 25_500, 4200)] * 2
    expected.append((*task, "Vacio bm701", "Eliminado", None, None, None))
    assert_rows(schedules.service_deviations(spark, source.dir), expected)


def test_trip_with_outlier_distance_is_not_dropped(spark, source):
    source.add(
        "trip_details",
        [make_trip("01/03/2024", distancia_computable="1" + "0" * 20)],
        "20240301.parquet",
    )
    assert_rows(trips.trip_cycle_times(spark, source.dir).select("metres"), [(1e20,)])
