"""Tests for telemetry jobs that read date-stamped files. The corrupt files used here are synthetic."""

import random
from datetime import timedelta

import pytest

from fleetwatt.plans.telemetry import (
    activity,
    daily_run,
    frames,
    latency,
    ridership,
    route_signs,
    safety,
)
from fleetwatt.warehouse.rejects import get_rejects_spec
from tests.inputs import make_arrival, at, day, make_extract_df, frame
from tests.support import (
    assert_rows,
    get_max_partition_share,
    lose_shuffle_output,
    make_shuffle_session,
)

MARCH_1 = day("2024-03-01")
MARCH_2 = day("2024-03-02")
STOP = {
    "linea": "[40110]: BM701",
    "sentido_ruta": "BM701-I",
    "descripcion": "123A45_Plaza",
    "conductor": "77",
}


@pytest.fixture
def folders(source):
    return f"{source.dir}/frames", f"{source.dir}/activity"


def land_frames(source, frame_type: str, file_day: str, rows: list[dict]) -> None:
    source.add(
        "telemetry_frames",
        [row | {"tipo_trama": None} for row in rows],
        f"frames/{frame_type}/{file_day}.parquet",
    )


def test_staging_accounts_for_every_frame_and_file(spark, source, warehouse, folders):
    land_frames(
        source,
        "P20",
        "20240302",
        [frame("P20", "2024-03-01 23:59:59.5"), frame("P20", None)],
    )
    land_frames(
        source,
        "P60",
        "20240302",
        [frame("P60", "2024-03-02 08:00", nivel_restante_energia=55.0)],
    )
    land_frames(source, "P60", "20240309", [frame("P60", "2024-03-09 08:00")])
    corrupt_paths = [
        source.write("frames/EV1/20240302.parquet", ""),
        source.write("frames/EV2/20240302.parquet", "not parquet"),
    ]
    staged_df = frames.telemetry_staging(
        spark, folders[0], warehouse.root, start=MARCH_2, end=MARCH_2
    )
    assert_rows(
        staged_df.select("frame_type", "day"), [("P20", MARCH_1), ("P60", MARCH_2)]
    )
    assert_rows(warehouse.read("staged_frames").select("soc"), [(None,), (55.0,)])
    assert_rows(
        warehouse.read("untimed_frames").select("tipo_trama", "fecha_archivo"),
        [("P20", MARCH_2)],
    )
    assert_rows(
        warehouse.read("frames_rejected_files").select("file_path"),
        [(path,) for path in corrupt_paths],
    )


def test_unsafe_events_are_grouped_into_bursts_and_matched_to_drivers(spark):
    event_times = ["07:59:59.9", "08:00:08", "08:00:18", "08:00:19", "08:15:00"]
    raw_frames = [
        frame("ALA2", f"2024-03-01 {time}", aceleracion_vehiculo=-2.5)
        for time in event_times
    ]
    raw_frames.append(frame("ALA2", "2024-03-02 00:00:01"))
    stops = [
        make_arrival("2024-03-01 08:00", **STOP),
        make_arrival("2024-03-01 08:10"),
        make_arrival("2024-03-01 23:00", **STOP),
    ]
    events_df = safety.detect_unsafe_events(
        frames.parse_frames(make_extract_df(spark, "telemetry_frames", raw_frames)),
        activity.build_timeline(make_extract_df(spark, "bus_activity", stops)),
    )
    expected = [
        ("01-1", 0, -3.0),
        ("01-1", 77, -3.0),
        ("01-2", 77, -3.0),
        ("01-2", 77, -3.0),
        ("01-3", 0, -3.0),
    ]
    assert_rows(
        events_df.selectExpr("right(burst, 4)", "driver", "value"),
        [*expected, ("02-1", 0, None)],
    )


def test_daily_run_continues_without_activity_and_is_idempotent(
    spark, source, warehouse, folders
):
    position = {"localizacion_vehiculo": {"latitud": "7.1", "longitud": "-41.3"}}
    land_frames(
        source,
        "P20",
        "20240301",
        [frame("P20", "2024-03-01 08:00", "2024-03-01 08:01", **position)] * 2,
    )
    land_frames(source, "EV10", "20240302", [frame("EV10", "2024-03-02 09:00")])

    def run_daily_job():
        log_df = daily_run.telemetry_daily_run(spark, *folders, warehouse.root)
        return log_df.selectExpr("table_name", "row_count", "max_day", "error IS NULL")

    unaffected_loads = [
        ("telemetry_latency_stats", 2, MARCH_2, True),
        ("coverage_shadows", 2, MARCH_1, True),
    ]
    assert_rows(
        run_daily_job(), [*unaffected_loads, ("safety_events", None, None, False)]
    )
    assert warehouse.read("process_control").first().failed
    source.add(
        "bus_activity",
        [make_arrival("2024-03-02 08:00", **STOP)],
        "activity/20240302_OPA.parquet",
    )
    assert_rows(
        run_daily_job(), [*unaffected_loads, ("safety_events", 1, MARCH_2, True)]
    )
    assert warehouse.read("coverage_shadows").count() == 2
    assert_rows(
        warehouse.read("process_control").select("process", "failed"),
        [("telemetry_daily_run", False)],
    )


def make_door_event(time: str, occupancy: int | None) -> dict:
    counts = {"estimacion_ocupacion_bajan": 1, "estimacion_ocupacion_suben": 2}
    return frame("EV1", time, estimacion_ocupacion_abordo=occupancy, **counts)


@pytest.mark.parametrize(
    "broken", ["activity/20240301_OPB.parquet", "frames/EV1/20240301_b.parquet"]
)
def test_ridership_skips_day_with_corrupt_file_until_repaired(
    spark, source, warehouse, folders, broken
):
    other_bus = {"id_vehiculo": "Z100002"}
    for day_num in (1, 2):
        source.add(
            "bus_activity",
            [make_arrival(f"2024-03-0{day_num} 08:00", **STOP)],
            f"activity/2024030{day_num}_A.parquet",
        )
    source.add("bus_activity", [], "activity/20240302_idle.parquet")
    fragment = [make_arrival("2024-03-01 08:00", codigo_bus="Z10-0002", **STOP)]
    source.add("bus_activity", fragment, "activity/20240301_OPB.parquet")
    land_frames(source, "EV1", "20240301", [make_door_event("2024-03-01 08:01", 10)])
    land_frames(
        source,
        "EV1",
        "20240301_b",
        [make_door_event("2024-03-01 08:01", 20) | other_bus],
    )
    land_frames(
        source,
        "EV1",
        "20240302",
        [
            make_door_event("2024-03-01 08:02", 60),
            make_door_event("2024-03-02 08:00", 5),
        ],
    )
    original_bytes = source.path(broken).read_bytes()
    source.write(broken, original_bytes[:-20])
    assert_rows(
        ridership.stop_ridership(spark, *folders, warehouse.root).select("day"),
        [(MARCH_2,)],
    )

    source.write(broken, original_bytes)
    source.write(
        "frames/EV1/20240302.parquet",
        "garbage that a second look at a loaded file would report",
    )
    ridership_df = ridership.stop_ridership(spark, *folders, warehouse.root)
    assert_rows(
        ridership_df.select("day", "mean_aboard"), [(MARCH_1, 30.0), (MARCH_2, 5.0)]
    )
    assert warehouse.read(get_rejects_spec("frames")).isEmpty()


def test_duplicate_frames_are_matched_without_partition_skew(spark):
    session = make_shuffle_session(spark)
    raw_frames = [frame("EV10", "2024-03-01 08:01")] * 3000
    raw_frames += [
        frame("EV10", "2024-03-01 08:01", vehicle=f"Z2{i}") for i in range(3000)
    ]
    events_df = safety.detect_unsafe_events(
        frames.parse_frames(
            make_extract_df(session, "telemetry_frames", raw_frames).coalesce(1)
        ),
        activity.build_timeline(
            make_extract_df(
                session, "bus_activity", [make_arrival("2024-03-01 08:00", **STOP)]
            )
        ),
    )
    assert get_max_partition_share(events_df) < 0.3
    driver_counts_df = events_df.groupBy("driver").count()
    for _ in range(2):
        assert_rows(driver_counts_df, [(77, 3000), (0, 3000)])
        lose_shuffle_output(spark)


def test_drivers_are_ranked_by_burst_count(spark, source):
    drivers = {"08:00": "1", "09:00": "2", "10:00": "3", "11:00": "SIN ASIGNAR"}
    source.add(
        "bus_activity",
        [
            make_arrival(f"2024-03-01 {time}", conductor=driver)
            for time, driver in drivers.items()
        ],
    )
    speeds = {
        "08:10:00": 70.4,
        "08:10:04": 81.5,
        "08:59:58": 60.0,
        "09:00:01": 65.0,
        "11:30:00": 99.0,
    }
    rows = [
        frame("ALA3", f"2024-03-01 {time}", velocidad_vehiculo=speed)
        for time, speed in speeds.items()
    ]
    rows += [
        frame("ALA2", "2024-03-01 09:30"),
        *[frame("EV10", "2024-03-01 10:30")] * 2,
    ]
    source.add("telemetry_frames", rows)
    expected = [
        (MARCH_1, 1, 2, 0, 0, 82.0, 1),
        (MARCH_1, 2, 1, 1, 0, 65.0, 1),
        (MARCH_1, 3, 0, 0, 2, None, 3),
    ]
    assert_rows(safety.driver_burst_summary(spark, source.dir), expected)


def test_large_daily_partition_compacts_to_one_file(spark, source, folders):
    for company in "ABCD":
        rows = [{"codigo_bus": company, "numero_bus": i} for i in range(40_000)]
        source.add("bus_activity", rows, f"activity/20240301_OP{company}.parquet")
    assert_rows(
        activity.activity_compaction(spark, folders[1]), [(MARCH_1, 4, 160_000, 4, 1)]
    )


def test_ridership_skips_already_loaded_days(spark, source, warehouse, folders):
    for date in ("2024-03-01", "2024-03-02"):
        source.add(
            "bus_activity",
            [make_arrival(f"{date} 08:00", **STOP)],
            f"activity/{date.replace('-', '')}_OPA.parquet",
        )
    land_frames(
        source,
        "EV1",
        "20240301",
        [
            make_door_event("2024-03-01 08:01", occupancy)
            for occupancy in (10, 21, None)
        ],
    )
    ridership.stop_ridership(spark, *folders, warehouse.root)
    land_frames(
        source,
        "EV1",
        "20240302",
        [
            make_door_event("2024-03-01 08:02", 90),
            make_door_event("2024-03-02 08:00", 5),
        ],
    )
    dimensions = (8, "40110", "BM701", "BM701-I", "123A45", "Plaza")
    expected = [
        (MARCH_1, *dimensions, 15.5, 1.0, 2.0),
        (MARCH_2, *dimensions, 5.0, 1.0, 2.0),
    ]
    assert_rows(ridership.stop_ridership(spark, *folders, warehouse.root), expected)


def test_sign_mismatches_count_only_within_trips_and_without_regulatory_actions(
    spark, source, folders
):
    actions = {"08:00": " ", "08:10": "detour", "08:20": None}
    stops = [
        make_arrival(f"2024-03-01 {time}", acciones_regulatorias=action, **STOP)
        for time, action in actions.items()
    ]
    source.add("bus_activity", stops, "activity/20240301_OPA.parquet")
    signs = {
        "07:59": "X",
        "08:00": "X",
        "08:01": "BM701-I",
        "08:02": None,
        "08:11": "X",
        "08:20": "X",
        "08:21": "X",
    }
    land_frames(
        source,
        "P60",
        "20240303",
        [frame("P60", f"2024-03-01 {t}", id_ruta=s) for t, s in signs.items()],
    )
    mismatches_df = route_signs.route_sign_mismatches(spark, *folders).selectExpr(
        "minute(read_at)", "shown_route"
    )
    assert_rows(mismatches_df, [(0, "X"), (2, None), (20, "X")])


def test_compaction_resumes_after_corrupt_fragment(spark, source, warehouse, folders):
    rows = [{"codigo_bus": "A"}, {"codigo_bus": "A"}, {}]
    for file_stem in ("20240301_OPA", "20240301_OPB", "20240302_OPA"):
        source.add("bus_activity", rows, f"activity/{file_stem}.parquet")
    activity.activity_compaction(spark, folders[1], warehouse.root, end=MARCH_1)
    first_day_files = warehouse.read("daily_activity").inputFiles()
    source.write("activity/20240302_OPB.parquet", "cut off while downloading")
    with pytest.raises(Exception, match="20240302_OPB"):
        activity.activity_compaction(spark, folders[1], warehouse.root)
    assert warehouse.read("daily_activity").inputFiles() == first_day_files
    source.add("bus_activity", [{"codigo_bus": "B"}], "activity/20240302_OPB.parquet")
    for _ in range(2):
        summary_df = activity.activity_compaction(spark, folders[1], warehouse.root)
        assert_rows(summary_df, [(MARCH_1, 2, 6, 1, 1), (MARCH_2, 2, 4, 2, 1)])
    assert set(first_day_files) < set(warehouse.read("daily_activity").inputFiles())


def test_delay_quantiles_are_within_rank_error(spark):
    rng = random.Random(1)
    read_at = at("2024-03-01 08:00")
    delays = [int(rng.lognormvariate(5, 2)) - 9 for _ in range(30_000)]
    raw_frames = [
        frame("P20", str(read_at), str(read_at + timedelta(seconds=delay)))
        for delay in delays
    ]
    raw_frames += [frame("P20", str(read_at)), frame("P60", str(read_at))]
    parsed_df = frames.parse_frames(
        make_extract_df(spark, "telemetry_frames", raw_frames).repartition(5)
    )
    (row,) = latency.compute_delay_quantiles(parsed_df).collect()
    assert row.frames == len(delays)
    for value, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
        assert value in delays
        assert sum(delay < value for delay in delays) <= (quantile + 0.001) * len(
            delays
        )
        assert sum(delay <= value for delay in delays) >= (quantile - 0.001) * len(
            delays
        )
