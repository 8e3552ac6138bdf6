"""Tests for run monitoring and table audits."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetwatt.plans.monitoring import audit, control, integrity, schedule
from fleetwatt.sources.tables import SCHEMAS, literal_table
from tests.inputs import at, make_bus, day, make_response, make_workbook
from tests.support import assert_rows

RUN_COLUMNS = "run_id bigint, process string, table_id string, ran_at timestamp_ntz, failed boolean"
HOLIDAYS = [day("2024-01-01")]


@pytest.fixture
def processes(spark):
    rows = [
        ("daily", 1, None, True),
        ("weekly", 7, None, True),
        ("fixed", 1, "1, 3", True),
        ("off", 1, None, False),
    ]
    return literal_table(
        spark, "process string, every_days int, month_days string, active boolean", rows
    )


def test_freshness_rules_apply_in_order(spark, processes):
    cases = [
        ("daily", "01", True, None),
        ("daily", "02", True, 0),
        ("daily", "06", False, None),
        ("daily", "31", False, 1),
        ("fixed", "01", False, 1),
        ("fixed", "02", False, 0),
        ("weekly", "02", False, 1),
        ("weekly", "09", False, 1),
        ("weekly", "17", False, 0),
        ("weekly", "17", False, 0),
        ("weekly", "17 10:00", False, 1),
    ]
    rows = [
        (n, process, "t", at(f"2024-01-{time}"), failed)
        for n, (process, time, failed, _) in enumerate(cases)
    ]
    freshness_df = schedule.load_freshness(
        literal_table(spark, RUN_COLUMNS, rows), processes, holidays=HOLIDAYS
    )
    assert_rows(
        freshness_df.select("run_id", "indicator"),
        [(run_id, case[3]) for run_id, case in enumerate(cases)],
    )


def test_counts_tables_due_per_business_day(spark, processes, warehouse):
    rows = [
        (1, name, "t", at("2024-01-01"), False)
        for name in ("daily", "weekly", "fixed", "off")
    ]
    runs_df = literal_table(
        spark, RUN_COLUMNS, [*rows, *rows, (2, "daily", "u", at("2024-01-08"), True)]
    )
    for _ in range(2):
        tables_due_df = schedule.expected_loads(
            spark, runs_df, processes, warehouse.root, holidays=HOLIDAYS
        )
        assert_rows(
            tables_due_df.selectExpr("day(day)", "tables_due"),
            [(2, 2), (3, 3), (4, 2), (5, 2), (8, 3)],
        )


def test_late_arriving_run_does_not_overwrite_newer_run(spark, warehouse):
    newer = [
        (5, "a", "t", at("2024-01-02"), False),
        (5, "a", "u", at("2024-01-02"), True),
    ]
    older = [
        (9, "a", "t", at("2024-01-01"), False),
        (1, "b", "t", at("2024-01-01"), None),
        (2, "b", "t", None, True),
    ]
    for batch in (newer, older, older):
        latest_df = control.last_process_runs(
            spark, literal_table(spark, RUN_COLUMNS, batch), warehouse.root
        )
    assert_rows(
        latest_df, [("a", at("2024-01-02"), 5, True), ("b", at("2024-01-01"), 1, False)]
    )


def test_table_sizes_match_files_and_are_recorded_in_history(spark, source, warehouse):
    source.add("assets", [])
    for _ in range(2):
        source.add("employees", [{"cod_empl": 1}] * 3)
    names = ("employees", "assets")
    expected_bytes = [
        sum(file.stat().st_size for file in source.path(f"{name}.parquet").iterdir())
        for name in names
    ]
    for as_of in ("2024-04-01", "2024-05-01", "2024-05-01"):
        sizes_df = audit.table_sizes(
            spark, source.dir, warehouse.root, as_of=day(as_of), names=names
        )
    assert_rows(
        sizes_df,
        [
            ("employees", 6, 2, expected_bytes[0], 1),
            ("assets", 0, 1, expected_bytes[1], 2),
        ],
    )
    warehouse_sizes_df = audit.warehouse_sizes(spark, warehouse.root).select(
        "table_name", "row_count", "files"
    )
    assert_rows(warehouse_sizes_df, [("table_size_history", 4, 2)])


def test_failed_downloads_are_detected_by_format_validation(spark, source):
    # The malformed downloads are synthetic.
    workbook = make_workbook({"Sheet": {}})
    bodies = {
        "json": (["[]", '{"a": 1}'], ['{"a": [1', "502 upstream timed out", None]),
        "xml": (["<a><b>1</b></a>"], ["<a><b>1</b>", ""]),
        "xlsx": ([workbook], [workbook[:-30], None]),
        "csv": (
            ["a;b", "a,b\n1\n", "a;b\n1;2"],
            ["", "502 Bad Gateway", "Sorry, closed\n", "a;b;c\n1;2", "<p>a;b\n"],
        ),
        "html": (
            ["<html>a</HTML>\n"],
            [
                "502 Bad Gateway",
                "<html><a href=",
                "<title>502 Bad Gateway</title></html>",
            ],
        ),
    }
    for fmt, (valid, invalid) in bodies.items():
        source.land(
            *(
                make_response(fmt, body, name=f"{n}.{fmt}")
                for n, body in enumerate(valid + invalid)
            )
        )
    counts_df = integrity.failed_downloads(spark, source.dir).select(
        "feed", "files", "failed"
    )
    assert_rows(
        counts_df,
        [
            (fmt, len(valid + invalid), len(invalid))
            for fmt, (valid, invalid) in bodies.items()
        ],
    )


def test_referential_integrity_counts_null_orphaned_and_ambiguous_keys(spark):
    child_df = literal_table(
        spark, "key string, `rows` bigint", [("a", 5), ("b", 3), ("c", 2), (None, 1)]
    )
    parent_df = literal_table(spark, "key string", [("a",), ("b",), ("b",), (None,)])
    assert_rows(
        integrity.check_referential_integrity(
            child_df.selectExpr("*", "key AS value"), parent_df
        ),
        [(11, 1, 2, 3)],
    )


def test_foreign_key_audit_uses_normalized_join_keys(spark, source):
    for name in SCHEMAS:
        source.add(name, [])
    source.add(
        "assets",
        [
            make_bus("A"),
            *(make_bus(plate, description="Bus Z10-0002") for plate in "BC"),
        ],
    )
    vehicle_ids = ["Z100001", "Z100001", "T100001", "ZPRUEBA", "", None, "Z100002"]
    source.add(
        "telemetry_frames", [{"id_vehiculo": vehicle_id} for vehicle_id in vehicle_ids]
    )
    source.add(
        "bus_activity", [{"codigo_bus": code} for code in ("Z10-0001", "10-0001")]
    )
    source.add(
        "trip_details", [{"vehiculo": code} for code in ("10-0001", "SIN BUS", None)]
    )
    expected = [
        ("telemetry_frames.id_vehiculo", "bus", 7, 1, 3, 1),
        ("bus_activity.codigo_bus", "bus", 2, 0, 1, 0),
        ("bus_activity.conductor", "employee", 2, 2, 0, 0),
        ("trip_details.vehiculo", "bus", 3, 1, 1, 0),
    ]
    assert_rows(
        integrity.foreign_key_audit(spark, source.dir).filter("row_count > 0"), expected
    )


def test_days_without_rows_are_listed_per_source(spark, source):
    march = [day(f"2024-03-{day_of_month:02}") for day_of_month in range(1, 32)]
    source.add(
        "fare_taps",
        [{"sistema": "zonal", "fecha_clearing": date} for date in [*march[1:], None]],
    )
    source.add(
        "fare_taps",
        [{"sistema": "troncal", "fecha_clearing": date} for date in march * 2],
    )
    source.add(
        "bus_activity", [{"fecha": date} for date in [*march[:-1], day("2024-04-01")]]
    )
    source.add(
        "trip_details",
        [{"fecha": text} for text in ("15/02/2024", "2024-02-16", "31/03/2024")],
    )
    source.add("charger_errors", [{"error_timestamp": at("2023-12-01 23:59:59")}])
    gaps_df = (
        audit.missing_load_days(spark, source.dir)
        .groupBy("source")
        .agg(count("*"), F.min("day"), F.max("day"))
    )
    expected = [
        ("zonal", 1, march[0], march[0]),
        ("dual", 31, march[0], march[-1]),
        ("bus_activity", 1, march[-1], march[-1]),
        ("trip_details", 44, day("2024-02-16"), march[-2]),
        ("charger_errors", 121, day("2023-12-02"), march[-1]),
    ]
    assert_rows(gaps_df, expected)
