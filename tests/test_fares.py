"""Tests for fare file loads, archive ingestion and reach estimates. Card numbers are synthetic."""

import pytest

from fleetwatt.plans.fares import archives, demand, reach
from fleetwatt.warehouse import LoadsFailed
from tests.inputs import at, day, make_response, make_zip
from tests.support import assert_rows, failing_table

HEADER = "Fecha_Clearing,Fecha_Transaccion,ID_Vehiculo,Operador,Linea,Estacion_Parada,Valor\n"
TAP = '2024-03-02,2024-03-01 08:00:00,100001,OPA,L1,"Plaza, ""Ñ""",2950.5\n'
CLEARED = day("2024-03-02")
TRAVELLED = day("2024-03-01")


def test_each_fare_file_is_loaded_once(spark, source, warehouse):
    source.write(
        "20240302_zonal.csv",
        HEADER + TAP * 2 + TAP.replace("100001", "100002") + TAP.replace("OPA", ""),
    )
    source.write("20240302_dual.csv", HEADER + TAP)
    demand.fare_demand_load(spark, source.dir, warehouse.root)
    assert_rows(
        warehouse.read("fares_rejected_files").select("file_path"),
        [("20240302_dual.csv",)],
    )
    source.write("20240302_dual.csv", HEADER + TAP * 2)
    source.write("20240302_troncal.csv", HEADER + TAP)
    expected = [
        ("zonal", CLEARED, TRAVELLED, "OPA", 2, 5901.0, 2),
        ("dual", CLEARED, TRAVELLED, "OPA", 1, 2950.5, 1),
        ("troncal", CLEARED, TRAVELLED, "L1", 1, 2950.5, None),
    ]
    for _ in range(2):
        assert_rows(
            demand.fare_demand_load(spark, source.dir, warehouse.root).drop(
                "file_name"
            ),
            expected,
        )
    assert warehouse.read("fare_demand_zonal").count() == 1


def test_operator_export_is_archived_without_deduplication(spark, source, warehouse):
    lines = (
        "fecha_clearing;fecha_transaccion;id_vehiculo;linea;operador\n"
        + "2024-03-02;2024-03-01;7;L1;OPA\n" * 2
    )
    source.write("20240302_export.csv", lines + "2024-03-02;;7\n;;7;L1\n")
    for _ in range(2):
        assert_rows(
            demand.vehicle_line_ridership(spark, source.dir, warehouse.root),
            [(CLEARED, "7", "L1", 2)],
        )
    assert warehouse.read("fare_export_archive").count() == 4
    assert_rows(warehouse.read("operator_ridership"), [(CLEARED, TRAVELLED, "OPA", 2)])


def test_archives_are_ingested_once(spark, source, warehouse):
    source.write("taps20240302.zip", make_zip({"zonal.csv": HEADER + TAP * 2}))
    archives.zipped_taps_ingest(spark, source.dir, warehouse.root)
    source.write("undated.zip", make_zip({"late.csv": HEADER + ",,,,,,\n"}))
    truncated_path = source.write(
        "taps20240303.zip", "made-up download that was cut off"
    )
    tap_time = at("2024-03-01 08:00")
    expected = [
        ("zonal.csv", CLEARED, 2, 5901.0, tap_time, tap_time, 1),
        ("late.csv", None, 1, 0.0, None, None, 0),
    ]
    assert_rows(
        archives.zipped_taps_ingest(spark, source.dir, warehouse.root), expected
    )
    assert_rows(
        warehouse.read("fare_archives_rejected_files").select("file_path"),
        [(truncated_path,)],
    )
    assert (
        warehouse.read("archived_taps")
        .filter("""estacion_parada = 'Plaza, "Ñ"'""")
        .count()
        == 2
    )


def test_reach_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    taps_df = spark.range(180_000).selectExpr(
        "'zonal' AS sistema",
        "IF(id < 3, 'quiet', 'busy') AS linea",
        "CAST(DATE '2024-03-01' + int(id % 7) AS timestamp_ntz) AS fecha_transaccion",
        "IF(id = 0, '', string(id % 60000)) AS numero_tarjeta",
        "IF(id < 3, NULL, string(id % 40)) AS id_vehiculo",
    )

    def estimate_monthly_reach(df):
        return (
            reach.estimate_reach(reach.build_daily_sketches(df), "month")
            .orderBy("line")
            .collect()
        )

    busy, quiet = estimate_monthly_reach(taps_df)
    assert (quiet.taps, quiet.cards, quiet.vehicles, busy.vehicles) == (3, 3, 0, 40)
    assert abs(busy.cards - 60_000) < 0.03 * 60_000
    assert (
        estimate_monthly_reach(taps_df.union(taps_df).repartition(5))[0].cards
        == busy.cards
    )


def test_late_arriving_part_triggers_file_reload(spark, source, warehouse):
    source.write("20240302_zonal.part-1.csv", HEADER + TAP)
    source.write("20240301_zonal.csv", HEADER + TAP)
    demand.fare_demand_load(spark, source.dir, warehouse.root)
    source.write(
        "20240302_zonal.part-2.csv", HEADER + TAP + TAP.replace("100001", "100002")
    )
    for root in (warehouse.root, warehouse.root, None):
        loaded_df = demand.fare_demand_load(spark, source.dir, root).select(
            "file_name", "taps", "vehicles"
        )
        assert_rows(
            loaded_df, [("20240301_zonal.csv", 1, 1), ("20240302_zonal.csv", 2, 2)]
        )


def test_multi_system_file_load_recovers_from_failure_between_table_writes(
    spark, source, warehouse
):
    source.write("20240302_all.csv", f"Sistema,{HEADER}zonal,{TAP}troncal,{TAP}")
    with failing_table("fare_demand_troncal"), pytest.raises(LoadsFailed):
        demand.fare_demand_load(spark, source.dir, warehouse.root)
    loaded_df = demand.fare_demand_load(spark, source.dir, warehouse.root)
    assert_rows(loaded_df.select("system", "taps"), [("zonal", 1), ("troncal", 1)])


def test_late_arriving_archive_part_is_ingested_once_after_write_failure(
    spark, source, warehouse
):
    source.write("20240302.part-1.zip", make_zip({"zonal.csv": HEADER + TAP}))
    archives.zipped_taps_ingest(spark, source.dir, warehouse.root)
    source.write("20240302.part-2.zip", make_zip({"zonal.csv": HEADER + TAP * 2}))
    with failing_table("archived_taps"), pytest.raises(OSError):
        archives.zipped_taps_ingest(spark, source.dir, warehouse.root)
    for root in (warehouse.root, warehouse.root, None):
        assert_rows(
            archives.zipped_taps_ingest(spark, source.dir, root).select("taps"), [(3,)]
        )


def test_archive_links_are_pending_until_matching_system_has_taps(spark, source):
    hrefs = [
        "/v20240301.zip",
        "/v20240302_9.zip",
        "/help.zip",
        "/20240303.ZIP",
        "/20240304.csv",
    ]
    page = "".join(f'<a href="{href}">x</a>' for href in hrefs)
    source.land(
        *(
            make_response("listing", page, site=site)
            for site in ("zonal", "zonal", "dual", None)
        )
    )
    source.add("fare_taps", [{"archivo": "20240301_zonal.csv", "sistema": "zonal"}])
    expected = [
        ("zonal", hrefs[1], "20240302"),
        ("dual", hrefs[0], "20240301"),
        ("dual", hrefs[1], "20240302"),
    ]
    assert_rows(archives.pending_archive_links(spark, source.dir), expected)
