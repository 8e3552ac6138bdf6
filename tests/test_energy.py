"""Tests for energy prices, meters, billing and substations."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fleetwatt.plans.energy import billing, indicators, meters, prices, substations
from fleetwatt.sources.tables import literal_table
from tests.inputs import day, make_cell_grid, make_response, make_workbook
from tests.support import assert_rows


def make_series_record(
    series: str,
    raw_date: str,
    value: str | None,
    pulled_on: str = "2024-04-01",
    **hours,
) -> dict:
    return {
        "serie": series,
        "fecha": raw_date,
        "valor": value,
        "pulled_on": day(pulled_on),
    } | hours


def make_meter_response(
    amount: float, fetched_at: str, hours: int = 24, **options
) -> dict:
    hourly_xml = "".join(f"<hora{hour}>{amount}</hora{hour}>" for hour in range(hours))
    reading = f"<reading><fecha>2024-03-01</fecha><funcion>principal</funcion><canal>kWhD</canal>{hourly_xml}</reading>"
    return make_response(
        "hourly_meter", f"<response>{reading}</response>", fetched_at, **options
    )


def test_prices_load_appends_only_dates_after_high_water_mark(spark, source, warehouse):
    source.add(
        "market_series",
        [make_series_record("ipp", "03 mar. 2024", "1.000,5", "2024-03-04")],
    )
    prices.market_prices_load(spark, source.dir, warehouse.root)
    source.add(
        "market_series",
        [make_series_record("ipp", f"2024-03-0{d}", "7") for d in (2, 3, 4)],
    )
    for _ in range(2):
        loaded_df = prices.market_prices_load(spark, source.dir, warehouse.root)
        assert_rows(
            loaded_df.selectExpr("day(day)", "hour", "value"),
            [(3, None, 1000.5), (4, None, 7.0)],
        )
    assert_rows(
        warehouse.run_log()
        .filter("table_name = 'market_prices/ipp'")
        .select("row_count"),
        [(1,), (1,), (0,)],
    )
    assert len(list(Path(warehouse.root).glob("exports/market_prices/*/name=ipp"))) == 3


def test_scarcity_price_replaces_only_prices_above_the_trigger(spark, source):
    rows = [
        make_series_record("bolsa", f"2024-03-0{d}", None, hora0=900.0, hora1=800.0)
        for d in (1, 2)
    ]
    rows += [
        make_series_record("escasez_activacion", "2024-03-01", "800"),
        make_series_record("escasez_ponderado", "2024-03-01", "750"),
    ]
    source.add("market_series", rows)
    hourly_df = (
        prices.effective_spot_price(spark, source.dir)
        .filter("hour < 2")
        .orderBy("day", "hour")
    )
    assert [row.effective_price for row in hourly_df.collect()] == [750, 800, 900, 800]


def test_indicators_load_requires_all_sources_and_accepts_price_report(
    spark, source, warehouse
):
    source.add(
        "market_series",
        [
            make_series_record(series, "2024-03-01", "1,5")
            for series in ("TRM", "UVR", "IBR")
        ],
    )
    with pytest.raises(indicators.EmptySourceError, match="IPC"):
        indicators.macro_indicators_load(spark, source.dir, warehouse.root)
    assert warehouse.table_names() == []
    cells = [
        ("Mes", "Enero", "Febrero", "Marzo"),
        ("Alimentos", "1", "2", "3"),
        ("Total IPC", "8.35", "7,74", None),
    ]
    report_df = literal_table(spark, "a string, b string, c string, d string", cells)
    for _ in range(2):
        loaded_df = indicators.macro_indicators_load(
            spark, source.dir, warehouse.root, price_report=report_df
        )
        cpi_df = loaded_df.filter("category = 'IPC'").select("day", "value")
        assert_rows(cpi_df, [(day("2024-01-01"), 8.35), (day("2024-02-01"), 7.74)])


def test_meter_redelivery_backfills_rejected_day_without_overwriting_loaded_day(
    spark, source, warehouse
):
    source.land(
        make_meter_response(1, "2024-03-02", hours=23, name="short"),
        make_meter_response(5, "2024-03-02", site="S2"),
    )
    meters.hourly_meter_load(spark, source.dir, warehouse.root)
    source.land(
        make_meter_response(2, "2024-03-03"), make_meter_response(3, "2024-03-04")
    )
    source.land(make_meter_response(9, "2024-03-01", site="S2"))
    loaded_df = meters.hourly_meter_load(spark, source.dir, warehouse.root)
    assert_rows(
        loaded_df.groupBy("site", "amount").count(), [("S1", 2.0, 24), ("S2", 5.0, 24)]
    )
    assert_rows(
        warehouse.read("hourly_meter_rejected_files"),
        [("hourly_meter/short", "a reading lacks an hour")],
    )


def test_tiers_are_allocated_in_order(spark):
    usage_df = literal_table(
        spark,
        "kwh double, a double, b double",
        [(kwh, 4000, 5300) for kwh in (3000, 9300, 10000)],
    )
    tiers_df = billing.allocate_tiers(
        usage_df, "kwh", [("one", "a"), ("two", "b")], "rest"
    ).select("one", "two", "rest")
    assert_rows(
        tiers_df, [(3000.0, 0.0, 0.0), (4000.0, 5300.0, 0.0), (4000.0, 5300.0, 700.0)]
    )


def test_tariff_index_cap_applies_only_in_capped_year(spark):
    cases = [
        (day("2022-12-01"), 180.0),
        (day("2023-01-01"), 176.17),
        (day("2024-01-01"), 257.26),
    ]
    index_df = literal_table(
        spark, "d date, i double", [*cases, (day("2022-12-01"), None)]
    )
    factors_df = index_df.select(billing.TARIFF.factor(col("d"), col("i")))
    assert [factor for (factor,) in factors_df.collect()] == [
        1.325785198,
        1.325785198,
        2.0,
        None,
    ]


def test_depot_accrual_includes_levy_on_office_cost(spark, source):
    rates = (
        "transmision",
        "distribucion",
        "perdidas",
        "restricciones",
        "multiplicador",
    )
    rows = [make_series_record(name, "2024-03-01", "1") for name in rates] + [
        make_series_record("ipp", "2024-02-01", "128,63")
    ]
    rows += [
        make_series_record("bolsa", "2024-03-01", None, hora0=500.0),
        make_series_record("bloque1", "2024-01-01", None, hora0=1.0),
    ]
    source.add("market_series", rows)
    source.land(
        make_meter_response(3, "2024-03-02"),
        make_meter_response(2, "2024-03-02", site="OF-S1"),
    )
    energy_cost = 189.35 + 2 * 500
    office_cost = 189.35 + 14 * 48
    total = energy_cost + 14 * 72 + 139021 + 0.2 * office_cost
    expected = (
        "S1",
        day("2024-03-01"),
        72.0,
        energy_cost,
        energy_cost + 14 * 72,
        0.0,
        office_cost,
        total,
    )
    assert_rows(billing.energy_accrual(spark, source.dir), [expected])


def test_substation_consumption_drops_spikes_and_is_idempotent(
    spark, source, warehouse
):
    values = [
        ("12:10", "10.4"),
        ("12:00", "10.0"),
        ("12:20", "13.0"),
        ("12:30", "13.2"),
        ("1:00", "14.7"),
    ]
    values += [("2:00", "0"), ("3:00", "9"), ("3:00", "9"), ("4:00", "")]
    lines = (
        f"01/03/2024;{time}:00 a. m.;T:SE 1:M;01 - Energia Activa en demanda;{mwh};MWh"
        for time, mwh in values
    )
    source.write("substation/a.csv", "\r\n".join(lines).encode("utf-16-le"))
    for _ in range(2):
        hourly_df = substations.substation_consumption(
            spark, source.dir, warehouse.root
        )
        assert_rows(
            hourly_df.select("hour", "kwh"), [(0, 600.0), (1, 1500.0), (3, 0.0)]
        )
    assert warehouse.read("substation_readings").count() == 8


def test_substation_consumption_skips_processed_files_and_treats_huge_readings_as_spikes(
    spark, source, warehouse
):
    def write_export(day_of_month: str, *values: str) -> None:
        template = (
            "{}/03/2024;1:0{}:00 a. m.;T:SE 1:M;01 - Energia Activa en demanda;{};MWh\n"
        )
        lines = "".join(
            template.format(day_of_month, minute, mwh)
            for minute, mwh in enumerate(values)
        )
        source.write(f"substation/{day_of_month} [a].csv", lines.encode("utf-16-le"))

    write_export("01", "1", "9" * 30, "2", "2.5")
    substations.substation_consumption(spark, source.dir, warehouse.root)
    write_export("02", "1", "2")
    # Append a reading to the first export so that reprocessing it would change the total.
    write_export("01", "1", "9" * 30, "2", "2.5", "3")
    hourly_df = substations.substation_consumption(spark, source.dir, warehouse.root)
    assert_rows(hourly_df.selectExpr("day(day)", "kwh"), [(1, 500.0), (2, 1000.0)])


def test_price_report_series_unpivots_month_columns(spark, source, warehouse):
    def write_report(name: str, rows: list[list]) -> None:
        source.write(
            f"price_report/{name}.xlsx",
            make_workbook({"Reporte": make_cell_grid(rows)}),
        )

    header = ["Mes", "Enero", "Diciembre", "Acumulado", "Margen"]
    write_report(
        "20240105_2023",
        [["Total IPC", 8.35, "n.d.", 8.35, 1], header, ["ipp", None, 170, 170]],
    )
    indicators.price_report_series(spark, source.dir, warehouse.root)
    write_report("20240205_2023", [header, ["Total IPC", 8.4, 9.28, 17.68]])
    january, december, first_pull, second_pull = map(
        day, ("2023-01-01", "2023-12-01", "2024-01-05", "2024-02-05")
    )
    expected = [
        (first_pull, "Total IPC", january, 8.35),
        (first_pull, "ipp", december, 170.0),
    ]
    expected += [
        (second_pull, "Total IPC", january, 8.4),
        (second_pull, "Total IPC", december, 9.28),
    ]
    for _ in range(2):
        assert_rows(
            indicators.price_report_series(spark, source.dir, warehouse.root), expected
        )
    assert_rows(
        warehouse.read("macro_indicators"),
        [("IPC", january, 8.35, first_pull), ("IPC", december, 9.28, second_pull)],
    )
