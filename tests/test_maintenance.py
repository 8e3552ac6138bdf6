"""Tests for the maintenance jobs."""

import json

from fleetwatt.plans.maintenance import (
    assets,
    budgets,
    costs,
    daily_run,
    downtime,
    oil,
    procurement,
    roster,
    stock,
    tire_workshop,
    tires,
    warranty,
    work_orders,
)
from fleetwatt.sources.tables import literal_table
from tests.inputs import (
    at,
    make_bus,
    day,
    make_extract_df,
    make_cell_grid,
    make_response,
    make_workbook,
)
from tests.support import assert_rows


def test_daily_run_isolates_job_failures(spark, source, warehouse):
    line = {"kind": "MATERIAL", "actualdate": at("2024-03-05 10:00")}
    source.add(
        "work_orders",
        [
            {
                "wonum": 1,
                "reportdate": at("2024-03-01"),
                "cost_lines": [line, line, None],
            }
        ],
    )
    expected = [
        ("work_order_facts", False, 1, 20240301),
        ("work_order_costs", False, 2, 20240305),
        ("stock_usage", False, 2, 20240305),
        ("stock_reservations", False, 0, None),
        ("meter_readings_load", True, None, None),
        ("maintenance_forecast", True, None, None),
    ]
    for _ in range(2):
        assert_rows(
            daily_run.maintenance_daily_run(spark, source.dir, warehouse.root).drop(
                "error"
            ),
            expected,
        )
    assert warehouse.read("stock_usage").count() == 2
    assert warehouse.run_log().count() == 12
    assert "maintenance_forecast" not in warehouse.table_names()


def test_duplicate_attribute_is_nulled_and_reported(spark, source, warehouse):
    specs = [{"assetattrid": "TIPO", "alnvalue": "PADRON"}] * 2 + [
        {"assetattrid": "BATERIA", "numvalue": 282.0}
    ]
    source.add(
        "assets",
        [
            make_bus("AAA111", specs=specs, installdate=day("2020-02-29")),
            make_bus("B", description="spare"),
        ],
    )
    fleet_df = assets.fleet_dimension(spark, source.dir, warehouse.root)
    columns = "vehicle", "warranty_end", "bus_class", "battery", "spec_conflict"
    assert_rows(
        fleet_df.select(*columns), [(100001, day("2025-02-28"), None, "282", True)]
    )
    assert_rows(warehouse.read("doubled_attributes"), [("AAA111", "TIPO", 2)])


def test_forecast_rounds_half_to_even_and_avoids_division_by_zero(spark):
    cases = [
        ("48.500,0", 200.0),
        ("48.700,0", 200.0),
        ("50.400", 200.0),
        (None, 0.0),
        ("x", 1e-12),
    ]
    plans = [
        {"readingatnextwo": 50000.0, "lastreading": last_reading, "average": average}
        for last_reading, average in cases
    ]
    forecast_df = assets.forecast_maintenance(
        make_extract_df(spark, "assets", [make_bus("A", plans=plans)]),
        day("2024-04-01"),
    )
    assert [
        row[0]
        for row in forecast_df.selectExpr("datediff(due_on, '2024-04-01')").collect()
    ] == [8, 6, -2, None, None]


def test_reservations_are_stored_by_required_date_descending(spark, source, warehouse):
    dates = [day("2024-03-01"), None, day("2024-03-09"), day("2024-03-05")]
    source.add(
        "work_orders",
        [
            {
                "wonum": 1,
                "status": "EMAT",
                "planned": [{"requiredate": date} for date in dates],
            }
        ],
    )
    files = sorted(
        stock.stock_reservations(spark, source.dir, warehouse.root).inputFiles()
    )
    stored_dates = [
        row.requiredate for file in files for row in spark.read.parquet(file).collect()
    ]
    assert stored_dates == [dates[2], dates[3], dates[0], None]


def test_costs_roll_up_and_cycles_are_reported(spark, source, warehouse):
    parents = {1: None, 2: 1, 3: 2, 8: 9, 9: 8}
    lines = [{"linecost": 10.0}, {"linecost": 3.0, "usetype": "DEVOLVER"}, {}]
    source.add(
        "work_orders",
        [
            {"wonum": n, "parent": parent, "cost_lines": lines}
            for n, parent in parents.items()
        ],
    )
    assert_rows(
        costs.work_order_tree_costs(spark, source.dir, warehouse.root),
        [(1, 3, 2, 21.0)],
    )
    assert_rows(warehouse.read("cyclic_work_orders"), [(8, 9), (9, 8)])


def test_snapshots_accumulate_and_cancelled_revisions_are_not_in_transit(
    spark, warehouse
):
    def take_snapshot(as_of: str, quantity: float, statuses: list[str]):
        return stock.inventory_snapshot(
            spark,
            literal_table(
                spark,
                "item int, store int, quantity double, reserved double",
                [(1, 1, quantity, 2.0)],
            ),
            literal_table(spark, "item int, unit_cost double", [(1, 3.0)]),
            literal_table(
                spark,
                "purchase int, revision int, status string",
                [(7, *s) for s in enumerate(statuses)],
            ),
            spark.sql(
                "SELECT 7 purchase, 0 revision, 1 item, 1 store, 10D ordered, 4D received"
            ),
            warehouse.root,
            as_of=day(as_of),
        )

    assert_rows(
        take_snapshot("2024-04-01", 5.0, ["APROB"]),
        [(1, 1, 20240331, 5.0, 15.0, 3.0, 6.0)],
    )
    take_snapshot("2024-04-02", 6.0, ["APROB"])
    assert_rows(
        take_snapshot("2024-04-02", 7.0, ["APROB", "CAN"]),
        [(1, 1, 20240401, 7.0, 21.0, 5.0, None)],
    )
    assert_rows(
        warehouse.read("inventory_snapshots").select("balance"), [(5.0,), (7.0,)]
    )


def make_stock_movement(
    movement_id: int, quantity: float | None, kind: str = "RECIBO", **fields
) -> dict:
    return {
        "matrectransid": movement_id,
        "issuetype": kind,
        "quantity": quantity,
    } | fields


def test_purchase_requests_match_receipts_across_order_revisions(spark, source):
    partial_receipt = make_stock_movement(1, 4.0, rejectqty=1.0)
    lines = [
        (10, 1, 0, "REVISADA", 9.0, [partial_receipt, partial_receipt]),
        (
            11,
            1,
            1,
            "APROB",
            8.0,
            [
                make_stock_movement(2, 3.0),
                make_stock_movement(3, -1.0, "DEVOLVER"),
                make_stock_movement(4, 5.0, "TRANSFERIR"),
            ],
        ),
        (20, 2, 0, "CAN", 1.0, None),
        (30, 3, 0, "APROB", 1.0, None),
        (40, 4, 0, "CERRADA", 1.0, [make_stock_movement(5, 1.0)]),
    ]
    fields = "polineid", "ponum", "revisionnum", "status", "orderqty", "receipts"
    source.add(
        "purchase_order_lines",
        [dict(zip(fields, line, strict=True), polinenum=1) for line in lines],
    )
    requests = [
        ("A", 4.0, 10),
        ("A", 4.0, 11),
        ("B", 1.0, None),
        ("C", 1.0, 20),
        ("D", 1.0, 30),
        ("E", 1.0, 40),
    ]
    requests.append((None, 1.0, 40))
    rows = [
        {"prnum": 1, "itemnum": item, "orderqty": quantity, "polineid": line_id}
        for item, quantity, line_id in requests
    ]
    source.add("purchase_request_lines", rows)
    expected = [
        ("A", 8.0, 8.0, 5.0, "partly received"),
        ("D", 1.0, 1.0, 0.0, "ordered"),
    ]
    expected += [
        ("E", 1.0, 1.0, 1.0, "received"),
        *((item, 1.0, None, None, "not ordered") for item in "BC"),
    ]
    expected.append((None, 1.0, 1.0, 1.0, "received"))
    assert_rows(
        procurement.purchase_request_status(spark, source.dir).drop(
            "request", "issued_on", "status"
        ),
        expected,
    )


def test_vendor_performance_uses_deduplicated_receipts(spark, source):
    def make_receipt(receipt_id: int, day_of_month: int, **fields) -> dict:
        return (
            make_stock_movement(
                receipt_id,
                5.0,
                actualdate=at(f"2024-03-{day_of_month:02} 23:00"),
                linecost=10.0,
            )
            | fields
        )

    ignored = [
        make_receipt(8, 1, issuetype="recibo"),
        make_receipt(9, 1, actualdate=None),
        None,
    ]
    dated_order = {
        "vendor": "V1",
        "orderdate": at("2024-03-02 23:59"),
        "requireddate": at("2024-03-05"),
    }
    lines = [
        dated_order
        | {
            "ponum": 1,
            "receipts": [
                make_receipt(1, 5),
                make_receipt(1, 5),
                make_receipt(2, 6, rejectqty=4.0),
                *ignored,
            ],
        },
        {
            "vendor": "V1",
            "ponum": 1,
            "receipts": [make_receipt(1, 5), make_receipt(3, 9)],
        },
        {"receipts": [make_receipt(4, 1, quantity=None, linecost=None)]},
    ]
    source.add(
        "purchase_order_lines",
        [line | {"polineid": line_id} for line_id, line in enumerate(lines)],
    )
    expected = [("V1", 4, 1, 40.0, 3.5, 0.5, 0.2), (None, 1, 0, 0.0, None, None, None)]
    assert_rows(
        procurement.vendor_delivery_performance(spark, source.dir).drop("month"),
        expected,
    )


def test_receipts_without_an_order_are_kept(spark):
    receipts_df = procurement.procurement_lead_times(
        spark,
        spark.sql(
            "SELECT id purchase, 1 item, 1D quantity, DATE '2024-03-11' received_on FROM range(2)"
        ),
        spark.sql(
            "SELECT 1 purchase, DATE '2024-03-01' ordered_on, DATE '2024-03-15' required_on, 5 requester_id"
        ),
        spark.sql("SELECT 5 requester_id, 'Store' requester"),
    )
    assert_rows(
        receipts_df.select("requester", "lead_days", "late_days"),
        [("Store", 10, -4), (None, None, None)],
    )


def test_downtime_split_across_cutoffs_preserves_total_duration(spark, source):
    intervals = [
        ("2023-12-31 20:00:00", "2024-01-02 08:00:00"),
        ("2024-01-01 05:30:00", "2024-01-01 05:30:00"),
        ("2024-01-01 05:30:01", "2024-01-02 05:29:59"),
        ("2024-01-03 00:00:00", "2024-01-01 00:00:00"),
        ("2024-01-01 00:00:00", None),
    ]
    records = [
        {"id": n, "date_created": start, "issue_date_closed": end}
        for n, (start, end) in enumerate(intervals)
    ]
    source.land(make_response("outages", {"data": records * 2}))
    downtime_df = downtime.fleet_downtime(spark, source.dir).select(
        "outage_id", "position", "cutoff_seconds"
    )
    unsplit_rows = [(outage_id, None, None) for outage_id in (2, 3, 4)]
    assert_rows(
        downtime_df,
        [(0, "first", 34_200), (0, "last", 95_400), (1, "first", 0), *unsplit_rows],
    )


def test_tire_distance_is_attributed_by_axle_type(spark, source):
    history = [
        ("Direccional", 10_000),
        ("Direccional", 20_000),
        ("Tracción", 35_000),
        ("Traccion", 50_000),
    ]
    moves = [
        {
            "id": n,
            "codigo": tire,
            "vida": 0,
            "tipo_eje": axle,
            "km_recorrido_acumulado_total": km,
        }
        | {"fecha_ultima_inspeccion": f"2024-0{n}-01 08:00:00"}
        for tire in ("L1", "L2", "B3")
        for n, (axle, km) in enumerate(history, start=1)
    ]
    scrapped = [{"codigo": "L2", "fecha_desecho": "2024-01-31"}]
    source.land(
        make_response("tire_moves", {"results": moves * 2}),
        make_response("tires", {"results": scrapped}),
    )
    expected = ("L1", at("2024-04-01 08:00"), 50_000, 20_000, 30_000, 0.4, "Mixta")
    assert_rows(tires.tire_durability(spark, source.dir), [expected])


def test_oil_columns_are_matched_by_header(spark, source, warehouse):
    first_sheet = [
        ["Id Muestra", "Componente", "Fecha Muestreo", "NÍQUEL (NI)", "AGUA"],
        ["M1", "A1", 45352, 2.5, "Detectado"],
    ]
    second_sheet = [
        ["SODIO (NA)", "Id Muestra", "AGUA", "BORO (B)"],
        [None, "M2", "NotDetected", "12"],
    ]
    source.land(
        *(
            make_response("oil", make_workbook({"Muestras": make_cell_grid(rows)}))
            for rows in (first_sheet, second_sheet)
        )
    )
    source.land(make_response("oil", b"PK", name="cut"))
    first_sample = ("M1", "A1", day("2024-03-01"))
    second_sample = ("M2", None, None)
    expected = [
        (*first_sample, "NiquelNi", "Desgaste", 2.5),
        (*first_sample, "Agua", "Lubricante", 1.0),
    ]
    expected += [
        (*second_sample, "SodioNa", "Contaminante", None),
        (*second_sample, "Agua", "Lubricante", 0.0),
    ]
    assert_rows(
        oil.oil_analysis(spark, source.dir, warehouse.root),
        [*expected, (*second_sample, "BoroB", "Aditivo", None)],
    )
    assert_rows(
        warehouse.read("oil_rejected_files"), [("oil/cut", "unreadable workbook")]
    )


def test_implausible_claim_dates_fall_back_to_file_date(spark, source):
    dates = ["2024-03-05", "2024-03-04", "2024-03-11", 45360, "soon", None]
    for order_id, raw_date in enumerate(dates):
        cells = {
            "E7": "Bus Z10-0123 / 2",
            "C10": "1200.5" if order_id else 1200.5,
            "E10": raw_date,
            "A16": " leak ",
        }
        source.write(
            f"warranty/20240310_1_OT{order_id}_form.xlsx",
            make_workbook({"Notes": {}, "Warranty Request": cells}),
        )
    claims_df = warranty.warranty_claims(spark, source.dir)
    expected = [
        (str(n), d, "100123", 1200.5, " leak ", None)
        for n, d in enumerate([5, 10, 10, 9, 10, 10])
    ]
    assert_rows(
        claims_df.selectExpr(
            "work_order", "day(claim_day)", "vehicle", "odometer", "fault", "system"
        ),
        expected,
    )


def test_shifts_use_definition_effective_on_shift_date(spark, source):
    rows = [
        ["Cedula ", "29/02/2024", " 1/03/2024", "Total"],
        ["7", "T4", " T4", "T1A"],
        [None, "T3A", "t1a"],
    ]
    source.land(
        make_response(
            "roster",
            make_workbook({"Turnos": make_cell_grid([*rows, ["8", "D", None]])}),
        )
    )
    expected = [
        ("7", at("2024-02-29 07:00"), at("2024-02-29 16:00")),
        ("7", at("2024-03-01 08:00"), at("2024-03-01 17:00")),
        (None, at("2024-02-29 22:00"), at("2024-03-01 06:00")),
        ("8", at("2024-02-29"), at("2024-02-29")),
    ]
    assert_rows(
        roster.shift_roster(spark, source.dir).select("person", "start_at", "end_at"),
        expected,
    )


def make_meter_reading(
    timestamp: str | None,
    value: float | None,
    delta: float | None,
    meter: str = "ODOMKMS",
) -> dict:
    return {
        "metername": meter,
        "readingdate": timestamp and at(timestamp),
        "reading": value,
        "delta": delta,
    }


def make_cost_line(
    kind: str, cost: float, timestamp: str | None = "2024-03-05 10:00", **fields
) -> dict:
    return {
        "kind": kind,
        "linecost": cost,
        "actualdate": timestamp and at(timestamp),
    } | fields


def test_activities_inherit_each_field_from_direct_parent_only(spark, source):
    rows = [
        (1, None, "ORDENTRABAJO", "MP", None, 0.0),
        (2, 1, "ACTIVIDAD", "MC", "Frenos", 70.0),
        (3, 2, "ACTIVIDAD", None, None, None),
        (4, 1, "ORDENTRABAJO", None, "Motor", 90.0),
        (5, 4, "ACTIVIDAD", None, "Frenos", 0.0),
        (6, 99, "ACTIVIDAD", "MC", None, 0.0),
    ]
    fields = "wonum", "parent", "woclass", "worktype", "descriptionclass", "lectodom"
    defaults = {
        "reportdate": at("2024-03-05 23:59"),
        "description": " cambio \n pastillas",
    }
    source.add(
        "work_orders", [dict(zip(fields, row, strict=True)) | defaults for row in rows]
    )
    facts_df = work_orders.work_order_facts(spark, source.dir)
    expected = [
        (1, "MP", None, 0.0),
        (2, "MP", "Frenos", 70.0),
        (3, None, None, None),
        (4, None, "Motor", 90.0),
    ]
    expected += [(5, None, "Motor", 90.0), (6, "MC", None, 0.0)]
    assert_rows(
        facts_df.select("wonum", "work_type", "system_class", "odometer"), expected
    )
    assert_rows(
        facts_df.select("date_key", "description").distinct(),
        [(20240305, "cambio pastillas")],
    )


def test_service_lines_use_earliest_work_order_approval(spark, source):
    changes = [
        ("APROB", at("2024-03-03")),
        ("APROB", at("2024-03-02 08:00")),
        ("APROB", None),
        ("X", at("2024-03-01")),
    ]
    order = {
        "woclass": "ORDENTRABAJO",
        "descriptionclass": "Motor",
        "cost_lines": [make_cost_line("SERVICE", 1.0, None)],
    }
    lines = [
        make_cost_line("SERVICE", 2.0),
        make_cost_line("MATERIAL", 3.0, usetype="DEVOLVER"),
    ]
    activity = {
        "woclass": "ACTIVIDAD",
        "descriptionclass": "Frenos",
        "cost_lines": lines,
    }
    order["history"] = [
        {"status": status, "changedate": changed_at} for status, changed_at in changes
    ]
    source.add(
        "work_orders",
        [
            order | {"wonum": 1},
            *(activity | {"wonum": n + 1, "parent": n} for n in (1, 8)),
        ],
    )
    expected = [
        (1, "Motor", "SERVICE", 1.0, None, 1, day("2024-03-02")),
        (2, "Motor", "SERVICE", 2.0, 20240305, 1, day("2024-03-02")),
        (2, "Motor", "MATERIAL", 3.0, 20240305, None, None),
        (9, "Frenos", "SERVICE", 2.0, 20240305, 8, None),
        (9, "Frenos", "MATERIAL", 3.0, 20240305, None, None),
    ]
    assert_rows(
        work_orders.work_order_costs(spark, source.dir).drop("woclass", "worktype"),
        expected,
    )


def test_returned_parts_have_negative_quantity_and_cost(spark, source):
    part = {"itemnum": "R1", "quantity": 2.0, "unitcost": 3.0}
    lines = [
        make_cost_line("MATERIAL", 6.0, usetype=use_type, **part)
        for use_type in ("DEVOLVER", "devolver", None)
    ]
    source.add(
        "work_orders",
        [
            {
                "wonum": 1,
                "assetnum": "A",
                "cost_lines": [*lines, make_cost_line("LABOR", 9.0)],
            }
        ],
    )
    expected = [
        (1, "A", "R1", 20240305, True, -2.0, -3.0, -6.0),
        *[(1, "A", "R1", 20240305, False, 2.0, 3.0, 6.0)] * 2,
    ]
    assert_rows(stock.stock_usage(spark, source.dir), expected)


def test_meter_readings_are_stored_as_entered(spark, source, warehouse):
    reading = make_meter_reading("2024-03-05 23:59", 9.5, None) | {
        "measureunitid": "KMS"
    }
    source.add(
        "assets",
        [
            make_bus(
                "A",
                siteid="OPA",
                readings=[reading, reading, None, make_meter_reading(None, None, 1.0)],
            ),
            make_bus("B"),
        ],
    )
    expected = [
        (
            20240305,
            "A",
            "OPA",
            "ODOMKMS",
            "KMS",
            at("2024-03-05 23:59"),
            9.5,
            None,
            at("2024-04-01"),
        )
    ] * 2
    expected.append(
        (None, "A", "OPA", "ODOMKMS", None, None, None, 1.0, at("2024-04-01"))
    )
    for _ in range(2):
        assert_rows(
            assets.meter_readings_load(spark, source.dir, warehouse.root), expected
        )


def test_meter_usage_includes_rows_with_null_date_or_reading(spark, source):
    readings = [
        make_meter_reading("2024-03-01", 100.0, 100.0),
        make_meter_reading("2024-03-03", 140.0, 40.0),
    ]
    readings += [
        make_meter_reading("2024-03-05", None, 20.0),
        make_meter_reading(None, 999.0, 5.0),
        make_meter_reading(None, None, 7.0, "HORAS"),
    ]
    source.add("assets", [make_bus("A", readings=readings)])
    expected = [
        ("A", "ODOMKMS", 4, at("2024-03-03"), 140.0, 165.0, 15.0),
        ("A", "HORAS", 1, None, None, 7.0, None),
    ]
    assert_rows(assets.meter_status(spark, source.dir), expected)


def add_running_costs(source) -> None:
    """Add bus A (200 km and net cost 80 in March, cost 5 in April) and bus B (no company or class)."""
    readings = [make_meter_reading("2024-03-01", None, 100.0)] * 2 + [
        make_meter_reading("2024-03-02", 1.0, 9.0, "HORAS")
    ]
    charger = {"assetnum": "CH", "assettype": "CARGADOR"}
    source.add(
        "assets",
        [
            make_bus("A", siteid="OPA", readings=readings),
            make_bus("B", None, readings=readings[:1]),
            charger,
        ],
    )
    lines = [
        make_cost_line("LABOR", 100.0),
        make_cost_line("MATERIAL", 20.0, usetype="DEVOLVER"),
    ]
    lines += [
        make_cost_line("LABOR", 5.0, "2024-04-01"),
        make_cost_line("LABOR", 7.0, None),
    ]
    source.add(
        "work_orders",
        [
            {"wonum": len(asset_id), "assetnum": asset_id, "cost_lines": lines}
            for asset_id in ("A", "CH")
        ],
    )


def test_cost_and_energy_per_kilometre(spark, source):
    add_running_costs(source)
    charge = {
        "start_event_timestamp": "2024-04-01T04:59:00.000Z",
        "start_value": "1",
        "stop_value": "2",
    }
    source.add(
        "charge_transactions", [charge | {"id": 1, "moduleid": "a", "total_value": 300}]
    )
    expected = [
        ("A", day("2024-03-01"), 200.0, 80.0, 300.0, 0.4, 1.5),
        ("A", day("2024-04-01"), 0.0, 5.0, 0.0, None, None),
        ("B", day("2024-03-01"), 100.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows(costs.vehicle_cost_per_km(spark, source.dir), expected)


def test_actuals_join_to_budget_on_normalized_keys(spark, source, warehouse):
    add_running_costs(source)
    defaults = {"mes": "1/03/2024", "empresa": " opa", "tipologia": "Buseton"}
    distance = defaults | {"hoja": "distancia", "ctdad_bus": 1, "kilometros": 125}
    cost = defaults | {"hoja": "costo", "mes": "15/03/2024", "presupuesto": 50}
    source.add(
        "fleet_budget",
        [distance, distance, cost, cost | {"empresa": " ", "tipologia": None}],
    )
    source.add("fleet_budget", [cost | {"mes": "2024-03-01"}])
    expected = [
        (
            day("2024-03-01"),
            "OPA",
            "BUSETON",
            1,
            200.0,
            80.0,
            2,
            250,
            50,
            -50.0,
            30.0,
            0.4,
            0.2,
        ),
        (day("2024-04-01"), "OPA", "BUSETON", 0, 0.0, 5.0, *[None] * 7),
        (
            day("2024-03-01"),
            None,
            None,
            1,
            100.0,
            0.0,
            None,
            None,
            50,
            None,
            -50.0,
            0.0,
            None,
        ),
    ]
    assert_rows(
        budgets.fleet_budget_variance(spark, source.dir, warehouse.root), expected
    )
    stored_df = warehouse.read("fleet_cost_budget").select("day", "inserted_at")
    assert_rows(stored_df, [(day("2024-03-15"), at("2024-04-01"))] * 2)


def test_wheel_positions_and_tire_life_counts_are_cleaned(spark, source):
    cases = [
        ("Rotación Vehículo", 1),
        ("Montaje", None),
        ("Inspección", 1),
        ("Desmontaje", None),
    ]
    defaults = {
        "codigo": "L1",
        "posicion_final": 6,
        "fecha_ultima_inspeccion": "2024-03-05 08:00:00",
    }
    moves = [
        defaults | {"id": n, "tipo_inspeccion": kind, "posicion_montaje": p}
        for n, (kind, p) in enumerate(cases)
    ]
    tire_records = [
        {"codigo": "L1", "historico_vidas": life_history}
        for life_history in ("0, 9", "x, 10 ,1234567890")
    ]
    source.land(
        make_response("tire_moves", {"results": [*moves, {"id": 4}]}),
        make_response("tires", {"results": tire_records}),
    )
    loaded_df = tires.tire_records_load(spark, source.dir).select(
        "move_id", "position", "date_key", "km", "lives"
    )
    expected = [
        (move_id, position, 20240305, 0, 10)
        for move_id, position in enumerate([6, 6, 1, None])
    ]
    assert_rows(loaded_df, [*expected, (4, None, None, 0, None)])


def test_tire_counts_as_active_until_scrapped(spark, source):
    inspections = [
        ("A", "2023-12", 0),
        ("A", "2024-02", 1),
        ("B", "2023-12", 1),
        ("C", "2023-12", 0),
        ("D", "2023-12", None),
    ]
    moves = [
        {"codigo": tire, "vida": n, "fecha_ultima_inspeccion": f"{month}-09 08:00:00"}
        for tire, month, n in inspections
    ]
    scrapped = [
        {"codigo": "B", "fecha_desecho": "2024-02-15"},
        {"codigo": "C", "fecha_desecho": "2024-02-01"},
    ]
    source.land(
        make_response("tire_moves", {"results": moves}),
        make_response("tires", {"results": scrapped}),
    )
    expected = [
        (day("2023-12-01"), 4, 1, 25.0, None),
        (day("2024-01-01"), 4, 1, 25.0, 0.0),
        (day("2024-02-01"), 4, 2, 50.0, 25.0),
        (day("2024-03-01"), 2, 1, 50.0, 0.0),
    ]
    assert_rows(tires.tire_renewal(spark, source.dir), expected)


def test_workshop_feeds_use_separate_schemas_and_fail_independently(
    spark, source, warehouse
):
    def write_page(path: str, *records: dict) -> None:
        source.write(
            path,
            json.dumps(
                {
                    "items": [
                        {"Nro. Soporte": 7, "Placa": "A"} | record for record in records
                    ]
                }
            ),
        )

    write_page("repairs/1.json", {"Fecha Trabajo": "2024-03-05", "Precio": 12.5})
    write_page("repairs/2.json", {"Precio": 0})
    write_page(
        "alignments/1.json",
        {
            "Fecha de Trabajo": "2024-03-05",
            "Medicion": 0,
            "Fecha Proximo Trabajo": "2024-06-01",
        },
    )
    expected = [
        ("repairs", 7, "A", day("2024-03-05"), 20240305, 12.5, None, None, None, None),
        ("repairs", 7, "A", *[None] * 7),
        (
            "alignments",
            7,
            "A",
            day("2024-03-05"),
            None,
            None,
            None,
            None,
            0.0,
            day("2024-06-01"),
        ),
    ]
    assert_rows(
        tire_workshop.tire_workshop_load(spark, source.dir, warehouse.root), expected
    )
    assert_rows(
        warehouse.run_log().filter("error IS NOT NULL").select("table_name"),
        [("scrapped_tires",)],
    )
    write_page(
        "scrap/1.json",
        {"Fecha de Desecho": "2024-03-05", "causa": "corte  LATERAL/banda"},
    )
    expected.append(
        (
            "scrap",
            7,
            "A",
            day("2024-03-05"),
            20240305,
            None,
            "Corte  Lateral/Banda",
            None,
            None,
            None,
        )
    )
    assert_rows(
        tire_workshop.tire_workshop_load(spark, source.dir, warehouse.root), expected
    )

    source.write("scrap/1.json", "502 Bad Gateway")
    source.write("repairs/2.json", '{"items": [{"Precio": 1}, {"Pre')
    assert_rows(
        tire_workshop.tire_workshop_load(spark, source.dir, warehouse.root), expected
    )
    failed_runs_df = warehouse.run_log().filter(
        "error LIKE 'BrokenPages: 1 broken%.json'"
    )
    assert_rows(
        failed_runs_df.select("table_name"), [("scrapped_tires",), ("tire_repairs",)]
    )
