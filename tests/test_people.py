"""Tests for the personnel jobs. All people, IDs and addresses are synthetic."""

from datetime import timedelta

from fleetwatt.plans.people import (
    absence_rates,
    addresses,
    attendance,
    cases,
    dispatch_absences,
    payroll,
    workforce,
)
from fleetwatt.sources.tables import empty_table
from tests.inputs import (
    SourceFolder,
    at,
    day,
    make_extract_df,
    make_cell_grid,
    make_response,
    make_workbook,
)
from tests.support import assert_rows

TODAY = day("2024-04-01")


def make_contract(hire_date: str, end_date: str | None, **overrides) -> dict:
    defaults = {
        "cod_empr": "OPA",
        "cod_ccos": 2001,
        "nom_carg": "OPERADOR/A DE BUS ",
        "ind_acti": "I" if end_date else "A",
    }
    return (
        defaults
        | {"fec_cont": day(hire_date), "fec_venc": end_date and day(end_date)}
        | overrides
    )


def make_absence(first: str, last: str, concept: int | None) -> dict:
    return {
        "cod_empr": "OPA",
        "cod_conc": concept,
        "fec_desd": day(first),
        "fec_hast": day(last),
    }


def test_contract_renewals_do_not_count_as_turnover(spark):
    contracts = [
        make_contract("2021-01-01", "2021-06-30"),
        make_contract("2023-01-01", "2023-12-31"),
        None,
    ]
    employee = {
        "cod_empl": 1,
        "fec_naci": day("1996-02-29"),
        "contracts": [*contracts, make_contract("2023-01-01", None)],
    }
    coordinates = empty_table(spark, addresses.COORDINATES.columns)
    dimension = workforce.build_employee_dimension(
        make_extract_df(spark, "employees", [employee]), coordinates, TODAY
    )
    assert_rows(
        dimension.selectExpr("year(ended_on)", "turnover"),
        [(None, True), (2023, False), (2021, True)],
    )
    assert_rows(
        dimension.select("age", "birthday", "programme").distinct(),
        [(28, day("2024-02-29"), "Experto")],
    )


def test_absence_counts_only_when_contained_in_one_employment_period(spark):
    contracts = [
        make_contract("2024-03-27", None),
        make_contract("2024-03-27", "2024-03-29"),
    ]
    absences = [
        make_absence("2024-03-27", "2024-03-28", None),
        make_absence("2024-03-28", "2024-03-28", 400),
        make_absence("2024-03-29", "2024-03-30", 401),
        make_absence("2024-03-31", "2024-03-31", 522),
        make_absence("2024-04-01", "2024-03-31", 402),
    ]
    employees = make_extract_df(
        spark,
        "employees",
        [{"cod_empl": 1, "contracts": contracts, "absences": absences}],
    )
    daily_attendance = attendance.build_daily_attendance(employees, TODAY).selectExpr(
        "day(day)", "absent_hours", "concept"
    )
    assert_rows(
        daily_attendance,
        [
            (27, 8, None),
            (28, 8, 400),
            *((day_of_month, 0, None) for day_of_month in (29, 30, 31, 1)),
        ],
    )


def test_vacation_accrues_fifteen_days_per_year(spark):
    vacation = {
        "cod_empr": "OPA",
        "tip_liqu": "N",
        "fec_cau1": day("2023-06-01"),
        "dia_tomt": 3,
        "dia_tomd": 2,
    }
    employee = {
        "contracts": [make_contract("2023-04-02", None)] * 2,
        "vacations": [vacation, vacation | {"dia_tomd": None}],
    }
    liability = payroll.compute_vacation_liability(
        make_extract_df(spark, "employees", [employee | {"cod_empl": 1}]), TODAY
    )
    assert_rows(
        liability.select("unpaid_days", "taken_days", "days_owed"), [(0, 5, 10.0)]
    )


def test_employment_without_hire_date_has_null_days_owed(spark):
    vacation = {
        "cod_empr": "OPA",
        "tip_liqu": "N",
        "fec_cau1": day("2023-06-01"),
        "dia_tomt": 3,
        "dia_tomd": 2,
    }
    contract = make_contract("2023-04-02", None)
    contracts_by_employee = {
        1: [contract, contract | {"fec_cont": None}],
        2: [contract | {"fec_cont": None}],
        3: [contract | {"cod_empr": None}],
    }
    employees = [
        {"cod_empl": employee_id, "contracts": contracts, "vacations": [vacation]}
        for employee_id, contracts in contracts_by_employee.items()
    ]
    liability = payroll.compute_vacation_liability(
        make_extract_df(spark, "employees", employees), TODAY
    )
    assert_rows(
        liability.select("cod_empl", "taken_days", "days_owed"),
        [(1, 5, 10.0), (1, 5, None), (2, 0, None)],
    )


def test_stored_coordinates_persist_without_original_geocode_response(
    spark, source, warehouse, tmp_path
):
    home_addresses = ["cr 8  # 1-2, apto 3", "AVENA 5", "cl 9", " , x"]
    employees = [
        {"cod_empl": employee_id, "dir_resi": address}
        for employee_id, address in enumerate(home_addresses)
    ]
    source.add("employees", employees)
    geocodes = [
        {"address": "AK 8 1-2", "lat": 1, "lng": 1},
        {"address": "avena 5", "lat": 9, "lng": 9},
    ]
    source.land(make_response("geocodes", geocodes, "2024-01-01"))
    addresses.address_geocodes(spark, source.dir, warehouse.root)
    later_source = SourceFolder(spark, tmp_path / "later")
    later_source.add("employees", employees)
    later_source.land(
        make_response(
            "geocodes",
            [{"address": "Avena 5", "lat": 2, "lng": 2}, {"address": "CL 9", "lat": 3}],
        )
    )
    geocoded = addresses.address_geocodes(
        spark, later_source.dir, warehouse.root
    ).select("cod_empl", "latitude", "pending")
    assert_rows(
        geocoded, [(0, 1.0, False), (1, 2.0, False), (2, None, True), (3, None, False)]
    )
    assert_rows(warehouse.read("pending_home_addresses"), [("CALLE 9, Villa Ejemplo",)])


def test_work_accidents_load_keeps_first_version_of_each_report(
    spark, source, warehouse
):
    def land_workbook(name: str, fetched_at: str, rows: list[list]) -> None:
        source.land(
            make_response(
                "work_accidents",
                make_workbook({"Reporte": make_cell_grid(rows, first_row=3)}),
                fetched_at,
                name=name,
            )
        )

    header = ["Tipo de Lesión", "No. Reporte", "Fecha Accidente", "Cédula"]
    land_workbook(
        "a",
        "2024-01-01",
        [
            header,
            [" esguince/contusión ", "R1", "05/01/2024", "7"],
            ["x", "R1"],
            ["x", None],
        ],
    )
    cases.work_accidents_load(spark, source.dir, warehouse.root)
    land_workbook(
        "c",
        "2024-02-01",
        [
            ["No. Reporte", "Empresa", "Fecha Accidente"],
            ["R1", "OPB"],
            ["R2", "OPB", "31/02/2024"],
        ],
    )
    land_workbook("b", "2024-03-01", [["No. Reporte", "Empresa"], ["R2", "OPC"]])
    expected = [
        ("R1", None, "7", day("2024-01-05"), "Esguince/Contusion", "work_accidents/a"),
        ("R2", "OPB", None, None, None, "work_accidents/c"),
    ]
    assert_rows(cases.work_accidents_load(spark, source.dir, warehouse.root), expected)


def test_very_long_histories_take_linear_time(spark):
    # A cross join of these two arrays would take 400 million comparisons.
    days = [str(day("1950-01-01") + timedelta(offset)) for offset in range(20_000)]
    contracts = [make_contract(date_str, date_str, ind_acti="A") for date_str in days]
    absences = [
        make_absence(date_str, date_str, 492) | {"can_ause": 1} for date_str in days
    ]
    employees = make_extract_df(
        spark,
        "employees",
        [{"cod_empl": 1, "contracts": contracts, "absences": absences}],
    )
    coordinates = empty_table(spark, addresses.COORDINATES.columns)
    assert workforce.build_employee_dimension(employees, coordinates, TODAY).filter(
        "turnover"
    ).count() == len(days)
    assert attendance.build_daily_attendance(employees, TODAY).filter(
        "absent_hours = 8"
    ).count() == len(days)
    assert payroll.compute_vacation_liability(employees, TODAY).filter(
        f"unpaid_days = {len(days)}"
    ).count() == len(days)


def test_profile_derives_age_from_birth_year_and_tenure_from_month_boundaries(
    spark, source, warehouse
):
    employees = [
        (1, "1963-12-31", "M", [make_contract("2023-10-31", None)] * 2),
        (
            2,
            "1969-01-01",
            "F",
            [
                make_contract("2023-11-01", None),
                make_contract("2022-04-30", "2022-12-31"),
            ],
        ),
        (3, None, "F", [{}]),
        (
            4,
            "2001-01-01",
            "M",
            [
                make_contract("2024-01-01", None),
                make_contract("2021-01-01", None, cod_ccos=2011),
            ],
        ),
    ]
    rows = [
        {
            "cod_empl": n,
            "fec_naci": dob and day(dob),
            "sex_empl": sex,
            "contracts": contracts,
        }
        for n, dob, sex, contracts in employees
    ]
    source.add("employees", rows)
    profile = workforce.workforce_profile(spark, source.dir, warehouse.root).drop(
        "nro_cont", "cod_empr", "fec_cont"
    )
    expected = [
        (1, 61, "BabyBoomer", 6, "06-12", True),
        (2, 55, "Generacion X", 5, "0-6", False),
        (2, 55, "Generacion X", 24, "Mas de 24", False),
        (3, None, "Alfa", None, None, False),
    ]
    assert_rows(profile, expected)
    age_ranges = (
        warehouse.read("workforce_profile").select("cod_empl", "age_range").distinct()
    )
    assert_rows(age_ranges, [(1, " 60-78"), (2, " 45-59"), (3, "Mayor de 14")])


def test_dependants_are_listed_per_contract(spark, source):
    relatives = [
        {"nom_fami": "Ana", "tip_rela": "H", "fec_naci": day("2014-12-31")},
        None,
        {"tip_rela": "h"},
    ]
    contract = make_contract("2023-01-01", None, cod_ccos=None)
    project_contract = make_contract("2023-01-01", None, cod_ccos=2012)
    employees = [
        ([contract, contract], relatives),
        ([contract], [None]),
        ([contract, project_contract], relatives),
        (None, relatives),
    ]
    source.add(
        "employees",
        [
            {"cod_empl": n, "contracts": c, "relatives": r}
            for n, (c, r) in enumerate(employees)
        ],
    )
    expected = [(0, "Ana", "Hijo", 10), (0, None, "h", None)] * 2 + [
        (1, None, None, None)
    ]
    assert_rows(
        workforce.employee_dependants(spark, source.dir).drop("company", "hired_on"),
        expected,
    )


def test_current_licences_selects_latest_expiry(spark, source):
    early, late = day("2020-01-01"), day("2030-01-01")
    expiries_by_employee = [[late, early, late, early], [None, late], [early], []]
    licences_by_employee = [
        [
            {"num_docu": f"L{index}", "fec_venc": expiry}
            for index, expiry in enumerate(expiries)
        ]
        for expiries in expiries_by_employee
    ]
    source.add(
        "employees",
        [
            {"cod_empl": n, "licences": [*licences, None]}
            for n, licences in enumerate(licences_by_employee)
        ],
    )
    assert_rows(
        workforce.current_licences(spark, source.dir),
        [(0, "L2", late), (1, "L0", None), (2, "L0", early)],
    )


def test_absence_is_listed_once_per_diagnosis(spark, source):
    sick_leave = make_absence("2024-03-01", "2024-03-03", 400)
    invalid_absence = make_absence("2024-03-09", "2024-03-05", None)
    leaves = [sick_leave | {"cod_diar": code} for code in ("J00", " J00 ", "M54")] + [
        invalid_absence | {"cod_diar": "X"}
    ]
    source.add(
        "employees",
        [
            {
                "cod_empl": 1,
                "absences": [sick_leave | {"can_ause": 3}] * 2 + [invalid_absence],
                "leaves": leaves,
            }
        ],
    )
    history = attendance.absence_history(spark, source.dir).select(
        "concept", "days", "hours", "diagnosis"
    )
    assert_rows(
        history, [(400, 3, 24, "J00"), (400, 3, 24, "M54"), (None, None, None, None)]
    )


def test_overtime_is_attributed_to_month_before_payment(spark, source):
    payment_dates = {
        120: "2024-03-31",
        121: "2024-03-31",
        127: "2024-02-29",
        128: "2024-03-31",
        141: "2024-01-15",
        184: None,
    }
    payroll_lines = [
        {"cod_conc": code, "fec_acum": paid_on and day(paid_on), "can_acum": -2.0}
        for code, paid_on in payment_dates.items()
    ]
    source.add("employees", [{"cod_empl": 1, "payroll": payroll_lines * 2}])
    expected_lines = [
        (121, day("2024-02-29")),
        (127, day("2024-01-29")),
        (141, day("2023-12-15")),
        (184, None),
    ]
    overtime = payroll.overtime_lines(spark, source.dir).select(
        "concept", "worked_on", "hours", "amount"
    )
    assert_rows(overtime, [(*line, -2.0, None) for line in expected_lines * 2])


def test_disciplinary_cases_keeps_both_live_and_archived_records(spark, source):
    archived = {
        "idPdMaestro": 5,
        "identificacion": "7x",
        "fechaApertura": "2024-01-05",
        "estado": " En  trámite",
    }
    live = archived | {
        "identificacion": "007",
        "fechaCierre": "",
        "gestion": "Sanción",
        "asistencia": "NO",
    }
    source.land(
        make_response("disciplinary", [archived], site="archive"),
        make_response(
            "disciplinary",
            [live | {"fechaCitacion": "2024-01-09 10:00:00"}],
            site="live",
        ),
    )
    expected = [
        ("archive", 5, None, day("2024-01-05"), None, None, "En tramite", None, None),
        (
            "live",
            5,
            7,
            day("2024-01-05"),
            None,
            at("2024-01-09 10:00"),
            "En tramite",
            "Sancion",
            False,
        ),
    ]
    assert_rows(cases.disciplinary_cases(spark, source.dir), expected)


def test_intercompany_transfer_is_not_counted_as_termination_or_hire(spark, source):
    transfer_contracts = [
        make_contract("2024-03-01", "2024-03-10"),
        make_contract("2024-03-01", None, cod_empr="OPB"),
    ]
    employees = [
        {
            "fec_naci": day("2000-12-31"),
            "contracts": transfer_contracts,
            "absences": [make_absence("2024-03-02", "2024-03-04", 400)],
        },
        {
            "fec_naci": day("1980-01-01"),
            "contracts": [make_contract("2024-02-29", "2024-03-02")],
        },
        {"contracts": [make_contract("2024-03-31", "2024-03-31", cod_empr=None)]},
    ]
    source.add(
        "employees",
        [
            employee | {"cod_empl": employee_id}
            for employee_id, employee in enumerate(employees)
        ],
    )
    expected = [
        (day("2024-02-01"), "OPA", " 24-44", 1, 0, 1, 0, 8, 0, 0.0),
        (day("2024-03-01"), "OPA", " 24-44", 2, 1, 1, 1, 96, 24, 0.25),
        (day("2024-03-01"), "OPB", " 24-44", 1, 0, 0, 0, 168, 0, 0.0),
        (TODAY, "OPB", " 24-44", 1, 0, 0, 0, 8, 0, 0.0),
        (day("2024-03-01"), None, "Mayor de 14", 1, 0, 1, 1, 8, 0, 0.0),
    ]
    assert_rows(absence_rates.workforce_absence_rates(spark, source.dir), expected)


def test_dispatch_absences_are_cleaned_and_invalid_responses_reported(
    spark, source, warehouse
):
    record = {
        "identificacion": "14OLD",
        "codigo_tm": " 0077 ",
        "nombres": "ANA  maría",
        "apellidos": "o'neil",
    }
    absence_fields = {
        "empresa": "OPA",
        "desde": "2023-12-30",
        "hasta": "2024-01-02",
        "dias": 4,
    }
    source.land(
        make_response("driver_absences", [record | absence_fields] * 2),
        make_response(
            "driver_absences",
            [{"identificacion": "15", "codigo_tm": "7a", "nombres": "Luz"}],
        ),
        make_response(
            "driver_absences", '[{"identificacion": "16"}, {"ident', name="cut"
        ),
        make_response("driver_absences", {"error": "made-up refusal"}, name="refused"),
    )
    expected = [
        (14, 77, "Ana  María O'Neil", "OPA", day("2023-12-30"), day("2024-01-02"), 4)
    ] * 2 + [(15, *[None] * 6)]
    assert_rows(
        dispatch_absences.driver_absences_load(spark, source.dir, warehouse.root),
        expected,
    )
    rejected = warehouse.read("driver_absences_rejected_files").select("file_path")
    assert_rows(rejected, [("driver_absences/cut",), ("driver_absences/refused",)])
