"""Tests for reading and merging case exports and for the scorecard. All inspector notes are synthetic."""

import random

import pytest

from fleetwatt.plans.quality import (
    breakdowns,
    cases,
    code_model,
    daily_run,
    exports,
    indices,
    infractions,
    scorecard,
)
from fleetwatt.sources.tables import literal_table
from fleetwatt.warehouse import Table
from tests.inputs import at, day, make_extract_df
from tests.support import (
    assert_rows,
    get_sample_data_dir,
    connect_duckdb,
    failing_table,
)


def make_export(
    export_date: str,
    first_row: int,
    case_ids_by_stage: dict[int, list[int]],
    status: str | None,
) -> list[dict]:
    rows = [
        (stage, case_id)
        for stage in case_ids_by_stage
        for case_id in case_ids_by_stage[stage]
    ]
    defaults = {"familia": "ICO", "exportado": day(export_date), "estado": status}
    return [
        defaults | {"fila": n, "etapa": stage, "id_caso": case_id}
        for n, (stage, case_id) in enumerate(rows, first_row)
    ]


OLDER_EXPORT = make_export("2024-03-01", 0, {4: [1], 1: [2, 3], 0: [4]}, "old")
NEWER_EXPORT = make_export(
    "2024-03-15", 10, {4: [1, 2], 1: [1, 3, 5], 0: [5, 6]}, "new"
)
EXPECTED_MERGED_ROWS = [
    (1, "final", "old"),
    (2, "final", "new"),
    (3, "open", "new"),
    (5, "open", "new"),
    (6, "draft", "new"),
]


def merge_case_exports(spark, warehouse, rows):
    return cases.merge_exports(
        warehouse, make_extract_df(spark, "quality_cases", rows)
    ).select("case_id", "stage", "status")


def test_merge_is_consistent_for_incremental_repeated_and_combined_exports(
    spark, warehouse
):
    merge_case_exports(spark, warehouse, OLDER_EXPORT)
    for rows in (NEWER_EXPORT, NEWER_EXPORT, OLDER_EXPORT + NEWER_EXPORT):
        assert_rows(merge_case_exports(spark, warehouse, rows), EXPECTED_MERGED_ROWS)


def test_merge_retry_loses_no_cases_after_failure_between_table_writes(
    spark, warehouse, monkeypatch
):
    merge_case_exports(spark, warehouse, OLDER_EXPORT)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda table, df: 1 / 0)
        merge_case_exports(spark, warehouse, NEWER_EXPORT)
    assert_rows(
        merge_case_exports(spark, warehouse, NEWER_EXPORT), EXPECTED_MERGED_ROWS
    )


def test_export_with_missing_columns_is_conformed(spark):
    schema = "familia string, etapa int, id_caso int, f_inicio_dp date"
    export_df = literal_table(spark, schema, [("ISV", 1, 7, day("2024-02-27"))])
    assert_rows(
        cases.conform_exports(export_df).select("closes_on", "severity"),
        [(day("2024-03-03"), None)],
    )


def test_only_latest_exports_are_read(spark, source, warehouse):
    source.write("DPV_1_20240301.csv", "Id Caso\n9\n")
    source.write(
        "DPV_1_20240315.csv",
        'Id Caso;Descripción;Puntos\n1;"two\nlines; one ""row""";\n1;""\n;\n',
    )
    source.write("ICO_4_20240301.csv", "Puntos;Id Caso\n10;5\n")
    expected = [
        (
            "DPV",
            1,
            day("2024-03-15"),
            3,
            1,
            "descripcion,etapa,exportado,familia,id_caso",
            True,
        ),
        (
            "ICO",
            4,
            day("2024-03-01"),
            1,
            1,
            "etapa,exportado,familia,id_caso,puntos",
            False,
        ),
    ]
    assert_rows(
        exports.latest_case_exports(spark, source.dir, warehouse.root), expected
    )
    assert warehouse.read("latest_export_dpv").columns == [
        "familia",
        "etapa",
        "exportado",
        "id_caso",
        "descripcion",
    ]
    assert_rows(
        warehouse.read("case_export_problems").groupBy("problem").count(),
        [("missing", 13), ("stale", 1)],
    )


def test_extract_details_parses_breakdown_notes(spark):
    expected_by_note = {
        "Cámara  rota / RUTA B1 / Tabla 2/Viaje 6/ Cra 9 con 3 / Op. 1004 y 7 / ruta sin cierre": (
            (
                "Camara rota",
                "RUTA B1",
                "Tabla 2",
                "Viaje 6",
                "Cra 9 con 3",
                "1004",
                "Camaras",
            )
        ),
        "ruta\nsin freno/"
        + "avenida " * 50_000: ("sin freno", None, None, None, None, None, "sin freno"),
        None: (None,) * 7,
    }
    details = breakdowns.extract_details(
        literal_table(spark, "note string", [(note,) for note in expected_by_note])
    )
    assert_rows(details.drop("note"), expected_by_note.values())


def test_code_mapping_takes_precedence_over_text_rules(spark):
    df = literal_table(
        spark,
        "code string, note string",
        [("A", "late"), ("B", "was late"), (None, "Late")],
    )
    labelled = infractions.label_infractions(
        df, {"A": "by list"}, [("late", "by word")]
    )
    assert_rows(
        labelled.select("label", "decided_by"),
        [("by list", "code"), ("by word", "text"), (None, None)],
    )


def test_scores_at_and_between_the_thresholds(spark):
    indicator_schema = ", ".join(f"{name} double" for name in scorecard.INDICATORS[:-1])
    monthly_indices = [
        (day("2023-10-01"), "best", 0.63, 0.98, 0.9, None, 11.0, 0.95),
        (day("2023-11-01"), "halfway", 0.74, 0.965, 0.825, 8500.0, 20.5, 0.9),
        (
            day("2023-12-01"),
            "critical",
            0.85,
            (0.93 + 0.97) / 2,
            0.75,
            7000.0,
            30.0,
            0.85,
        ),
        (day("2030-01-01"), "no weights", None, 0.0, 0.0, 1.0, None, 0.0),
    ]
    scores = scorecard.score_indices(
        literal_table(
            spark, f"month date, company string, {indicator_schema}", monthly_indices
        ),
        literal_table(
            spark,
            scorecard.SURVEY_COLUMNS,
            [(day("2023-10-01"), 0.9), (day("2023-11-01"), 0.83)],
        ),
        literal_table(spark, scorecard.THRESHOLD_COLUMNS, scorecard.THRESHOLDS),
        literal_table(spark, scorecard.WEIGHT_COLUMNS, scorecard.WEIGHTS),
    )
    graded = scorecard.grade_months(
        scores, literal_table(spark, scorecard.GRADE_COLUMNS, scorecard.GRADES)
    )
    expected = [
        ("best", *[100.0] * 6, 5.0, 105.0, "A"),
        ("halfway", *[80.0] * 6, 3.0, 83.0, "B"),
        ("critical", 0.0, *[60.0] * 5, 0.0, 51.0, "E"),
        ("no weights", *[0.0] * 7, None, None),
    ]
    assert_rows(graded.drop("month"), expected)


def make_infraction(
    case_id: int, month: int, code: str | None, note: str | None
) -> dict:
    defaults = {
        "familia": "ICO",
        "etapa": 4,
        "exportado": day("2024-04-01"),
        "fila": case_id,
        "id_caso": case_id,
    }
    return defaults | {
        "fecha": at(f"2024-0{month}-01"),
        "tipo_novedad": code,
        "descripcion": note,
    }


def test_code_model_learns_from_note_text_only(spark, source, warehouse):
    rng = random.Random(1)
    phrases = {"A": "va fumando", "B": "omite parada", "C": "rutero en blanco"}
    filler_words = "el la zona turno patio informe cierre unidad".split()
    rows = []
    for case_id in range(400):
        code = rng.choice(list(phrases))
        note = " ".join(
            [
                *rng.choices(filler_words, k=4),
                phrases[code].upper() if case_id % 2 else phrases[code],
            ]
        )
        rows.append(make_infraction(case_id, 2 if case_id < 300 else 3, code, note))
    edge_cases = [
        (3, "NEW", "Va fumando"),
        (2, None, "Va fumando"),
        (3, None, ""),
        (3, "A", None),
    ]
    source.add(
        "quality_cases",
        rows
        + [
            make_infraction(case_id, *case)
            for case_id, case in enumerate(edge_cases, 1000)
        ],
    )
    predictions = {
        row.case_id: row
        for row in code_model.infraction_code_model(
            spark, source.dir, warehouse.root
        ).collect()
    }
    assert set(predictions) == {*range(300, 400), 1000, 1001, 1002}
    assert (
        predictions[1000][2:] == predictions[1001][2:]
        and predictions[1000].predicted_code == "A"
    )
    assert all(
        row.predicted_code in phrases and 1 / 3 <= row.confidence <= 1
        for row in predictions.values()
    )
    report = warehouse.read("infraction_code_accuracy").first()
    assert (
        report.cases == 101 and report.accuracy > 0.95 > 0.5 > report.baseline_accuracy
    )


def test_untrained_code_model_returns_null_predictions(spark, source):
    source.add("quality_cases", [make_infraction(1, 3, "A", "va fumando")])
    assert_rows(
        code_model.infraction_code_model(spark, source.dir), [(1, "A", None, None)]
    )


def add_cases(source, family: str, rows: list[dict], company: str = "OPA") -> None:
    defaults = {
        "familia": family,
        "etapa": 4,
        "exportado": day("2024-04-01"),
        "empresa": company,
        "estado": "Firme",
    }
    defaults["fecha"] = at("2024-02-19 23:59")
    case_ids = range(1000 * ord(company[-1]), 1000 * ord(company[-1]) + len(rows))
    source.add(
        "quality_cases",
        [
            defaults | {"fila": n, "id_caso": n} | row
            for n, row in zip(case_ids, rows, strict=True)
        ],
    )


def add_service_month(source) -> None:
    trips = [
        ("CUMPLIDO PARCIAL", 1, "Puntual"),
        (None, 1, "No puntual"),
        ("DESCARTADO", 0, "Puntual"),
    ]
    distances = {"km_programado": 4000.0, "km_definitivo": 2000.0}
    rows = [
        {"cumplimiento": a, "despacho_inicial": b, "eval_puntualidad": c} | distances
        for a, b, c in trips
    ]
    excluded_cases = [
        {"estado": "Contestado Contundente"},
        {"estado": None},
        {"fecha": at("2024-02-20")},
    ]
    add_cases(
        source,
        "ICS",
        [rows[0] | excluded_cases[0], *rows[1:], rows[0] | excluded_cases[2]],
    )
    add_cases(source, "DPV", [{}, {}, *excluded_cases])
    add_cases(
        source,
        "ICO",
        [{"puntos": 15}, {}, *(row | {"puntos": 99} for row in excluded_cases)],
    )
    add_cases(
        source,
        "ISV",
        [
            {"gravedad_evento": t}
            for t in ("Simple CON LESIONADOS", "Con victima mortal", "x")
        ],
    )
    add_cases(source, "ICS", [{}], "OPB")
    add_cases(source, "DPV", [{}], "OPC")


def test_monthly_service_totals(spark, source):
    add_service_month(source)
    expected = [
        ("OPA", 2, 8000.0, 6000.0, 1, 1, 2, 2, 15, 21),
        ("OPB", 1, 0.0, 0.0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(indices.scorecard_inputs(spark, source.dir).drop("month"), expected)


def test_implausible_onboard_measurements_are_excluded(spark, source):
    # Maps each company to an input case and its expected non-zero totals (None if the case is discarded).
    scenarios = {
        "A": (
            {"falgie": 1, "falgcpas": 1, "trv": 5, "trs": 3, "tes": 3, "ecp": 1},
            {"trs": 3, "tes": 3, "ecp": 1},
        ),
        "B": ({"falgcpas": 1, "ecp": 1, "ep": 0, "tev": 9}, None),
        "C": ({"falgcpas": 1, "tev": 9}, {"tev": 9}),
        "D": ({"falgbpan": 1, "vr": 13, "cc": 2, "pe": 3}, {"expected_videos": 12}),
        "E": (
            {"falgbpan": 1, "vr": 12, "cc": 2, "pe": 3},
            {"vr": 12, "expected_videos": 12},
        ),
        "F": ({"falgim": 1, "me": 2}, {}),
        "G": ({"falgim": 1, "me": 1, "te": 3, "ttr": 2}, {"ttr": 2}),
        "H": ({"falgim": 1, "te": 1}, None),
        "I": ({"ecp": 7, "vr": 1}, {"ecp": 7, "vr": 1}),
    }
    for company, (case, _) in scenarios.items():
        add_cases(source, "ITS", [case], company)
    totals = [
        row.asDict()
        for row in indices.onboard_system_inputs(spark, source.dir)
        .drop("month")
        .collect()
    ]
    actual = {
        row.pop("company"): {name: total for name, total in row.items() if total}
        for row in totals
    }
    assert actual == {
        company: expected
        for company, (_, expected) in scenarios.items()
        if expected is not None
    }


def test_monthly_quality_indices(spark, source):
    add_service_month(source)
    add_cases(
        source,
        "ITS",
        [
            {
                "trv": 1,
                "tev": 2,
                "trs": 2,
                "tes": 2,
                "ep": 5,
                "me": 193,
                "te": 1,
                "ttr": 2,
            }
        ],
    )
    onboard_index = 0.1 + 0.3 + 0.03 + 0.035
    expected = [
        ("OPA", 35.0, 0.625, 3000.0, 0.5, 25.0, onboard_index),
        ("OPB", None, 0.0, None, 1.0, None, 0.0),
    ]
    assert_rows(indices.quality_indices(spark, source.dir).drop("month"), expected)


def test_daily_run_uses_supplied_calendar_and_per_company_surveys(
    spark, source, warehouse
):
    def run_job():
        calendar = literal_table(spark, "day date", [(day("2024-02-20"),)] * 2)
        surveys = spark.sql(
            "SELECT DATE '2024-02-01' month, 'OPB' company, 0.83D survey"
        )
        graded = daily_run.quality_daily_run(
            spark, source.dir, warehouse.root, calendar=calendar, surveys=surveys
        )
        return graded.select(
            "company",
            "final_cases",
            "open_cases",
            "draft_cases",
            "survey",
            "total",
            "grade",
        )

    header = "Id Caso;Empresa;Fecha;Cumplimiento;Km Definitivo\n"
    trip = "2024-02-20 08:00:00;CUMPLIDO;10\n"
    source.write(
        "ICS_1_20240301.csv",
        f"{header}1;OPA;{trip}2;OPB;{trip}3;OPB;2024-02-21 08:00:00;NO;0\n",
    )
    source.write(
        "DPV_0_20240301.csv",
        'Id Caso;Empresa;Fecha;Descripción\n1;OPA;2024-02-20;"two\nlines"\n',
    )
    with failing_table("open_cases"), pytest.raises(OSError):
        run_job()
    assert_rows(
        run_job(), [("OPA", 0, 1, 1, 0.0, 95.0, "A"), ("OPB", 0, 1, 0, 3.0, 98.0, "A")]
    )
    source.write("ICS_1_20240301.csv", f"{header}9;OPA;{trip}")
    source.write(
        "ICS_4_20240315.csv", f"{header}1;OPA;{trip.replace('CUMPLIDO', 'NO')}"
    )
    assert_rows(
        run_job(), [("OPA", 1, 0, 1, 0.0, 65.0, "D"), ("OPB", 0, 1, 0, 3.0, 98.0, "A")]
    )
    assert_rows(
        warehouse.read("open_cases").select("case_id", "note"),
        [(1, "two\nlines"), (2, None), (3, None)],
    )


def test_incremental_daily_runs_match_full_extract_scorecard(spark, source, warehouse):
    data_dir = get_sample_data_dir("sf0.001")
    conn = connect_duckdb(data_dir)
    export_keys = conn.sql(
        "SELECT DISTINCT exportado, familia, etapa FROM quality_cases ORDER BY ALL"
    ).fetchall()
    for batch in (
        export_keys[: len(export_keys) // 2],
        export_keys[len(export_keys) // 2 :],
    ):
        for export_date, family, stage in batch:
            export_filter = f"exportado = '{export_date}' AND familia = '{family}' AND etapa = {stage}"
            export_rows = conn.sql(f"SELECT * FROM quality_cases WHERE {export_filter}")
            export_rows.write_csv(
                str(source.path(f"{family}_{stage}_{export_date:%Y%m%d}.csv")), sep=";"
            )
        graded = daily_run.quality_daily_run(spark, source.dir, warehouse.root)
    expected = scorecard.service_scorecard(spark, data_dir)
    assert_rows(graded.select(*expected.columns), expected.collect())
