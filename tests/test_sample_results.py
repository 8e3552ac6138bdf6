"""Validate jobs with no SQL equivalent on the sample extracts, using brute-force references or error bounds."""

import html
import io
import re
import unicodedata
import zipfile
from collections import Counter
from collections.abc import Iterator
from datetime import date, datetime, timedelta

import pytest

from fleetwatt.plans.charging.efficiency import approx_efficiency_band
from fleetwatt.plans.crosscheck import load_crosscheck_sql
from fleetwatt.plans.fares.reach import approx_fare_reach
from fleetwatt.plans.maintenance.oil import oil_analysis
from fleetwatt.plans.maintenance.roster import shift_roster
from fleetwatt.plans.maintenance.warranty import warranty_claims
from fleetwatt.plans.operations.running_times import trip_duration_model
from fleetwatt.plans.people.cases import work_accidents_load
from fleetwatt.plans.quality.code_model import infraction_code_model
from fleetwatt.plans.telemetry.latency import approx_latency_quantiles
from tests.support import assert_rows, get_sample_data_dir, connect_duckdb


@pytest.fixture(scope="module")
def folder():
    return get_sample_data_dir("sf0.1")


def run_query(folder: str, sql: str, over: str | None = None) -> list[tuple]:
    cte = f"WITH {over} AS (\n{load_crosscheck_sql(over)})\n" if over else ""
    return connect_duckdb(folder).sql(cte + sql).fetchall()


def read_sheets(folder: str, feed: str, sheet_name: str) -> Iterator[tuple[str, dict]]:
    """Yield the path and the named sheet's rows for each readable workbook, parsing the XML with regexes."""
    sql = f"SELECT file_path, content FROM landed_files WHERE feed = '{feed}' ORDER BY fetched_at, file_path"
    for path, content in run_query(folder, sql):
        if not zipfile.is_zipfile(stream := io.BytesIO(content or b"")):
            continue
        parts = {
            part: zipfile.ZipFile(stream).read(part).decode()
            for part in zipfile.ZipFile(stream).namelist()
        }
        if rel_match := re.search(
            f'name="{sheet_name}"[^>]*r:id="(.*?)"', parts["xl/workbook.xml"]
        ):
            target = re.search(
                f'Id="{rel_match[1]}"[^>]*Target="(.*?)"',
                parts["xl/_rels/workbook.xml.rels"],
            )[1]
            items = re.findall("(?s)<si>(.*?)</si>", parts["xl/sharedStrings.xml"])
            shared_strings = [
                html.unescape(re.sub("<.*?>", "", item)) for item in items
            ]
            xml = parts[f"xl/{target}"]
            rows = {int(row_num): {} for row_num in re.findall(r'<row r="(\d+)"', xml)}
            for column, row_num, is_shared, value in re.findall(
                r'r="([A-Z]+)(\d+)"( t="s")?><v>(.*?)<', xml
            ):
                rows[int(row_num)][column] = (
                    (shared_strings[int(value)] or None) if is_shared else float(value)
                )
            yield path, rows


def records(
    folder: str, feed: str, sheet_name: str, header_row: int
) -> Iterator[tuple[str, dict]]:
    for path, rows in read_sheets(folder, feed, sheet_name):
        for row_num in sorted(row_num for row_num in rows if row_num > header_row):
            yield path, {
                header.strip(): rows[row_num].get(column)
                for column, header in rows[header_row].items()
            }


def parse_date(value, date_format: str) -> date | None:
    if isinstance(value, float):
        return date(1899, 12, 30) + timedelta(value)
    try:
        return datetime.strptime(value or "", date_format).date()
    except ValueError:
        return None


def strip_accents(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.combining(char)
    )


def test_oil_results(spark, folder):
    expected = []
    detection_values = {"NotDetected": 0.0, "Detected": 1.0, "Detectado": 1.0}
    for _, row in records(folder, "oil", "Muestras", 1):
        sample = (
            row.pop("Id Muestra"),
            row.pop("Componente"),
            parse_date(row.pop("Fecha Muestreo"), "%Y-%m-%d"),
        )
        for header, value in row.items():
            numeric_value = (
                value if isinstance(value, float) else detection_values.get(value)
            )
            expected.append(
                (
                    *sample,
                    re.sub("[^A-Za-z0-9]", "", strip_accents(header).title()),
                    numeric_value,
                )
            )
    assert_rows(oil_analysis(spark, folder).drop("category"), expected)


def test_warranty_claims(spark, folder):
    expected = []
    for path, rows in read_sheets(folder, "warranty", "Warranty Request"):
        cells = {
            f"{column}{row_num}": value
            for row_num in rows
            for column, value in rows[row_num].items()
        }
        file_date = parse_date(re.search(r"\d{8}", path)[0], "%Y%m%d")
        form_date = parse_date(cells.get("E10"), "%Y-%m-%d")
        claim_date = (
            form_date
            if form_date and 0 <= (file_date - form_date).days <= 5
            else file_date
        )
        vehicle = re.search(r"\d+", (cells.get("E7") or "").replace("-", ""))
        odometer = (
            float(cells["C10"])
            if re.fullmatch(r"-?\d+(\.\d+)?", str(cells.get("C10")))
            else None
        )
        work_order = re.search(r"_OT(\d+)", path)[1]
        text_fields = (cells.get("A16"), cells.get("A18"))
        expected.append(
            (
                path,
                claim_date,
                vehicle and vehicle[0],
                work_order,
                cells.get("C12"),
                odometer,
                *text_fields,
            )
        )
    assert_rows(warranty_claims(spark, folder), expected)


def test_rostered_shifts(spark, folder):
    expected = [
        (row["Cedula"], parse_date(header, "%d/%m/%Y"), code.strip())
        for _, row in records(folder, "roster", "Turnos", 1)
        for header, code in row.items()
        if parse_date(header, "%d/%m/%Y")
        and code
        and code.strip() in ("T1A", "T2A", "T3A", "T4", "D")
    ]
    assert_rows(shift_roster(spark, folder).select("person", "day", "shift"), expected)


def test_work_accidents(spark, folder):
    expected = {}
    for path, row in records(folder, "work_accidents", "Reporte", 3):
        injury = row["Tipo de Lesión"] and strip_accents(
            row["Tipo de Lesión"].strip(" ").title()
        )
        details = (
            row["Empresa"],
            row["Cédula"],
            parse_date(row["Fecha Accidente"], "%d/%m/%Y"),
            injury,
            path,
        )
        expected.setdefault(row["No. Reporte"], details)
    assert_rows(
        work_accidents_load(spark, folder),
        [(report, *rest) for report, rest in expected.items() if report],
    )


def is_quantile(
    value: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    min_rank = sum(x < value - 1e-9 for x in values)
    max_rank = sum(x <= value + 1e-9 for x in values)
    return min_rank <= (quantile + rank_error) * len(values) and max_rank >= (
        quantile - rank_error
    ) * len(values)


def test_latency_quantiles_are_within_error_bounds(spark, folder):
    sql = "SELECT (tipo_trama, hour(read_at)), list(delay) FROM typed_frames WHERE delay IS NOT NULL GROUP BY ALL"
    delays = dict(run_query(folder, sql, over="typed_frames"))
    rows = approx_latency_quantiles(spark, folder).collect()
    assert {row[:2]: row.frames for row in rows} == {
        key: len(values) for key, values in delays.items()
    }
    for row in rows:
        assert all(
            is_quantile(row[f"p{pct}"], delays[row[:2]], pct / 100, 0.001)
            for pct in (50, 95, 99)
        )


def test_efficiency_band_is_within_error_bounds(spark, folder):
    sql = "SELECT bus_class, list(kwh / km) FROM vehicle_efficiency WHERE bus_class IS NOT NULL AND km > 0 GROUP BY 1"
    rates = dict(run_query(folder, sql, over="vehicle_efficiency"))
    rows = approx_efficiency_band(spark, folder).collect()
    assert {row.bus_class: row.bus_days for row in rows} == {
        key: len(values) for key, values in rates.items()
    }
    for row in rows:
        assert is_quantile(row.median_rate, rates[row.bus_class], 0.5, 0.001)
        assert is_quantile(
            row.deviation,
            [abs(rate - row.median_rate) for rate in rates[row.bus_class]],
            0.5,
            0.001,
        )


def test_fare_reach_is_exact_for_small_lines(spark, folder):
    sql = """SELECT sistema, linea, date_trunc('month', fecha_transaccion)::DATE AS month, count(*),
        count(DISTINCT numero_tarjeta), count(DISTINCT id_vehiculo)
        FROM fare_taps WHERE linea IS NOT NULL AND month IS NOT NULL GROUP BY ALL"""
    assert_rows(approx_fare_reach(spark, folder), run_query(folder, sql))


def test_running_time_model_on_held_out_trips(spark, folder, warehouse):
    sql = """SELECT * FROM (SELECT * EXCLUDE (vehicle, metres) FROM complete_trips)
        WHERE COLUMNS(*) IS NOT NULL AND day >= '2024-03-18' AND planned_seconds > 0 AND actual_seconds > 0"""
    predictions_df = trip_duration_model(spark, folder, warehouse.root)
    assert_rows(
        predictions_df.drop("predicted_seconds"),
        run_query(folder, sql, over="complete_trips"),
    )
    errors = warehouse.read("trip_duration_errors").first()
    assert errors.model_error < 0.4 * errors.timetable_error


def test_code_model_on_held_out_cases(spark, folder):
    sql = """SELECT case_id, tipo_novedad FROM cases_with_lines WHERE family = 'ICO' AND descripcion IS NOT NULL
        AND (occurred_at < '2024-03-01' AND tipo_novedad IS NOT NULL) IS NOT TRUE"""
    rows = infraction_code_model(spark, folder).collect()
    assert_rows(
        [row[:2] for row in rows], run_query(folder, sql, over="cases_with_lines")
    )
    majority_class_count = max(Counter(row.code for row in rows if row.code).values())
    assert (
        sum(row.code == row.predicted_code for row in rows) > 3 * majority_class_count
    )
