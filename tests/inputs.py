"""Builders for small source tables, responses and workbooks. All names and numbers are synthetic."""

import io
import json
import uuid
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwatt.sources.tables import SCHEMAS

day = date.fromisoformat
at = datetime.fromisoformat


def parse_clock_time(time: str) -> datetime:
    """Parse a time of day or duration as a timestamp on 1900-01-01, matching the source format."""
    return at(f"1900-01-01 {time}")


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named extract's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_extract_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named extract's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


class SourceFolder:
    """A source directory that a test populates with extracts and files."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.dir = str(folder)
        folder.mkdir()

    def path(self, relative_path: str) -> Path:
        target = self.folder / relative_path
        target.parent.mkdir(parents=True, exist_ok=True)
        return target

    def write(self, relative_path: str, content: str | bytes) -> str:
        self.path(relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        return str(self.folder / relative_path)

    def add(
        self, name: str, rows: Iterable[dict], relative_path: str | None = None
    ) -> None:
        """Append rows to an extract, or write them to ``relative_path`` if given."""
        parquet.write_table(
            make_arrow_table(name, rows),
            self.path(relative_path or f"{name}.parquet/{uuid.uuid4().hex}.parquet"),
        )

    def land(self, *responses: dict) -> None:
        self.add("landed_files", responses)


def make_response(
    feed: str,
    body,
    fetched_at: str = "2024-04-01",
    site: str | None = "S1",
    name: str | None = None,
) -> dict:
    """Build a landed response record. Lists and dicts are serialised as JSON; bytes are stored in ``content``."""
    payload = json.dumps(body) if isinstance(body, list | dict) else body
    return {
        "file_path": f"{feed}/{name or uuid.uuid4().hex}",
        "feed": feed,
        "site": site,
        "fetched_at": at(fetched_at),
        "content" if isinstance(body, bytes) else "body": payload,
    }


def frame(
    kind: str,
    read_time: str | None,
    sent_time: str | None = None,
    vehicle: str = "Z100001",
    **columns,
) -> dict:
    """Build a raw telemetry frame from ISO timestamps."""

    def format_timestamp(timestamp: str | None) -> str | None:
        return timestamp and f"{at(timestamp):%d/%m/%Y %H:%M:%S.%f}"[:-3]

    timestamps = {
        "fecha_hora_lectura_dato": format_timestamp(read_time),
        "fecha_hora_envio_dato": format_timestamp(sent_time),
    }
    return {"tipo_trama": kind, "id_vehiculo": vehicle, **timestamps, **columns}


def make_arrival(timestamp: str, **columns) -> dict:
    """Build an arrival record, for bus Z10-0001 by default."""
    defaults = {
        "codigo_bus": "Z10-0001",
        "numero_bus": 1,
        "fecha": at(timestamp).date(),
        "hora_llegada": parse_clock_time(timestamp[11:]),
    }
    return defaults | columns


def make_bus(assetnum: str, bus_class: str | None = "BUSETON", **columns) -> dict:
    """Build a bus asset record."""
    specs = [{"assetattrid": "TIPO", "alnvalue": bus_class}]
    return {
        "assetnum": assetnum,
        "assettype": "FLOTA",
        "description": "Bus Z10-0001",
        "specs": specs,
    } | columns


def make_charge_poll(fetched_at: str, status: str | None, soc: float) -> list[dict]:
    """Build the vehicle and connector responses for one poll of bus Z100001. No ``status`` means no connector."""
    connectors = [
        {
            "connector_alias": "CH1-1",
            "status": status,
            "placa": "100001",
            "conn_location": "B1",
        }
    ]
    report = {"idVehiculo": "Z100001", "nivelRestanteEnergia": soc}
    return [
        make_response(
            "vehicle_poll", {"status": 1, "periodic_60": [report]}, fetched_at
        ),
        make_response(
            "connectors",
            {
                "fuunit": [
                    {"chgr_details": [{"connectors": connectors if status else []}]}
                ]
            },
            fetched_at,
        ),
    ]


def make_cell_grid(rows: Sequence[Sequence], first_row: int = 1) -> dict:
    """Convert a list of rows to a mapping of A1-style cell references to values."""
    return {
        f"{column}{row_number}": value
        for row_number, row in enumerate(rows, start=first_row)
        for column, value in zip(ascii_uppercase, row, strict=False)
    }


def make_workbook(sheets: Mapping[str, Mapping]) -> bytes:
    """Build an .xlsx file from the cells of each sheet. Text is stored as shared strings."""
    namespace = 'xmlns="urn:sheet" xmlns:r="urn:relationships"'
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            shared_strings.append(value)
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    parts, sheets_xml, relationships_xml = {}, "", ""
    for index, (name, cells) in enumerate(sheets.items()):
        rows: dict[str, str] = {}
        for cell_ref, value in cells.items():
            rows[cell_ref[1:]] = rows.get(cell_ref[1:], "") + render_cell(
                cell_ref, value
            )
        rows_xml = "".join(
            f'<row r="{row}">{content}</row>' for row, content in rows.items()
        )
        parts[f"xl/worksheets/s{index}.xml"] = (
            f"<worksheet {namespace}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="{name}" r:id="r{index}"/>'
        relationships_xml += (
            f'<Relationship Id="r{index}" Target="worksheets/s{index}.xml"/>'
        )
    strings_xml = "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    parts["xl/workbook.xml"] = (
        f"<workbook {namespace}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/sharedStrings.xml"] = f"<sst {namespace}>{strings_xml}</sst>"
    return make_zip(parts)


def make_zip(members: Mapping[str, str]) -> bytes:
    """Build a ZIP archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
