"""Read a named sheet from many ``.xlsx`` workbooks.

Python code on the executors only extracts raw cell values. Column expressions then interpret them.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from string import ascii_uppercase
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, trim
from pyspark.sql.pandas.types import from_arrow_schema

from fleetwatt.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNREADABLE = "unreadable workbook"
SHEET_NOT_FOUND = "sheet not found"

_CELL_TYPE = pa.struct(
    [("name", pa.string()), ("text", pa.string()), ("number", pa.float64())]
)
_ROW_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("fetched_at", pa.timestamp("us")),
        ("reason", pa.string()),
        ("row", pa.int32()),
        ("cells", pa.list_(_CELL_TYPE)),
    ]
)
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)

# Row number -> column letters -> (text, number). The number is None for non-numeric cells.
Grid = dict[int, dict[str, tuple[str, float | None]]]


def read_sheets(
    files: DataFrame, sheet_name: str, header_row: int | None = None
) -> DataFrame:
    """Parse a sheet from each file's ``content`` into rows of named ``cells``.

    With ``header_row``, each sheet ``row`` below it yields a row with one cell per header, including
    empty cells. Without it, the sheet is read as a form: one row with cells named by reference, e.g. ``E10``.
    A rejected workbook yields one row with the rejection ``reason``, which is null for valid rows.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                file = batch.slice(index, 1).to_pylist()[0]
                rows = _parse_sheet_rows(file.pop("content"), sheet_name, header_row)
                yield pa.RecordBatch.from_pylist(
                    [file | row for row in rows], _ROW_SCHEMA
                )

    schema = from_arrow_schema(_ROW_SCHEMA, prefer_timestamp_ntz=True)
    return files.select("file_path", "fetched_at", "content").mapInArrow(
        parse_workbooks, schema
    )


def filter_valid_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows of successfully parsed workbooks."""
    return sheets.where("reason IS NULL")


def find_rejected_workbooks(sheets: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``reason`` of each rejected workbook."""
    return sheets.where("reason IS NOT NULL").select("file_path", "reason")


def get_cell(name: str) -> Column:
    """Return the row's first cell whose trimmed name matches, including its ``text`` and ``number``."""
    return get(F.filter("cells", lambda cell: trim(cell["name"]) == name), 0)


def cells_to_columns(sheets: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Project valid rows to one string column per header, with nulls where a workbook lacks that header."""
    return filter_valid_rows(sheets).select(
        *(get_cell(header)["text"].alias(header) for header in headers)
    )


def _parse_sheet_rows(
    content: bytes | None, sheet_name: str, header_row: int | None
) -> list[dict]:
    try:
        grid = _read_grid(zipfile.ZipFile(io.BytesIO(content or b"")), sheet_name)
    except _CORRUPT_WORKBOOK_ERRORS:
        return [{"reason": UNREADABLE}]
    if grid is None:
        return [{"reason": SHEET_NOT_FOUND}]
    if header_row is None:
        return [
            {
                "cells": [
                    (f"{column}{row}", *value)
                    for row in grid
                    for column, value in grid[row].items()
                ]
            }
        ]
    headers = {column: text for column, (text, _) in grid.get(header_row, {}).items()}
    return [
        {
            "row": row,
            "cells": [
                (header, *cells.get(column, (None, None)))
                for column, header in headers.items()
            ],
        }
        for row, cells in grid.items()
        if row > header_row
    ]


def _read_grid(workbook: zipfile.ZipFile, sheet_name: str) -> Grid | None:
    def read_xml_part(name: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            workbook.read(posixpath.join("xl", name).lstrip("/"))
        )

    matching_sheets = [
        entry
        for entry in read_xml_part("workbook.xml").iterfind(".//{*}sheet")
        if entry.get("name") == sheet_name
    ]
    if not matching_sheets:
        return None
    targets = {
        rel.get("Id"): rel.attrib["Target"]
        for rel in read_xml_part("_rels/workbook.xml.rels")
    }
    rel_id = [
        value for key, value in matching_sheets[0].items() if key.endswith("}id")
    ][0]
    shared_strings = (
        list(map(_extract_rich_text, read_xml_part("sharedStrings.xml")))
        if "xl/sharedStrings.xml" in workbook.namelist()
        else []
    )
    grid: Grid = {}
    row_number = 0
    for row in read_xml_part(targets[rel_id]).iterfind(".//{*}row"):
        row_number = int(row.get("r", row_number + 1))
        grid[row_number], column = {}, ""
        for element in row.iterfind("{*}c"):
            column = element.get("r", "").rstrip("0123456789") or _next_column(column)
            if (value := _parse_cell_value(element, shared_strings))[0]:
                grid[row_number][column] = value
    return grid


def _parse_cell_value(
    element: ElementTree.Element, shared_strings: list[str]
) -> tuple[str, float | None]:
    cell_type = element.get("t", "n")
    raw_value = element.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_extract_rich_text, element.iterfind("{*}is"))), None
    if cell_type == "s" and raw_value:
        return shared_strings[int(raw_value)], None
    return raw_value, float(raw_value) if cell_type == "n" and raw_value else None


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    )


def _next_column(column: str) -> str:
    if column[-1:] in ("", "Z"):
        return (_next_column(column[:-1]) if column else "") + "A"
    return column[:-1] + ascii_uppercase[ascii_uppercase.index(column[-1]) + 1]
