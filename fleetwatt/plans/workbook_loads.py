"""Shared load steps for workbook ingestion jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetwatt.session import materialize
from fleetwatt.sources.responses import read_feed
from fleetwatt.sources.workbooks import (
    read_sheets,
    find_rejected_workbooks,
    filter_valid_rows,
)
from fleetwatt.warehouse import Table, TableSpec, Warehouse
from fleetwatt.warehouse.rejects import get_rejects_spec


@dataclass(frozen=True)
class WorkbookFeed:
    """A workbook feed and the sheet to read. Without a ``header_row``, the sheet is read as a form."""

    name: str
    sheet: str
    header_row: int | None = None


def load_workbooks(
    warehouse: Warehouse,
    source_dir: str,
    feed: WorkbookFeed,
    spec: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
    write: Callable[[Table, DataFrame], None] = Table.replace,
) -> DataFrame:
    """Parse a feed once, ``transform`` and ``write`` its valid rows, and return the target table.

    Workbooks that are unreadable or lack the sheet are listed in ``<feed>_rejected_files``.
    """
    with warehouse.logging_failure(spec.name):
        files = read_feed(warehouse.spark, source_dir, feed.name)
        sheets = materialize(read_sheets(files, feed.sheet, feed.header_row))
    warehouse.load_all(
        {
            spec: lambda table: write(table, transform(filter_valid_rows(sheets))),
            get_rejects_spec(feed.name): lambda table: table.replace(
                find_rejected_workbooks(sheets)
            ),
        }
    )
    return warehouse.read(spec)
