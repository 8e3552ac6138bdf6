"""Read paginated JSON responses stored as one page per file.

A page is *malformed* if it is empty, truncated, an error message, or missing its records array. It must be
distinguished from a page with an empty array, or a failed download would look like a source with no data.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, ltrim

from fleetwatt import storage
from fleetwatt.operators.conform import column_types
from fleetwatt.operators.reshape import entries
from fleetwatt.session import materialize
from fleetwatt.sources.files import (
    SOURCE_FILE_COLUMNS,
    decode_path_sql,
    source_file_metadata,
    find_unloaded_files,
)
from fleetwatt.sources.responses import parse_page_records
from fleetwatt.sources.tables import empty_table

MALFORMED_PAGE = "broken page"


class BrokenPages(ValueError):
    """Raised when a download is incomplete because some of its pages are malformed."""

    def __init__(self, paths: Sequence[str]):
        super().__init__(
            f"{len(paths)} broken: {', '.join(paths[:5])}{', ...' * (len(paths) > 5)}"
        )


class ParsedPages(NamedTuple):
    """The ``records`` of valid pages with source file metadata, and the paths of malformed pages in ``broken``."""

    records: DataFrame
    broken: list[str]

    def complete(self) -> DataFrame:
        """Return the records, or raise :class:`BrokenPages` if any page is malformed."""
        if self.broken:
            raise BrokenPages(self.broken)
        return self.records


def read_json_pages(
    spark: SparkSession,
    folder: str,
    paths: Sequence[str],
    columns: str,
    records_field: str,
) -> ParsedPages:
    """Parse and materialize the given pages, so validation and the returned records use the same snapshot."""
    if not paths:
        return ParsedPages(empty_table(spark, f"{SOURCE_FILE_COLUMNS}, {columns}"), [])
    files = spark.read.text(list(map(storage.literal_path, paths)), wholetext=True)
    file_name = expr(decode_path_sql("_metadata.file_name")).alias("name")
    bodies = files.select(
        file_name, *source_file_metadata(), ltrim("value", lit("\ufeff")).alias("body")
    )
    pages = materialize(
        bodies.withColumn("records", parse_page_records(columns, records_field)).drop(
            "body"
        )
    )
    # An empty file produces no row, so identify malformed pages by their absence from the valid ones.
    malformed_paths = find_unloaded_files(
        folder, paths, pages.filter("records IS NOT NULL").select("name")
    )
    return ParsedPages(
        entries(pages, "records", *column_types(SOURCE_FILE_COLUMNS)), malformed_paths
    )
