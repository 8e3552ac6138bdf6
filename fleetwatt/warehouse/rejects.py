"""Track the source files rejected by a job."""

from collections.abc import Sequence

from fleetwatt.sources.files import split_valid_parquet_files
from fleetwatt.sources.tables import literal_table
from fleetwatt.warehouse.loading import Warehouse
from fleetwatt.warehouse.table import TableSpec

REJECT_COLUMNS = "file_path string, reason string"


def get_rejects_spec(source: str) -> TableSpec:
    """Return the spec of the table that lists a source's rejected files and rejection reasons."""
    return TableSpec(f"{source}_rejected_files", REJECT_COLUMNS)


def record_rejected_files(
    warehouse: Warehouse, source: str, paths: Sequence[str], reason: str
) -> None:
    """Overwrite the source's rejected files table with ``paths``."""
    rejects_table = warehouse.table(get_rejects_spec(source))
    if paths or rejects_table.folders():
        rejects_table.replace(
            literal_table(
                warehouse.spark, REJECT_COLUMNS, [(path, reason) for path in paths]
            ).coalesce(1)
        )


def filter_readable_files(
    warehouse: Warehouse, source: str, paths: Sequence[str]
) -> list[str]:
    """Return the readable, non-empty Parquet files and overwrite the source's rejected files table with the rest."""
    valid_paths, rejected_paths = split_valid_parquet_files(warehouse.spark, paths)
    record_rejected_files(warehouse, source, rejected_paths, "empty or unreadable")
    return valid_paths
