"""Tracks the files loaded into a table, so that a run reads only new files and never scans the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetwatt.sources.files import get_relative_names, find_unloaded_files
from fleetwatt.warehouse.loading import Warehouse
from fleetwatt.warehouse.table import Table, TableSpec


class FileLedger:
    """Records in ``<table>_files`` which files under ``source_dir`` were appended to a table.

    Each volume of a file is tracked separately. Entries are written before the data, with the batch ID that
    the table commits along with it. Entries with a higher ID come from an interrupted load and are ignored.
    """

    def __init__(self, warehouse: Warehouse, table: Table, source_dir: str):
        self._table, self._folder = table, source_dir
        self._entries = warehouse.table(
            TableSpec(f"{table.spec.name}_files", "name string, batch bigint")
        )

    def unloaded(self, paths: Sequence[str]) -> list[str]:
        """Return the paths that have not been loaded into the table yet."""
        return (
            find_unloaded_files(self._folder, paths, self._valid_entries())
            if self._table.batch >= 0
            else list(paths)
        )

    def append(self, paths: Sequence[str], df: DataFrame) -> None:
        """Record the files in the ledger and append their rows to the table."""
        if self._entries.batch > self._table.batch:
            self._entries.replace(self._valid_entries())
        self._entries.batch = self._table.batch = self._table.batch + 1
        file_names = get_relative_names(df.sparkSession, self._folder, paths).coalesce(
            1
        )
        self._entries.append(file_names.withColumn("batch", lit(self._table.batch)))
        self._table.append(df)

    def _valid_entries(self) -> DataFrame:
        return self._entries.read().filter(col("batch") <= self._table.batch)
