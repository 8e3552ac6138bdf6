"""Storage for job outputs: Parquet tables with atomic commits, and a log of every load."""

from fleetwatt.warehouse.loading import LoadRecord, LoadsFailed, Warehouse
from fleetwatt.warehouse.table import Table, TableSpec

__all__ = ["LoadRecord", "LoadsFailed", "Table", "TableSpec", "Warehouse"]
