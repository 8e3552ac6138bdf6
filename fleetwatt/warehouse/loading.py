"""Run table loads and record their results in the run log."""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetwatt import storage
from fleetwatt.session import apply_defaults, run_concurrently, new_scratch_path
from fleetwatt.sources.tables import empty_table, literal_table
from fleetwatt.warehouse.table import Table, TableSpec, read_latest_version

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"
RUN_LOG_COLUMNS = """process string, table_name string, row_count bigint, max_day date, error string,
    logged_at timestamp_ntz"""


class LoadRecord(NamedTuple):
    """A run log record with the write metrics or error of one load."""

    process: str
    table_name: str
    row_count: int | None
    max_day: date | None
    error: str | None
    logged_at: datetime


class LoadsFailed(RuntimeError):
    """Raised when any of a job's loads fail, after all loads have finished and been logged."""


class Warehouse:
    """A handle to a directory of tables, scoped to one run of one process.

    If ``root`` is omitted, the run uses a new, empty warehouse under ``spark.checkpoint.dir``. If
    ``process`` is omitted, each load is logged under its table name.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, process: str | None = None
    ):
        apply_defaults(spark)
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self.process = process
        self.records: list[LoadRecord] = []

    def table(self, spec: TableSpec | str) -> Table:
        """Open a table by its spec, or by name if it has been loaded before."""
        if isinstance(spec, str):
            manifest = read_latest_version(self.spark, f"{self.root}/{spec}")
            if manifest is None:
                raise FileNotFoundError(f"No table {spec} in {self.root}")
            spec = TableSpec(**manifest["spec"])
        return Table(self.spark, self.root, spec)

    def read(self, spec: TableSpec | str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(spec).read()

    def table_names(self) -> list[str]:
        """Return the names of tables with at least one committed version."""
        names = storage.list_names(self.spark, self.root)
        return [
            name
            for name in names
            if read_latest_version(self.spark, f"{self.root}/{name}")
        ]

    @contextmanager
    def load(self, spec: TableSpec) -> Iterator[Table]:
        """Open a table for loading, then log the row count and latest date written, or the error.

        Read sources inside the ``with`` block so that a missing source is also logged.
        """
        with self.logging_failure(spec.name):
            table = self.table(spec)
            yield table
        self.log(spec.name, table.rows_written, table.latest_day)

    def load_all(
        self,
        loaders: Mapping[TableSpec, Callable[[Table], None]],
        raise_failures: bool = True,
    ) -> None:
        """Run independent loads concurrently. A failed load is logged and does not stop the others."""

        def run_load(spec: TableSpec) -> None:
            with self.load(spec) as table:
                loaders[spec](table)

        futures = run_concurrently(
            self.spark, *(partial(run_load, spec) for spec in loaders)
        )
        failures = {
            spec.name: future.exception()
            for spec, future in zip(loaders, futures, strict=True)
            if future.exception()
        }
        if failures and raise_failures:
            raise LoadsFailed(f"Failed to load {', '.join(failures)}") from next(
                iter(failures.values())
            )

    def replace_all(
        self,
        builders: Mapping[TableSpec, Callable[[], DataFrame]],
        raise_failures: bool = True,
    ) -> None:
        """Overwrite each table with the DataFrame its builder returns, using :meth:`load_all`."""
        self.load_all(
            dict.fromkeys(
                builders, lambda table: table.replace(builders[table.spec]())
            ),
            raise_failures,
        )

    def export_csv(self, name: str, df: DataFrame, split_by: Sequence[str] = ()) -> str:
        """Export CSV to a new directory under ``exports/<name>`` and return its path. Directory names sort by time."""
        export_dir = f"{self.root}/exports/{name}/{_generate_timestamped_name()}"
        options = {
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.partitionBy(*split_by).csv(export_dir, header=True, **options)
        return export_dir

    @contextmanager
    def logging_failure(self, *table_names: str) -> Iterator[None]:
        """Log any exception raised in the block as a failed load of each table, then re-raise it."""
        try:
            yield
        except Exception as error:
            for name in table_names:
                self.log(name, error=f"{type(error).__name__}: {error}")
            raise

    def log(
        self,
        table_name: str,
        row_count: int | None = None,
        max_day: date | None = None,
        error: str | None = None,
    ) -> None:
        """Append a record to the run log. Each record is a separate file, so jobs can log concurrently."""
        record = LoadRecord(
            self.process or table_name,
            table_name,
            row_count,
            max_day,
            error,
            datetime.now(),
        )
        line = json.dumps(record._asdict(), default=lambda value: value.isoformat())
        storage.write_line_atomically(
            self.spark,
            f"{self.root}/{RUN_LOG}",
            f"{_generate_timestamped_name()}.json",
            line,
        )
        logger.log(
            logging.ERROR if error else logging.INFO,
            "%s: %s",
            table_name,
            error or f"{row_count} rows",
        )
        self.records.append(record)

    def this_run(self) -> DataFrame:
        """Return the run log records written by this instance."""
        return literal_table(self.spark, RUN_LOG_COLUMNS, self.records)

    def run_log(self) -> DataFrame:
        """Read the run log records of all runs."""
        log_dir = f"{self.root}/{RUN_LOG}"
        if not storage.exists(self.spark, log_dir):
            return empty_table(self.spark, RUN_LOG_COLUMNS)
        return self.spark.read.schema(RUN_LOG_COLUMNS).json(
            storage.literal_path(log_dir)
        )


def _generate_timestamped_name() -> str:
    return f"{datetime.now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
