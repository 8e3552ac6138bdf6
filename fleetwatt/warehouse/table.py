"""Versioned warehouse tables and their write modes.

Spark writes each load to a new Parquet directory. Once the write completes, it is committed with a
single-line version manifest that lists the directories that make up the table::

    <table>/load=<id>/[day=<day>/]part-*.parquet
    <table>/_versions/00000007.json

A failed or interrupted load therefore leaves the table unchanged, a load can read the table it
overwrites, and readers never rely on directory renames, which are not atomic on object stores. Files
are never deleted: :meth:`Table.superseded` lists what a retention policy may remove. Each table
supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fleetwatt import storage
from fleetwatt.functions.times import from_date_key
from fleetwatt.operators.conform import cast_to_schema, column_types
from fleetwatt.operators.increments import (
    get_superseded_rows,
    unseen,
    filter_new_keys_pruned,
)
from fleetwatt.sources.tables import empty_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Repeated rows compress so well that a byte limit alone would not keep a file small enough for one reader.
_MAX_FILE_ROWS = 10_000_000


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning. Every load is cast to this schema.

    ``day`` names the date, timestamp or ``yyyyMMdd`` column whose maximum is logged. With
    ``by_day``, the table is partitioned by that column, which must be a date or a date key. Loads are
    then rebalanced to reduce the number of files per partition. Disable ``gather`` to skip this shuffle
    when the input is already clustered by day, for example when it comes from one file per day.
    """

    name: str
    columns: str
    day: str | None = None
    by_day: bool = False
    gather: bool = True


def _format_version_filename(version: int) -> str:
    return f"{version:08d}.json"


def read_latest_version(spark: SparkSession, path: str) -> dict | None:
    """Return the latest version manifest of the table at ``path``, or None if it was never loaded.

    Version numbers are contiguous, so exponential search finds the latest in a few existence checks,
    even when a stream has committed many versions.
    """

    def is_missing(version: int) -> bool:
        return not storage.exists(
            spark, f"{path}/_versions/{_format_version_filename(version)}"
        )

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    return (
        json.loads(
            storage.read_first_line(
                spark, f"{path}/_versions/{_format_version_filename(latest)}"
            )
        )
        if latest
        else None
    )


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


class Table:
    """A snapshot of a table taken when it is opened, plus the loads committed through this instance.

    ``rows_written`` and ``latest_day`` are metrics for those loads. ``batch`` is stored with every version.
    Jobs set it to a progress marker, such as a streaming batch ID, to detect replays.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self.rows_written = 0
        self.latest_day: date | None = None
        manifest = read_latest_version(spark, self.path) or {}
        self.batch: int = manifest.get("batch", -1)
        self.version: int = manifest.get("number", 0)
        self._folders: list[str] = manifest.get("folders", [])

    def read(self, first: int = 0) -> DataFrame:
        """Read the current snapshot, starting at directory index ``first``. Later loads do not affect the result."""
        return self._scan(first).selectExpr(
            *(f"`{name}`" for name in column_types(self.spec.columns))
        )

    def folders(self) -> list[str]:
        """Return the snapshot's Parquet directories, for tools that read them directly."""
        return [f"{self.path}/{folder}" for folder in self._folders]

    def superseded(self) -> list[str]:
        """Return the load directories the snapshot does not reference. Call only while no load is running."""
        active_loads = {folder.partition("/")[0] for folder in self._folders}
        return [
            f"{self.path}/{name}"
            for name in storage.list_names(self.spark, self.path)
            if name not in active_loads
        ]

    def days(self, after_version: int = 0) -> set[date | None]:
        """Return a ``by_day`` table's partition dates written after ``after_version``, without scanning data."""
        self._require_days()
        return {
            _parse_partition_date(folder)
            for folder in self._folders
            if folder >= f"load={after_version + 1:08d}"
        }

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._publish(self._write(df))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` atomically."""
        self._publish(self._folders + self._write(df))

    def append_new_keys(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(
            filter_new_keys_pruned(df, self.read(), keys) if self._folders else df
        )

    def append_new_days(self, df: DataFrame) -> None:
        """Append new date partitions, leaving existing partitions unchanged."""
        self.restate(df, clear=lambda day: False)

    def restate(self, df: DataFrame, clear: Callable[[date], bool]) -> None:
        """Atomically drop the date partitions matching ``clear``, then load all missing partitions from ``df``.

        A dropped partition is not recreated if ``df`` has no rows for it.
        """
        self._require_days()
        retained_folders = [
            folder
            for folder in self._folders
            if (day := _parse_partition_date(folder)) is None or not clear(day)
        ]
        if retained_folders:
            partition_value = coalesce(
                col(self.spec.day).cast("string"), lit(_NULL_PARTITION)
            )
            df = df.filter(
                ~partition_value.isin(
                    sorted({folder.rpartition("=")[2] for folder in retained_folders})
                )
            )
        self._publish(retained_folders + self._write(df))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, rewriting only the loads that contain a matching key."""
        existing_df = self._scan()
        affected_loads = {
            row.load
            for row in get_superseded_rows(existing_df, df, keys)
            .select("load")
            .distinct()
            .collect()
        }
        retained_folders = [
            folder
            for folder in self._folders
            if folder.partition("/")[0].removeprefix("load=") not in affected_loads
        ]
        unmatched_df = unseen(
            existing_df.filter(col("load").isin(affected_loads)).drop("load"), df, keys
        )
        self._publish(
            retained_folders
            + self._write(
                unmatched_df.unionByName(cast_to_schema(df, self.spec.columns))
            )
        )

    def compact(self, first: int = 0) -> None:
        """Compact the directories from index ``first`` onward into one load, for tables with many small loads."""
        df = self.read(first).hint("rebalance", *[self.spec.day] * self.spec.by_day)
        self._publish(self._folders[:first] + self._write(df))

    def _require_days(self) -> None:
        if not self.spec.by_day:
            raise ValueError(f"{self.spec.name} is not stored by day")

    def _scan(self, first: int = 0) -> DataFrame:
        schema = f"{self.spec.columns}, load string"
        paths = self.folders()[first:]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return (
            reader.parquet(*map(storage.literal_path, paths))
            if paths
            else empty_table(self.spark, schema)
        )

    def _greatest_day(self) -> Column:
        if self.spec.day is None:
            return lit(None).cast("date")
        max_day = F.max(self.spec.day)
        is_date_key = column_types(self.spec.columns)[self.spec.day] == "int"
        return from_date_key(max_day) if is_date_key else max_day.cast("date")

    def _write(self, df: DataFrame) -> list[str]:
        """Write a new load, collect its write metrics, and return the relative paths of its data directories."""
        load_dir = f"load={self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        df = cast_to_schema(df, self.spec.columns)
        partition_cols = [self.spec.day] if self.spec.by_day else []
        if partition_cols and self.spec.gather:
            # Unlike repartition, rebalance splits a skewed partition that is too large for one task.
            df = df.hint("rebalance", *partition_cols)
        metrics = Observation()
        df = df.observe(
            metrics, count("*").alias("rows"), self._greatest_day().alias("day")
        )
        df.write.option("maxRecordsPerFile", _MAX_FILE_ROWS).partitionBy(
            *partition_cols
        ).parquet(f"{self.path}/{load_dir}")
        self.rows_written += metrics.get["rows"]
        self.latest_day = max(
            filter(None, [self.latest_day, metrics.get["day"]]), default=None
        )
        if partition_cols:
            return [
                f"{load_dir}/{name}"
                for name in storage.list_names(self.spark, f"{self.path}/{load_dir}")
            ]
        return [load_dir] if metrics.get["rows"] else []

    def _publish(self, folders: list[str]) -> None:
        next_version = self.version + 1
        manifest = {
            "number": next_version,
            "batch": self.batch,
            "spec": vars(self.spec),
            "folders": folders,
        }
        storage.write_line_atomically(
            self.spark,
            f"{self.path}/_versions",
            _format_version_filename(next_version),
            json.dumps(manifest),
        )
        self.version, self._folders = next_version, folders
