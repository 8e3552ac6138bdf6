"""Streaming ingestion of fare files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetwatt import storage
from fleetwatt.functions.numbers import exact_sum
from fleetwatt.operators.conform import column_types
from fleetwatt.operators.increments import unseen
from fleetwatt.plans.fares.taps import TAP_COLUMNS, deduplicate_taps, with_file_metadata
from fleetwatt.session import materialize
from fleetwatt.sources.files import file_name, read_delimited
from fleetwatt.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    compact_small_loads,
    run_stream,
)
from fleetwatt.warehouse import Table, TableSpec, Warehouse

STREAMED_TAPS = TableSpec(
    "streamed_taps", f"{TAP_COLUMNS}, source_file string", day="fecha_clearing"
)
TAP_ROW_COUNTS = TableSpec(
    "streamed_tap_counts",
    "source_file string, archivo string, sistema string, rows_read bigint",
)

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length long, content binary"
)


def summarize_ingested_files(taps: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Return the rows read, distinct tap count and total fares per ingested file and system."""
    group_keys = col("archivo").alias("file_name"), col("sistema").alias("system")
    tap_totals = taps.groupBy(*group_keys).agg(
        count("*").alias("taps"), exact_sum("valor").alias("fares")
    )
    return (
        row_counts.groupBy(*group_keys)
        .agg(F.sum("rows_read").alias("rows_read"))
        .join(tap_totals, ["file_name", "system"])
    )


def stream_tap_ingest(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the distinct taps of each incoming CSV file exactly once, and return totals per file.

    The stream tracks only file paths. Each micro-batch reads its files as the daily load does, matching
    schema columns by header. A further volume of a file adds only the taps not yet stored for that file.
    """
    warehouse = Warehouse(spark, warehouse_dir, "stream_tap_ingest")

    def write_batch(table: Table, files: DataFrame) -> None:
        paths = [row.path for row in files.collect()]
        taps = materialize(
            deduplicate_taps(
                with_file_metadata(read_delimited(spark, paths, TAP_COLUMNS))
            )
        )
        file_filter = col("source_file").isin(sorted(set(map(file_name, paths))))
        counts_table = warehouse.table(TAP_ROW_COUNTS)
        has_prior_load = not counts_table.read().filter(file_filter).isEmpty()
        if counts_table.batch < table.batch:
            counts_table.batch = table.batch
            counts_table.append(
                taps.groupBy("source_file", "archivo", "sistema").agg(
                    F.sum("copies").alias("rows_read")
                )
            )
            compact_small_loads(counts_table)
        all_columns = list(column_types(STREAMED_TAPS.columns))
        table.append(
            unseen(taps, table.read().filter(file_filter), all_columns)
            if has_prior_load
            else taps
        )

    reader = pace.reader(spark, _BINARY_FILE_COLUMNS).option("pathGlobFilter", "*.csv")
    new_files = reader.load(storage.literal_path(str(inbox_dir)), "binaryFile").select(
        "path"
    )
    return summarize_ingested_files(
        run_stream(new_files, warehouse, STREAMED_TAPS, write_batch, pace),
        warehouse.read(TAP_ROW_COUNTS),
    )
