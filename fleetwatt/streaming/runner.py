"""Helpers for streaming from an inbox and writing micro-batches to a warehouse table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fleetwatt import storage
from fleetwatt.sources.tables import SCHEMAS
from fleetwatt.warehouse import Table, TableSpec, Warehouse

# Number of similarly sized loads that are compacted into one.
_MERGED_LOADS = 16


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limit for a streaming query.

    Without ``every``, the query stops once all available files are processed. ``files_per_batch`` limits
    the micro-batch size while catching up on a backlog; files are then read in modification time order.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        """Return a stream reader for files with the given schema."""
        reader = spark.readStream.schema(schema)
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def trigger(self) -> dict:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return {"processingTime": self.every} if self.every else {"availableNow": True}


AVAILABLE_NOW = Pace()


def read_inbox(
    spark: SparkSession, inbox_dir: str, extract_name: str, pace: Pace
) -> DataFrame:
    """Stream the Parquet files in a directory, using the schema of the named extract."""
    return pace.reader(spark, SCHEMAS[extract_name]).parquet(
        storage.literal_path(str(inbox_dir))
    )


def compact_small_loads(table: Table) -> None:
    """Apply tiered compaction to a stream's most recent loads.

    The directory count and the number of times a row is rewritten grow only logarithmically with the batch count.
    """
    batch_count, loads_to_compact = table.batch + 1, 1
    while batch_count and batch_count % _MERGED_LOADS == 0:
        batch_count = batch_count // _MERGED_LOADS
        loads_to_compact = loads_to_compact + _MERGED_LOADS - 1
    if loads_to_compact > 1 and len(table.folders()) > 1 and not table.spec.by_day:
        table.compact(first=max(len(table.folders()) - loads_to_compact, 0))


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    write_batch: Callable[[Table, DataFrame], None],
    pace: Pace,
    mode: str = "append",
) -> DataFrame:
    """Call ``write_batch`` with the table and each micro-batch, and return the table's rows when the query ends.

    ``write_batch`` must update the table in a single commit, after any other work. That commit also records
    the batch ID, so a batch that Spark replays after a restart is detected and not written again.
    """
    checkpoint = f"{warehouse.root}/_checkpoints/{spec.name}"
    if warehouse.table(spec).batch >= 0 and not storage.exists(
        warehouse.spark, checkpoint
    ):
        raise RuntimeError(
            f"{spec.name} holds batches of a checkpoint that is gone. Load it in a new warehouse."
        )

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.load(spec) as table:
            if batch_id <= table.batch:
                # Stateful operators commit their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            table.batch = batch_id
            write_batch(table, batch_df)
        compact_small_loads(table)

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch_idempotently)
        .trigger(**pace.trigger())
    )
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.read(spec)
