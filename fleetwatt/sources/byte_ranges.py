"""Parallel byte-range reads of large text files in formats that Spark cannot split.

Record boundaries depend on parser state: a line break may be inside quotes, or a tag inside a comment.
A first pass therefore computes the state transitions of every range but a file's last, mapping each
possible start state to an end state. Chaining the transitions resolves each range's actual state, and
all ranges are then parsed in parallel. A file that fits in one range is opened only once.
"""

from collections.abc import Callable, Iterator, Sequence
from operator import getitem
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, least, lit, sequence

from fleetwatt import storage
from fleetwatt.session import register_pickle_by_value
from fleetwatt.sources.task_files import resolve_filesystem

register_pickle_by_value(__name__)

# The range size defaults to the input size per core, clamped to these bounds. The setting overrides it.
RANGE_BYTES_SETTING = "fleetwatt.sources.rangeBytes"
_LEAST_RANGE_BYTES = 1 << 18
_MOST_RANGE_BYTES = 1 << 25


class CorruptFileError(ValueError):
    """Raised when a source file is empty, truncated or otherwise malformed."""


class ByteRange(NamedTuple):
    """The range ``[start, end)`` of an open file, with the parser states at both boundaries once resolved."""

    file: pa.NativeFile
    start: int
    end: int
    first_state: int = 0
    last_state: int = 0

    def read(self, start: int, end: int) -> bytes:
        """Read the bytes between any two file offsets, stopping at EOF."""
        end = min(end, self.file.size())
        return self.file.read_at(end - start, start) if end > start else b""


def build_file_listing(
    spark: SparkSession, paths: Sequence[str], *metadata_columns: Column
) -> DataFrame:
    """List the ``uri``, ``length`` and metadata of non-empty files at or under ``paths``, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(list(map(storage.literal_path, paths)))
    return files.select(
        col("_metadata.file_path").alias("uri"), "length", *metadata_columns
    )


def _open_ranges(batch: pa.RecordBatch) -> Iterator[ByteRange]:
    for row in batch.to_pylist():
        fs, path = resolve_filesystem(unquote(row["uri"]))
        with fs.open_input_file(path) as file:
            yield ByteRange(
                file, *(row[name] for name in ByteRange._fields if name in row)
            )


def validate_files(
    files: DataFrame, validator: Callable[[ByteRange], bool]
) -> DataFrame:
    """Add an ``is_sound`` validity flag to the output of :func:`build_file_listing`.

    Executors read only the bytes that ``validator`` requests.
    """

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "is_sound", pa.array(map(validator, _open_ranges(batch)), pa.bool_())
            )

    ranges = files.selectExpr("*", "0L AS start", "length AS end")
    return ranges.mapInArrow(
        validate_batches, f"{ranges.schema.toDDL()}, is_sound boolean"
    ).drop("start", "end")


def require_valid_file(
    spark: SparkSession, path: str, validator: Callable[[ByteRange], bool], reason: str
) -> None:
    """Raise if a file is empty or fails validation, so a failed download is not mistaken for an empty dataset."""
    if (
        not validate_files(build_file_listing(spark, [path]), validator)
        .agg(bool_and("is_sound"))
        .first()[0]
    ):
        raise CorruptFileError(f"{path} is empty or {reason}")


def _resolve_range_states(
    ranges: pa.Table, follow: Callable[[Sequence[int], int], int]
) -> pa.Table:
    """Resolve start and end states by chaining one file's transitions (a few integers per range) in offset order."""
    ranges, states = ranges.sort_by("start"), [0]
    for transitions in ranges["endings"].to_pylist():
        states.append(follow(transitions, states[-1]) if transitions else 0)
    resolved = ranges.append_column("first_state", [states[:-1]]).append_column(
        "last_state", [states[1:]]
    )
    return resolved.drop_columns("endings")


def read_in_ranges(
    files: DataFrame,
    get_transitions: Callable[[ByteRange], Sequence[int]],
    parse: Callable[[ByteRange], Iterator[pa.RecordBatch]],
    schema: str,
    follow: Callable[[Sequence[int], int], int] = getitem,
) -> DataFrame:
    """Parse files from :func:`build_file_listing` by byte range, appending the file metadata to each row.

    States are numbered from 0, the initial state of every file. ``get_transitions`` returns a range's
    end state for each start state. If there are too many states to enumerate, it may return any integers
    from which ``follow`` computes the end state. ``parse`` must yield exactly the records that belong to
    its range, reading past the end to complete the last one.
    """
    spark = files.sparkSession
    metadata_schema = files.drop("uri", "length").schema
    total_bytes, max_file_size = (
        value or 0 for value in files.agg(F.sum("length"), F.max("length")).first()
    )
    default_size = min(
        max(
            total_bytes // spark.sparkContext.defaultParallelism + 1, _LEAST_RANGE_BYTES
        ),
        _MOST_RANGE_BYTES,
    )
    range_size = int(spark.conf.get(RANGE_BYTES_SETTING, str(default_size)))
    num_partitions = (
        min(
            total_bytes // range_size,
            max(total_bytes // default_size, spark.sparkContext.defaultParallelism - 1),
        )
        + 1
    )

    def add_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transitions = [
                get_transitions(part) if part.end < part.file.size() else None
                for part in _open_ranges(batch)
            ]
            yield batch.append_column(
                "endings", pa.array(transitions, pa.list_(pa.int64()))
            )

    def parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, part in enumerate(_open_ranges(batch)):
                for parsed in parse(part):
                    metadata_arrays = [
                        pa.repeat(batch[name][index], len(parsed))
                        for name in metadata_schema.names
                    ]
                    yield pa.record_batch(
                        parsed.columns + metadata_arrays,
                        parsed.schema.names + metadata_schema.names,
                    )

    ranges = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(range_size)))
    )
    ranges = ranges.withColumn("end", least(col("start") + range_size, "length"))
    resolved = ranges.filter(col("length") <= range_size).selectExpr(
        "*", "0L AS first_state", "0L AS last_state"
    )
    if max_file_size > range_size:
        unresolved = ranges.filter(col("length") > range_size).repartition(
            num_partitions
        )
        unresolved = unresolved.mapInArrow(
            add_transitions, f"{ranges.schema.toDDL()}, endings array<long>"
        )
        resolved = resolved.union(
            unresolved.groupBy("uri").applyInArrow(
                lambda group: _resolve_range_states(group, follow), resolved.schema
            )
        )
    return resolved.repartition(num_partitions).mapInArrow(
        parse_ranges, ", ".join(filter(None, [schema, metadata_schema.toDDL()]))
    )
