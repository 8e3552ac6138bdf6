"""Block storage for vectors, built once and reused by multi-pass algorithms."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    desc,
    greatest,
    lit,
    size,
    when,
)

# Approximate number of elements per block, regardless of vector length.
BLOCK_ENTRIES = 1 << 21


def valid_vector_or_null(vector: Column, width: int | None = None) -> Column:
    """Cast a vector to doubles. Null if it is empty, not of length ``width``, or has a null or non-finite value."""
    vector = vector.cast("array<double>")
    # array_contains returns null instead of false if the array has a null, so this rejects nulls too.
    is_complete = ~array_contains(vector, float("nan"))
    is_finite = greatest(array_max(vector), -array_min(vector)) < float("inf")
    return when(
        is_complete
        & is_finite
        & (lit(True) if width is None else size(vector) == width),
        vector,
    )


def infer_vector_width(df: DataFrame, vector: Column) -> tuple[int, int]:
    """Return the most common length of valid vectors (longest on ties) and its count, or (0, 0) if there are none."""
    width_counts = (
        df.groupBy(array_size(valid_vector_or_null(vector)).alias("width"))
        .count()
        .filter("width > 0")
    )
    return tuple(width_counts.orderBy(desc("count"), desc("width")).first() or (0, 0))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array to a matrix with one row per non-null vector."""
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, width)
    )


def _rebatch_vectors(
    batches: Iterable[pa.RecordBatch], width: int, entries: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), rows_per_block := max(entries // width, 1)):
            buffer.append(
                as_matrix(batch["vector"].slice(start, rows_per_block), width)
            )
            if sum(matrix.size for matrix in buffer) + width > entries:
                yield np.concatenate(buffer)
                buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def _deserialize_arrays(data: bytes) -> Iterator[np.ndarray]:
    stream = io.BytesIO(data)
    while stream.tell() < len(data):
        yield np.load(stream)


def build_vector_blocks(
    df: DataFrame,
    vector: Column,
    width: int,
    transform_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> DataFrame:
    """Batch each partition's valid vectors into matrices and serialize each ``transform_fn`` result as one row."""
    entries = BLOCK_ENTRIES

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in _rebatch_vectors(batches, width, entries):
            yield pa.record_batch({"block": [_serialize_arrays(transform_fn(matrix))]})

    return (
        df.select(valid_vector_or_null(vector, width).alias("vector"))
        .dropna()
        .mapInArrow(serialize_blocks, "block binary")
    )


def sum_over_blocks(
    blocks: DataFrame, map_fn: Callable[[Sequence[np.ndarray]], np.ndarray], kind: str
) -> np.ndarray:
    """Sum ``map_fn`` over all blocks in one pass, returning a flat array. ``kind`` is ``double`` or ``long``.

    Each task emits one partial sum, and these are aggregated element-wise in a shuffle, so the driver
    collects a single array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            map_fn(list(_deserialize_arrays(block.as_py())))
            for batch in batches
            for block in batch["block"]
        )
        if np.ndim(partial_sum):
            yield pa.record_batch(
                {"place": np.arange(partial_sum.size), "value": partial_sum.ravel()}
            )

    sums = (
        blocks.mapInArrow(sum_partition, f"place long, value {kind}")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("place")["value"].to_numpy()
