"""Product quantization to one byte per subvector, with codebooks trained by Lloyd's algorithm on cover trees.

Each partition builds one tree per vector block and subspace, once, and stores it in the shared folder.
In each iteration, a task traverses its trees with the current codebooks, computes subtree sums from
prefix sums, and emits one total per centroid. All arithmetic is on integers, so the result matches a
brute-force nearest-centroid search regardless of partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    concat,
    conv,
    from_json,
    get,
    lit,
    substring,
)

from fleetwatt.functions import ColumnLike, as_column
from fleetwatt.llm.batches import concatenated_ranges
from fleetwatt.llm.cover_tree import CoverTree, build_cover_tree
from fleetwatt.llm.vectors import (
    as_matrix,
    build_vector_blocks,
    infer_vector_width,
    sum_over_blocks,
    valid_vector_or_null,
)
from fleetwatt.session import scratch


def _split_subvectors(matrix: np.ndarray, scale: float, parts: int) -> np.ndarray:
    """Quantize vectors to integers and split them into an array indexed by (subspace, vector, dimension)."""
    quantized = np.floor(matrix * scale)
    if np.abs(quantized).max() >= 2**30 / np.sqrt(quantized.shape[1]):
        raise OverflowError(
            f"At scale {scale} the squared distances would not fit 64 bits. Choose a lower one."
        )
    padded = np.pad(
        quantized.astype(np.int64), [(0, 0), (0, -quantized.shape[1] % parts)]
    )
    return np.stack(np.split(padded, parts, axis=1))


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-1 - np.abs(values).max()))


def _compute_cluster_totals(
    block: Sequence[np.ndarray], codebooks: np.ndarray
) -> np.ndarray:
    """Return the sum of the assigned points, followed by their count, for each subspace and centroid."""
    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for tree_arrays, codebook, subspace_totals in zip(
        batched(block, len(CoverTree._fields)), codebooks, totals, strict=True
    ):
        tree = CoverTree(*(array.astype(np.int64) for array in tree_arrays))
        runs = tree.assign(codebook)
        for column, values in zip(
            subspace_totals.T,
            [*tree.run_sums(runs.starts, runs.sizes).T, runs.sizes],
            strict=True,
        ):
            np.add.at(column, runs.entries, values)
    return totals


def _find_nearest_centroids(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    tree, order = build_cover_tree(points)
    runs = tree.assign(codebook)
    assignments = np.empty(len(points), np.uint8)
    assignments[order[concatenated_ranges(runs.starts, runs.sizes)]] = np.repeat(
        runs.entries, runs.sizes
    )
    return assignments


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks for vectors of length ``width``, scaled by ``scale``.

    ``entries`` holds the integer centroids, indexed by (subspace, centroid, dimension).
    """

    entries: np.ndarray
    width: int
    scale: float

    def encode(self, vector: ColumnLike = "embedding") -> Column:
        """Encode a vector as a struct of ``code`` (one byte per subvector) and squared ``error`` in scaled units.

        Returns null for invalid vectors, using the same criteria as training.
        """

        @arrow_udf("code binary, error long")
        def encode(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), len(self.entries)), np.uint8)
            errors = np.zeros(len(vectors), np.int64)
            if (valid := vectors.is_valid().to_numpy(zero_copy_only=False)).any():
                subvectors = _split_subvectors(
                    as_matrix(vectors, self.width), self.scale, len(self.entries)
                )
                for subspace, (points, codebook) in enumerate(
                    zip(subvectors, self.entries, strict=True)
                ):
                    codes[valid, subspace] = _find_nearest_centroids(points, codebook)
                    errors[valid] += np.square(
                        points - codebook[codes[valid, subspace]]
                    ).sum(axis=1)
            fields = [pa.array(map(bytes, codes), pa.binary()), errors]
            return pa.StructArray.from_arrays(
                fields, ["code", "error"], mask=vectors.is_null()
            )

        return encode(valid_vector_or_null(as_column(vector), self.width))

    def decode(self, code: ColumnLike = "code") -> Column:
        """Reconstruct the approximate vector from its code. Returns null for a null code."""
        code, centroids = as_column(code), (self.entries + 0.5) / self.scale
        if not centroids.size:
            return lit(None).cast("array<double>")
        centroid_ids = (
            conv(F.hex(substring(code, subspace + 1, 1)), 16, 10).cast("int")
            for subspace in range(len(centroids))
        )
        codebooks = (
            from_json(lit(str(codebook)), "array<array<double>>")
            for codebook in centroids.tolist()
        )
        return F.slice(concat(*map(get, codebooks, centroid_ids)), 1, self.width)


def _run_lloyd_iteration(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    totals = sum_over_blocks(
        trees, lambda block: _compute_cluster_totals(block, codebooks), "long"
    ).reshape(*codebooks.shape[:2], -1)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def train_codebooks(
    df: DataFrame,
    vector: ColumnLike = "embedding",
    seed_order_by: ColumnLike = "vec_id",
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: float = 4096,
) -> Codebooks:
    """Train one codebook per subspace on all vectors, quantizing each component as ``floor(scale * x)``.

    Centroids are initialized from the first ``entries`` vectors ordered by ``seed_order_by``, with nulls
    last and ties broken by the vector. Fewer vectors yield fewer centroids, and an empty table yields none.
    Each iteration assigns every subvector to its nearest centroid (lowest index on ties) and updates
    each centroid to the floor of its cluster mean. Centroids of empty clusters are unchanged.

    Vectors are skipped if they are null or empty, contain a null or non-finite value, or differ from the
    most common length. Lengths not divisible by ``parts`` are zero-padded, and very long vectors only
    reduce the rows per block. Duplicate rows are counted individually, and other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            "A code has one byte per part, so a codebook needs 1 to 256 entries"
        )
    vector = as_column(vector)
    width, count = infer_vector_width(df, vector)
    if not count:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0, scale)
    valid_vectors = df.select(
        as_column(seed_order_by).alias("rank"),
        valid_vector_or_null(vector, width).alias("vector"),
    ).dropna(subset="vector")
    seeds = (
        valid_vectors.orderBy(asc_nulls_last("rank"), "vector").limit(entries).collect()
    )
    codebooks = _split_subvectors(
        np.array([seed.vector for seed in seeds]), scale, parts
    )

    def build_trees(matrix: np.ndarray) -> Iterator[np.ndarray]:
        return (
            _downcast_integers(array)
            for points in _split_subvectors(matrix, scale, parts)
            for array in build_cover_tree(points)[0]
        )

    with scratch(df.sparkSession) as checkpoint:
        trees = checkpoint(build_vector_blocks(df, vector, width, build_trees))
        for _ in range(rounds):
            codebooks = _run_lloyd_iteration(trees, codebooks)
    return Codebooks(codebooks, width, scale)
