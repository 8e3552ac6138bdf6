"""PCA whitening of embeddings along their leading components, without materializing the covariance matrix.

Each step of the eigensolver in ``chebyshev`` is one distributed pass in which every task centres its
vectors X and returns the small product ``X.T @ (X @ Q)``. A pass therefore costs width * block size per
vector, and only matrices of that size are sent over the network. The vectors are stored once as blocks
in the shared folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fleetwatt.functions import ColumnLike, as_column
from fleetwatt.llm.batches import lengths_to_offsets
from fleetwatt.llm.chebyshev import compute_leading_eigenpairs
from fleetwatt.llm.vectors import (
    as_matrix,
    build_vector_blocks,
    infer_vector_width,
    sum_over_blocks,
    valid_vector_or_null,
)
from fleetwatt.session import scratch

# Centre this many vectors at a time so they are still in the CPU cache when multiplied.
_SLICE_ROWS = 512


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors with per-dimension ``sums``.

    ``components`` holds unit-norm columns in descending order of ``variances``, each signed so that its
    largest-magnitude entry is positive. ``residual`` is the certified error of the eigenpairs relative
    to the largest variance. ``identity_error`` is the maximum absolute difference between the measured
    covariance of the whitened vectors and the identity matrix.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, vector: ColumnLike = "embedding") -> Column:
        """Project a vector onto the components, scaled to unit variance. Null for vectors that fitting would skip."""
        mean = self.sums / max(self.count, 1)
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            coordinates = (as_matrix(vectors, len(mean)) - mean) @ projection
            offsets = lengths_to_offsets(
                vectors.is_valid().to_numpy(zero_copy_only=False) * projection.shape[1]
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), coordinates.ravel(), mask=vectors.is_null()
            )

        return project(valid_vector_or_null(as_column(vector), len(mean)))


def _encode_frame_of_reference(matrix: np.ndarray) -> list[np.ndarray]:
    """Encode a matrix losslessly as offsets and a base, using the narrowest dtype since every pass reads them."""
    column_min = matrix.min(axis=0)
    zero_base = np.zeros(matrix.shape[1])
    with np.errstate(over="ignore", invalid="ignore"):
        for dtype, base in ((np.uint16, column_min), (np.float32, zero_base)):
            offsets = (matrix - base).astype(dtype)
            if np.array_equal(offsets + base, matrix):
                return [offsets, base]
    return [matrix, zero_base]


def _sum_over_centred_blocks(
    blocks: DataFrame, mean: np.ndarray, map_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Subtract ``mean`` from the vectors and sum ``map_fn`` over all slices, in one pass."""

    def sum_slices(block: Sequence[np.ndarray]) -> np.ndarray:
        offsets, mean_offset = block[0], mean - block[1]
        return sum(
            map_fn(offsets[start : start + _SLICE_ROWS] - mean_offset)
            for start in range(0, len(offsets), _SLICE_ROWS)
        )

    return sum_over_blocks(blocks, sum_slices, "double")


def _identity_error(
    blocks: DataFrame, count: int, mean: np.ndarray, projection: np.ndarray
) -> float:
    def compute_moments(centred: np.ndarray) -> np.ndarray:
        whitened = centred @ projection
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])

    num_components = projection.shape[1]
    *second_moments, whitened_mean = (
        _sum_over_centred_blocks(blocks, mean, compute_moments).reshape(
            num_components + 1, num_components
        )
        / count
    )
    return float(
        np.abs(
            second_moments
            - np.outer(whitened_mean, whitened_mean)
            - np.eye(num_components)
        ).max()
    )


def fit_whitening(
    df: DataFrame,
    vector: ColumnLike = "embedding",
    components: int = 8,
    tolerance: float = 1e-13,
) -> Whitening:
    """Fit up to ``components`` leading eigenvectors of the population covariance (divisor n) of all vectors.

    Vectors are skipped if they are null or empty, contain a null or non-finite value, or differ from the
    most common length. Duplicate rows are counted individually, and other columns are ignored. Repeated
    eigenvalues get an arbitrary orthonormal basis of their eigenspace. Zero-variance directions cannot
    be whitened and are dropped, so an empty table, a single row or all-identical rows yield no
    components. Memory use is linear in the vector length, not quadratic.
    """
    vector = as_column(vector)
    width, count = infer_vector_width(df, vector)
    if not count:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    with scratch(df.sparkSession) as checkpoint:
        blocks = checkpoint(
            build_vector_blocks(df, vector, width, _encode_frame_of_reference)
        )
        sums = _sum_over_centred_blocks(
            blocks, np.zeros(width), lambda vectors: vectors.sum(axis=0)
        )
        mean = sums / count
        trace = (
            _sum_over_centred_blocks(
                blocks, mean, lambda centred: np.square(centred).sum(axis=0)
            ).sum()
            / count
        )
        # Centring identical vectors leaves only the rounding error of the mean, so treat that as zero variance.
        if trace <= np.square(tolerance * mean).sum():
            return Whitening(count, sums, np.zeros((width, 0)), np.zeros(0))

        def apply_covariance(basis: np.ndarray) -> np.ndarray:
            product = _sum_over_centred_blocks(
                blocks, mean, lambda centred: centred.T @ (centred @ basis)
            )
            return product.reshape(basis.shape) / count

        eigenpairs = compute_leading_eigenpairs(
            apply_covariance, width, min(components, width), tolerance
        )
        eigenpairs = eigenpairs.leading(
            np.count_nonzero(eigenpairs.values > 10 * tolerance * eigenpairs.values[0])
        )
        principal_axes = eigenpairs.vectors * np.sign(
            eigenpairs.vectors.max(axis=0) + eigenpairs.vectors.min(axis=0) + 1e-9
        )
        residual = float(eigenpairs.residuals().max() / eigenpairs.values[0])
        identity_error = _identity_error(
            blocks, count, mean, principal_axes / np.sqrt(eigenpairs.values)
        )
    return Whitening(
        count,
        sums,
        principal_axes,
        eigenpairs.values,
        float(trace),
        residual,
        identity_error,
    )
