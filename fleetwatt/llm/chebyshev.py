"""Matrix-free Chebyshev-filtered subspace iteration for a covariance's leading eigenpairs (Zhou and Saad, 2007).

A block of trial vectors, wider than the number of requested pairs, is filtered by a Chebyshev polynomial of
the covariance that stays within [-1, 1] on the unwanted eigenvalues and grows steeply above them. QR
re-orthonormalises the block, and Rayleigh-Ritz extracts the best pairs in its span along with their residuals.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Multiplies the covariance by a block of column vectors. Each call is one pass over the data.
MatrixProduct = Callable[[np.ndarray], np.ndarray]

_GUARD_VECTORS = 16
_FILTER_DEGREE = 8
_MAX_ITERATIONS = 100

# Amplifying one direction by this factor relative to the others would lose the others to rounding error.
_MAX_GROWTH = 1e10


class RitzPairs(NamedTuple):
    """Descending ``values``, their orthonormal column ``vectors``, and those vectors' ``images`` under the covariance."""

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray

    def residuals(self) -> np.ndarray:
        """Return each pair's residual norm: the smallest perturbation of the covariance that makes the pair exact."""
        return np.linalg.norm(self.images - self.vectors * self.values, axis=0)

    def leading(self, count: int) -> "RitzPairs":
        return RitzPairs(*(array[..., :count] for array in self))


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> RitzPairs:
    projected = basis.T @ images
    values, rotation = np.linalg.eigh(-(projected + projected.T) / 2)
    return RitzPairs(-values, basis @ rotation, images @ rotation)


def _expand_subspace(matmul: MatrixProduct, pairs: RitzPairs) -> RitzPairs:
    """Extend the subspace to span the images, at most doubling its dimension, and return its Ritz pairs."""
    new_vectors = np.linalg.qr(np.hstack([pairs.vectors, pairs.images])).Q[
        :, len(pairs.values) :
    ]
    if not new_vectors.size:
        return pairs
    return _rayleigh_ritz(
        np.hstack([pairs.vectors, new_vectors]),
        np.hstack([pairs.images, matmul(new_vectors)]),
    )


def _apply_chebyshev_filter(
    matmul: MatrixProduct, pairs: RitzPairs, num_locked: int, lower: float
) -> tuple[np.ndarray, int]:
    """Damp eigenvalues between ``lower`` and the smallest Ritz value. Return the block and the polynomial degree.

    The first ``num_locked`` vectors have converged. They are left unchanged and projected out of the
    others at every step.
    """
    locked = pairs.vectors[:, :num_locked]
    upper = pairs.values[-1]
    centre = (upper + lower) / 2
    radius = max((upper - lower) / 2, np.finfo(float).eps * pairs.values[0])
    growth_rate = math.acosh(max((pairs.values[num_locked] - centre) / radius, 1.5))
    degree = min(max(int(math.log(_MAX_GROWTH) / growth_rate), 1), _FILTER_DEGREE)

    def shift_and_deflate(block: np.ndarray, images: np.ndarray) -> np.ndarray:
        shifted = (images - centre * block) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous = pairs.vectors[:, num_locked:]
    current = shift_and_deflate(previous, pairs.images[:, num_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
        )
    return np.hstack([locked, current]), degree


def compute_leading_eigenpairs(
    matmul: MatrixProduct, dim: int, num_pairs: int, tolerance: float
) -> RitzPairs:
    """Return the top ``num_pairs`` eigenpairs, with residuals at most ``tolerance`` times the largest eigenvalue.

    The lower bound of the spectrum is estimated from the smallest Ritz pair, which matters when eigenvalues
    are clustered far from 0. If a full-degree filter makes little progress, an eigenvalue cluster extends
    past the block, so the subspace is expanded. A tolerance below rounding error raises ``ArithmeticError``.
    """
    block_size = min(num_pairs + max(num_pairs, _GUARD_VECTORS), dim)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((dim, block_size))).Q
    pairs = _expand_subspace(matmul, _rayleigh_ritz(basis, matmul(basis)))
    lower = math.inf
    max_residual = math.inf
    degree = 0
    for _ in range(_MAX_ITERATIONS):
        residuals = pairs.residuals()
        unconverged = np.flatnonzero(
            residuals[:num_pairs] > tolerance * pairs.values[0]
        )
        if not len(unconverged):
            return pairs.leading(num_pairs)
        lower = max(min(lower, pairs.values[-1] - residuals[-1]), 0.0)
        prev_max_residual = max_residual
        max_residual = residuals[:num_pairs].max()
        if degree == _FILTER_DEGREE and max_residual > prev_max_residual / 4:
            pairs = _expand_subspace(matmul, pairs)
            block_size, degree = len(pairs.values), 0
        else:
            block, degree = _apply_chebyshev_filter(
                matmul, pairs.leading(block_size), unconverged[0], lower
            )
            basis = np.linalg.qr(block).Q
            pairs = _rayleigh_ritz(basis, matmul(basis))
    raise ArithmeticError(
        f"Residuals stay at {max_residual / pairs.values[0]:.1e} of the largest eigenvalue"
    )
