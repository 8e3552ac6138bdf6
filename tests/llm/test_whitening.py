"""Tests for whitening against a dense eigendecomposition. The vectors are random."""

import math

import numpy as np
import pytest

from fleetwatt.llm import queries, vectors
from fleetwatt.llm.chebyshev import compute_leading_eigenpairs
from fleetwatt.llm.whitening import fit_whitening
from tests.llm.samples import documents, make_invalid_vectors, write_embeddings
from tests.support import get_sample_data_dir, connect_duckdb

SPECTRA = {
    "flat": np.linspace(1.1, 1, 64),
    "falling": 1 / np.arange(1, 501),
    "one giant": np.append(1e9, np.linspace(2, 1, 199)),
    "steep": 0.1 ** np.arange(100),
    "low rank": np.append([5, 4, 3], np.zeros(97)),
    "all equal": np.ones(80),
    "tied past the block": np.append(np.full(60, 2.0), np.linspace(1, 0, 140)),
    "nearly tied": np.append(1 + 1e-7 * np.arange(99, 0, -1), 0),
    "narrow": np.array([3.0, 2.0, 1.0]),
}


def make_covariance(spectrum: np.ndarray) -> np.ndarray:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    return eigenvectors * spectrum @ eigenvectors.T


@pytest.mark.parametrize("name", SPECTRA)
def test_computes_leading_eigenpairs_within_tolerance(name):
    spectrum, blocks = SPECTRA[name], []
    matrix = make_covariance(spectrum)
    num_pairs = min(len(spectrum), 8)
    pairs = compute_leading_eigenpairs(
        lambda block: blocks.append(block) or matrix @ block,
        len(matrix),
        num_pairs,
        1e-13,
    )
    assert np.allclose(
        pairs.values, spectrum[:num_pairs], rtol=0, atol=1e-12 * spectrum[0]
    )
    assert np.allclose(
        matrix @ pairs.vectors,
        pairs.vectors * pairs.values,
        rtol=0,
        atol=2e-13 * spectrum[0],
    )
    assert np.allclose(
        pairs.vectors.T @ pairs.vectors, np.eye(num_pairs), rtol=0, atol=1e-13
    )
    assert len(blocks) <= 70


def test_chebyshev_filter_converges_in_few_passes_with_small_block_on_flat_spectrum():
    matrix = make_covariance(SPECTRA["flat"])
    block_widths = []
    compute_leading_eigenpairs(
        lambda block: block_widths.append(block.shape[1]) or matrix @ block,
        64,
        8,
        1e-13,
    )
    assert len(block_widths) <= 35 and max(block_widths) == 24


def test_unreachable_tolerance_raises():
    with pytest.raises(ArithmeticError):
        compute_leading_eigenpairs(
            make_covariance(SPECTRA["flat"]).__matmul__, 64, 8, 1e-30
        )


def test_query_matches_dense_eigendecomposition(spark, tmp_path):
    valid_rows = (
        connect_duckdb(get_sample_data_dir("sf0.001"))
        .sql("SELECT vec_id, embedding, label FROM embeddings")
        .fetchall()
    )
    valid_rows = sorted(valid_rows + valid_rows[:40])
    data_dir = write_embeddings(
        spark,
        tmp_path,
        valid_rows + [(None, vector, None) for vector in make_invalid_vectors(64)],
    )
    result_df = queries.whitened_embeddings(spark, data_dir).orderBy(
        "vec_id", "component"
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    result_df = result_df.toPandas().sort_values(["component", "vec_id"])

    x = np.array(
        [[math.floor(1024 * value) + 100_000 for value in row[1]] for row in valid_rows]
    )
    n, centred = len(x), x - x.mean(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / n)
    )
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues)).T[:8]
    whitened = result_df.whitened.to_numpy().reshape(8, n)
    assert np.allclose(
        whitened * np.sign((whitened * expected).sum(axis=1, keepdims=True)),
        expected,
        0,
        1e-9,
    )
    assert np.allclose(
        result_df.explained, np.repeat(eigenvalues[:8] / eigenvalues.sum(), n), 1e-12, 0
    )
    assert (
        result_df.deviation.tolist()
        == np.square(n * x - x.sum(axis=0)).sum(axis=1).tolist() * 8
    )
    assert (set(result_df.n), set(result_df.component)) == ({n}, set(range(1, 9)))
    assert (
        result_df.identity_error.nunique() == 1
        and result_df.identity_error.max() < 1e-12
    )


def test_whitens_high_dimensional_vectors_across_blocks_and_drops_zero_variance_components(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "BLOCK_ENTRIES", 12_000)
    rng = np.random.default_rng(2)
    points = rng.standard_normal((30, 3)) @ rng.standard_normal((3, 5000)) + 1e3
    embeddings_df = documents(
        spark,
        [(None, point) for point in [*points.tolist(), None]],
        "vec_id long, v array<double>",
    )
    model = fit_whitening(embeddings_df, "v")
    assert np.allclose(
        model.variances, np.linalg.svdvals(points - points.mean(axis=0))[:3] ** 2 / 30
    )
    *whitened, null_result = (
        row[0] for row in embeddings_df.select(model.whiten("v")).collect()
    )
    assert null_result is None and np.allclose(
        np.cov(np.transpose(whitened), bias=True), np.eye(3)
    )


@pytest.mark.parametrize("step", [1, 1000, 0.5, 0.1])
def test_preserves_precision_with_large_mean_for_any_storage_dtype(spark, step):
    points = 100_000 + step * np.random.default_rng(4).integers(
        -99, 99, (1200, 3)
    ).astype(float)
    embeddings_df = spark.createDataFrame(
        [(point,) for point in points.tolist()], "embedding array<double>"
    )
    model = fit_whitening(embeddings_df.coalesce(1))
    assert np.allclose(model.sums, points.sum(axis=0), 1e-14, 0)
    assert np.allclose(
        model.variances, np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1], 1e-12, 0
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, 1)], [(1, [0.1, 0.7], 1)] * 3],
    ids=["empty", "null", "all equal"],
)
def test_tables_without_variance_have_no_components(spark, tmp_path, rows):
    assert (
        queries.whitened_embeddings(
            spark, write_embeddings(spark, tmp_path, rows)
        ).collect()
        == []
    )
