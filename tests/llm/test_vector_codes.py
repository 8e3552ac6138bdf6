"""Tests for cover-tree k-means (Lloyd's algorithm) against a brute-force reference. The vectors are random."""

import hashlib
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwatt.llm import queries, vectors
from fleetwatt.llm.batches import concatenated_ranges, lengths_to_offsets
from fleetwatt.llm.cover_tree import build_cover_tree
from fleetwatt.llm.vector_codes import train_codebooks
from tests.llm.samples import documents, make_invalid_vectors, write_embeddings
from tests.support import assert_rows, get_sample_data_dir, connect_duckdb


def reference_codes(rows: list[tuple]) -> list[tuple]:
    def find_nearest_centroid(
        subvector: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, c, strict=True)), n)
            for n, c in enumerate(codebook)
        )

    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    subvector_dim = len(rows[0][1]) // 8
    codebooks = []
    assignments = []
    for start in range(0, 8 * subvector_dim, subvector_dim):
        subvectors = [
            [math.floor(4096 * x) for x in row[1][start : start + subvector_dim]]
            for row in rows
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            cluster_ids = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            clusters = [
                [v for v, c in zip(subvectors, cluster_ids, strict=True) if c == n]
                for n in range(len(codebook))
            ]
            codebook = [
                [sum(xs) // len(xs) for xs in zip(*cluster, strict=True)] or codebook[n]
                for n, cluster in enumerate(clusters)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    encoded_rows, error_by_label = [], Counter()
    for (vec_id, _, label), matches in zip(
        rows, zip(*assignments, strict=True), strict=True
    ):
        encoded_rows.append(
            (
                vec_id,
                "".join(f"{n:02x}" for _, n in matches),
                sum(error for error, _ in matches),
                label,
            )
        )
        error_by_label[label] += encoded_rows[-1][2]
    return [(*row, error_by_label[label], digest) for *row, label in encoded_rows]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 9999),
    st.integers(1, 400),
    st.integers(1, 9),
    st.sampled_from([1, 3, 50, 10**7, 10**8]),
)
def test_tree_assignment_matches_brute_force_including_ties(
    seed, num_points, dim, spread
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-spread, spread + 1, (num_rows, dim))
        for num_rows in (num_points, 1 + seed % 16)
    )
    tree, order = build_cover_tree(points)
    runs = tree.assign(centroids)
    point_indices = order[concatenated_ranges(runs.starts, runs.sizes)]
    assert sorted(point_indices) == list(range(num_points))
    expected = (
        np.square(points[point_indices, None] - centroids).sum(axis=2).argmin(axis=1)
    )
    assert np.array_equal(np.repeat(runs.entries, runs.sizes), expected)


def test_assignment_is_exact_beyond_double_precision():
    points = 2**29 + np.arange(40)[:, None]
    tree, order = build_cover_tree(points)
    runs = tree.assign(points[[10, 13]])
    point_indices = order[concatenated_ranges(runs.starts, runs.sizes)]
    assert np.array_equal(np.repeat(runs.entries, runs.sizes), point_indices >= 12)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(1).integers(-999, 999, (1500, 3))
    tree, order = build_cover_tree(points)
    points, child_offsets = points[order], 1 + lengths_to_offsets(tree.child_counts)
    for node, (start, size, squared_radius) in enumerate(
        zip(tree.starts, tree.sizes, tree.squared_radii, strict=True)
    ):
        node_points, children = points[start : start + size], slice(
            child_offsets[node], child_offsets[node + 1]
        )
        assert (
            np.square(node_points - node_points[0]).sum(axis=1).max() == squared_radius
        )
        assert np.array_equal(tree.run_sums(start, size), node_points.sum(axis=0))
        if tree.child_counts[node]:
            assert (tree.starts[children][0], tree.sizes[children].sum()) == (
                start,
                size,
            )
            squared_separation = min(
                np.square(a - b).sum()
                for a, b in combinations(points[tree.starts[children]], 2)
            )
            assert tree.squared_radii[children].max() < min(
                squared_separation, squared_radius
            )


def test_clustered_points_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-4000, 4000, (16, 8))
    tree, _ = build_cover_tree(
        centroids[rng.integers(16, size=20_000)] + rng.integers(-99, 99, (20_000, 8))
    )
    assert len(tree.assign(np.vstack([centroids, centroids])).starts) < 200


def test_query_matches_brute_force_kmeans(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ENTRIES", 64 * 100)
    valid_rows = (
        connect_duckdb(get_sample_data_dir("sf0.001"))
        .sql("SELECT vec_id, embedding, label FROM embeddings")
        .fetchall()
    )
    valid_rows += [
        *sorted(valid_rows)[:3],
        (0, valid_rows[99][1], None),
        *[(None, valid_rows[7][1], None)] * 250,
    ]
    data_dir = write_embeddings(
        spark,
        tmp_path,
        valid_rows + [(-1, vector, 3) for vector in make_invalid_vectors(64)],
    )
    assert_rows(queries.embedding_codes(spark, data_dir), reference_codes(valid_rows))


def test_handles_fewer_vectors_than_centroids_and_empty_input(spark, tmp_path):
    two_rows = [(2, [0.25] * 8, 1), (1, [-0.5] * 8, None)]
    assert_rows(
        queries.embedding_codes(
            spark, write_embeddings(spark, tmp_path / "few", two_rows)
        ),
        reference_codes(two_rows),
    )
    for name, rows in {"empty": [], "null": [(1, None, 1)]}.items():
        assert (
            queries.embedding_codes(
                spark, write_embeddings(spark, tmp_path / name, rows)
            ).collect()
            == []
        )


def test_high_dimensional_vectors_with_uneven_subvectors_round_trip(spark):
    points = np.random.default_rng(3).uniform(-1, 1, (4, 3001)).tolist() * 2
    embeddings_df = documents(
        spark, [*enumerate(points), (9, None)], "vec_id long, embedding array<double>"
    )
    codebooks = train_codebooks(embeddings_df, entries=4, rounds=1)
    codes_df = embeddings_df.select(codebooks.encode()["code"].alias("code"))
    *decoded, null_result = (
        row[0] for row in codes_df.select(codebooks.decode()).collect()
    )
    assert (
        null_result is None and np.abs(np.subtract(decoded, points)).max() <= 0.5 / 4096
    )
    with pytest.raises(OverflowError):
        train_codebooks(embeddings_df, scale=1e9)
