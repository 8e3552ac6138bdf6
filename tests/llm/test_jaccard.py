"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pytest

from fleetwatt.llm import meetings, queries
from fleetwatt.llm.bloom import filter_possible_matches
from fleetwatt.llm.components import connected_components
from fleetwatt.llm.crosschecks import SIMILARITY_GROUPS_SQL
from fleetwatt.llm.jaccard import JaccardJoin
from fleetwatt.llm.shingles import (
    SimilarityConfig,
    find_optimal_size_boundary,
    generate_signatures,
)
from fleetwatt.sources.tables import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_sample_data_dir,
    lose_shuffle_output,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingles(text: str | None, width: int) -> frozenset:
    words = [word.translate(ASCII_LOWERCASE_TABLE) for word in split_words(text)]
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate texts of varied length with borderline near-duplicates, a shared passage and one large cluster."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS * 2)
    for cluster_id, (size, num_variants) in enumerate(
        [(n, 5) for n in range(1, 45)] + [(80, 120), (300, 12), (2000, 3)]
    ):
        cluster = [prose(cluster_id, size).split()]
        for _ in range(num_variants):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + size // 60)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 1)] = rng.choice(
                    [[], ["X"], ["x"], [str(rng.random())]]
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += [f"{prose(900, 50)} {prose(1000 + n, n)}" for n in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(4, 85, None), (5, 80, 0), (5, 80, 30), (1, 50, 90)],
    ids=str,
)
def test_pairs_and_groups_match_brute_force_at_any_size_boundary(
    spark, monkeypatch, width, percent, boundary
):
    monkeypatch.setattr(meetings, "BLOCK_SETS", 16)
    texts = make_near_duplicate_texts(percent)
    sets = [build_shingles(text, width) for text in texts]
    overlapping = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in overlapping
    )
    edges = [
        (a, b, overlap / union)
        for a, b, overlap, union in sizes
        if 100 * overlap >= percent * union
    ]
    roots, degrees = list(range(len(sets))), [0] * len(sets)
    for a, b, _ in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1

    join = JaccardJoin(
        documents(spark, list(enumerate(texts))),
        SimilarityConfig(width, percent),
        boundary,
    )
    assert_rows(
        join.groups(),
        zip(range(len(sets)), map(len, sets), roots, degrees, strict=True),
    )
    assert_rows(
        join.pairs(),
        [
            edge
            for edge in edges
            if all(sets.index(sets[node]) == node for node in edge[:2])
        ],
    )
    assert_rows(
        join.components(), zip(range(len(sets)), map(len, sets), roots, strict=True)
    )


def test_connects_large_near_duplicate_cluster_with_bounded_replication(
    spark, monkeypatch, tmp_path
):
    def record_group_sizes(*args):
        members_df = meetings.meetings(*args)
        group_sizes.extend(
            row["count"]
            for row in members_df.groupBy("block", "shift").count().collect()
        )
        return members_df

    group_sizes, base_text = [], prose(1, 100)
    monkeypatch.setattr(meetings, "BLOCK_SETS", 32)
    monkeypatch.setattr("fleetwatt.llm.jaccard.meetings", record_group_sizes)
    documents(spark, [(n, f"{base_text} {n}") for n in range(3000)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        queries.similarity_groups(spark, str(tmp_path)),
        [(doc_id, 98, 0) for doc_id in range(3000)],
    )
    assert max(group_sizes) < 4 * 32
    assert sum(group_sizes) < 5 * 3000


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_similar_sets_share_enough_signatures_in_worst_case_order(percent):
    config = SimilarityConfig(1, percent)

    def build_signatures(
        size: int, overlap: int, boundary: int, unique_start: int
    ) -> dict:
        shingles = np.array(
            [*range(unique_start, unique_start + size - overlap), *range(overlap)],
            np.uint64,
        )
        prefix = shingles[: config.prefix_length(size, config.witnesses(size))]
        return {
            kind: rest
            for kind, *rest in generate_signatures(config, boundary, size, prefix)
        }

    def is_candidate_pair(left: list, right: list) -> bool:
        has_min_overlap = len(set(left[0]) & set(right[0])) >= max(left[1], right[1])
        return has_min_overlap and bool(
            set(left[0][: left[2]]) & set(right[0][: right[2]])
        )

    for large_size in range(1, 60):
        for small_size in range(config.least_overlap(large_size), large_size + 1):
            overlap = -(-percent * (small_size + large_size) // (100 + percent))
            for boundary in (0, small_size, large_size):
                left, right = build_signatures(
                    small_size, overlap, boundary, 1000
                ), build_signatures(large_size, overlap, boundary, 2000)
                assert any(
                    is_candidate_pair(left[kind], right[kind])
                    for kind in left.keys() & right.keys()
                )


def test_size_boundary_increases_with_posting_list_scan_cost():
    def compute_boundary(cost_per_list: float) -> int:
        costs = [
            (size, 1, cost_per_list * SimilarityConfig().prefix_length(size, 2))
            for size in range(1, 900)
        ]
        return find_optimal_size_boundary(SimilarityConfig(), costs)

    assert 0 < compute_boundary(1) < compute_boundary(4) < compute_boundary(30) < 899
    assert find_optimal_size_boundary(SimilarityConfig(), []) == 0


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_documents()
    base_text = prose(3, 200)
    near_duplicates = [
        (None, base_text),
        (8, base_text.upper()),
        (7, f"{base_text} more"),
        (1009, rows[9][1][:-40]),
    ]
    docs_df = documents(spark, [*rows, (None, None), *near_duplicates])
    join = JaccardJoin(docs_df)
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.dtypes == docs_df.dtypes
    ids_df = deduplicated_df.select("doc_id")
    for _ in range(2):
        assert_rows(
            ids_df,
            [(row[0],) for row in [*rows[:-1], (None, None), near_duplicates[2]]],
        )
        lose_shuffle_output(spark)
    linked_df = (
        join.groups().filter("n_links > 0").select("doc_id", "component_id", "n_links")
    )
    assert_rows(
        linked_df,
        [(None, 7, 2), (8, 7, 2), (7, 7, 2), *[(1009, 1009, 1), (1050, 1050, 1)] * 2],
    )


def test_connects_near_duplicates_larger_than_block_size(spark):
    text = prose(4, 40_000)
    join = JaccardJoin(documents(spark, [(n, f"{text} ending{n}") for n in range(12)]))
    assert_rows(
        join.components().select("doc_id", "component_id"), [(n, 0) for n in range(12)]
    )


def test_empty_table(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.groups().count() == join.pairs().count() == 0


def test_connected_components_of_long_chains(spark):
    nodes = random.Random(1).sample(range(60), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    components_df = connected_components(
        literal_table(spark, "a long, b long", [*edges, (99, 99)]), "a", "b"
    )
    assert_rows(
        components_df,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


@pytest.mark.parametrize(("words", "most"), [(1, 20_000), (1024, 2100)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    candidate_keys = {
        row.key
        for row in filter_possible_matches(
            df, df.filter("key IS NULL OR key < 2000"), "key", words
        ).collect()
    }
    assert candidate_keys >= {None, *range(1, 2000)}
    assert len(candidate_keys) <= most


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(
        queries.similarity_groups(spark, data_dir), SIMILARITY_GROUPS_SQL, data_dir
    )
