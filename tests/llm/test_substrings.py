"""Test substring deduplication against a brute-force index of all word windows. All texts are synthetic."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from fleetwatt.llm import queries, substrings, super_kmers
from fleetwatt.llm.substrings import add_document_keys, remove_repeated_passages
from tests.llm.samples import documents, make_edge_case_documents, prose, split_words
from tests.support import (
    assert_rows,
    get_sample_data_dir,
    connect_duckdb,
    get_max_partition_share,
    lose_shuffle_output,
    make_shuffle_session,
)


def reference_substring_removal(rows: list[tuple], width: int) -> list[tuple]:
    """Return the document ID, retained words and removed word positions for each row."""

    def sliding_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    ranked, min_ranks, results = (
        [(math.inf if n is None else n, n, split_words(text)) for n, text in rows],
        {},
        [],
    )
    for rank, _, words in ranked:
        min_ranks |= {
            window: min(rank, min_ranks.get(window, rank))
            for window in sliding_windows(words)
        }
    for rank, doc_id, words in ranked:
        removed = {
            n + offset
            for n, window in enumerate(sliding_windows(words))
            if min_ranks[window] < rank
            for offset in range(width)
        }
        results.append(
            (
                doc_id,
                [word for n, word in enumerate(words) if n not in removed],
                sorted(removed),
            )
        )
    return results


def collect_removal_results(df) -> list[tuple]:
    rows = df.collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed) for row in rows
    )
    return [
        (
            row.doc_id,
            split_words(row.text),
            [n for span in row.removed for n in range(*span)],
        )
        for row in rows
    ]


@pytest.mark.parametrize(
    ("width", "slice_runs"), [(50, 4096), (50, 3), (7, 40), (1, 500)]
)
def test_removal_matches_reference_regardless_of_slice_boundaries(
    spark, monkeypatch, width, slice_runs
):
    monkeypatch.setattr(substrings, "SLICE_RUNS", slice_runs)
    rng = random.Random(width)
    word_pool = prose(1, 600).split()

    def sample_passage() -> list[str]:
        start = rng.randrange(500)
        length = rng.choice([width - 1, width, width + 1, 3 * width])
        return rng.choice(
            [
                word_pool[start : start + length],
                rng.choices("ab", k=length),
                ["la"] * length,
            ]
        )

    texts = (
        rng.choice([" ", "\n", " \t"]).join(
            sample_passage() + prose(n + 2, 5).split() + sample_passage()
        )
        for n in range(150)
    )
    rows = [
        *zip(rng.sample(range(-50, 500), 150), texts, strict=True),
        *make_edge_case_documents(),
        *make_edge_case_documents(2000)[:9],
    ]
    rows += [
        (None, " ".join(word_pool)),
        (3000, " ".join(prose(-1, 30_000).split()[5:29_000])),
    ]
    assert_rows(
        collect_removal_results(
            remove_repeated_passages(documents(spark, rows), width)
        ),
        reference_substring_removal(rows, width),
    )


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(super_kmers, "_mix", lambda first, second: first * np.uint64(0))
    windows = super_kmers.Windows.of(
        pa.array(["a b c d", "x b c d e", "c d e a b c"]), 3
    )
    assert np.flatnonzero(windows.repeated(np.array([1, 2, 0]))).tolist() == [0, 3, 4]


def test_preserves_whitespace_and_recovers_from_executor_loss(spark):
    rows = [
        (1, "a b c d"),
        (2, " Title\n\na  b\tc end\n"),
        (3, " A b\n c "),
        (4, None),
        (5, "b c d"),
    ]
    result = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    for _ in range(2):
        assert_rows(
            result, [rows[0], (2, " Title\n\nend\n"), rows[2], (4, ""), (5, "")]
        )
        lose_shuffle_output(spark)
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_super_kmers_are_long_and_common_passage_does_not_skew_buckets(spark):
    session = make_shuffle_session(spark)
    rows = [
        (n, f"{prose(n + 1, 40)} {prose(0, 45 + n % 2 * 30)} {prose(n + 9000, 40)}")
        for n in range(3000)
    ]
    super_kmers_df = (
        substrings.build_super_kmers(add_document_keys(documents(session, rows)), 50)
        .filter("packed IS NOT NULL")
        .cache()
    )
    assert (
        super_kmers_df.groupBy("bucket").count().agg({"count": "max"}).first()[0] < 20
    )
    assert super_kmers_df.agg({"windows": "avg"}).first()[0] > 8
    assert get_max_partition_share(super_kmers_df) < 0.15
    super_kmers_df.unpersist()


def test_query_matches_reference_on_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = reference_substring_removal(
        connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall(),
        50,
    )
    assert any(removed for _, _, removed in expected)
    digests = [
        (
            doc_id,
            len(retained) + len(removed),
            len(removed),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, retained, removed in expected
    ]
    assert_rows(queries.passage_digests(spark, data_dir), digests)
