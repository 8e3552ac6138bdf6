"""Tests for the min-cost flow solver (against exhaustive search) and the source mixing built on it."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col

from fleetwatt.llm import queries
from fleetwatt.llm.flow import solve_min_cost_flow
from fleetwatt.llm.mixing import plan_mix, allocate_budget
from tests.llm.samples import documents, make_edge_case_documents, prose, split_words
from tests.support import assert_rows, get_sample_data_dir, connect_duckdb

DOCUMENT_COLUMNS = "doc_id long, text string, source string"


@pytest.mark.parametrize("seed", range(6))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = [("a",), ("a", "b"), ("b", None)]
    quotas = {source: rng.randint(0, 11) for source in ("a", "b", None)}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(arc_flows) -> tuple:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), n_words in zip(arcs, arc_flows, strict=True):
            outflow[pattern] += n_words
            inflow[source] += n_words
        feasible = max(outflow.values()) <= 8 and all(
            inflow[source] <= quotas[source] for source in quotas
        )
        return (
            feasible,
            sum(arc_flows),
            -sum(n_words**2 for n_words in outflow.values()),
        )

    flows = solve_min_cost_flow(dict.fromkeys(patterns, 8), quotas, max_passes=1)
    assert score_flow([flows[p].get(source, 0) for p, source in arcs]) == max(
        map(score_flow, product(range(9), repeat=5))
    )


def test_excess_budget_is_redistributed_until_targets_are_within_limits():
    targets = allocate_budget(
        Fraction(120), {"a": 3, "b": 1, "c": 2}, {"a": 20, "b": 500, "c": 60, "d": 9}
    )
    assert targets == {"a": 20, "b": 40, "c": 60, "d": 0}


def test_multi_source_documents_are_assigned_to_minimise_repetition(spark):
    doc_tags = (
        [["web"]] * 60
        + [["web", "books"], ["books", "web", "web"]] * 10
        + [["books"]] * 10
        + [[], None]
    )
    docs = documents(
        spark,
        [(n, prose(n, 10), tags) for n, tags in enumerate(doc_tags)],
        "doc_id long, text string, tags array<string>",
    )
    plan = plan_mix(
        docs, {"web": 1, "books": 1}, col("tags"), budget=Fraction(600, 920)
    )
    assert plan.routed == {"web": 300, "books": 300}
    assignments = {row.doc_id: row.taken_for for row in plan.decisions().collect()}
    assert all(assignments[doc_id] == ["books"] for doc_id in range(60, 90))
    assert Counter(tuple(assignments[doc_id]) for doc_id in range(60)) == {
        ("web",): 30,
        (): 30,
    }
    assert assignments[90] == assignments[91] == []


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_mix_handles_edge_cases_and_respects_plan_and_seed(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("fleetwatt.llm.mixing._BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (*row, [None, "", "Z", "a"][n % 4])
        for n, row in enumerate(make_edge_case_documents()[:-1])
    ]
    rows += [
        rows[-1],
        (5, None, "hollow"),
        *((n, prose(n, 40 * (n % 9)), "hot") for n in range(300)),
    ]
    docs = documents(spark, rows, DOCUMENT_COLUMNS)
    plan = queries.plan_training_mix(docs)
    decisions = plan.decisions().collect()
    assert_rows(
        [(r.doc_id, r.size) for r in decisions],
        [(doc_id, len(split_words(text))) for doc_id, text, _ in rows],
    )
    assert_rows(queries.plan_training_mix(docs.repartition(7)).decisions(), decisions)

    mixed_df = plan.apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in decisions for _ in row.taken_for],
    )
    first_sample, second_sample = (
        plan_mix(docs, {"hot": 1}, budget=0.2, seed=seed).apply(docs).collect()
        for seed in (1, 2)
    )
    assert {row.source for row in first_sample} == {"hot"}
    assert {row.doc_id for row in first_sample} != {row.doc_id for row in second_sample}

    empty_df = documents(spark, [], DOCUMENT_COLUMNS)
    plan = queries.plan_training_mix(empty_df)
    assert plan.decisions().count() == plan.apply(empty_df).count() == 0


def test_query_meets_source_targets_on_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = (
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, source, text FROM documents")
        .fetchall()
    )
    docs_by_id = {row[0]: row[1:] for row in rows}
    sizes = Counter()
    for source, text in docs_by_id.values():
        sizes[source] += len(split_words(text))
    weights, capped = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))
    }, {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: words_per_weight * weights[source] for source in sizes
        } | capped
        if not (
            newly_capped := {
                source: 2 * size
                for source, size in sizes.items()
                if targets[source] > 2 * size
            }
        ):
            break
        capped |= newly_capped

    result = queries.source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(docs_by_id)
    for source, size in sizes.items():
        source_rows = [row for row in result if docs_by_id[row.doc_id][0] == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(targets[source]))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1
        )
