"""Tests for the corpus pipeline, using documents crafted to trigger each stage."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from fleetwatt.llm.queries import TOKENIZER
from fleetwatt.session import materialize
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    reference_token_ids,
    prose,
    split_words,
)
from tests.support import assert_rows

COLUMNS = "doc_id long, text string, source string"
BENCHMARK_ITEM = prose(777, 30)


def write_tables(spark, data_dir, rows):
    documents(spark, rows, COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [
        (n, prose(n + 10, 100), ["a", "b", "b", "b", None][n % 5]) for n in range(100)
    ]
    rows += [(*row, "b") for row in make_edge_case_documents() if row[0] != 1009]
    rows += [
        (200, prose(200, 99).replace(" ", " | "), "a"),
        (201, f"{prose(15, 100)} more", "c"),
    ]
    rows += [(202, f"{prose(202, 80)} {BENCHMARK_ITEM}", "a")]
    docs = source_df = write_tables(spark, tmp_path, rows)
    id_counts = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == source_df.dtypes
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert id_counts[0] - id_counts[1] == Counter([200, None, *range(1000, 1009)])
    assert id_counts[1] - id_counts[2] == Counter([201, 1050])
    assert id_counts[2] - id_counts[3] == Counter([202])
    assert {id_counts[4][n] for n in range(100) if n % 5 in (0, 4)} == {2}
    words_in, words_out = (
        sum(len(split_words(row.text)) for row in df.collect())
        for df in (previous_docs, docs)
    )
    assert abs(words_out - 1.5 * words_in) <= 50

    index = (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    assert Counter(row.doc_id for row in index) == id_counts[4]
    assert [row.start for row in index] == [
        0,
        *accumulate(row.n_tokens for row in index),
    ][:-1]


@pytest.mark.parametrize(
    "name", ["quality_rules", "near_duplicates", "decontamination", "source_mixing"]
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name):
    rows = [
        (doc_id, text, "long" if doc_id == 1009 else None)
        for doc_id, text in make_edge_case_documents()
    ]
    rows += [(n, prose(n, 1000), "large") for n in range(300)] * (
        name == "source_mixing"
    )
    docs = write_tables(spark, tmp_path, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    edge_case_rows = [row for row in docs.collect() if row.source != "large"]
    expected = {
        "quality_rules": [
            row for row in edge_case_rows if len(split_words(row.text)) >= 50
        ],
        "near_duplicates": set(edge_case_rows),
        "decontamination": edge_case_rows,
        "source_mixing": edge_case_rows * 2,
    }
    assert result.dtypes == docs.dtypes
    assert_rows(result.filter("source IS DISTINCT FROM 'large'"), expected[name])


def test_writer_keeps_all_edge_case_rows_and_full_run_keeps_long_texts(spark, tmp_path):
    rows = [(*row, "a") for row in make_edge_case_documents()]
    token_counts = [
        len(ids) + 1 for ids in reference_token_ids(TOKENIZER, [row[1] for row in rows])
    ]
    index_df = corpus_pipeline.write_token_ids(
        spark, write_tables(spark, tmp_path, rows), str(tmp_path)
    )
    assert_rows(
        index_df.select("doc_id", "n_tokens"),
        [(row[0], n) for row, n in zip(rows, token_counts, strict=True)],
    )
    assert index_df.orderBy("start").first().doc_id is None

    written = {
        (row.doc_id, row.n_tokens)
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert written == {
        (row[0], n)
        for row, n in zip(rows, token_counts, strict=True)
        if len(split_words(row[1])) >= 50
    }


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
