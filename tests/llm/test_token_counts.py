"""Test that incrementally updated token counts match a full re-encoding of the edited texts."""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from fleetwatt.llm import queries
from fleetwatt.llm.encoding import tokenizer_path
from fleetwatt.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    count_tokens,
    join_edit_log,
)
from fleetwatt.session import materialize
from fleetwatt.sources.tables import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    reference_token_ids,
    prose,
)
from tests.support import assert_rows, get_sample_data_dir, connect_duckdb

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"
EDIT_LOG_COLUMNS = "doc_id long, start long, length long, replacement string"
INSERTIONS = [
    "",
    "",
    " ",
    "\n\n",
    "s",
    "'",
    ".",
    "\u0301",
    "\u00a0",
    " two words ",
    "漢字",
    prose(5, 300),
]


def make_edit(start, length, replacement) -> dict:
    return {"start": start, "length": length, "replacement": replacement}


def test_counts_tokens_in_edge_case_rows(spark):
    rows = make_edge_case_documents()
    expected_counts = map(
        len, reference_token_ids(WORD_LEVEL_TOKENIZER, [text for _, text in rows])
    )
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(WORD_LEVEL_TOKENIZER)
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(row[0], n) for row, n in zip(rows, expected_counts, strict=True)],
    )
    assert (
        count_tokens(documents(spark, []), tokenizer_path(WORD_LEVEL_TOKENIZER)).count()
        == 0
    )


@pytest.mark.parametrize("name", [WORD_LEVEL_TOKENIZER, "byte_bpe_50k.json"])
def test_stored_trees_remain_correct_after_repeated_edits(spark, name):
    rng, path = random.Random(1), tokenizer_path(name)
    texts = [text or "" for text in EDGE_CASE_TEXTS * 4] + [
        prose(seed, seed) for seed in range(150)
    ]
    trees_df = materialize(count_tokens(documents(spark, list(enumerate(texts))), path))
    for _ in range(4):
        edit_log = []
        for doc_id, text in enumerate(texts):
            starts = {rng.randint(0, len(text)) for _ in range(rng.randint(0, 8))}
            end = len(text)
            for start in sorted(starts, reverse=True):
                length = min(rng.choice([0, 1, 2, 9, 900]), end - start)
                replacement = rng.choice(INSERTIONS)
                edit_log.append((doc_id, start, length, replacement))
                texts[doc_id], end = (
                    texts[doc_id][:start]
                    + replacement
                    + texts[doc_id][start + length :],
                    start,
                )
        trees_df = materialize(
            apply_edits(
                join_edit_log(
                    trees_df, literal_table(spark, EDIT_LOG_COLUMNS, edit_log)
                ),
                path,
            )
        )
        expected = zip(
            range(len(texts)),
            texts,
            map(len, reference_token_ids(name, texts)),
            strict=True,
        )
        assert_rows(trees_df.select("doc_id", "text", "n_tokens"), expected)


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    text = prose(1, 50_000)
    docs = documents(
        spark,
        [(1, text, [make_edit(100_000, 3, " new ")])],
        f"doc_id long, text string, edits {EDITS_TYPE}",
    )
    edited = apply_edits(docs, tokenizer_path(WORD_LEVEL_TOKENIZER), trees=None).first()
    assert [edited.n_tokens_before, edited.n_tokens] == list(
        map(len, reference_token_ids(WORD_LEVEL_TOKENIZER, [text, edited.text]))
    )
    assert 0 < edited.reencoded_chars < 250


def test_handles_null_overlapping_and_out_of_range_edits(spark):
    cases = [
        ("abcdef", None, "abcdef"),
        (
            "abcdef",
            [
                None,
                make_edit(None, 1, "x"),
                make_edit(1, None, "y"),
                make_edit(4, 1, None),
            ],
            "aybcdf",
        ),
        (
            "abcdef",
            [make_edit(2, 3, "Y"), make_edit(1, 2, "X"), make_edit(1, 2, "X")],
            "aXYf",
        ),
        (
            "abcdef",
            [make_edit(-2, 3, "<"), make_edit(99, 5, ">"), make_edit(3, -4, "|")],
            "<bc|def>",
        ),
        ("abc def", [make_edit(0, 99, "")], ""),
        (None, [make_edit(0, 0, "b"), make_edit(0, 0, "a")], "ab"),
    ]
    docs = documents(
        spark,
        [(None, *case[:2]) for case in cases],
        f"doc_id long, text string, edits {EDITS_TYPE}",
    )
    expected_texts = [case[2] for case in cases]
    edited_df = apply_edits(docs, tokenizer_path(WORD_LEVEL_TOKENIZER), trees=None)
    assert_rows(
        edited_df.select("text", "n_tokens"),
        zip(
            expected_texts,
            map(len, reference_token_ids(WORD_LEVEL_TOKENIZER, expected_texts)),
            strict=True,
        ),
    )


def test_rejects_stale_token_tree(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "some text")]), tokenizer_path(WORD_LEVEL_TOKENIZER)
    )
    stale_df = counts_df.withColumns({"text": lit("other"), "edits": lit(None)})
    with pytest.raises(PythonException, match="changed after"):
        apply_edits(stale_df, tokenizer_path(WORD_LEVEL_TOKENIZER)).collect()


def test_queries_apply_edits_to_previously_stored_trees(spark, tmp_path):
    texts = dict(
        connect_duckdb(get_sample_data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    edit_log = [
        (doc_id, len(text) // 2, 4, "a new bit")
        for doc_id, text in texts.items()
        if doc_id % 3
    ]
    edited_texts = texts | {
        doc_id: texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
        for doc_id, start, length, replacement in edit_log
    }
    counts_before, counts_after = (
        list(
            map(len, reference_token_ids(WORD_LEVEL_TOKENIZER, list(version.values())))
        )
        for version in (texts, edited_texts)
    )
    queries.token_trees(spark, get_sample_data_dir("sf0.001")).write.parquet(
        f"{tmp_path}/token_trees.parquet"
    )
    literal_table(spark, EDIT_LOG_COLUMNS, edit_log).write.parquet(
        f"{tmp_path}/edits.parquet"
    )

    result = queries.edited_token_trees(spark, str(tmp_path))
    assert_rows(
        result.select("doc_id", "text", "n_tokens"),
        zip(edited_texts, edited_texts.values(), counts_after, strict=True),
    )
    trees_df = join_edit_log(
        spark.read.parquet(f"{tmp_path}/token_trees.parquet"),
        literal_table(spark, EDIT_LOG_COLUMNS, edit_log),
    )
    counts = queries.count_tokens_after_edits(trees_df).collect()
    assert_rows(
        [row[:3] for row in counts],
        zip(texts, counts_before, counts_after, strict=True),
    )
    assert sum(row.reencoded_chars for row in counts) < 0.1 * sum(
        map(len, texts.values())
    )
