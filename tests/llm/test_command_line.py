"""Tests for the corpus operator CLI."""

from fleetwatt.llm.__main__ import main
from fleetwatt.llm.token_shards import TokenShards
from tests.support import assert_rows, get_sample_data_dir


def test_token_counts_match_index_and_shards(spark, tmp_path):
    source_args = ["--source-dir", get_sample_data_dir("sf0.001")]
    main(["token_trees", *source_args, "--output-dir", f"{tmp_path}/trees"])
    main(
        [
            "token_shard_index",
            *source_args,
            "--output-dir",
            f"{tmp_path}/index",
            "--files-dir",
            f"{tmp_path}/shards",
        ]
    )
    expected = (
        spark.read.parquet(f"{tmp_path}/trees")
        .selectExpr("doc_id", "n_tokens + 1")
        .collect()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/index").select("doc_id", "n_tokens"), expected
    )
    assert_rows(
        TokenShards(spark, f"{tmp_path}/shards")
        .documents()
        .selectExpr("doc_id", "size(ids)"),
        expected,
    )
