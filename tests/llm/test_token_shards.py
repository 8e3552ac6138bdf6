"""Tests for piecewise encoding, the wavelet matrix and token shard files."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from fleetwatt.llm import encoding, queries
from fleetwatt.llm.encoding import PieceEncoder, broadcast_encoder, tokenizer_path
from fleetwatt.llm.ranges import sort_by_id
from fleetwatt.llm.token_shards import Shard, TokenShards, write_token_shards
from fleetwatt.llm.wavelet import WaveletMatrix, build_planes
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    reference_token_ids,
    prose,
)
from tests.support import (
    assert_rows,
    get_sample_data_dir,
    connect_duckdb,
    get_max_partition_share,
    lose_shuffle_output,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ.,'s1 \t\n\r\x01\x1c\x85\u00a0\u2003\u3000é\u0301Σ漢🙂|À",
    "<|endoftext|>",
    "  ",
]


def load_encoder(name: str) -> PieceEncoder:
    return PieceEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_PIECES", 50)
    encoder = load_encoder(name)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[offsets[n] : offsets[n + 1]].tolist() for n in range(len(texts))
        ] == expected

    assert_encodings_match()


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "merging.json")
    )
    with pytest.raises(ValueError, match="does not split"):
        broadcast_encoder(spark, tmp_path / "merging.json")


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, 1), (511, 2), (512, 300), (65_536, 3), (99_000, 200_000)],
)
def test_wavelet_matrix_matches_raw_sequence(length, alphabet):
    ids = np.random.default_rng(length).integers(alphabet, size=length)
    matrix = WaveletMatrix(*build_planes(ids), length)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_tokens = np.array([*ids[:20], 0, -1, alphabet, 1 << 40])
    start = length // 3
    end = length - length // 4
    assert matrix.count(query_tokens, start, end).tolist() == [
        (ids[start:end] == token).sum() for token in query_tokens
    ]
    for token in query_tokens.tolist():
        assert (
            matrix.positions_of(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Shard edge-case rows under a path with special characters; return the rows, shards and documents read back."""
    rows = [
        *make_edge_case_documents(),
        *((doc_id, prose(doc_id % 9, 40)) for doc_id in range(60, 0, -1)),
    ]
    output_dir = tmp_path_factory.mktemp("tokens") / "a b%20[c]"
    shards = write_token_shards(
        documents(spark, rows),
        output_dir,
        tokenizer_path(queries.TOKENIZER),
        1,
        shard_tokens=700,
    )
    return rows, shards, sorted(shards.documents().collect(), key=lambda row: row.start)


def test_shards_round_trip_all_rows_in_id_order(corpus):
    rows, shards, stored = corpus
    expected_ids = reference_token_ids(queries.TOKENIZER, [text for _, text in rows])
    assert_rows(
        [(r.doc_id, r.ids) for r in stored],
        [
            (row[0], [*token_ids, 1])
            for row, token_ids in zip(rows, expected_ids, strict=True)
        ],
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    assert shards.manifest().count() > 5


def test_shards_support_range_reads_token_counts_and_phrase_search(corpus):
    _, shards, stored = corpus
    tokens = [
        (row.start + n, row.doc_id, n, token)
        for row in stored
        for n, token in enumerate(row.ids)
    ]
    assert_rows(shards.tokens_between(650, 2100), tokens[650:2100])
    phrase = stored[10].ids[5:8]
    counts = Counter(token for *_, token in tokens)
    assert_rows(
        shards.count([1, 60_000, *phrase]),
        [(token, counts[token]) for token in {1, 60_000, *phrase}],
    )
    matches = [
        (r.start + n, r.doc_id, n)
        for r in stored
        for n in range(r.n_tokens)
        if r.ids[n : n + 3] == phrase
    ]
    assert len(matches) > 1
    assert_rows(shards.find(phrase), matches)
    assert shards.find([1, stored[10].ids[0]]).count() == 0


def test_reads_only_committed_and_uncorrupted_shards(spark, corpus, tmp_path):
    _, shards, stored = corpus
    shard_bytes = max(
        Path(shards.folder).glob("*.wm"), key=lambda path: path.stat().st_size
    ).read_bytes()
    Path(shards.folder, "shard-left-by-a-lost-task.wm").write_bytes(shard_bytes)
    reloaded_df = shards.documents()
    reloaded_df.collect()
    lose_shuffle_output(spark)
    assert_rows(reloaded_df, stored)
    with pytest.raises(zstandard.ZstdError):
        Shard(shard_bytes[:-9] + bytes([shard_bytes[-9] ^ 1]) + shard_bytes[-8:])
    with pytest.raises(FileNotFoundError, match="manifest"):
        TokenShards(spark, tmp_path).manifest()


@pytest.mark.parametrize("hot", ["NULL", "77", "9223372036854775807"])
def test_skewed_id_is_split_across_partitions(spark, hot):
    skewed_df = spark.range(8000).selectExpr(
        f"IF(id % 2 = 0, {hot}, id) AS doc_id", "xxhash64(id) AS tie"
    )
    sorted_df = sort_by_id(skewed_df, "doc_id", col("tie"), 16)
    assert sorted_df.collect() == skewed_df.orderBy("doc_id", "tie").collect()
    assert get_max_partition_share(sorted_df) < 0.15


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        queries.write_and_index_tokens(
            documents(spark, []), tmp_path / "tokens"
        ).count()
        == 0
    )


def test_query_matches_reference_on_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.001")
    doc_ids, texts = zip(
        *connect_duckdb(data_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    ids = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids(queries.TOKENIZER, texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_rows(queries.token_shard_index(spark, data_dir), expected)
