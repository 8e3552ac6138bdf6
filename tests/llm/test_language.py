"""Tests for mixed-language identification, using three small synthetic languages."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import chain, combinations

import pytest

from fleetwatt.llm import queries
from fleetwatt.llm.language import identify_languages, train_language_model
from tests.llm.samples import documents, make_edge_case_documents, prose
from tests.support import assert_rows, get_sample_data_dir, connect_duckdb

ALPHABETS = {"aa": "aeiotnsr", "bb": "aeuükzwh", "cc": "oiéлмнqx"}
LABELLED_COLUMNS = "doc_id long, text string, lang string"


def generate_text(language: str, n_words: int, seed: int = 500) -> str:
    return prose(seed, n_words, ALPHABETS[language])


TRAINING_ROWS = [
    (n, generate_text(language, 300, n), language)
    for n, language in enumerate(["aa"] * 40 + ["bb", "cc"] * 4)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "dd"), (1, "12", "dd"), (2, "abc", None)]
    return train_language_model(
        documents(spark, TRAINING_ROWS + invalid_rows, LABELLED_COLUMNS)
    )


def reference_ngram_buckets(text: str) -> list[list[int]]:
    """Return the hash buckets of the 2-, 3- and 4-grams ending at each byte."""
    data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams_per_byte = (
        [data[max(end - order, 0) : end] for order in (2, 3, 4)]
        for end in range(1, len(data) + 1)
    )
    return [
        [int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 14 for ngram in ngrams]
        for ngrams in ngrams_per_byte
    ]


def reference_span_likelihoods(
    text: str, frequencies: dict[str, dict[int, float]]
) -> list[dict[str, float]]:
    """Return each span's likelihood under each language, relative to the most likely language."""

    def smoothed_probability(language: str, bucket: int) -> float:
        pooled = sum(
            lang_freqs.get(bucket, 0) for lang_freqs in frequencies.values()
        ) / len(frequencies)
        return (
            0.9799 * frequencies[language].get(bucket, 0) + 0.02 * pooled + 1e-4 / 2**18
        )

    buckets = reference_ngram_buckets(text)
    likelihoods = []
    starts = range(0, max(len(buckets) // 24, 1) * 24, 24)
    for start, end in zip(starts, [*starts[1:], None], strict=True):
        scores = {
            lang: sum(
                math.log(smoothed_probability(lang, b))
                for b in chain(*buckets[start:end])
            )
            for lang in frequencies
        }
        likelihoods.append(
            {
                lang: math.exp(max((score - max(scores.values())) / 9, -12))
                for lang, score in scores.items()
            }
        )
    return likelihoods


def reference_mixture(
    spans: list[dict[str, float]], languages: tuple[str, ...]
) -> tuple[float, dict[str, float]]:
    """Fit a mixture of the given languages with EM and return its penalised log likelihood and shares."""
    shares = dict.fromkeys(languages, 1 / len(languages))
    for _ in range(12):
        marginals, expected_counts = [], Counter()
        for span in spans:
            marginals.append(sum(shares[lang] * span[lang] for lang in languages))
            expected_counts.update(
                {lang: shares[lang] * span[lang] / marginals[-1] for lang in languages}
            )
        shares = {lang: expected_counts[lang] / len(spans) for lang in languages}
    return (
        sum(map(math.log, marginals))
        - len(languages) * (15 + math.log(len(spans)) / 2),
        shares,
    )


def test_languages_and_shares_match_exhaustive_search(spark, model):
    counts = {lang: Counter() for lang in ALPHABETS}
    for _, text, language in TRAINING_ROWS:
        counts[language].update(chain(*reference_ngram_buckets(text)))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    frequencies = {
        lang: {bucket: n / totals[lang] for bucket, n in lang_counts.items()}
        for lang, lang_counts in counts.items()
    }

    rng = random.Random(3)
    mixes = [
        {lang: rng.choice([1, 3, 8, 15, 40, 90]) for lang in ALPHABETS}
        for _ in range(40)
    ]
    texts = [
        " ".join(generate_text(*part, 600 + n) for part in mix.items())
        for n, mix in enumerate(mixes)
    ]
    predictions = (
        identify_languages(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert {len(row.languages) for row in predictions} == {1, 2, 3}
    for row, text in zip(predictions, texts, strict=True):
        spans = reference_span_likelihoods(text, frequencies)
        fits = [
            reference_mixture(spans, languages)
            for size in (1, 2, 3)
            for languages in combinations(ALPHABETS, size)
        ]
        _, best_shares = max(fits, key=lambda fit: fit[0])
        assert dict(zip(row.languages, row.shares, strict=True)) == pytest.approx(
            best_shares, abs=1e-4
        )
        assert row.score == pytest.approx(fits[-1][1][row.lang_pred], abs=1e-4)


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        documents(
            spark,
            [(1, generate_text("aa", 300), lang) for lang in "zyx"],
            LABELLED_COLUMNS,
        )
    )
    row = identify_languages(
        documents(spark, [(1, generate_text("aa", 40))]), tied_model
    ).first()
    assert (row.lang_pred, row.languages, row.score) == (
        "x",
        ["x"],
        pytest.approx(1 / 3, abs=1e-6),
    )


def test_detects_languages_and_their_proportions(spark, model):
    mixes = [
        {"bb": 3},
        {"aa": 700, "bb": 300},
        {"cc": 500, "bb": 350, "aa": 150},
        {"bb": 30_000, "aa": 10_000},
    ]
    texts = [
        " ".join(generate_text(*part) for part in reversed(mix.items()))
        for mix in mixes
    ]
    texts.append(
        f"{generate_text('aa', 200)} {generate_text('cc', 2)} {generate_text('aa', 200)}"
    )
    assert model.languages == ("aa", "bb", "cc")
    predictions = (
        identify_languages(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, mix in zip(predictions, [*mixes, {"aa": 1}], strict=True):
        sizes = [len(generate_text(*part).encode()) for part in mix.items()]
        shares = [size / sum(sizes) for size in sizes]
        assert (row.lang_pred, row.languages) == (next(iter(mix)), list(mix))
        assert [row.score, *row.shares] == pytest.approx([shares[0], *shares], abs=0.02)


def test_edge_case_predictions_are_independent_of_row_order_and_partitioning(
    spark, model
):
    rows = [*make_edge_case_documents(), (1, "12 + 3 = 15 🙂")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    undetermined = [
        (doc_id, 0.0, [])
        for doc_id, text in rows
        if not any(map(str.isalpha, text or ""))
    ]
    assert_rows(
        [(r.doc_id, r.score, r.languages) for r in predictions if r.lang_pred == "und"],
        undetermined,
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert_rows(
        identify_languages(documents(spark, rows[::-1]).coalesce(1), model), predictions
    )


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    untrained_model = train_language_model(documents(spark, [], LABELLED_COLUMNS))
    assert (
        identify_languages(documents(spark, [(1, "text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_query_is_accurate_on_held_out_documents_with_masked_labels(spark, tmp_path):
    conn = connect_duckdb(get_sample_data_dir("sf0.01"))
    labels = dict(conn.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    mask_labels_sql = f"SELECT * REPLACE (if(doc_id IN {sorted(held_out)}, 'xx', lang) AS lang) FROM documents"
    conn.sql(mask_labels_sql).write_parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.document_languages(spark, tmp_path).collect()
    assert len(predictions) == len(labels)
    assert {row.doc_id for row in predictions if row.held_out} == held_out
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ) >= 0.97 * len(held_out)
