"""Test quality metrics against a pure-Python reference and the label model against known accuracies."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fleetwatt.llm import queries
from fleetwatt.llm.quality import (
    drop_low_quality,
    fit_label_model,
    score_quality,
    compute_text_metrics,
)
from tests.llm.samples import documents, make_edge_case_documents, prose, split_words
from tests.support import assert_rows, get_sample_data_dir, connect_duckdb


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def reference_extended_metrics(text: str) -> tuple:
    """Count lines, digits, words with a letter, plain and upper-case words, sentence ends and top-word occurrences."""
    words = split_words(text)
    unquoted = [word.lstrip("\"'(").rstrip("\"')") for word in words]
    return (
        sum(bool(split_words(line)) for line in text.split("\n")),
        len(re.findall("[0-9]", text)),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(
            bool(re.fullmatch(r"[^\W\d_]([^\W\d_]|['-])*[\"')]*[.,;:!?]?", word))
            for word in unquoted
        ),
        sum(map(str.isupper, words)),
        sum(word.endswith((".", "!", "?")) for word in unquoted),
        max(Counter(words).values(), default=0),
    )


def plain_votes(text: str) -> list[int]:
    n_words, n_chars, n_symbols, n_repeated_lines, n_repeated_words, _ = (
        reference_base_metrics(text)
    )
    n_lines, n_digits, n_alpha, n_plain, n_upper, n_sentences, top_word_count = (
        reference_extended_metrics(text)
    )
    rule_results = [
        (50 * n_symbols <= n_words, 10 * n_symbols > n_words),
        (10 * n_alpha >= 9 * n_words, 10 * n_alpha < 8 * n_words),
        (100 * n_plain >= 85 * n_words, 10 * n_plain < 7 * n_words),
        (
            3.5 * n_words <= n_chars <= 7 * n_words,
            not 3 * n_words <= n_chars <= 10 * n_words,
        ),
        (10 * n_upper <= n_words, 10 * n_upper > 4 * n_words),
        (20 * n_digits <= n_chars, 4 * n_digits > n_chars),
        (100 * top_word_count <= 12 * n_words, 5 * top_word_count > n_words + 10),
        (10 * n_repeated_words <= n_words, 10 * n_repeated_words > 4 * n_words),
        (10 * n_repeated_lines <= n_lines, 10 * n_repeated_lines > 3 * n_lines),
        (4 * n_sentences <= n_words <= 50 * n_sentences, n_words > 150 * n_sentences),
    ]
    return [good - bad if n_words else 0 for good, bad in rule_results]


def reference_posteriors(votes: list[list[int]]) -> list[float]:
    """Compute each document's quality posterior with non-vectorised expectation-maximisation."""
    prior_strength, posteriors = 1 + 0.002 * len(votes), [
        float(-1 not in row) for row in votes
    ]

    def estimate_accuracy(rule: int, label: int) -> float:
        weighted_votes = [
            (row[rule], p if label == 1 else 1 - p)
            for row, p in zip(votes, posteriors, strict=True)
            if row[rule]
        ]
        return (
            sum(w for vote, w in weighted_votes if vote == label) + 0.8 * prior_strength
        ) / (sum(w for _, w in weighted_votes) + prior_strength)

    for _ in range(200):
        good_share = (sum(posteriors) + prior_strength) / (
            len(votes) + 2 * prior_strength
        )
        accuracies = [
            (estimate_accuracy(rule, 1), estimate_accuracy(rule, -1))
            for rule in range(len(votes[0]))
        ]
        likelihood_ratios = [
            {1: max(good / (1 - bad), 1), 0: 1, -1: min((1 - good) / bad, 1)}
            for good, bad in accuracies
        ]
        posterior_odds = [
            good_share
            / (1 - good_share)
            * math.prod(map(dict.get, likelihood_ratios, row))
            for row in votes
        ]
        posteriors = [odds / (1 + odds) for odds in posterior_odds]
    return posteriors


def test_metrics_votes_and_posteriors_match_reference(spark):
    # Inject each kind of noise by replacing a varying number of spaces, from none to all.
    noise = [
        " | ",
        " 2024 ",
        " NEWS ",
        "\nagain\n",
        ' ("été-ci"), it\'s ',
        "",
        " a ",
        "?! ",
    ]
    texts = [
        prose(n, 80).replace(" ", noise[n % 8], [0, 4, 15, 40, 80][n % 5])
        for n in range(80)
    ] + ["", " "]
    docs = documents(spark, list(enumerate(texts)))
    metrics_df = compute_text_metrics(docs, docs["doc_id"])
    assert_rows(
        metrics_df,
        [
            (n, *reference_base_metrics(text)[:-1], *reference_extended_metrics(text))
            for n, text in enumerate(texts)
        ],
    )

    posteriors = reference_posteriors(list(map(plain_votes, texts)))
    expected = [
        (n, posterior, posterior >= 0.5 and not reference_base_metrics(texts[n])[-1])
        for n, posterior in enumerate(posteriors)
    ]
    assert 20 < sum(kept for *_, kept in expected) < 75
    assert_rows(score_quality(docs).select("doc_id", "quality", "kept"), expected)


def test_base_metrics_handle_edge_case_rows(spark):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        "a a a",
        "a a a a",
        "a b",
        "c a b c",
        "A b c a b c",
        prose(3, 49),
        prose(3, 50),
        half_repeated,
        half_repeated[:-150],
    ]
    rows = make_edge_case_documents() + list(enumerate(texts))
    scored_df = score_quality(documents(spark, rows))
    assert_rows(
        scored_df.drop("kept", "quality"),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows],
    )
    assert scored_df.filter("kept AND base_failed").count() == 0
    assert score_quality(documents(spark, [])).count() == 0


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.85, 0.55])
    accuracy_on_bad = np.array([0.9, 0.7, 0.9, 0.8, 0.55])
    labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((60_000, 5)) < np.where(
        labels > 0, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, labels, -labels) * (rng.random((60_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


@pytest.mark.parametrize("junk_per_kind", [0, 15, 300])
def test_drops_low_quality_texts_but_tolerates_one_failed_rule(spark, junk_per_kind):
    clean = [prose(n, 60 + n) for n in range(150)]
    clean += [prose(200, 300) + "\nchorus." * 3, prose(201, 300).replace(".", "")]
    # Deliberately corrupted texts: menu separators, symbol-heavy words and all caps.
    originals = [prose(500 + n, 100) for n in range(junk_per_kind)]
    corrupted = [
        text.replace(" ", separator)
        for text in originals
        for separator in (" | ", "### ")
    ]
    corrupted += [text.upper().replace(" ", "!! ") for text in originals]
    docs = documents(
        spark, [(n % 100 or None, text) for n, text in enumerate(clean + corrupted)]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("text"), [(text,) for text in clean])


def test_query_agrees_with_held_out_labels(spark):
    conn = connect_duckdb(get_sample_data_dir("sf0.01"))
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(
            spark, get_sample_data_dir("sf0.01")
        ).collect()
    }
    texts = conn.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_rows(
        [row[:7] for row in results_by_id.values()],
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in texts],
    )
    labels = conn.sql("SELECT doc_id, quality FROM labels").fetchall()
    matches = [
        results_by_id[doc_id].kept == bool(label)
        for doc_id, label in labels
        if not results_by_id[doc_id].base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches) > 100
