"""Identify the languages of a document and their proportions (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte n-grams. A text is split into short spans,
each assumed to be monolingual, and expectation-maximisation (EM) estimates the language mixture weights.
Languages are then selected greedily by weight while each improves the log likelihood by more than a
penalty, so that an isolated name or address does not cause a text to be classified as bilingual.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetwatt.llm.batches import (
    concatenated_ranges,
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
    utf8_bytes,
)
from fleetwatt.llm.corpus import cast_id, sanitize_text

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 18
_SPAN_BYTES = 24
_EM_ITERATIONS = 12

# Maximum log-likelihood ratio, in nats, that a single span can contribute against a language.
_SPAN_EVIDENCE = 12.0

# Smoothing weights for interpolating each language with the mean of all languages and a uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.02, 1e-4

_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class LanguageModel(NamedTuple):
    """Log probabilities of every n-gram bucket for each language (1 MB per language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams ending at each byte of the normalised texts. Return the buckets per order and text offsets."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    data = _BYTE_NORMALIZATION_TABLE[data]
    keep_mask = np.append(True, (data[1:] != _SPACE) | (data[:-1] != _SPACE))
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    data = data[positions].astype(np.uint32)
    offsets = np.searchsorted(positions, offsets)

    packed_bytes = data.copy()
    for lag in range(1, max(_NGRAM_ORDERS)):
        packed_bytes[lag:] |= data[:-lag] << 8 * lag
    for prefix_length in range(1, max(_NGRAM_ORDERS)):
        packed_bytes[
            offsets[:-1][np.diff(offsets) >= prefix_length] + prefix_length - 1
        ] &= (1 << 8 * prefix_length) - 1
    ngrams = (packed_bytes & (1 << 8 * order) - 1 for order in _NGRAM_ORDERS)
    return [
        (ngram * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.intp)
        for ngram in ngrams
    ], offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(1 << _BUCKET_BITS, np.int64)
            for chunk in iter_text_chunks(
                [batch.filter(pc.equal(batch["lang"], language))], 1 << 20
            ):
                for buckets in _ngram_buckets(chunk["text"])[0]:
                    counts += np.bincount(buckets, minlength=len(counts))
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew.
    """
    texts = labelled_docs.select(
        col("lang").cast("string").alias("lang"), sanitize_text()
    )
    totals = (
        texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .mapInArrow(_count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    if not len(languages):
        return LanguageModel((), counts)
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["count"].to_numpy()
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    smoothing = (
        _POOLED_SHARE * probabilities.mean(axis=0)
        + _UNIFORM_SHARE / probabilities.shape[1]
    )
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log((1 - _POOLED_SHARE - _UNIFORM_SHARE) * probabilities + smoothing),
    )


def _span_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return (languages, spans) likelihoods relative to each span's best language, and the span count per text."""
    buckets_by_order, offsets = _ngram_buckets(texts)
    span_counts = np.maximum(np.diff(offsets) // _SPAN_BYTES, 1)
    span_starts = np.repeat(
        offsets[:-1], span_counts
    ) + _SPAN_BYTES * concatenated_ranges(np.zeros_like(span_counts), span_counts)
    scores = np.array(
        [
            np.add.reduceat(sum(map(log_probs.take, buckets_by_order)), span_starts)
            for log_probs in model.log_probabilities
        ]
    )
    # Divide by the number of n-grams that contain each byte to avoid overcounting its evidence.
    scores = (scores - scores.max(axis=0)).astype(np.float64) / sum(_NGRAM_ORDERS)
    return np.exp(np.maximum(scores, -_SPAN_EVIDENCE)), span_counts


def _fit_mixture_weights(
    likelihoods: np.ndarray,
    span_counts: np.ndarray,
    language_mask: np.ndarray,
    iterations: int = _EM_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts. Return (languages, texts) mixture weights and each text's log likelihood."""
    text_starts = lengths_to_offsets(span_counts)[:-1]
    weights = language_mask / language_mask.sum(axis=0)
    for _ in range(iterations):
        joint = likelihoods * np.repeat(weights, span_counts, axis=1)
        marginals = joint.sum(axis=0)
        weights = np.add.reduceat(joint / marginals, text_starts, axis=1) / span_counts
    return weights, np.add.reduceat(np.log(marginals), text_starts)


def _select_languages(
    likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture weights over its greedily selected languages and over all languages."""
    unrestricted_weights, _ = _fit_mixture_weights(
        likelihoods, span_counts, np.ones((len(likelihoods), len(span_counts)))
    )
    ranks = np.argsort(np.argsort(-unrestricted_weights, axis=0, kind="stable"), axis=0)
    selected_weights, best_log_likelihood = _fit_mixture_weights(
        likelihoods, span_counts, ranks == 0, iterations=1
    )
    active_indices = np.arange(len(span_counts))
    for num_languages in range(2, len(ranks) + 1):
        weights, log_likelihood = _fit_mixture_weights(
            likelihoods, span_counts, ranks[:, active_indices] < num_languages
        )
        improved = (
            log_likelihood - best_log_likelihood > penalty + np.log(span_counts) / 2
        )
        if not improved.any():
            break
        likelihoods = likelihoods[:, np.repeat(improved, span_counts)]
        span_counts = span_counts[improved]
        active_indices = active_indices[improved]
        best_log_likelihood = log_likelihood[improved]
        selected_weights[:, active_indices] = weights[:, improved]
    return selected_weights, unrestricted_weights


def _identify_chunk_languages(
    model: LanguageModel, chunk: pa.RecordBatch, penalty: float
) -> pa.RecordBatch:
    labels = pa.array([*model.languages, UNDETERMINED])
    selected_weights, unrestricted_weights = np.zeros((2, len(labels), len(chunk)))
    has_letter = pc.match_substring_regex(chunk["text"], r"\pL").to_numpy(
        zero_copy_only=False
    )
    if model.languages and has_letter.any():
        likelihoods, span_counts = _span_likelihoods(
            model, chunk["text"].filter(has_letter)
        )
        selected_weights[:-1, has_letter], unrestricted_weights[:-1, has_letter] = (
            _select_languages(likelihoods, span_counts, penalty)
        )
    sort_order = np.argsort(-selected_weights.T, axis=1, kind="stable")
    sorted_weights = np.take_along_axis(selected_weights.T, sort_order, axis=1)
    is_present = sorted_weights > 0
    top_indices = np.where(is_present[:, 0], sort_order[:, 0], len(labels) - 1)
    offsets = lengths_to_offsets(is_present.sum(axis=1))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "lang_pred": labels.take(top_indices),
            "score": unrestricted_weights[top_indices, np.arange(len(chunk))].round(6),
            "languages": to_list_array(labels.take(sort_order[is_present]), offsets),
            "shares": to_list_array(sorted_weights[is_present].round(6), offsets),
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 15.0
) -> DataFrame:
    """Identify the languages of each ``text`` without a shuffle.

    Returns ``doc_id``, ``lang_pred`` (the language with the largest share), ``score`` (its share when
    all languages are allowed), and the selected ``languages`` with their ``shares`` in descending order.
    Shares are fractions of the text's bytes. Each additional language must improve the log likelihood
    by ``penalty`` nats plus the Bayesian information criterion (BIC) term.

    Texts that are null or have no letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Ties are broken by language in code point order. Texts are never truncated,
    duplicate rows are preserved, other columns are ignored, and empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _identify_chunk_languages(
                LanguageModel(*broadcast_model.value), chunk, penalty
            )
            for chunk in iter_text_chunks(batches, 1 << 19)
        )

    return docs.select(cast_id(), sanitize_text()).mapInArrow(
        identify_batches,
        "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>",
    )
