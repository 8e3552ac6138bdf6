"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labelling function that checks one text metric and votes good, votes bad or abstains.
No ground truth is needed: expectation-maximisation (EM) estimates each rule's accuracy on good and
bad texts from the agreement between rules across the corpus. Texts are filtered on their posterior
probability of being good, so a single unreliable rule cannot reject a text as it would if all rules
had to pass.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exp,
    expr,
    get,
    lit,
    struct,
    when,
)

from fleetwatt.llm.batches import (
    HASH_MULTIPLIER,
    EncodedWords,
    segment_sums,
    split_words,
    iter_text_chunks,
    utf8_bytes,
)
from fleetwatt.llm.corpus import (
    WORD_PATTERN,
    cast_id,
    limit_arrow_batches,
    sanitize_text,
)
from fleetwatt.session import materialize

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS = (
    *BASE_METRICS,
    "n_lines",
    "n_digits",
    "n_letter_words",
    "n_plain_words",
    "n_upper_words",
    "n_sentence_ends",
    "n_top_word",
)

# Reject texts that are too short or too repetitive, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SYMBOLS, _DIGITS = b"#*$%&|<>", b"0123456789"
_PLAIN_WORD_PATTERN = (
    r"""^["'(\[«“‘¿¡]*[\pL\pM][\pL\pM'’-]*["')\]»”’]*[.,;:!?…]?["')\]»”’]*$"""
)
_SENTENCE_END_PATTERN = r"""[.!?…。]["')\]»”’]*$"""

# Prior rule accuracy, and the weight of that prior as a fraction of the corpus size.
# This stabilises the estimates when one class is missing, as in a corpus that is already clean.
_PRIOR_ACCURACY, _PRIOR_SHARE = 0.8, 0.002


class QualityRule(NamedTuple):
    """SQL predicates on :data:`METRICS` for voting good or bad. The rule abstains when neither holds."""

    name: str
    good: str
    bad: str


RULES = (
    QualityRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "words with letters",
        "n_letter_words >= 0.9 * n_words",
        "n_letter_words < 0.8 * n_words",
    ),
    QualityRule(
        "plain words",
        "n_plain_words >= 0.85 * n_words",
        "n_plain_words < 0.7 * n_words",
    ),
    QualityRule(
        "word length",
        "word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    QualityRule(
        "capitals", "n_upper_words <= 0.1 * n_words", "n_upper_words > 0.4 * n_words"
    ),
    QualityRule(
        "digits", "n_digits <= 0.05 * word_chars", "n_digits > 0.25 * word_chars"
    ),
    QualityRule(
        "commonest word",
        "n_top_word <= 0.12 * n_words",
        "n_top_word > 0.2 * n_words + 2",
    ),
    QualityRule(
        "repeated phrases",
        "n_repeat_words <= 0.1 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    QualityRule(
        "repeated lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    QualityRule(
        "sentences",
        "n_sentence_ends BETWEEN 0.02 * n_words AND 0.25 * n_words",
        "n_words > 150 * n_sentence_ends",
    ),
)


def _count_bytes(strings: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = utf8_bytes(strings)
    return segment_sums(np.isin(np.arange(256), list(target_bytes))[data], offsets)


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _count_repeated_words(words: EncodedWords, width: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(words.remaining() >= width)
    keys = (
        words.window_hashes(width)
        + words.text_numbers().astype(np.uint64) * HASH_MULTIPLIER
    )[starts]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None] + np.arange(width)
    ] = True
    return segment_sums(is_repeated, words.offsets)


def _top_word_counts(words: EncodedWords) -> np.ndarray:
    pairs, counts = np.unique(
        words.text_numbers() << 32 | words.codes, return_counts=True
    )
    max_counts = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    return max_counts


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct line counts per text, ignoring lines without words."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = line_lists.value_parent_indices().to_numpy().astype(np.int64)
    pairs = (text_indices << 32 | lines.dictionary_encode().indices.to_numpy())[
        _matches(lines, WORD_PATTERN)
    ]
    return tuple(
        np.bincount(keys >> 32, minlength=len(texts))
        for keys in (pairs, np.unique(pairs))
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words, (n_lines, n_distinct_lines) = split_words(texts), _count_lines(texts)
    word_metrics = {
        "word_chars": pc.utf8_length(words.vocabulary).to_numpy(),
        "n_symbols": _count_bytes(words.vocabulary, _SYMBOLS),
        "n_digits": _count_bytes(words.vocabulary, _DIGITS),
        "n_letter_words": _matches(words.vocabulary, r"\pL"),
        "n_plain_words": _matches(words.vocabulary, _PLAIN_WORD_PATTERN),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary).to_numpy(
            zero_copy_only=False
        ),
        "n_sentence_ends": _matches(words.vocabulary, _SENTENCE_END_PATTERN),
    }
    metrics = {
        name: segment_sums(values[words.codes], words.offsets)
        for name, values in word_metrics.items()
    } | {
        "n_words": np.diff(words.offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_top_word": _top_word_counts(words),
    }
    return pa.StructArray.from_arrays([metrics[name] for name in METRICS], METRICS)


def compute_text_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col`` and the :data:`METRICS` of each full text, without a shuffle."""

    @arrow_udf(", ".join(f"{name} long" for name in METRICS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_metrics(chunk["text"])
                for chunk in iter_text_chunks([pa.record_batch({"text": texts})])
            ]
        )

    limit_arrow_batches(docs.sparkSession)
    return (
        docs.select(passthrough_col, compute_metrics(sanitize_text()).alias("measures"))
        .select("*", "measures.*")
        .drop("measures")
    )


def _build_vote_columns(rules: Sequence[QualityRule]) -> list[Column]:
    """Build a vote column per rule: 1 (good), -1 (bad) or 0 (abstain). All rules abstain on texts without words."""
    return [
        expr(
            f"CASE WHEN n_words = 0 THEN 0 WHEN {r.bad} THEN -1 WHEN {r.good} THEN 1 ELSE 0 END"
        )
        for r in rules
    ]


class LabelModel(NamedTuple):
    """The prior probability of a good text, and each rule's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and each rule's log-likelihood ratios for good and bad votes.

        A rule that performs worse than chance is ignored, not inverted.
        """
        good_llr = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)).clip(
            min=0
        )
        bad_llr = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad).clip(max=0)
        return math.log(self.good_share / (1 - self.good_share)), good_llr, bad_llr

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a text is good, given its votes."""
        prior_log_odds, good_llr, bad_llr = self.evidence()
        terms = (
            get(lit([float(bad), 0.0, float(good)]), vote + 1)
            for vote, good, bad in zip(votes, good_llr, bad_llr, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(prior_log_odds))))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Run EM on distinct vote patterns and their counts, initially labelling texts with no bad votes as good."""
    good_votes = votes > 0
    bad_votes = votes < 0
    prior_weight = 1 + _PRIOR_SHARE * counts.sum()

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        return (weights @ is_correct + _PRIOR_ACCURACY * prior_weight) / (
            weights @ (votes != 0) + prior_weight
        )

    posterior = 1.0 - bad_votes.any(axis=1)
    for _ in range(iterations):
        n_good = counts * posterior
        n_bad = counts * (1 - posterior)
        good_share = (n_good.sum() + prior_weight) / (counts.sum() + 2 * prior_weight)
        model = LabelModel(
            float(good_share),
            estimate_accuracy(n_good, good_votes),
            estimate_accuracy(n_bad, bad_votes),
        )
        prior_log_odds, good_llr, bad_llr = model.evidence()
        posterior = 1 / (
            1 + np.exp(-(prior_log_odds + good_votes @ good_llr + bad_votes @ bad_llr))
        )
    return model


def _fit_from_metrics(
    metrics_df: DataFrame, rules: Sequence[QualityRule]
) -> LabelModel:
    # At most 3 ** len(rules) vote patterns are collected, regardless of corpus size.
    patterns = sorted(
        metrics_df.groupBy(array(*_build_vote_columns(rules))).count().collect()
    )
    votes = np.array([pattern for pattern, _ in patterns]).reshape(
        len(patterns), len(rules)
    )
    return fit_label_model(votes, np.array([count for _, count in patterns], float))


def _apply_label_model(
    metrics_df: DataFrame,
    model: LabelModel,
    rules: Sequence[QualityRule],
    threshold: float,
) -> DataFrame:
    scored_df = metrics_df.withColumns(
        {
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "quality": model.probability(_build_vote_columns(rules)),
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, :data:`BASE_METRICS`, ``base_failed``, ``kept`` and the posterior ``quality`` per row.

    A text is kept unless it matches :data:`BASE_FAILURE_CONDITION` or its quality is below ``threshold``.
    Null or blank text has no words, so it fails the base check. Duplicate rows get the same score, and
    each contributes to the model fit. Texts are never truncated, other columns are ignored, and empty
    input produces an empty result.
    """
    metrics_df = materialize(compute_text_metrics(docs, cast_id()))
    scored_df = _apply_label_model(
        metrics_df, _fit_from_metrics(metrics_df, rules), rules, threshold
    )
    return scored_df.select("doc_id", *BASE_METRICS, "base_failed", "kept", "quality")


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` marks as kept, preserving all columns.

    Rows are materialized with their metrics while the model is fitted, which avoids recomputing metrics
    or shuffling text. For rows that fail the base check, only the metrics are stored.
    """
    metrics_df = compute_text_metrics(docs, struct("*").alias("row"))
    metrics_df = materialize(
        metrics_df.withColumn("row", when(~expr(BASE_FAILURE_CONDITION), col("row")))
    )
    return (
        _apply_label_model(
            metrics_df, _fit_from_metrics(metrics_df, rules), rules, threshold
        )
        .filter("kept")
        .select("row.*")
    )
