"""Task-local operations on sliding word windows: minimiser selection and duplicate detection."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetwatt.llm.batches import (
    HASH_MULTIPLIER,
    EncodedWords,
    hash_strings,
    split_words,
    utf8_bytes,
)

# Frequent n-grams are flagged in a table of 2**SLOT_BITS slots, indexed by the top bits of their hash.
SLOT_BITS = 24

_MAX_UINT64 = np.iinfo(np.uint64).max
_COMPARISON_BATCH_SIZE = 1 << 14


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered range on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


def _gram_length(width: int) -> int:
    return max(width // 6, 1)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def gram_slots(texts: pa.Array, width: int) -> np.ndarray:
    """Return the hash slot of every n-gram that is a minimiser candidate for ``width``-word windows."""
    words = split_words(texts)
    ngram_length = _gram_length(width)
    ngram_hashes = _rolling_reduce(
        hash_strings(words.vocabulary)[words.codes], ngram_length, _mix
    )
    return _slots(ngram_hashes[np.flatnonzero(words.remaining() >= ngram_length)])


class Windows(NamedTuple):
    """All sliding windows of ``width`` words, with each one's word offset (``starts``) and text index (``texts``)."""

    words: EncodedWords
    width: int
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Windows":
        words = split_words(texts)
        starts = np.flatnonzero(words.remaining() >= width)
        return cls(words, width, starts, words.text_numbers()[starts])

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Return the word offset of each given window within its own text."""
        return self.starts[indices] - self.words.offsets[self.texts[indices]]

    def minimisers(self, is_frequent: np.ndarray) -> np.ndarray:
        """Return each window's minimum n-gram hash, which depends only on its words.

        Frequent n-grams are excluded because they would become hot keys. A window containing only
        frequent n-grams falls back to the minimum hash over n-grams of half the window width.
        """
        word_hashes = hash_strings(self.words.vocabulary)[self.words.codes]
        ngram_length = _gram_length(self.width)
        fallback_length = (self.width + 1) // 2
        ngram_hashes = _rolling_reduce(word_hashes, ngram_length, _mix)
        rare_min = _rolling_reduce(
            np.where(is_frequent[_slots(ngram_hashes)], _MAX_UINT64, ngram_hashes),
            self.width - ngram_length + 1,
            np.minimum,
        )
        fallback_min = _rolling_reduce(
            _rolling_reduce(word_hashes, fallback_length, _mix),
            self.width - fallback_length + 1,
            np.minimum,
        )
        return np.where(rare_min == _MAX_UINT64, fallback_min, rare_min)[
            self.starts
        ].view(np.int64)

    def repeated(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that also occur in a text of lower rank.

        Windows are grouped by sorting on their hash, and each is compared word by word with the first
        in its group. Mismatches are hash collisions and are regrouped on the next pass.
        """
        if not len(self.starts):
            return np.zeros(0, bool)
        hashes = _rolling_reduce(
            self.words.codes.astype(np.uint64) + HASH_MULTIPLIER, self.width, _mix
        )[self.starts]
        window_ranks = ranks[self.texts]
        min_ranks = ranks[self.texts]
        pending = np.argsort(hashes)
        while len(pending):
            sorted_hashes = hashes[pending]
            same_as_prev = np.append(False, sorted_hashes[1:] == sorted_hashes[:-1])
            group_heads = pending[~same_as_prev][
                np.cumsum(~same_as_prev)[same_as_prev] - 1
            ]
            pending = pending[same_as_prev]
            is_equal = self._equal(pending, group_heads)
            np.minimum.at(
                min_ranks, group_heads[is_equal], window_ranks[pending[is_equal]]
            )
            min_ranks[pending[is_equal]] = min_ranks[group_heads[is_equal]]
            pending = pending[~is_equal]
        return min_ranks < window_ranks

    def runs(
        self, mask: np.ndarray, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of selected windows with the same text and label."""
        continues_run = mask[1:] & mask[:-1] & (self.texts[1:] == self.texts[:-1])
        if labels is not None:
            continues_run &= labels[1:] == labels[:-1]
        run_starts = np.flatnonzero(mask & ~np.append(False, continues_run))
        return (
            run_starts,
            np.flatnonzero(mask & ~np.append(continues_run, False)) - run_starts + 1,
        )

    def spelled(self, run_starts: np.ndarray, run_lengths: np.ndarray) -> list[bytes]:
        """Return the words of each run as UTF-8 bytes, with a space after every word."""
        if not len(run_starts):
            return []
        spaced_vocabulary = pc.binary_join_element_wise(
            self.words.vocabulary.cast(pa.string()), "", " "
        )
        data, offsets = utf8_bytes(spaced_vocabulary.take(self.words.codes))
        byte_starts = offsets[self.starts[run_starts]]
        byte_ends = offsets[self.starts[run_starts] + run_lengths + self.width - 1]
        return list(
            map(
                data.tobytes().__getitem__,
                map(slice, byte_starts.tolist(), byte_ends.tolist()),
            )
        )

    def _equal(self, indices: np.ndarray, other: np.ndarray) -> np.ndarray:
        window_codes = sliding_window_view(self.words.codes, self.width)
        is_equal = np.empty(len(indices), bool)
        for start in range(0, len(indices), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            is_equal[batch] = (
                window_codes[self.starts[indices[batch]]]
                == window_codes[self.starts[other[batch]]]
            ).all(axis=1)
        return is_equal
