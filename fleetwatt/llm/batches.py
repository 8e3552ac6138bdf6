"""Vectorized text operations on Arrow batches that avoid per-word Python loops.

A ragged array is a flat array with ``offsets``: segment ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd constant with well-distributed bits (2^64 divided by the golden ratio), for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` of ``text`` to bound task memory. Texts are never split."""
    for batch in batches:
        end_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[1:]
        split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_indices.tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged integer array. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts as a ragged array."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts: a ragged array of ``codes`` that index ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.codes)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        word_hashes = hash_strings(self.vocabulary)[self.codes]
        remaining = self.remaining()
        ngram_hashes = word_hashes.copy()
        for step in range(1, width):
            prefix_hashes = ngram_hashes[:-step]
            extended_hashes = (
                prefix_hashes ^ (prefix_hashes >> np.uint64(29))
            ) * HASH_MULTIPLIER + word_hashes[step:]
            np.copyto(prefix_hashes, extended_hashes, where=remaining[:-step] > step)
        return ngram_hashes


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )
