"""Encode texts with a ``tokenizers`` vocabulary, caching each distinct pre-token per worker.

A BPE tokenizer first splits a text into pre-tokens and never merges across them. A text can therefore
be split at any guaranteed pre-token boundary and the pieces encoded independently. Two such boundaries
can be detected from adjacent characters alone: the start of whitespace, and punctuation that follows
a letter. Pieces repeat so often that most lookups are cache hits.
"""

import os
from collections.abc import Callable
from itertools import batched, chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetwatt.llm.batches import hash_strings, lengths_to_offsets, utf8_bytes

_SPACES = b" \t\n\v\f\r"
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_PUNCTUATION = b'!"#$%&()*,.:;?'

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xc2"

# The cache is reset once it exceeds this many pieces (about 80 MB).
_CACHED_PIECES, _SLOT_BITS = 2_500_000, 22

# Most cache misses are plain words: a space followed by lowercase Latin-1 letters, optionally capitalised.
_LOWERCASE_LETTERS = "".join(
    char
    for char in map(chr, [*range(0x61, 0x7B), *range(0xDF, 0x100)])
    if char.isalpha()
)
_UPPERCASE_LETTERS = "".join(
    char for char in map(chr, range(0x41, 0xDF)) if char.isupper()
)
_PLAIN_WORD_PATTERN = f"^ [{_UPPERCASE_LETTERS}]?[{_LOWERCASE_LETTERS}]+$"

# Covers every kind of piece boundary, to validate that a tokenizer actually splits there.
_PROBE_TEXT = (
    " It's  a test,\u00a0 isn't it?\n\n\tYes: 12.5% \u2003 é \u0301x (ΟΔΟΣ).\r\n  end. "
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Split between two bytes when the first byte's "before" flags share a bit with the second byte's "after" flags.
_BEFORE_SPLIT_FLAGS = (
    (~_byte_lookup_table(_SPACES) + 2 * _byte_lookup_table(_LETTERS))
    .astype(np.uint8)
    .tobytes()
)
_AFTER_SPLIT_FLAGS = (
    (_byte_lookup_table(_SPACES) + 2 * _byte_lookup_table(_PUNCTUATION))
    .astype(np.uint8)
    .tobytes()
)
_MAY_END_WIDE_SPACE = _byte_lookup_table(_WIDE_SPACE_BYTES)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts losslessly into pieces. Return the pieces and each text's offset into them.

    Whether two adjacent characters are split depends only on those two characters.
    """
    data, offsets = utf8_bytes(texts)
    before, after = (
        np.frombuffer(data.tobytes().translate(table), np.uint8)
        for table in (_BEFORE_SPLIT_FLAGS, _AFTER_SPLIT_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = before[:-1] & after[1:] != 0
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_MAY_END_WIDE_SPACE[data[after_multibyte - 2]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


class PieceCounts(NamedTuple):
    """The pieces of a batch of texts as a ragged array, with the token count of each piece."""

    pieces: pa.Array
    offsets: np.ndarray
    tokens: np.ndarray


def _infer_char_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Infer the tokenizer's per-character translation table for plain words, or return None if there is none.

    Normalisation and pre-tokenization cost more than the BPE merges, and for plain words this table replaces both.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    space_prefix = "".join(pre_tokenize(" a")).removesuffix("a")
    letter_mapping = {
        ord(char): "".join(pre_tokenize(f" {char}"))[len(space_prefix) :]
        for char in _LOWERCASE_LETTERS + _UPPERCASE_LETTERS
    }
    char_mapping = letter_mapping | {ord(" "): space_prefix}
    probe_words = (
        f" {capital}{_LOWERCASE_LETTERS * 3}" for capital in _UPPERCASE_LETTERS
    )
    has_added_word = any(
        token.content.strip().isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        None
        if has_added_word
        or any(
            pre_tokenize(word) != [word.translate(char_mapping)] for word in probe_words
        )
        else char_mapping
    )


class _PieceCache:
    """A cache of binary values keyed by 64-bit hash. Storage is append-only, so inserts never copy existing values.

    Each hash maps to two slots in a fixed-size table. If both are occupied, the new value evicts an older one.
    """

    def __init__(self):
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        # Item 0 is the sentinel for an empty slot.
        self._hashes = bytearray(8)
        self._offsets = bytearray(16)
        self._data = bytearray()

    def __len__(self) -> int:
        return len(self._hashes) // 8

    def is_full(self) -> bool:
        return len(self) > _CACHED_PIECES or len(self._data) > 16 * _CACHED_PIECES

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the item index for each hash, or 0 on a cache miss."""
        stored_hashes, (first, second) = (
            np.frombuffer(self._hashes, np.uint64),
            self._slots[self._slots_of(hashes)],
        )
        return np.where(
            stored_hashes[first] == hashes,
            first,
            np.where(stored_hashes[second] == hashes, second, 0),
        )

    def add(
        self, hashes: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Insert the rows of a ragged array and return their item indices."""
        items, (first, second) = len(self) + np.arange(len(hashes)), self._slots_of(
            hashes
        )
        self._slots[np.where(self._slots[first] == 0, first, second)] = items
        self._hashes += hashes.tobytes()
        self._offsets += (len(self._data) + values.itemsize * offsets[1:]).tobytes()
        self._data += values.tobytes()
        return items

    def values(self, items: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(items)

    @staticmethod
    def _slots_of(hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.uint32).reshape(-1, 2).T >> 32 - _SLOT_BITS


class PieceEncoder:
    """Batch encoder that produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        self._spelling = _infer_char_mapping(self.tokenizer)
        self._cache = _PieceCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of non-null texts as a ragged array."""
        pieces, offsets = split_pieces(texts)
        dict_array = pieces.dictionary_encode()
        data, byte_offsets = utf8_bytes(
            self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        return data.view(self._id_type), byte_offsets[offsets] // self._id_type.itemsize

    def count(self, texts: pa.Array) -> PieceCounts:
        """Split non-null texts into pieces and count the tokens in each piece."""
        pieces, offsets = split_pieces(texts)
        dict_array = pieces.dictionary_encode()
        token_counts = (
            pc.binary_length(self._look_up(dict_array.dictionary)).to_numpy()
            // self._id_type.itemsize
        )
        return PieceCounts(pieces, offsets, token_counts[dict_array.indices.to_numpy()])

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces as one binary value each, encoding and caching any misses."""
        if self._cache.is_full():
            self._cache = _PieceCache()
        hashes = hash_strings(pieces)
        items = self._cache.find(hashes)
        misses = np.flatnonzero(items == 0)
        is_plain = pc.match_substring_regex(
            pieces.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_plain &= self._spelling is not None
        for indices, encode in (
            (misses[is_plain], self._encode_plain_words),
            (misses[~is_plain], self._encode_each),
        ):
            strings = pieces.take(indices).to_numpy(zero_copy_only=False).tolist()
            items[indices] = self._cache.add(hashes[indices], *encode(strings))
        return self._cache.values(items)

    def _encode_each(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, self._id_type)], []
        for batch in batched(strings, 64):
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    self._id_type,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encode_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, self._id_type)], []
        for batch in batched(words, 64):
            tokens = list(
                map(
                    self.tokenizer.model.tokenize,
                    "\n".join(batch).translate(self._spelling).split("\n"),
                )
            )
            ids.append(
                np.fromiter(
                    map(attrgetter("id"), chain.from_iterable(tokens)), self._id_type
                )
            )
            lengths += map(len, tokens)
        return np.concatenate(ids), lengths_to_offsets(lengths)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], PieceEncoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get their worker's encoder.

    Only the driver needs the file. Raises ``ValueError`` if the tokenizer merges across piece boundaries.
    """
    definition = Path(path).read_text(encoding="utf-8")
    encoder = PieceEncoder(definition)
    if (
        encoder.encode(pa.array([_PROBE_TEXT]))[0].tolist()
        != encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{path} does not split texts before white space and punctuation"
        )
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> PieceEncoder:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = PieceEncoder(state["definition"])
        return state["encoder"]

    return get_encoder
