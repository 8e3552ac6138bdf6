"""A Bloom filter built from DataFrame operations, used to pre-filter the large side of a join before the shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4

# Only non-zero words are broadcast, each as a row of two longs, so the broadcast is at most 128 MB.
_WORDS, _MOST_WORDS = 1 << 19, 1 << 23


def bloom_filter_size(keys: int) -> int:
    """Return the filter size in 64-bit words. The size is capped at 33 million keys, after which false positives rise."""
    return min(max(keys // _KEYS_PER_WORD, _WORDS), _MOST_WORDS)


def _word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    # The JVM takes the shift distance modulo 64, so each term uses the next six high bits of the hash.
    shifts = (
        shiftrightunsigned(key_hash, 58 - 6 * i).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts)
    return pmod(key_hash, lit(num_words)), reduce(Column.bitwiseOR, bits)


def _probe(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int, how: str
) -> DataFrame:
    word_index, mask = _word_index_and_mask(col(key), num_words)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(broadcast(bloom_df), might_contain, how)


def filter_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = _WORDS
) -> DataFrame:
    """Return all rows whose ``key`` occurs in ``keys_df``, plus some false positives. ``df`` is not shuffled.

    The broadcast has at most ``num_words`` rows of two longs, regardless of the number of keys. With four
    keys per word the false positive rate is about 0.5%. With far more keys the filter saturates and every
    row passes. Callers must follow up with an exact join to remove the false positives.
    """
    return _probe(df, keys_df, key, num_words, "left_semi")


def filter_definite_non_matches(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = _WORDS
) -> DataFrame:
    """Return exactly the rows that :func:`filter_possible_matches` filters out."""
    return _probe(df, keys_df, key, num_words, "left_anti")
