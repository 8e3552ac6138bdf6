"""Exact substring deduplication across documents, using super-k-mer partitioning (Li et al., 2013).

Emitting every 50-word window would shuffle the corpus fifty times. However, consecutive windows usually
share a minimiser (the minimum hash of their short n-grams), and identical windows always do. Each such
run is therefore shuffled as one compressed string to its minimiser's bucket, where it is decompressed
and its windows are sorted and compared word by word. Hashes are only used to route windows.

Three measures limit skew from frequent passages. Duplicate windows within a chunk of texts are resolved
before the shuffle. Frequent n-grams are excluded as minimisers. Finally, each task processes its buckets
one slice at a time, and an aggregation resolves the remaining windows of buckets that may span slices.
"""

import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    struct,
    xxhash64,
)

from fleetwatt.llm.batches import iter_text_chunks
from fleetwatt.llm.bloom import (
    filter_definite_non_matches,
    filter_possible_matches,
    bloom_filter_size,
)
from fleetwatt.llm.corpus import (
    WORD_PATTERN,
    cast_id,
    limit_arrow_batches,
    get_shuffle_partitions,
    sanitize_text,
)
from fleetwatt.llm.super_kmers import SLOT_BITS, Windows, gram_slots
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize, scratch

# N-gram sampling rate (1 in N), minimum sample count of a frequent n-gram, and cap on how many are flagged.
_DRAW_EVERY = 64
_COMMON_DRAWS = 4
_MOST_COMMON = 1 << 20

# Target number of input words per task, and number of runs a task decompresses at a time.
_WORDS_PER_TASK = 3_000_000
SLICE_RUNS = 4096

_DOCUMENT_KEY_COLUMNS = ["rank", "text_hash"]
_RUN_SCHEMA = "rank long, text_hash long, start long, windows long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"

_SPACED_WORD_PATTERN = re.compile(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*+")


def _estimate_corpus_stats(texts_df: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Estimate the word count and the hash slots of frequent n-grams. Both only affect load balancing."""

    def sample_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            slots = gram_slots(chunk["text"], width)
            sample = np.random.default_rng(len(slots)).choice(
                slots, len(slots) // _DRAW_EVERY
            )
            # Sentinel slot -1 holds the total sample size.
            yield pa.record_batch(
                {
                    "slot": np.append(sample, -1),
                    "draws": np.append(np.ones_like(sample), len(sample)),
                }
            )

    counts_df = (
        texts_df.mapInArrow(sample_slots, "slot long, draws long")
        .groupBy("slot")
        .agg(F.sum("draws").alias("draws"))
    )
    top_counts = (
        counts_df.filter(col("draws") >= _COMMON_DRAWS)
        .orderBy(desc("draws"))
        .limit(_MOST_COMMON)
        .toArrow()
    )
    slots = top_counts["slot"].to_numpy()
    return (
        int(top_counts["draws"].to_numpy().max(initial=0)) * _DRAW_EVERY,
        slots[slots >= 0],
    )


def _build_run_columns(
    batch: pa.RecordBatch,
    windows: Windows,
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
) -> dict:
    """Build the columns that locate each run in its document. ``start`` in ``batch`` is each row's word offset."""
    source_rows = batch.select([*_DOCUMENT_KEY_COLUMNS, "start"]).take(
        windows.texts[run_starts]
    )
    word_offsets = source_rows["start"].to_numpy() + windows.positions(run_starts)
    return {name: source_rows[name] for name in _DOCUMENT_KEY_COLUMNS} | {
        "start": word_offsets,
        "windows": run_lengths,
    }


def build_super_kmers(keyed_df: DataFrame, width: int) -> DataFrame:
    """Return runs of windows, partitioned and sorted by ``bucket``.

    ``packed`` holds a run's compressed words, or null if the run is already known to be a duplicate.
    """
    word_count, slots = _estimate_corpus_stats(keyed_df.select("text"), width)
    frequent_slots = keyed_df.sparkSession.sparkContext.broadcast(slots)

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress_run = zstandard.ZstdCompressor(level=1).compress
        is_frequent = np.zeros(1 << SLOT_BITS, bool)
        is_frequent[frequent_slots.value] = True
        for chunk in iter_text_chunks(batches):
            chunk = chunk.take(
                np.unique(
                    [chunk[name].to_numpy() for name in _DOCUMENT_KEY_COLUMNS],
                    axis=1,
                    return_index=True,
                )[1]
            )
            windows = Windows.of(chunk["text"], width)
            is_duplicate = windows.repeated(chunk["rank"].to_numpy())
            minimisers = windows.minimisers(is_frequent)

            duplicates = _build_run_columns(chunk, windows, *windows.runs(is_duplicate))
            null_payloads = pa.nulls(len(duplicates["start"]), pa.binary())
            yield pa.record_batch(
                duplicates
                | {
                    "bucket": duplicates["text_hash"].to_numpy() ^ duplicates["rank"],
                    "packed": null_payloads,
                }
            )
            runs = windows.runs(~is_duplicate, minimisers)
            payloads = pa.array(map(compress_run, windows.spelled(*runs)), pa.binary())
            yield pa.record_batch(
                _build_run_columns(chunk, windows, *runs)
                | {"bucket": minimisers[runs[0]], "packed": payloads}
            )

    texts_df = keyed_df.select(*_DOCUMENT_KEY_COLUMNS, lit(0).alias("start"), "text")
    runs_df = texts_df.mapInArrow(
        split_into_runs, f"{_RUN_SCHEMA}, bucket long, packed binary"
    )
    num_partitions = max(
        get_shuffle_partitions(keyed_df), word_count // _WORDS_PER_TASK
    )
    return runs_df.repartition(num_partitions, "bucket").sortWithinPartitions("bucket")


def _find_partition_duplicates(
    runs: pa.RecordBatch, width: int, decompress: Callable[[bytes], bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's duplicate runs, then one row per unresolved window in its first and last buckets."""
    buckets = runs["bucket"].to_numpy()
    same_bucket = buckets[1:] == buckets[:-1]
    runs = runs.filter(np.append(True, same_bucket) | np.append(same_bucket, True))
    windows = Windows.of(
        pa.array(map(decompress, runs["packed"].to_pylist()), pa.binary()).view(
            pa.string()
        ),
        width,
    )
    is_duplicate = windows.repeated(runs["rank"].to_numpy())
    duplicates = _build_run_columns(runs, windows, *windows.runs(is_duplicate))
    yield pa.record_batch(
        duplicates | {"words": pa.nulls(len(duplicates["start"]), pa.binary())}
    )

    in_boundary_bucket = np.isin(runs["bucket"].to_numpy(), buckets[[0, -1]])
    unresolved = np.flatnonzero(in_boundary_bucket[windows.texts] & ~is_duplicate)
    single_window_runs = unresolved, np.ones_like(unresolved)
    words = pa.array(windows.spelled(*single_window_runs), pa.binary())
    yield pa.record_batch(
        _build_run_columns(runs, windows, *single_window_runs) | {"words": words}
    )


def _find_repeated_runs(
    keyed_df: DataFrame, width: int, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    runs_per_slice = SLICE_RUNS

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            yield batch.filter(batch["packed"].is_null()).drop_columns(
                "bucket"
            ).rename_columns({"packed": "words"})
            compressed_runs = batch.drop_null()
            for start in range(0, len(compressed_runs), runs_per_slice):
                yield from _find_partition_duplicates(
                    compressed_runs.slice(start, runs_per_slice), width, decompress
                )

    candidates_df = keep(
        build_super_kmers(keyed_df, width).mapInArrow(
            find_duplicates, f"{_RUN_SCHEMA}, words binary"
        )
    )
    unresolved_df = candidates_df.filter("words IS NOT NULL")
    shared_df = (
        unresolved_df.groupBy("words")
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        .filter("first < last")
    )
    duplicates_df = salted_join(
        unresolved_df, shared_df, ["words"], "left_semi", col("rank") > col("first")
    )
    return candidates_df.filter("words IS NULL").union(duplicates_df)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts, merged_spans = [], []
        for text, spans in zip(
            chunk["text"].to_pylist(), chunk["removed"].to_pylist(), strict=True
        ):
            words = _SPACED_WORD_PATTERN.findall(text)
            keep_mask = np.ones(len(words), bool)
            for span in spans:
                keep_mask[span["start"] : span["end"]] = False
            texts.append("".join(compress(words, keep_mask.tolist())))
            boundaries = np.flatnonzero(
                np.diff(keep_mask, prepend=True, append=True)
            ).tolist()
            merged_spans.append(
                list(zip(boundaries[::2], boundaries[1::2], strict=True))
            )
        yield pa.record_batch(
            [chunk["doc_id"], texts, merged_spans], schema=chunk.schema
        )


def add_document_keys(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and add an ordering key ``rank`` (lower is earlier) and a ``text_hash``."""
    rank = coalesce(cast_id(), lit(np.iinfo(np.int64).max)).alias("rank")
    return docs.select(
        cast_id(), sanitize_text(), rank, xxhash64(sanitize_text()).alias("text_hash")
    )


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove from each ``text`` every ``width``-word window that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the ``removed`` spans (zero-based
    word indices, end exclusive) and ``n_removed``. Words are split on ASCII whitespace and compared without
    normalisation, and retained words keep their trailing whitespace. Windows are matched on the original input.

    Null texts become empty, and texts shorter than a window are unchanged. Long texts are never truncated.
    Repeats within a document are retained, as are passages shared only by rows with the same id, so duplicate
    rows produce identical results. Null ids rank last. Other columns are ignored, and empty input produces
    empty output. Only texts with words to remove, plus a few Bloom filter false positives, are shuffled.
    """
    limit_arrow_batches(docs.sparkSession)
    keyed_df = add_document_keys(docs)
    span = struct("start", (col("start") + col("windows") + width - 1).alias("end"))
    with scratch(docs.sparkSession) as keep:
        runs_df = _find_repeated_runs(keyed_df, width, keep)
        spans_df = materialize(
            runs_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
                collect_set(span).alias("removed")
            )
        )

    filter_size = bloom_filter_size(spans_df.count())
    empty_spans = array().cast(_SPANS_TYPE)
    joined_df = filter_possible_matches(keyed_df, spans_df, "rank", filter_size).join(
        spans_df, _DOCUMENT_KEY_COLUMNS, "left"
    )
    annotated_df = joined_df.select(
        "doc_id", "text", coalesce("removed", empty_spans).alias("removed")
    )
    unchanged_df = filter_definite_non_matches(
        keyed_df, spans_df, "rank", filter_size
    ).select("doc_id", "text", empty_spans)
    n_removed = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return (
        annotated_df.mapInArrow(_remove_spans, annotated_df.schema)
        .union(unchanged_df)
        .withColumn("n_removed", n_removed)
    )
