"""Weighted source mixing for corpora in which a document may belong to several sources.

Word counts are aggregated by membership pattern (a document's set of sources), and a min-cost flow
allocates each pattern's words to its sources. Documents within a pattern are ranked by a seeded hash,
and sources are assigned consecutive rank ranges, wrapping around for each additional pass. A plan is
therefore a few hash ranges per pattern, and applying it shuffles no text, so a hot source adds no cost.
The flow is solved on the driver from one total per pattern, so sources must have low cardinality
(a fixed catalogue rather than, for example, URLs).
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    xxhash64,
)

from fleetwatt.llm.corpus import (
    WORD_PATTERN,
    document_key,
    cast_id,
    get_shuffle_partitions,
    sanitize_text,
)
from fleetwatt.llm.flow import Source, solve_min_cost_flow
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize
from fleetwatt.sources.tables import literal_table

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Bit width of a document's seeded hash rank.
_RANK_BITS = 62

# Plans up to this size are broadcast; larger plans use a salted join to handle skewed patterns.
_BROADCAST_BYTES = 16 << 20

_RANK_RANGES_TYPE = "array<struct<source: string, low: long, high: long>>"


def cycle_weights(*weights: float) -> Weights:
    """Assign weights to sources round-robin, in code point order with the null source last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_budget(
    budget: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing any excess over a source's limit to the other sources."""
    targets = dict.fromkeys(limits, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(limits[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


@dataclass(frozen=True)
class MixPlan:
    """A plan of which documents to sample and how many times. The dictionaries hold word counts per source."""

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    routed: dict[Source, int]
    _placement: tuple[Column, Column]
    _measured: DataFrame
    _patterns: list[tuple]

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``taken_for`` per document.

        ``taken`` is the sampled word count including repeats, and ``taken_for`` lists the source each copy
        is attributed to. For a multi-source document, ``source_size`` and ``target`` are summed over its sources.
        """
        sampled_words = (col("size") * size("taken_for")).alias("taken")
        return self._draw(self._measured).select(
            "doc_id", "size", "source_size", "target", sampled_words, "taken_for"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the documents it was built from, emitting each row unchanged once per sampled copy."""
        sampled_df = self._draw(docs.select(*self._placement, struct("*").alias("row")))
        return sampled_df.select("row", explode("taken_for")).select("row.*")

    def _draw(self, ranked_df: DataFrame) -> DataFrame:
        schema = f"pattern string, source_size long, target double, stretches {_RANK_RANGES_TYPE}"
        patterns_df = literal_table(ranked_df.sparkSession, schema, self._patterns)
        if len(json.dumps(self._patterns)) <= _BROADCAST_BYTES:
            joined_df = ranked_df.join(broadcast(patterns_df), "pattern")
        else:
            joined_df = salted_join(
                ranked_df, patterns_df, ["pattern"], "inner", counted=self._measured
            )
        return joined_df.withColumn(
            "taken_for",
            expr("filter(stretches, s -> s.low <= rank AND rank < s.high).source"),
        )


def _find_rank_cutoffs(
    doc_sizes_df: DataFrame, word_cutoffs: Sequence[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """Map each (pattern, word count) to the exclusive rank cutoff with the closest cumulative word count.

    Word counts are aggregated by pattern and rank bucket. Only buckets that contain a cutoff are sorted.
    """
    shift = _RANK_BITS - (16 * get_shuffle_partitions(doc_sizes_df)).bit_length()
    bucketed_df = doc_sizes_df.withColumn("bucket", shiftright("rank", shift))
    bucket_totals_df = (
        bucketed_df.groupBy("pattern", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "before",
            F.sum("words").over(Window.partitionBy("pattern").orderBy("bucket"))
            - col("words"),
        )
    )
    cutoffs_df = literal_table(
        doc_sizes_df.sparkSession, "pattern string, cut long", word_cutoffs
    )
    cutoff_buckets_df = materialize(
        bucket_totals_df.join(cutoffs_df, "pattern").filter(
            "before <= cut AND cut < before + words"
        )
    )
    cumulative_words = col("before") + F.sum("size").over(
        Window.partitionBy("pattern", "cut").orderBy("rank")
    )
    rank_cutoffs_df = (
        bucketed_df.join(cutoff_buckets_df, ["pattern", "bucket"])
        .groupBy("pattern", "cut", "before", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "mostly_below", 2 * cumulative_words - col("size") <= 2 * col("cut")
        )
        .groupBy("pattern", "cut")
        .agg(expr("coalesce(max(IF(mostly_below, rank + 1, NULL)), min(rank))"))
    )
    return {
        (pattern, cutoff): rank for pattern, cutoff, rank in rank_cutoffs_df.collect()
    }


def _flows_to_rank_ranges(
    flows: Mapping[Source, int], pattern_size: int, rank_at: Callable[[int], int]
) -> Iterator[dict]:
    """Convert a pattern's flows to consecutive rank ranges, wrapping around at the end of each pass."""
    position = 0
    for source, end in zip(flows, accumulate(flows.values()), strict=True):
        while position < end:
            low = position % pattern_size
            high = min(low + end - position, pattern_size)
            yield {
                "source": source,
                "low": rank_at(low) if low else 0,
                "high": rank_at(high) if high < pattern_size else 1 << _RANK_BITS,
            }
            position += high - low


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    budget: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, sampling each document at most ``max_passes`` times.

    ``sources`` is an array column of each document's sources and defaults to its single ``source``.
    ``weights`` maps sources to weights, or is a function from the sorted sources to such a mapping;
    sources without a weight get no allocation. Each target is capped at ``max_passes`` times the source
    size. Sources that share documents may not all reach their targets; ``routed`` holds their allocations.

    Documents are never split, however long, so a source's word count is off by at most half a document
    at each end of a rank range. The result depends on the rows and the seed, but not on row order. Null
    is a valid source, but documents with a null or empty source array are never sampled. Null text has
    size 0. Rows with the same id and text get the same sampling decision. Other columns are ignored,
    and empty input produces an empty mix.
    """
    doc_sources = array(col("source")) if sources is None else sources
    doc_sources = array_sort(
        array_distinct(coalesce(doc_sources.cast("array<string>"), array()))
    )
    rank = shiftrightunsigned(xxhash64(lit(seed), document_key()), 64 - _RANK_BITS)
    sampling_cols = (to_json(doc_sources).alias("pattern"), rank.alias("rank"))
    word_count = (
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes_df = materialize(docs.select(cast_id(), *sampling_cols, word_count))

    totals = dict(doc_sizes_df.groupBy("pattern").agg(F.sum("size")).collect())
    patterns = {key: tuple(json.loads(key)) for key in totals}
    source_sizes = Counter()
    for key, pattern in patterns.items():
        source_sizes.update(dict.fromkeys(pattern, totals[key]))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    limits = {source: max_passes * n_words for source, n_words in source_sizes.items()}
    targets = allocate_budget(
        Fraction(str(budget)) * sum(totals.values()), weights, limits
    )

    quotas = {source: round(target) for source, target in targets.items()}
    flows = solve_min_cost_flow(
        {pattern: totals[key] for key, pattern in patterns.items()}, quotas, max_passes
    )
    end_offsets = {
        (key, end % totals[key])
        for key in patterns
        for end in accumulate(flows[patterns[key]].values())
    }
    ranks = _find_rank_cutoffs(
        doc_sizes_df, sorted((key, cutoff) for key, cutoff in end_offsets if cutoff)
    )

    rows = []
    allocated = Counter(dict.fromkeys(source_sizes, 0))
    for key, pattern in patterns.items():
        rank_ranges = list(
            _flows_to_rank_ranges(
                flows[pattern], totals[key], lambda cutoff, key=key: ranks[key, cutoff]
            )
        )
        rows.append(
            (
                key,
                sum(source_sizes[s] for s in pattern),
                float(sum(targets[s] for s in pattern)),
                rank_ranges,
            )
        )
        allocated.update(flows[pattern])
    target_words = {source: float(target) for source, target in targets.items()}
    return MixPlan(
        dict(source_sizes),
        target_words,
        dict(allocated),
        sampling_cols,
        doc_sizes_df,
        rows,
    )
