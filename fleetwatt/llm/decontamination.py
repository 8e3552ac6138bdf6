"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Every token window (n-gram) of every document is hashed, both verbatim and as a template, and joined to
the windows of the benchmark items. Windows that match at the same offset form an alignment. An alignment
counts only if its slot substitutions are consistent: each item value maps to the same document value
throughout, as it does when a question is re-parameterised.

Tokens are weighted by inverse item frequency of the surrounding text, so boilerplate instructions shared
by a whole benchmark are not evidence of contamination. Such common windows do not generate candidates
either: they are looked up only for items already matched by a rarer seed window. Only DataFrame functions
are used, so no Python runs on executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from fleetwatt.llm.bloom import filter_possible_matches, bloom_filter_size
from fleetwatt.llm.corpus import document_key, sanitize_text, exclude_documents
from fleetwatt.llm.templates import NAME, UNSPACED_SCRIPT_RANGES, Lexicon, is_slot
from fleetwatt.operators.reshape import with_columns_evaluated_once
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize, scratch


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    A token's weight is 1 divided by the number of items that share a window around it, halved if it is a
    single character of an unspaced script. Consistent windows of ``window`` tokens must cover unchanged
    tokens with a total weight of ``enough_tokens``, or ``enough_share`` of the item's weight (the whole item
    if most covered tokens were changed). An item shorter than a window must match in full.

    Names must map one-to-one. Numbers and units may have one inconsistency plus the fraction
    ``loose_numbers``, because two quantities are often equal by chance.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.8
    loose_numbers: float = 0.15
    lexicon: Lexicon = Lexicon()


def _window_hash(tokens: str, width: int) -> Column:
    return xxhash64(*(get(tokens, col("position") + offset) for offset in range(width)))


def _explode_positions(readings: DataFrame, width: int) -> DataFrame:
    last_start = greatest(size("shape") - width, lit(0))
    return readings.withColumn("position", explode(sequence(lit(0), last_start)))


def _total(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)


def _deduplicate_templates(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per distinct ``form``, with its minimum ``item`` and per-window item counts in ``sharing``.

    Items that differ only in their slot values deduplicate to the same template form.
    """
    copy_count = F.count_distinct(struct("item_id")).alias("copies")
    items = benchmark.groupBy(sanitize_text()).agg(
        F.min("item_id").alias("doc_id"), copy_count
    )
    name_first_positions = expr(
        f"transform(wording, (name, n) -> IF(shape[n] = '{NAME}', array_position(wording, name), 0))"
    )
    readings = materialize(
        matching.lexicon.readings(
            items, document_key().alias("item"), "copies", caseless_too=True
        )
        .filter(get("shape", 0) != "")
        .withColumn("form", xxhash64("shape", name_first_positions))
    )
    representative = F.min(struct("item", "copies", "shape", "wording")).alias("least")
    forms = readings.groupBy("form").agg(representative).select("form", "least.*")

    hashes = {
        col_name: _window_hash(col_name, matching.window).alias(f"{col_name}_hash")
        for col_name in ("shape", "wording")
    }
    windows = _explode_positions(forms, matching.window).select(
        "form", "position", *hashes.values()
    )
    for col_name, source_df in {"shape": forms, "wording": readings}.items():
        item_counts = (
            _explode_positions(source_df, matching.window)
            .groupBy(hashes[col_name])
            .agg(F.count_distinct("item").alias(col_name))
        )
        windows = windows.join(item_counts, f"{col_name}_hash")
    ordered_counts = sort_array(
        collect_list(struct("position", greatest("shape", "wording").alias("items")))
    )
    return forms.join(
        windows.groupBy("form").agg(ordered_counts["items"].alias("sharing")), "form"
    )


def build_benchmark_index(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per window of each form, with the ``tokens`` it covers and an ``is_seed`` flag.

    A window is not a seed if it and all windows at least as common cannot together reach the match
    threshold, or if it contains only placeholders, which would match any table of numbers. A form's
    top-ranked window is always a seed.
    """
    width = matching.window
    position = col("position")

    def build_token(shape: Column, token_index: Column) -> Column:
        first_window = greatest(token_index - width + 1, lit(0))
        item_count = array_max(
            F.slice("sharing", first_window + 1, token_index - first_window + 1)
        )
        weight = (
            when(shape.rlike(f"^[{UNSPACED_SCRIPT_RANGES}]"), 0.5).otherwise(1.0)
            / item_count
        )
        text_fields = shape.alias("slot"), get("wording", token_index).alias("original")
        return struct(
            token_index.alias("place"),
            *text_fields,
            item_count.alias("items"),
            weight.alias("weight"),
        )

    def can_reach_threshold(item_count: Column) -> Column:
        threshold = least(
            lit(matching.enough_tokens), matching.enough_share * col("item_weight")
        )
        return _total(
            F.filter("tokens", lambda token: token["items"] >= item_count)["weight"]
        ) >= threshold * (1 - 1e-6)

    def rank_window(item_count: Column, start: Column) -> Column:
        return struct(
            forall(F.slice("shape", start + 1, width), is_slot).alias("bare"),
            item_count,
            start,
        )

    forms = _deduplicate_templates(benchmark, matching)
    forms = with_columns_evaluated_once(
        forms,
        tokens=transform("shape", build_token),
        ranks=transform("sharing", rank_window),
    )
    forms = with_columns_evaluated_once(
        forms, item_weight=_total(col("tokens.weight")), best=array_min("ranks")
    )
    forms = with_columns_evaluated_once(
        forms, limit=array_max(F.filter(array_distinct("sharing"), can_reach_threshold))
    )
    rank = get("ranks", position)
    return _explode_positions(forms, width).select(
        _window_hash("shape", width).alias("window"),
        "form",
        struct(
            "item", "copies", "item_weight", size("shape").alias("item_tokens")
        ).alias("about"),
        F.slice("tokens", position + 1, width).alias("tokens"),
        (
            (rank == col("best"))
            | ~rank["bare"] & (get("sharing", position) <= col("limit"))
        ).alias("is_seed"),
    )


def _get_candidate_windows(
    docs: DataFrame, index: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the document windows that pass the index's Bloom filter. The rest are dropped before any shuffle."""
    num_windows, widths = index.agg(count("*"), collect_set(size("tokens"))).first()
    # A single word would match everywhere, so a one-word item only matches a text consisting of just that word.
    widths = sorted({*widths, matching.window} - {1})
    hashes = explode(array(*(_window_hash("shape", width) for width in widths))).alias(
        "window"
    )
    windows = _explode_positions(
        matching.lexicon.readings(docs, document_key()), widths[0]
    ).select("*", hashes)
    candidates = filter_possible_matches(
        windows, index, "window", bloom_filter_size(num_windows)
    )
    doc_tokens = F.slice("wording", col("position") + 1, matching.window).alias("found")
    return candidates.select("document", "reading", "position", "window", doc_tokens)


def matched_windows(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Join document windows to seed windows, then to non-seed windows only for forms with a seed match."""
    seed_matches = materialize(
        salted_join(hits, index.filter("is_seed"), ["window"], "inner")
    )
    candidate_pairs = seed_matches.select("document", "form").distinct()
    non_seed_windows = salted_join(
        candidate_pairs,
        index.filter("NOT is_seed"),
        ["form"],
        "inner",
        counted=seed_matches,
    )
    return seed_matches.unionByName(hits.join(non_seed_windows, ["document", "window"]))


def _is_consistent(matching: MatchConfig) -> Column:
    """Check whether an alignment's distinct substitutions (``swaps``) are one-to-one within tolerance.

    A name only has to determine the last word of its counterpart, since a run of capitalised words may
    include the word before the name.
    """
    names = F.filter("swaps", lambda sub: sub["slot"] == NAME)
    numbers = F.filter("swaps", lambda sub: sub["slot"] != NAME)

    def count_distinct(values: Column) -> Column:
        return size(array_distinct(values))

    def maps_uniquely(source: str, target: str) -> Column:
        pairs = transform(
            names,
            lambda sub: concat_ws(
                "\t", sub[source], substring_index(sub[target], " ", -1)
            ),
        )
        return count_distinct(pairs) == count_distinct(names[source])

    num_conflicts = size(numbers) - least(
        count_distinct(numbers["original"]), count_distinct(numbers["substitute"])
    )
    one_to_one = maps_uniquely("original", "substitute") & maps_uniquely(
        "substitute", "original"
    )
    return one_to_one & (num_conflicts <= 1 + matching.loose_numbers * size(numbers))


def _contained_forms(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the (document, form) pairs whose consistent alignments meet the match thresholds.

    ``collect_set`` makes Spark sort its input rows. To keep that cheap, each window is aggregated as one
    narrow row, or one per slot, and is exploded into tokens only afterwards.
    """

    def build_substitution(token: Column, offset: Column) -> Column:
        text_fields = token["slot"].alias("slot"), token["original"].alias("original")
        return when(
            is_slot(token["slot"]),
            struct(*text_fields, get("found", offset).alias("substitute")),
        )

    group_cols = ["document", "form", "about"]
    displacement = col("position") - get("tokens", 0)["place"]
    token_fields = col("tokens.place").alias("place"), col("tokens.weight").alias(
        "weight"
    )
    unchanged = transform(
        "tokens", lambda token, offset: token["original"] == get("found", offset)
    )
    windows = matches.select(
        *group_cols,
        "reading",
        displacement.alias("displacement"),
        struct(*token_fields, unchanged.alias("unchanged")).alias("covered"),
        array_compact(transform("tokens", build_substitution)).alias("swaps"),
    )
    match_stats = (
        windows.withColumn("swap", explode_outer("swaps"))
        .groupBy(*group_cols, "reading", "displacement")
        .agg(
            collect_set("covered").alias("windows"), collect_set("swap").alias("swaps")
        )
        .filter(_is_consistent(matching))
        .select(*group_cols, inline("windows"))
        .select(*group_cols, inline(arrays_zip("place", "weight", "unchanged")))
        .groupBy(*group_cols, "place", "weight")
        .agg(bool_or("unchanged").alias("unchanged"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("tokens"),
            count_if("unchanged").alias("kept"),
            F.sum("weight").alias("weight"),
            expr("round(sum(IF(unchanged, weight, 0)), 9) AS kept_weight"),
        )
        .selectExpr(
            "*",
            "about.*",
            "round(weight / about.item_weight, 9) AS coverage",
            "kept < tokens AS changed",
        )
    )
    # Placeholders alone cause false positives, so a modified copy needs two unchanged tokens (three for a short item).
    is_anchored = expr(
        f"NOT changed OR kept >= IF(item_tokens < {matching.window}, 3, 2)"
    )
    meets_coverage = expr(
        f"tokens = item_tokens OR 2 * kept >= tokens AND coverage >= {matching.enough_share}"
    )
    return match_stats.filter(
        (col("kept_weight") >= matching.enough_tokens) | is_anchored & meets_coverage
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Materialize one row per ``document`` key and matched item text, with its number of benchmark ``copies``.

    ``best`` holds the lowest ``item_id`` among those copies, the ``coverage`` and a ``reparameterised`` flag.
    """
    best_match = expr(
        "min(struct(-coverage AS shortfall, changed AS reparameterised, item.doc_id AS item_id, coverage))"
    )
    with scratch(docs.sparkSession) as materialize_temp:
        index = materialize_temp(build_benchmark_index(benchmark, matching))
        matched_forms = _contained_forms(
            matched_windows(
                materialize_temp(_get_candidate_windows(docs, index, matching)), index
            ),
            matching,
        )
        return materialize(
            matched_forms.groupBy("document", "item", "copies")
            .agg(best_match.alias("best"))
            .drop("item")
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag whether each document (``doc_id``, ``text``) contains a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, ``n_items`` and, for the item with the highest coverage, ``item_id``,
    ``coverage`` and ``reparameterised``. Ties prefer an unchanged copy, then the lowest id. Items that share
    a template count as the one with the lowest id unless a copy is exact, and duplicate item rows count once.

    Null and empty texts are never flagged, and nothing is flagged if the benchmark is empty. Texts and items
    are never truncated. There is no minimum item length, but a single-word item must match the entire text.
    Duplicate rows get identical results, rows that share an id are evaluated on their own text, and other
    columns are ignored.
    """
    agg_exprs = F.min("best").alias("best"), F.sum("copies").alias("n")
    contaminated = (
        find_contamination(docs, benchmark, matching)
        .groupBy("document")
        .agg(*agg_exprs)
    )
    return (
        docs.select(document_key())
        .join(contaminated, "document", "left")
        .selectExpr(
            "document.doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`flag_contamination` does not flag, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, matching))
