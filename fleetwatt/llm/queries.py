"""Queries that run each operator with its production settings on a full table in a source directory."""

import hashlib
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    from_json,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from fleetwatt.llm.corpus import WORD_PATTERN, cast_id, read_corpus_table
from fleetwatt.llm.decontamination import flag_contamination
from fleetwatt.llm.encoding import tokenizer_path
from fleetwatt.llm.jaccard import JaccardJoin
from fleetwatt.llm.language import identify_languages, train_language_model
from fleetwatt.llm.mixing import MixPlan, plan_mix, cycle_weights
from fleetwatt.llm.page_diff import extract_main_text
from fleetwatt.llm.quality import score_quality
from fleetwatt.llm.shingles import SimilarityConfig
from fleetwatt.llm.substrings import remove_repeated_passages
from fleetwatt.llm.token_counts import apply_edits, count_tokens, join_edit_log
from fleetwatt.llm.token_shards import write_token_shards
from fleetwatt.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    classify_urls,
    site_rule,
)
from fleetwatt.llm.vector_codes import train_codebooks
from fleetwatt.llm.warc import write_warc
from fleetwatt.llm.whitening import fit_whitening
from fleetwatt.operators.reshape import with_columns_evaluated_once
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize, new_scratch_path

TOKENIZER, END_ID = "word_bpe_49k.json", 1

SITE_RULES = (
    site_rule(BLOCK, "net"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
)


def write_and_index_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token shards, read them back, and return each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    shards = write_token_shards(docs, output_dir, tokenizer_path(TOKENIZER), END_ID)
    return shards.summarize(
        lambda token_ids: zlib.crc32(token_ids.astype("<u4")), "ids_crc32"
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus word count, cycling source weights 3, 1, 2, with at most two passes."""
    return plan_mix(docs, cycle_weights(3, 1, 2), budget=1.5, max_passes=2)


def token_shard_index(
    spark: SparkSession, source_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Write wavelet-matrix shards and return each document's offset and the checksum of its token ids as read back."""
    return write_and_index_tokens(
        read_corpus_table(spark, source_dir, "documents"), files_dir
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the site rules, falling back to the wildcard blocklist."""
    return classify_urls(
        read_corpus_table(spark, source_dir, "pages"), (*SITE_RULES, *BLOCKLIST_RULES)
    )


def token_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document with its token count and a segment tree for incremental updates."""
    return count_tokens(
        read_corpus_table(spark, source_dir, "documents"), tokenizer_path(TOKENIZER)
    )


def count_tokens_after_edits(trees_df: DataFrame) -> DataFrame:
    """Apply ``edits`` to stored :func:`token_trees` and return old and new token counts with the re-encoding cost."""
    return apply_edits(trees_df, tokenizer_path(TOKENIZER)).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "n_edits",
        "reencoded_chars",
    )


def edited_token_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the ``edits`` log to the stored ``token_trees``, re-encoding only the affected text."""
    trees_df, edits_df = (
        read_corpus_table(spark, source_dir, name) for name in ("token_trees", "edits")
    )
    return apply_edits(join_edit_log(trees_df, edits_df), tokenizer_path(TOKENIZER))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return (
        plan_training_mix(read_corpus_table(spark, source_dir, "documents"))
        .decisions()
        .drop("taken_for")
    )


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's article text, removing template boilerplate."""
    return extract_main_text(read_corpus_table(spark, source_dir, "pages"))


def warc_index(
    spark: SparkSession, source_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Write pages to a WARC archive with deduplicated payloads, then read back each record's metadata."""
    archive = write_warc(
        read_corpus_table(spark, source_dir, "pages"),
        files_dir or new_scratch_path(spark, "warc"),
    )
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify each document's languages. One third of the documents are ``held_out`` from model training."""
    docs = read_corpus_table(spark, source_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "languages",
        "shares",
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterised."""
    return flag_contamination(
        *(
            read_corpus_table(spark, source_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def similarity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, source_dir, "documents"),
        SimilarityConfig(width=4, percent=85),
    ).components()


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return score_quality(read_corpus_table(spark, source_dir, "documents"))


def _to_fixed_point(entry: Column) -> Column:
    """Convert to fixed point with scale 1024 and offset 100,000. Non-finite or out-of-range values become null."""
    scaled = entry.cast("double") * 1024
    return when(F.abs(scaled) < 2.0**62, floor(scaled) + 100_000)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert embeddings to fixed point and return their whitened coordinates on the top eight components.

    ``deviation`` is the exact squared distance from the mean times n squared, or null if it overflows a long.
    """
    embeddings_df = read_corpus_table(spark, source_dir, "embeddings")
    vectors_df = with_columns_evaluated_once(
        embeddings_df.select(cast_id("vec_id"), "embedding"),
        x=transform("embedding", _to_fixed_point),
    )
    model = fit_whitening(vectors_df, "x", components=8)
    n = lit(model.count).cast("long")
    sums = from_json(lit(str(list(map(int, model.sums)))), "array<long>")
    scaled_diffs = zip_with(
        "x", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, d: try_add(acc, try_multiply(d, d)),
    )
    whitened_df = vectors_df.select(
        "vec_id", deviation.alias("deviation"), model.whiten("x").alias("coordinates")
    )
    return whitened_df.select(
        "*", posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and report the removed spans."""
    return remove_repeated_passages(
        read_corpus_table(spark, source_dir, "documents"), width=50
    )


def passage_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of words removed by passage deduplication and a digest of the remaining words."""
    remaining_words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    return with_columns_evaluated_once(
        deduplicated_passages(spark, source_dir), kept=remaining_words
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's eight-part code, quantization error, total error for its label and codebook digest."""
    embeddings_df = read_corpus_table(spark, source_dir, "embeddings")
    codebooks = train_codebooks(
        embeddings_df, parts=8, entries=16, rounds=6, scale=4096
    )
    encoded_df = embeddings_df.select(
        cast_id("vec_id"),
        struct("label").alias("kind"),
        codebooks.encode().alias("encoded"),
    )
    codes_df = (
        materialize(encoded_df)
        .filter("encoded IS NOT NULL")
        .select("vec_id", "kind", "encoded.*")
    )
    label_errors_df = codes_df.groupBy("kind").agg(
        try_sum("error").alias("label_error")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return salted_join(codes_df, label_errors_df, ["kind"], "inner").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )
