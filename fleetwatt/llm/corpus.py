"""Helpers for reading corpus tables and filtering their rows by document key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from fleetwatt.llm.bloom import filter_definite_non_matches, filter_possible_matches
from fleetwatt.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_TYPE = "struct<lacks_id: boolean, doc_id: long, text_hash: long>"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read all columns of a corpus table such as ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(source_dir, table_name))


def cast_id(col_name: str = "doc_id") -> Column:
    """Cast an id column to long. Ids may be null or duplicated."""
    return col(col_name).cast("long").alias(col_name)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        col_name
    )


def document_key() -> Column:
    """Build a composite key of id and text hash that identifies documents even with null or duplicate ids.

    The struct itself is never null, and its fields compare null-safely in a join. Null ids sort last.
    """
    fields = (
        isnull("doc_id").alias("lacks_id"),
        cast_id(),
        xxhash64(sanitize_text()).alias("text_hash"),
    )
    return struct(*fields).cast(DOCUMENT_KEY_TYPE).alias("document")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose :func:`document_key` is not in ``exclusions.document``.

    Only rows that pass a Bloom filter of the excluded ids go through the exact anti join.
    """
    keyed = docs.select(cast_id(), document_key(), struct("*").alias("row"))
    excluded_ids = exclusions.select("document.doc_id")
    false_positives = filter_possible_matches(keyed, excluded_ids, "doc_id").join(
        exclusions.select("document"), "document", "left_anti"
    )
    return (
        filter_definite_non_matches(keyed, excluded_ids, "doc_id")
        .unionByName(false_positives)
        .select("row.*")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    With Spark's 64 MB default, an executor holds hundreds of megabytes of off-heap buffers.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "3m")
