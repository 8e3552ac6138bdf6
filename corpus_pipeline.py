"""From raw documents to token shards for training a language model.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes
at most part of one stage. All stages except the last preserve the columns of ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.llm.corpus import read_corpus_table
from fleetwatt.llm.decontamination import drop_contaminated
from fleetwatt.llm.jaccard import JaccardJoin
from fleetwatt.llm.quality import drop_low_quality
from fleetwatt.llm.queries import plan_training_mix, write_and_index_tokens
from fleetwatt.llm.shingles import SimilarityConfig
from fleetwatt.session import build_session, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    Long texts are not truncated, and duplicate rows are all kept or all dropped. Other columns pass
    through unchanged regardless of name, including nulls. Empty input returns an empty DataFrame.
    """
    return drop_low_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity, keeping each group's first row by id (nulls last), then hash.

    Texts with no words are all kept, long texts are not truncated, and duplicate rows collapse to one.
    Other columns pass through unchanged regardless of name. Empty input returns an empty DataFrame.
    """
    return JaccardJoin(docs, SimilarityConfig(width=5, percent=80)).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows are all kept or all
    dropped. Other columns pass through unchanged regardless of name, including nulls. Empty input returns
    an empty DataFrame.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source, including null, meets its target.

    Null and empty texts have zero weight, long texts are never split, and duplicate rows are sampled equally
    often. Other columns pass through unchanged regardless of name. Empty input returns an empty DataFrame.
    """
    return plan_training_mix(docs).apply(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shards_dir: str | None = None
) -> DataFrame:
    """Write all rows to token shards ordered by id (nulls first) and return each row's location and checksum.

    Null and empty texts encode to just the end token, long texts are not truncated, and duplicate rows are
    adjacent. Other columns are ignored. Empty input writes no shards and returns no rows.
    """
    return write_and_index_tokens(docs, shards_dir)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, shards_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which may be empty.

    Shards are written to ``shards_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"shards_dir": shards_dir} if stage is write_token_ids else {}
        docs = materialize(stage(spark, docs, sf_dir, **options))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--source-dir",
        required=True,
        help="the folder with the documents and benchmark tables",
    )
    parser.add_argument(
        "--shards-dir", required=True, help="a new folder for the token shards"
    )
    given = parser.parse_args()
    index = run(build_session("corpus pipeline"), given.source_dir, given.shards_dir)
    index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
