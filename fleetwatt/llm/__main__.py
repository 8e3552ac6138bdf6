"""The command line: ``python -m fleetwatt.llm <query> --source-dir FOLDER --output-dir FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetwatt.llm import queries
from fleetwatt.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.main_texts,
    queries.warc_index,
    queries.document_languages,
    queries.quality_verdicts,
    queries.similarity_groups,
    queries.deduplicated_passages,
    queries.passage_digests,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.token_trees,
    queries.edited_token_trees,
    queries.token_shard_index,
    queries.whitened_embeddings,
    queries.embedding_codes,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="fleetwatt.llm", description="Apply one corpus operator to a whole table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.partition("\n")[0].replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--source-dir", required=True, help="the folder with the tables"
        )
        subparser.add_argument(
            "--output-dir", required=True, help="a new folder for the result"
        )
        if "files_dir" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--files-dir",
                required=True,
                help="a new folder for the files that are written",
            )
    args = vars(parser.parse_args(argv))
    query = args.pop("query")
    output_dir = args.pop("output_dir")
    spark = SparkSession.getActiveSession() or build_session(
        f"fleetwatt {query.__name__}"
    )
    query(spark, **args).write.parquet(output_dir)


if __name__ == "__main__":
    main()
