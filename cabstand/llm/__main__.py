"""Run a corpus query: ``python -m cabstand.llm NAME --source FOLDER --output NEW_FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabstand.llm import queries
from cabstand.session import get_session

_QUERIES = (
    queries.warc_round_trip,
    queries.compression_quality,
    queries.site_quality_scores,
    queries.toxicity_scores,
    queries.backoff_scores,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        "cabstand.llm", description="Corpus jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in _QUERIES:
        help_text = inspect.getdoc(query).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=help_text)
        subparser.add_argument(
            "--source", required=True, help="folder with the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    args.query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
