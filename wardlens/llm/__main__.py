"""Command-line entry point: ``python -m wardlens.llm <query> <dataset> <target>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlens.llm import queries
from wardlens.session import build_session

COMMANDS = (
    queries.license_scan,
    queries.sentencepiece_ids,
    queries.document_token_counts,
    queries.backoff_scores,
    queries.quality_grades,
    queries.rule_verdicts,
    queries.simhash_groups,
    queries.nearest_vectors,
    queries.packed_pieces,
    queries.token_records,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given on the command line and write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="wardlens.llm", description="Prepare a corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("dataset")
        subparser.add_argument("target", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.dataset).write.parquet(args.target)


if __name__ == "__main__":
    main()
