"""Run a built-in corpus query: ``python -m holdfast.llm NAME --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from holdfast.llm.queries import QUERIES
from holdfast.runtime import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result as Parquet. The output directory must not already exist."""
    parser = argparse.ArgumentParser(
        prog="holdfast.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("--data", required=True, help="the corpus folder")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = get_or_create_session(f"holdfast {options.query.__name__}")
    options.query(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
