"""Run a ready-made query over a corpus's tables, and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flightlens.llm import queries
from flightlens.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query, creating a Spark session if none is provided."""
    query_help = "\n".join(
        f"  {name:<26}{query.__doc__}" for name, query in QUERIES.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "flightlens.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=formatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument(
        "--tables", required=True, help="the folder of the corpus's tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
