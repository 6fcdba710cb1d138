"""Run a corpus query on an archive of Parquet tables, and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from playstrata.llm import queries
from playstrata.session import start_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m playstrata.llm", description=__doc__
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--archive",
        required=True,
        help="folder of documents.parquet and the tables that go with it",
    )
    parser.add_argument(
        "--output", required=True, help="new folder to write the result to, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = start_session(f"playstrata {args.name}")
    QUERIES[args.name](spark, args.archive).write.parquet(args.output)


if __name__ == "__main__":
    main()
