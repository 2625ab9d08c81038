"""Apply one corpus operator to a folder of tables and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerloom.catalog import get_area_queries
from ledgerloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = get_area_queries("llm")
    parser = argparse.ArgumentParser(
        prog="python -m ledgerloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="name", metavar="OPERATOR", required=True)
    for name, query in queries.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument("data_dir", help="the folder of corpus tables")
        subparser.add_argument("output", help="a new folder for the report")
    args = parser.parse_args(argv)
    queries[args.name](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
