"""Run a corpus query on a data folder, and write its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ordermill.llm.queries import QUERIES
from ordermill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ordermill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="folder with documents.parquet and its companions"
        )
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
