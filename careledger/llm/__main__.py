"""Run one corpus query on a data folder."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from careledger.llm import queries
from careledger.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="careledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="folder with documents.parquet and labels.parquet",
            )
            subparser.add_argument(
                "--save",
                required=True,
                help="new folder to write the result to as Parquet",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(args.name), args.data
    ).write.parquet(args.save)


if __name__ == "__main__":
    main()
