"""Run one corpus query on a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from tickloom.llm.queries import QUERIES
from tickloom.session import open_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query in the arguments, by default those of the process."""
    parser = argparse.ArgumentParser(prog="tickloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(query=query, output=None)
        command.add_argument(
            "--data", required=True, help="folder with the corpus tables"
        )
        command.add_argument(
            "--report", help="new Parquet folder; without it, some rows are shown"
        )
        if "output" in inspect.signature(query).parameters:
            command.add_argument(
                "--output", required=True, help="new folder for the shards"
            )

    args = parser.parse_args(argv)
    report = args.query(open_session(), args.data, *filter(None, [args.output]))
    if args.report:
        report.write.parquet(args.report)
    else:
        report.show()


if __name__ == "__main__":
    main()
