"""Command-line interface with one subcommand per job. Jobs log reports and write output folders."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from centwise.cli import batch, streams, tables
from centwise.errors import CentwiseError
from centwise.session import build_session

COMMANDS = [*batch.COMMANDS, *tables.COMMANDS, *streams.COMMANDS]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("centwise").setLevel(logging.INFO)
    try:
        result_df = options.run(build_session(f"centwise {options.job}"), options)
    except CentwiseError as error:
        print(f"centwise: {error}", file=sys.stderr)
        return 1
    if result_df is not None and options.show:
        result_df.printSchema()
        result_df.show(options.show)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="centwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.purpose, description=command.purpose
        )
        for argument in command.arguments:
            subparser.add_argument(argument.name, **argument.settings)
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        subparser.set_defaults(run=command.run, show=command.rows_shown)
    return parser
