"""Command-line interface. Each job and operation is a subcommand with options derived from its signature."""

import argparse
import logging
from collections.abc import Callable, Sequence

from kerbline.cli import operations
from kerbline.cli.arguments import add_command
from kerbline.cli.jobs import JOBS
from kerbline.operators.checks import DataQualityError
from kerbline.session import build_session

COMMANDS = (*operations.OPERATIONS, *JOBS)


def build_parser(functions: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many result rows (default 20)",
    )
    parent_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )

    parser = argparse.ArgumentParser(
        "kerbline", description="PySpark jobs for a taxi data platform."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for function in functions:
        add_command(subparsers, function, parent_parser)
    return parser
