"""Command-line interface with one subcommand for each scheduled or manually run job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException

from flightloom.cli import batch, models, reports, storage, streams
from flightloom.cli.options import Commands
from flightloom.errors import JobError
from flightloom.session import build_session

log = logging.getLogger(__name__)

COMMAND_GROUPS = tuple(
    module.commands for module in (streams, batch, storage, reports, models)
)


def build_parser(
    program: str = "flightloom",
    description: str = "Aircraft state data on Spark.",
    groups: Sequence[Commands] = COMMAND_GROUPS,
) -> argparse.ArgumentParser:
    """Build the argument parser for the given command groups."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    for group in groups:
        group.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI for aircraft state jobs."""
    return run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run the selected command and return the exit code: 0 on success, 1 if the job failed."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flightloom").setLevel(logging.INFO)
    try:
        args.run(build_session(master=args.master), args)
    except (JobError, PySparkException) as exc:
        log.error("%s", exc)
        return 1
    return 0
