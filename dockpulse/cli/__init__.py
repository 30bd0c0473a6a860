"""Command-line interface. ``python -m dockpulse COMMAND --help`` describes each job and its input and output paths."""

import argparse
import inspect
from collections.abc import Sequence

import dockpulse
from dockpulse.cli import batch, learning, streams
from dockpulse.cli.options import Command
from dockpulse.session import build_session

_COMMANDS = (*batch.COMMANDS, *learning.COMMANDS, *streams.COMMANDS)


def build_parser(commands: Sequence[Command] = _COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="dockpulse", description=dockpulse.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in commands:
        description = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=command.run)
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Command] = _COMMANDS
) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser(commands).parse_args(argv)
    options.run(build_session(f"dockpulse {options.command}"), options)
