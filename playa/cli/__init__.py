"""Command-line interface with one command per job, for use by a scheduler. Exits with a non-zero status on failure."""

import logging
from collections.abc import Sequence

from playa.cli.commands import Commands
from playa.cli.options import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playa").setLevel(logging.INFO)
    options.command(Commands(options))
