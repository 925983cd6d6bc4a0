"""Recharge KPIs from payment-platform logs: streaming jobs, store maintenance, and reports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from topuplens.cli import reports, streams, upkeep


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topuplens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (streams, upkeep, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("topuplens").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    options.run(options)
