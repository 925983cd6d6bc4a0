"""Shared CLI options, and helpers that build the Spark session and store from them."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from topuplens.session import session_builder
from topuplens.sinks.store import Store


def add_command(
    subparsers, name: str, handler: Callable[[Namespace], None]
) -> ArgumentParser:
    """Add a subcommand, using the docstring of ``handler`` as its help text."""
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(run=handler, refuse=parser.error)
    add_key_value_option(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--verbose", action="store_true", help="log each batch's offset ranges"
    )
    return parser


def add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add a repeatable option that collects ``(key, value)`` pairs."""
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=f"{help_text}; may be repeated",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def add_store_option(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--store", required=required, help="shared folder of the job's tables"
    )


def add_data_option(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--data", required=required, help="folder of input tables, as NAME.parquet"
    )


def add_days_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--day",
        dest="days",
        action="append",
        metavar="yyyyMMdd",
        help="only this day; repeatable",
    )


def get_spark_session(options: Namespace) -> SparkSession:
    """Get or create the Spark session. The Spark UI is disabled unless ``--conf`` enables it."""
    builder = session_builder(f"topuplens {options.command}")
    return builder.config(map=dict(options.conf)).getOrCreate()


def open_store(options: Namespace) -> Store:
    return Store(get_spark_session(options), options.store)
