"""Run a corpus query on a folder of input tables, or work on token files and web archives."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from topuplens.llm import queries, token_files, warc
from topuplens.llm.tables import read_table
from topuplens.session import session_builder


def _query(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(options.query(spark, options.data), options)


def _tokenize(spark: SparkSession, options: Namespace) -> None:
    """Write the documents as flat token files, and list where each one went."""
    docs = read_table(spark, options.data, "documents")
    vocabulary = token_files.Vocabulary.load(options.ranks)
    _write_or_show(
        token_files.write_token_files(docs, options.tokens, vocabulary), options
    )


def _scan_tokens(spark: SparkSession, options: Namespace) -> None:
    """Find the documents in existing flat token files, and count their tokens."""
    found = token_files.scan_token_files(
        spark, options.tokens, options.end_id, options.id_bytes
    )
    _write_or_show(found, options)


def _deduplicate_archives(spark: SparkSession, options: Namespace) -> None:
    """Copy existing web archives, with revisit records for the repeated payloads."""
    folders = options.archives, options.output
    print(
        warc.deduplicate_archives(spark, *folders, options.min_payload_bytes),
        "new revisits",
    )


def _read_archives(spark: SparkSession, options: Namespace) -> None:
    """Read each capture of some web archives with its full payload, also the revisits."""
    _write_or_show(warc.read_pages(spark, options.archives), options)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m topuplens.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    data, archives, output = (ArgumentParser(add_help=False) for _ in range(3))
    data.add_argument("--data", required=True, help="folder of input tables")
    archives.add_argument(
        "--archives", required=True, help="folder of *.warc and *.warc.gz files"
    )
    output.add_argument(
        "--output", metavar="PATH", help="new folder to save all rows in"
    )

    def add(action: Callable, *parents: ArgumentParser) -> ArgumentParser:
        summary = action.__doc__.splitlines()[0]
        command = commands.add_parser(
            action.__name__.lstrip("_"), help=summary, parents=parents
        )
        command.set_defaults(action=action)
        return command

    for query in queries.ALL:
        add(query, data, output).set_defaults(action=_query, query=query)

    command = add(_tokenize, data, output)
    command.add_argument(
        "--tokens", required=True, help="new folder for the token files"
    )
    command.add_argument(
        "--ranks", help="a .tiktoken rank file, by default one in TOKENIZER_DIR"
    )

    command = add(_scan_tokens, output)
    command.add_argument("--tokens", required=True, help="folder of *.bin files")
    command.add_argument(
        "--end-id", required=True, type=int, help="the id that ends a document"
    )
    command.add_argument(
        "--id-bytes", type=int, choices=(2, 4), default=2, help="width of an id"
    )

    command = add(_deduplicate_archives, archives)
    command.add_argument("--output", required=True, help="new folder for the archives")
    command.add_argument(
        "--min-payload-bytes", type=int, default=0, help="smaller ones all stay"
    )

    add(_read_archives, archives, output)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.action(session_builder("topuplens corpus").getOrCreate(), options)


if __name__ == "__main__":
    main()
