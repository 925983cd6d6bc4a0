"""Commands that run a streaming job until it is stopped or has processed all available input."""

from __future__ import annotations

import math
import pkgutil
import signal
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame

from topuplens.cli.options import (
    add_command,
    add_data_option,
    add_key_value_option,
    add_store_option,
    open_store,
    get_spark_session,
)
from topuplens.jobs.compaction import StoreMaintenance
from topuplens.operators.notices import RECHARGE_SERVICE
from topuplens.sinks.keyvalue import publish_entries
from topuplens.sinks.store import Store
from topuplens.sources.keyvalue import redis_at
from topuplens.sources.logs import BATCH_SECONDS, FileLog, KafkaLog, LogSource
from topuplens.sources.provinces import standard_provinces
from topuplens.sources.tables import PAYMENT_NOTICES, PROVINCES, RECHARGE_NOTICES
from topuplens.streaming import activity, boards, kpi_job, landing_job
from topuplens.streaming.confirmations import start_payment_watch
from topuplens.streaming.cuts import BatchChunker
from topuplens.streaming.deduplication import start_deduplicated_kpi
from topuplens.streaming.order_status import start_status_updates
from topuplens.streaming.runner import StreamJob
from topuplens.streaming.service_split import start_service_split
from topuplens.workspace import Location

_WATCHES = {
    "rate-alerts": boards.start_rate_alerts,
    "distinct-hours": start_deduplicated_kpi,
    "payer-sessions": activity.start_payer_sessions,
    "order-status": start_status_updates,
}
_WATCHES_WITH_NAMES = {
    "leaderboard": boards.start_leaderboard,
    "silences": activity.start_silence_watch,
}


def count(options: Namespace) -> None:
    """Maintain running counters per day, hour, minute and province.

    Each batch's counters, rejected records and offsets are committed atomically.
    """
    publish = (
        partial(publish_entries, connect=redis_at(options.redis))
        if options.redis
        else None
    )
    store = open_store(options)
    job = kpi_job.start_kpi_job(
        _build_source(options),
        store,
        _load_provinces(options),
        group=options.group,
        prefix=options.prefix,
        interval_seconds=options.interval,
        service=options.service,
        from_offsets=options.from_offsets,
        cuts=BatchChunker(max_offsets=options.commit_limit),
        publish=publish,
    )
    _supervise(job, options, store)


def land(options: Namespace) -> None:
    """Append every unread raw message to a value table exactly once."""
    source = _build_source(options)
    commit_limit = options.commit_limit
    job_kwargs = {"group": options.group, "interval_seconds": options.interval}
    if options.database:
        database = pkgutil.resolve_name(options.database)
        job_kwargs["records_per_commit"] = (
            commit_limit or landing_job.RECORDS_PER_COMMIT
        )
        job = landing_job.start_database_landing(
            get_spark_session(options), source, database, **job_kwargs
        )
        _supervise(job, options)
    else:
        store = open_store(options)
        job_kwargs |= {
            "from_offsets": options.from_offsets,
            "cuts": BatchChunker(max_offsets=commit_limit),
        }
        _supervise(
            landing_job.start_landing_job(source, store, **job_kwargs), options, store
        )


def watch(options: Namespace) -> None:
    """Continuously update the selected table from the log."""
    records_df = _build_source(options).open_all(get_spark_session(options))
    store = open_store(options)
    if options.table in _WATCHES:
        job = _WATCHES[options.table](records_df, store, options.interval)
    else:
        start_job = _WATCHES_WITH_NAMES[options.table]
        job = start_job(records_df, store, _load_provinces(options), options.interval)
    _supervise(job, options, store)


def watch_payments(options: Namespace) -> None:
    """Track payments that are not confirmed by a recharge within ten minutes."""
    spark = get_spark_session(options)
    payments_df = PAYMENT_NOTICES.stream(spark, options.data)
    recharges_df = RECHARGE_NOTICES.stream(spark, options.data)
    store = open_store(options)
    _supervise(
        start_payment_watch(payments_df, recharges_df, store, options.interval),
        options,
        store,
    )


def split(options: Namespace) -> None:
    """Write the combined log to storage, partitioned by service and date."""
    records_df = _build_source(options).open_all(get_spark_session(options))
    if options.drain:
        start_service_split(records_df, options.output).awaitTermination()
    else:
        query = start_service_split(records_df, options.output, options.interval)
        _run_until_stopped(query.awaitTermination, query.stop, options)


def _build_source(options: Namespace) -> LogSource:
    topics = [name for name, _ in options.topics]
    if options.files:
        if options.max_rate:
            options.refuse("files are limited by --files-per-batch, not by --max-rate")
        return FileLog(
            options.files, options.files_per_batch, topics, options.in_offset_order
        )
    if not topics:
        options.refuse("--kafka needs at least one --topic")
    if options.max_rate and options.interval <= 0:
        options.refuse("--max-rate needs a positive --interval")
    partition_counts = {name: count for name, count in options.topics if count}
    max_offsets_per_trigger = options.max_rate and math.ceil(
        options.max_rate * options.interval
    )
    return KafkaLog(
        options.kafka,
        topics,
        partition_counts,
        max_offsets_per_trigger,
        dict(options.kafka_option),
    )


def _load_provinces(options: Namespace) -> DataFrame:
    spark = get_spark_session(options)
    if options.provinces:
        return spark.read.schema(PROVINCES.schema).parquet(options.provinces)
    return standard_provinces(spark)


def _supervise(job: StreamJob, options: Namespace, store: Store | None = None) -> None:
    with StoreMaintenance(store).in_background() if store else nullcontext():
        if options.drain:
            job.drain()
        else:
            _run_until_stopped(job.wait, job.stop, options)


def _run_until_stopped(
    await_termination: Callable[[int], bool],
    stop: Callable[[], None],
    options: Namespace,
) -> None:
    """Wait for SIGINT, SIGTERM or the stop file, then stop the job. Raise if it fails first."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    stop_file = options.stop_file and Location(
        get_spark_session(options), options.stop_file
    )
    try:
        while not await_termination(1):
            if stop_requested.is_set() or (stop_file and stop_file.exists()):
                break
    finally:
        stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "kpi", count)
    add_store_option(parser)
    _add_consumer_options(parser, kpi_job.KPI_GROUP)
    _add_provinces_option(parser)
    parser.add_argument(
        "--prefix", default=kpi_job.KPI_PREFIX, help="start of the counters' keys"
    )
    parser.add_argument(
        "--service", default=RECHARGE_SERVICE, help="serviceName to count"
    )
    parser.add_argument(
        "--redis", metavar="URL", help="also publish changes to this server"
    )

    parser = add_command(subparsers, "land", land)
    sink_group = parser.add_mutually_exclusive_group(required=True)
    add_store_option(sink_group, required=False)
    sink_group.add_argument(
        "--database", metavar="MODULE:NAME", help="a Database object to land in"
    )
    _add_consumer_options(parser, landing_job.LANDING_GROUP)

    parser = add_command(subparsers, "watch", watch)
    parser.add_argument("table", choices=[*_WATCHES_WITH_NAMES, *_WATCHES])
    add_store_option(parser)
    _add_source_options(parser)
    _add_provinces_option(parser)

    parser = add_command(subparsers, "watch-payments", watch_payments)
    add_store_option(parser)
    add_data_option(parser)
    _add_trigger_options(parser)

    parser = add_command(subparsers, "split", split)
    parser.add_argument(
        "--output", required=True, help="shared folder for the separate logs"
    )
    _add_source_options(parser)


def _add_consumer_options(parser: ArgumentParser, group: str) -> None:
    _add_source_options(parser)
    parser.add_argument(
        "--group", default=group, help="consumer group (default: %(default)s)"
    )
    parser.add_argument(
        "--commit-limit",
        type=_parse_positive_int,
        metavar="RECORDS",
        help="most records of one partition in one commit; a larger batch takes several",
    )
    parser.add_argument(
        "--from-offsets",
        action="store_true",
        help="resume from stored offsets, not the checkpoint",
    )


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", metavar="PATH", help="Parquet file or folder of log records"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    parser.add_argument(
        "--topic",
        dest="topics",
        type=_parse_topic,
        action="append",
        default=[],
        metavar="NAME[:PARTITIONS]",
        help="a topic to read; may be repeated. Its number of partitions is needed only if the "
        "group has Kafka offsets, but none for the topic's last partition",
    )
    parser.add_argument(
        "--max-rate",
        type=_parse_positive_int,
        help="most Kafka records per second, of all partitions together",
    )
    add_key_value_option(
        parser, "--kafka-option", "an option of Spark's Kafka connector"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="files that one batch takes, at most"
    )
    parser.add_argument(
        "--in-offset-order",
        action="store_true",
        help="promise that no file has lower offsets than an older one",
    )
    _add_trigger_options(parser)


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=float,
        default=BATCH_SECONDS,
        help="seconds between batches (default: %(default)s)",
    )
    stop_group = parser.add_mutually_exclusive_group()
    stop_group.add_argument(
        "--drain", action="store_true", help="stop when there is nothing new"
    )
    stop_group.add_argument(
        "--stop-file", metavar="PATH", help="stop once this file exists"
    )


def _add_provinces_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--provinces", metavar="PATH", help="Parquet table of province names"
    )


def _parse_positive_int(text: str) -> int:
    if not (text.isdecimal() and int(text) > 0):
        raise ArgumentTypeError(f"expected a positive number, got {text!r}")
    return int(text)


def _parse_topic(text: str) -> tuple[str, int | None]:
    name, colon, partition_count = text.partition(":")
    if not name:
        raise ArgumentTypeError(f"expected NAME or NAME:PARTITIONS, got {text!r}")
    return name, _parse_positive_int(partition_count) if colon else None
