"""Batch commands that populate a store or maintain its tables."""

from __future__ import annotations

from argparse import Namespace

from topuplens.cli.options import (
    add_command,
    add_data_option,
    add_days_option,
    add_store_option,
    open_store,
    get_spark_session,
)
from topuplens.jobs import (
    backfill,
    compaction,
    counter_repair,
    offset_commits,
    payer_summaries,
    restatement,
    risk_scoring,
)
from topuplens.plans.inputs import read_log_orders, read_archive_orders
from topuplens.sources.keyvalue import read_entries, redis_at
from topuplens.sources.tables import (
    BATCH_RANGES,
    COUNTER_STORE,
    LANDED_VALUES,
    OFFSET_HASHES,
    PROVINCES,
    RECHARGE_NOTICES,
    STORED_OFFSETS,
    TOPIC_LOG,
)
from topuplens.streaming import kpi_job, landing_job, order_status


def import_kpi(options: Namespace) -> None:
    """Bootstrap a store from the counters and offsets of a previous KPI job deployment."""
    spark = get_spark_session(options)
    if options.redis:
        entries_df = read_entries(spark, redis_at(options.redis), f"{options.prefix}:*")
        offsets_df = read_entries(spark, redis_at(options.redis), f"*-{options.group}")
        offsets_df = offsets_df.withColumnRenamed("store_key", "hash_key")
    else:
        entries_df = COUNTER_STORE.read(spark, options.data)
        offsets_df = OFFSET_HASHES.read(spark, options.data)
    kpi_job.import_kpi_state(
        open_store(options), entries_df, offsets_df, options.prefix
    )


def import_landing(options: Namespace) -> None:
    """Bootstrap a store from the values and offsets of a previous landing job deployment."""
    spark = get_spark_session(options)
    offsets_df = STORED_OFFSETS.read(spark, options.data)
    values_df = LANDED_VALUES.read(spark, options.data)
    landing_job.import_landing_state(open_store(options), offsets_df, values_df)


def load_status(options: Namespace) -> None:
    """Bootstrap the current order status table from the archive."""
    notices_df = RECHARGE_NOTICES.read(get_spark_session(options), options.data)
    order_status.bootstrap_order_status(open_store(options), notices_df)


def rebuild_history(options: Namespace) -> None:
    """Rebuild the KPI history for the days covered by the archive."""
    spark = get_spark_session(options)
    notices_df = RECHARGE_NOTICES.read(spark, options.data)
    backfill.backfill(
        open_store(options), notices_df, PROVINCES.read(spark, options.data)
    )


def restate(options: Namespace) -> None:
    """Merge new orders from the log into the daily totals, initialized from the archive."""
    spark = get_spark_session(options)
    store = open_store(options)
    restatement.initialize_totals(store, RECHARGE_NOTICES.read(spark, options.data))
    restatement.restate(store, TOPIC_LOG.read(spark, options.data))


def summarise_payers(options: Namespace) -> None:
    """Store a sketch of each archived day's payers, for rolling distinct counts."""
    orders_df = read_archive_orders(get_spark_session(options), options.data)
    payer_summaries.summarise_payers(open_store(options), orders_df)


def train_risk(options: Namespace) -> None:
    """Train a recharge failure risk model on the archive and save it to the store."""
    risk_scoring.train(
        open_store(options),
        read_archive_orders(get_spark_session(options), options.data),
    )


def apply_commits(options: Namespace) -> None:
    """Upsert stored offsets from the last processed batch range per group and partition."""
    ranges_df = BATCH_RANGES.read(get_spark_session(options), options.data)
    offset_commits.upsert_offset_commits(open_store(options), ranges_df)


def repair_counters(options: Namespace) -> None:
    """Recompute the given days' counters from the log, which must contain all their orders."""
    if not options.days:
        options.refuse("name the days to repair with --day")
    spark = get_spark_session(options)
    store = open_store(options)
    orders_df = read_log_orders(spark, options.data)
    provinces_df = PROVINCES.read(spark, options.data)
    counter_repair.repair_counters(
        store, orders_df, provinces_df, options.days, options.prefix
    )


def compact(options: Namespace) -> None:
    """Compact each date partition and print the paths that are no longer referenced.

    Nothing is deleted. If a job is writing, the list includes its uncommitted batch.
    """
    store = open_store(options)
    compaction.compact(store, options.days)
    for path in compaction.find_unused_paths(store):
        print(path)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "import-kpi", import_kpi)
    add_store_option(parser)
    source_group = parser.add_mutually_exclusive_group(required=True)
    add_data_option(source_group, required=False)
    source_group.add_argument(
        "--redis", metavar="URL", help="server that holds counters and offsets"
    )
    parser.add_argument(
        "--prefix", default=kpi_job.KPI_PREFIX, help="start of the counters' keys"
    )
    parser.add_argument(
        "--group", default=kpi_job.KPI_GROUP, help="group to fetch from --redis"
    )

    table_commands = {
        "import-landing": import_landing,
        "load-status": load_status,
        "backfill": rebuild_history,
        "restate": restate,
        "summarise-payers": summarise_payers,
        "train-risk": train_risk,
        "apply-commits": apply_commits,
    }
    for name, handler in table_commands.items():
        parser = add_command(subparsers, name, handler)
        add_store_option(parser)
        add_data_option(parser)

    parser = add_command(subparsers, "repair-counters", repair_counters)
    add_store_option(parser)
    add_data_option(parser)
    add_days_option(parser)
    parser.add_argument(
        "--prefix", default=kpi_job.KPI_PREFIX, help="start of the counters' keys"
    )

    parser = add_command(subparsers, "compact", compact)
    add_store_option(parser)
    add_days_option(parser)
