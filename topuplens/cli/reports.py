"""Commands that show or save a ready-made query, or what a job has stored."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from topuplens.cli.options import (
    add_command,
    add_data,
    add_days,
    add_store,
    open_store,
    session,
)
from topuplens.jobs import (
    backfill,
    counter_repair,
    payer_summaries,
    restatement,
    risk_scoring,
)
from topuplens.operators import counters, sketches
from topuplens.plans.catalog import QUERIES
from topuplens.plans.inputs import live_orders
from topuplens.sources.logs import FileLog
from topuplens.streaming import (
    activity,
    boards,
    confirmations,
    consumer,
    deduplication,
    kpi_job,
    landing_job,
    order_status,
)

_TABLES = {
    "counters": kpi_job.COUNTERS,
    "quarantine": kpi_job.QUARANTINE,
    "offset-hashes": consumer.OFFSET_ENTRIES,
    "offsets": consumer.OFFSET_ROWS,
    "values": landing_job.VALUES,
    "leaderboard": boards.LEADERBOARD,
    "rate-alerts": boards.RATE_WINDOWS,
    "silences": activity.SILENCES,
    "distinct-hours": deduplication.DISTINCT_HOURS,
    "order-status": order_status.ORDER_STATUS,
    "unconfirmed-payments": confirmations.UNCONFIRMED,
    "history": backfill.KPI_HISTORY,
    "archive-quarantine": backfill.ARCHIVE_QUARANTINE,
    "day-totals": restatement.DAY_TOTALS,
    "corrections": counter_repair.CORRECTIONS,
}
_COUNTER_VIEWS = {
    "kpis": counters.read_kpis,
    "top-provinces": counters.read_top_provinces,
}
_STORE_VIEWS = {
    "entries": kpi_job.export_entries,
    "batch-health": consumer.batch_health,
    "payer-sessions": activity.payer_sessions,
    "rolling-payers": lambda store: sketches.rolling_payers(
        store.read(payer_summaries.PAYER_SKETCHES)
    ),
}


def list_queries(_options: Namespace) -> None:
    """List the ready-made queries."""
    width = max(map(len, QUERIES))
    print(
        "\n".join(
            f"{name:{width}}  {inspect.getdoc(run)}" for name, run in QUERIES.items()
        )
    )


def query(options: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _deliver(QUERIES[options.name](session(options), options.data), options)


def read(options: Namespace) -> None:
    """Read a store's latest commit. This is safe while a job writes to it."""
    store = open_store(options)
    table = _TABLES.get(options.view)
    if options.view in _COUNTER_VIEWS:
        rows = _COUNTER_VIEWS[options.view](
            kpi_job.counter_entries(store, options.days)
        )
    elif options.days and not (table and table.date):
        options.refuse(f"{options.view} can't be read by --day")
    elif table:
        rows = store.read(table, options.days)
    elif options.view == "batch-health" and options.files:
        rows = consumer.batch_health(
            store, FileLog(options.files).records(session(options))
        )
    else:
        rows = _STORE_VIEWS[options.view](store)
    _deliver(rows, options)


def score_risk(options: Namespace) -> None:
    """Score the log's orders with the model that train-risk has stored."""
    orders = live_orders(session(options), options.data)
    _deliver(risk_scoring.score(open_store(options), orders), options)


def _deliver(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.save(options.output, options.format, header=True)
    else:
        rows.show(options.rows, truncate=60)


def add_commands(commands) -> None:
    add_command(commands, "list", list_queries)

    parser = add_command(commands, "query", query)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="a name that `list` prints"
    )
    add_data(parser)
    _add_output(parser)

    parser = add_command(commands, "read", read)
    views = [*_COUNTER_VIEWS, *_STORE_VIEWS, *_TABLES]
    parser.add_argument(
        "view", choices=views, metavar="VIEW", help="one of %(choices)s"
    )
    add_store(parser)
    add_days(parser)
    parser.add_argument(
        "--files", metavar="PATH", help="the log, for the backlog in batch-health"
    )
    _add_output(parser)

    parser = add_command(commands, "score-risk", score_risk)
    add_store(parser)
    add_data(parser)
    _add_output(parser)


def _add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="new folder to save all rows in"
    )
    parser.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
