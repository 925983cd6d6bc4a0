"""Tests that batch jobs are idempotent and modify only the day partitions in their input."""

from pyspark.sql.functions import col, explode, expr

from tests.builders import (
    at,
    make_dataframe,
    make_message,
    make_notice,
    make_orders_df,
    make_log_record,
)
from tests.comparing import rows
from topuplens.jobs import backfill, offset_commits, payer_summaries, restatement
from topuplens.operators.sketches import estimate_rolling_payers
from topuplens.sources.tables import (
    BATCH_RANGES,
    COUNTER_STORE,
    RECHARGE_NOTICES,
    STORED_OFFSETS,
    TOPIC_LOG,
)
from topuplens.streaming.consumer import OFFSET_ROWS
from topuplens.streaming.kpi_job import COUNTERS, read_counter_entries
from topuplens.streaming.landing_job import import_landing_state


def make_failed_notice(day):
    return make_notice(requestId=f"{day}1200", bussinessRst="1001")


def test_backfill_overwrites_only_days_in_input(spark, store, provinces):
    def run_backfill(*archive):
        backfill.backfill(
            store, make_dataframe(spark, RECHARGE_NOTICES, archive), provinces
        )
        return (
            rows(store.read(backfill.KPI_HISTORY).select("day", "total")),
            rows(store.read(backfill.ARCHIVE_QUARANTINE).select("day", "reason")),
        )

    initial = [
        make_notice(),
        make_notice(chargefee="?"),
        make_notice(requestId=None),
        make_failed_notice("junk/one"),
    ]
    initial += [
        make_notice(at(days=1)),
        make_notice(at(days=2)),
        make_failed_notice("junk/two"),
    ]
    assert run_backfill(*initial) == run_backfill(*initial)

    invalid_day_notices = [make_failed_notice("junk/one")] * 3
    assert run_backfill(
        make_notice(),
        make_notice(),
        make_notice(at(days=1), chargefee="?"),
        *invalid_day_notices,
    ) == (
        [("20240228", 2), ("20240301", 1), ("junk/one", 3), ("junk/two", 1)],
        [(None, "request_id_too_short"), ("20240229", "money_invalid")],
    )


def test_duplicate_rejects_are_quarantined_as_one_full_row_with_count(
    spark, store, provinces
):
    invalid_notice = make_notice(chargefee="?")
    archive_df = make_dataframe(spark, RECHARGE_NOTICES, [invalid_notice] * 3)
    backfill.backfill(store, archive_df, provinces)
    quarantined = rows(store.read(backfill.ARCHIVE_QUARANTINE))
    assert quarantined == [(*rows(archive_df)[0], "20240228", "money_invalid", 3)]


def test_restatement_adds_each_record_once_and_preserves_other_days(spark, store):
    table = restatement.DAY_TOTALS
    archive = [make_notice(at(days=-1)), make_notice(provinceCode=None)]
    restatement.initialize_totals(
        store, make_dataframe(spark, RECHARGE_NOTICES, archive)
    )
    previous_day_files = store.read(table, ["20240227"]).inputFiles()

    log = [
        make_log_record(0, make_message(provinceCode=None)),
        make_log_record(1, make_message(at(days=1))),
    ]
    for records in (log[:1], log, log):
        restatement.restate(store, make_dataframe(spark, TOPIC_LOG, records))

    assert rows(
        store.read(table).select("day", "province_code", "total", "added", "change")
    ) == [
        ("20240227", "100", 1, 0, "kept"),
        ("20240228", None, 2, 1, "updated"),
        ("20240229", "100", 1, 1, "inserted"),
    ]
    assert store.read(table, ["20240227"]).inputFiles() == previous_day_files


def test_restatement_merges_out_of_order_offsets(spark, store):
    added_counts = []
    for offsets in (
        [8, 9, 200],
        [3, 8, 9, 200],
        [3, 8, 9, 200],
        [63, 64],
        [9, 63, 127, 2**40],
    ):
        restatement.restate(
            store,
            make_dataframe(
                spark, TOPIC_LOG, [make_log_record(n, make_message()) for n in offsets]
            ),
        )
        added_counts.append(store.read(restatement.DAY_TOTALS).first().added)
    assert added_counts == [3, 4, 4, 6, 8]


def test_offset_upsert_is_idempotent_and_keeps_latest_commit_on_rewind(spark, store):
    import_landing_state(
        store,
        make_dataframe(spark, STORED_OFFSETS, [("t", 0, 50, "g"), ("t", 1, 7, "g")]),
    )
    ranges = [("g", "t", 0, 50, 90, at()), ("g", "t", 0, 10, 20, at(seconds=2))]
    for _ in range(2):
        offset_commits.upsert_offset_commits(
            store, make_dataframe(spark, BATCH_RANGES, ranges)
        )
        assert rows(store.read(OFFSET_ROWS)) == [("t", 0, 20, "g"), ("t", 1, 7, "g")]


def test_payer_sketches_merge_across_runs(spark, store):
    for days, payers in ((0, "ab"), (1, "x"), (1, "bc"), (7, "d")):
        orders_df = make_orders_df(
            spark, [make_notice(at(days=days), payer=payer) for payer in payers]
        )
        payer_summaries.summarise_payers(store, orders_df)
    assert rows(
        estimate_rolling_payers(store.read(payer_summaries.PAYER_SKETCHES))
    ) == [
        ("20240228", 2, 2, 2, 2),
        ("20240229", 2, 2, 3, 3),
        ("20240306", 1, 1, 3, 4),
    ]


def test_payer_sketch_size_is_bounded(spark, store):
    orders_df = make_orders_df(spark, [make_notice()]).withColumn(
        "n", explode(expr("sequence(1, 300000)"))
    )
    payer_summaries.summarise_payers(
        store, orders_df.withColumn("payer", col("n").cast("string"))
    )
    [(_, success_count, sketch)] = rows(store.read(payer_summaries.PAYER_SKETCHES))
    assert success_count == 300_000 and len(sketch) < 17_000
