"""Tests for atomic commits, folder compaction and cleanup of unused paths."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.comparing import rows
from topuplens import workspace
from topuplens.jobs import compaction
from topuplens.jobs.compaction import StoreMaintenance, find_unused_paths
from topuplens.operators.kpi import aggregate_measures
from topuplens.sinks.store import (
    RETAINED_COMMITS,
    UNDATED,
    Store,
    Table,
    partition_by_day_prefix,
)

SCHEMA = "day string, total bigint"
SUMS = Table(
    "sums",
    SCHEMA,
    partition_by_day_prefix("day"),
    lambda df: aggregate_measures(df, "day"),
)
EVENTS = Table("events", SCHEMA)


def make_unit_counts_df(spark, *days):
    return spark.createDataFrame([(day, 1) for day in days], SCHEMA).coalesce(1)


def add(store, *days):
    with store.transaction() as transaction:
        transaction.add(SUMS, make_unit_counts_df(store.root.spark, *days))


def list_written_folders(store):
    return {str(path) for path in Path(store.root.path, SUMS.name).glob("*/*")}


def list_current_folders(store):
    table_slice = store.snapshot().portion(SUMS)
    return {table_slice.location(folder).path for folder in table_slice.folders}


def test_transaction_commits_all_tables_atomically(spark, store):
    with store.transaction() as transaction:
        transaction.add(SUMS, make_unit_counts_df(spark, "20240228", "20240228"))
        transaction.add(EVENTS, make_unit_counts_df(spark, "a", "a"))
        assert rows(transaction.read(SUMS)) == [("20240228", 2)]
        assert rows(store.read(SUMS)) == rows(store.read(EVENTS)) == []
    reader = Store(spark, store.root.path)
    assert rows(reader.read(SUMS)) == [("20240228", 2)]
    assert rows(reader.read(EVENTS)) == [("a", 1), ("a", 1)]


def test_failed_transaction_rolls_back_and_orphaned_folder_is_reported(spark, store):
    add(store, "20240228")
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.replace(SUMS, make_unit_counts_df(spark, "20240301"))
        raise ZeroDivisionError
    assert rows(store.read(SUMS)) == [("20240228", 1)]
    assert (
        find_unused_paths(store)
        == sorted(list_written_folders(store) - list_current_folders(store))
        != []
    )
    add(store, "20240229")
    assert rows(store.read(SUMS)) == [("20240228", 1), ("20240229", 1)]


def test_failure_in_one_concurrent_write_aborts_transaction(spark, store):
    failing_df = make_unit_counts_df(spark, "a").withColumn(
        "total", raise_error(lit("no space")).cast("bigint")
    )
    with pytest.raises(
        PySparkException, match="no space"
    ), store.transaction() as transaction:
        transaction.add_all(
            {SUMS: make_unit_counts_df(spark, "20240228"), EVENTS: failing_df}
        )
    assert store.snapshot().version == 0


def test_conflicting_commit_fails_instead_of_overwriting(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as transaction:
        transaction.add(SUMS, make_unit_counts_df(spark, "20240228"))
        add(Store(spark, store.root.path), "20240229")
    assert rows(store.read(SUMS)) == [("20240229", 1)]


def test_invalid_days_share_undated_partition_and_keep_their_values(store):
    days = [None, "", "../x=%2F", "00000000", "20240228"]
    add(store, *days)
    assert store.snapshot().portion(SUMS).dates == {"20240228", UNDATED}
    assert rows(store.read(SUMS)) == [(day, 1) for day in days]
    assert len(store.read(SUMS, ["20240228"]).inputFiles()) == 1


def test_single_row_append_does_not_rewrite_existing_files(store):
    add(store, "20240227", "20240228")
    existing_files = set(store.read(SUMS).inputFiles())
    add(store, "20240228")
    [new_file] = set(store.read(SUMS).inputFiles()) ^ existing_files
    assert rows(store.root.spark.read.parquet(new_file)) == [("20240228", 1)]


def test_commit_file_size_stays_constant_as_data_grows(spark, store):
    sizes = set()
    for version in range(1, 6):
        with store.transaction() as transaction:
            transaction.add_all(
                {
                    EVENTS: make_unit_counts_df(spark, "a"),
                    SUMS: make_unit_counts_df(spark, f"2024020{version}"),
                }
            )
        sizes.add(store.commit_file(version).size())
    assert len(sizes) == 1


def test_replace_overwrites_exactly_the_listed_partitions(spark, store):
    add(store, "20240227", "20240228", "20240229")
    with store.transaction() as transaction:
        transaction.replace(
            SUMS, make_unit_counts_df(spark, "20240228"), ["20240228", "20240229"]
        )
    with pytest.raises(ValueError, match="outside"), store.transaction() as transaction:
        transaction.replace(SUMS, make_unit_counts_df(spark, "20240227"), ["20240228"])
    assert rows(store.read(SUMS)) == [("20240227", 1), ("20240228", 1)]


def test_compaction_during_batch_merges_small_folders_and_preserves_snapshots(
    store, monkeypatch
):
    monkeypatch.setattr(compaction, "MERGE_AT", 3)
    maintenance = StoreMaintenance(store, [SUMS])
    add(store, "20240227", "20240228")
    initial_snapshot = store.snapshot()
    for _ in range(5):
        with store.transaction() as transaction:
            transaction.add(SUMS, make_unit_counts_df(store.root.spark, "20240228"))
            maintenance.run()
            assert len(store.snapshot().portion(SUMS, ["20240228"]).folders) < 3
    assert rows(store.read(SUMS)) == [("20240227", 1), ("20240228", 6)]
    assert rows(initial_snapshot.read(SUMS)) == [("20240227", 1), ("20240228", 1)]


def test_compaction_skips_large_folder_when_merging_small_ones(
    spark, store, monkeypatch
):
    monkeypatch.setattr(compaction, "MERGE_AT", 3)
    for days in (map(str, range(5000)), "a", "b", "c"):
        with store.transaction() as transaction:
            transaction.add(EVENTS, make_unit_counts_df(spark, *days))
    StoreMaintenance(store, [EVENTS]).run()
    table_slice = store.snapshot().portion(EVENTS)
    assert [(folder.first, folder.last) for folder in table_slice.folders] == [
        (1, 1),
        (2, 4),
    ]
    assert table_slice.read().count() == 5003


def test_cleanup_removes_only_superseded_folders_from_current_run(spark, store):
    add(store, "20240228")
    previous_run_folders = list_written_folders(store)
    reopened_store = Store(spark, store.root.path)
    maintenance = StoreMaintenance(reopened_store, [SUMS], keep_seconds=0)
    for day in ("20240229", "20240301"):
        with reopened_store.transaction() as transaction:
            transaction.replace(SUMS, make_unit_counts_df(spark, day))
            maintenance.run()
    assert list_written_folders(store) > previous_run_folders | list_current_folders(
        store
    )
    maintenance.run()
    assert list_written_folders(store) == previous_run_folders | list_current_folders(
        store
    )
    assert rows(store.read(SUMS)) == [("20240301", 1)]


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    names = ["a,b", "c, {d}", "é %20"]
    for name in names:
        (tmp_path / "x,y" / name).mkdir(parents=True)
    assert workspace.Location(spark, tmp_path / "x,y").names() == names


def test_new_reader_finds_latest_commit(spark, store):
    for version in range(1, 20):
        with store.transaction():
            pass
        assert Store(spark, store.root.path).snapshot().version == version


def test_old_commit_files_are_pruned_and_stale_writer_still_fails(spark, store):
    concurrent_writer = Store(spark, store.root.path)
    with pytest.raises(FileExistsError), store.transaction():
        for _ in range(3 * RETAINED_COMMITS):
            with concurrent_writer.transaction():
                pass
    assert store.snapshot().version == 3 * RETAINED_COMMITS
    assert len((store.root / "commits").names()) == RETAINED_COMMITS


def test_incompatible_store_layout_raises_instead_of_reading_as_empty(store):
    store.commit_file(1).publish_text(
        '{"tables": {}, "batches": {}, "checkpoints": {}}'
    )
    with pytest.raises(ValueError, match="another layout"):
        store.read(SUMS)


def test_rejects_store_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, tmp_path / "kpi[1]")


def test_work_dir_is_created_under_configured_shared_dir(spark):
    work_dir = Path(workspace.create_work_dir(spark, "job").path)
    assert work_dir.parent == Path(spark.conf.get(workspace.SHARED_DIR_CONF_KEY))


def test_shared_dir_is_required_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=workspace.SHARED_DIR_CONF_KEY):
        workspace.get_shared_dir(cluster_session)
