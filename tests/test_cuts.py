"""Tests for splitting a batch into chunks without caching its messages on the executors."""

import pytest

from tests.builders import add_table_file, make_log_record
from tests.comparing import rows
from topuplens.operators.offsets import POSITIONS_SCHEMA
from topuplens.sources.logs import FileLog
from topuplens.sources.tables import TOPIC_LOG
from topuplens.streaming.cuts import BatchChunker, BatchProgress
from topuplens.workspace import Location

# Synthetic edge-case values that a lossy copy would alter.
VALUES = [None, "", " \n", "é\x01😀"]


@pytest.fixture
def batch_of(spark, tmp_path):
    def make_batch(offsets):
        log = [make_log_record(n, VALUES[n % len(VALUES)]) for n in offsets]
        return FileLog(add_table_file(tmp_path, TOPIC_LOG, log)).records(spark)

    return make_batch


@pytest.fixture
def drafts(spark, tmp_path):
    return Location(spark, tmp_path / "drafts")


@pytest.mark.parametrize(
    ("cuts", "parts"),
    [
        (BatchChunker(parts=3), []),
        (BatchChunker(parts=3), [[7]]),
        (BatchChunker(parts=3), [[0, 1], [2, 3], [4]]),
        (BatchChunker(parts=3), [[0, 1], [8]]),
        (BatchChunker(max_offsets=2), [[0, 1], [5], [20, 21], [2**40 + 3]]),
    ],
)
def test_chunks_are_ordered_unchanged_and_non_empty(batch_of, drafts, cuts, parts):
    batch_df = batch_of(n for part in parts for n in part)
    actual = []
    cuts.for_each_part(batch_df, lambda chunk_df: actual.append(rows(chunk_df)), drafts)
    rows_by_offset = {row[2]: row for row in rows(batch_df)}
    assert actual == [[rows_by_offset[n] for n in part] for part in parts]
    assert drafts.names() == []


@pytest.mark.parametrize("cuts", [BatchChunker(parts=3), BatchChunker(max_offsets=2)])
def test_chunks_do_not_read_messages_from_cache(batch_of, capsys, cuts):
    cuts.for_each_part(batch_of(range(12)), lambda chunk_df: chunk_df.explain())
    plan_lines = [
        line for line in capsys.readouterr().out.splitlines() if "msg_value" in line
    ]
    assert plan_lines
    assert not [line for line in plan_lines if "InMemoryRelation" in line]


def test_small_chunk_count_skips_staging(batch_of, drafts):
    staged_copies = []
    BatchChunker(parts=3).for_each_part(
        batch_of(range(6)), lambda _: staged_copies.append(drafts.names()), drafts
    )
    assert staged_copies == [[], [], []]


def test_large_chunk_count_scans_only_current_chunk(spark, batch_of):
    scanned_counts = []
    BatchChunker(max_offsets=2).for_each_part(
        batch_of(range(12)),
        lambda chunk_df: scanned_counts.append(
            spark.read.parquet(*chunk_df.inputFiles()).count()
        ),
    )
    assert scanned_counts == [2] * 6


def test_chunk_failure_cleans_up_staged_copy(batch_of, drafts):
    def fail(_chunk_df):
        raise RuntimeError(f"{len(drafts.names())} copy")

    with pytest.raises(RuntimeError, match="1 copy"):
        BatchChunker(max_offsets=1).for_each_part(batch_of(range(6)), fail, drafts)
    assert drafts.names() == []


@pytest.fixture
def progress(spark, drafts):
    def make_progress(*committed_positions):
        schema = f"{POSITIONS_SCHEMA}, commits bigint"
        return BatchProgress(
            "batch", drafts, spark.createDataFrame(list(committed_positions), schema)
        )

    return make_progress


def read_offsets_by_partition(cuts, batch_df, **options):
    chunk_offsets = []
    cuts.for_each_part(
        batch_df,
        lambda chunk_df: chunk_offsets.append([row[2] for row in rows(chunk_df)]),
        **options,
    )
    return chunk_offsets


def test_completed_batch_cleans_up_saved_ranges(batch_of, drafts, progress):
    assert read_offsets_by_partition(
        BatchChunker(2), batch_of(range(4)), progress=progress()
    ) == [[0, 1], [2, 3]]
    assert drafts.names() == []


def test_partially_written_ranges_are_ignored(batch_of, drafts, progress):
    (drafts / "ranges-batch-0").make_folder()
    assert read_offsets_by_partition(
        BatchChunker(2), batch_of(range(4)), progress=progress()
    ) == [[0, 1], [2, 3]]


@pytest.mark.parametrize(
    ("cuts", "parts"),
    [
        (BatchChunker(parts=3), []),
        (BatchChunker(parts=3), [[2, 3], [4, 5]]),
        (BatchChunker(parts=3), [[8, 8]]),
        (BatchChunker(max_offsets=2), [[2, 3], [5], [40]]),
    ],
)
def test_retry_processes_only_remaining_chunks(batch_of, progress, cuts, parts):
    def fail(_chunk_df):
        raise RuntimeError("crash")

    batch_df = batch_of([0, 1, *(n for part in parts for n in part)])
    with pytest.raises(RuntimeError, match="crash"):
        cuts.for_each_part(batch_df, fail, progress=progress())
    assert (
        read_offsets_by_partition(
            cuts, batch_df, progress=progress(("notices", 0, 2, 1))
        )
        == parts
    )
