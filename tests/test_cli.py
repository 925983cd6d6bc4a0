"""Test CLI commands end to end, from argument parsing to stored and printed output."""

import json
import signal
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from tests.builders import at, make_message, make_notice, make_log_record, write_tables
from tests.comparing import assert_results_equal, rows, run_sql
from topuplens.cli import main
from topuplens.operators.offsets import POSITIONS_SCHEMA
from topuplens.plans.catalog import QUERIES, SQL
from topuplens.sources import tables
from topuplens.streaming import landing_job
from topuplens.streaming.runner import StreamJob
from topuplens.workspace import create_empty_df


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that maps DATA and LOG to small test tables and STORE to a new store."""
    data_dir = write_tables(
        tmp_path,
        {
            tables.TOPIC_LOG: [
                make_log_record(n, make_message(serial=n), time=at(hours=n))
                for n in range(3)
            ],
            tables.RECHARGE_NOTICES: [make_notice()],
            tables.PAYMENT_NOTICES: [make_notice(serial=9)],
            tables.STORED_OFFSETS: [("notices", 0, 1, "raw-loader")],
            tables.OFFSET_HASHES: [("notices-night", "0", "1")],
            tables.BATCH_RANGES: [("g", "notices", 0, 0, 3, at())],
            tables.COUNTER_STORE: [("shop:20240228", "total", "40")],
        },
    )
    paths = {
        "DATA": data_dir,
        "LOG": tables.TOPIC_LOG.path(data_dir),
        "STORE": str(tmp_path / "store"),
    }
    return lambda line: main([paths.get(arg, arg) for arg in line.split()])


@pytest.fixture
def read(spark, run, tmp_path):
    def read_view(view, options=""):
        run(f"read {view} --store STORE --output {tmp_path / view} {options}")
        return spark.read.parquet(str(tmp_path / view))

    return read_view


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}


def test_query_writes_full_result_and_does_not_overwrite(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "days")
    args = ["query", "kpi_day_overview", "--data", awkward_dir, "--output", output]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    assert_results_equal(
        spark.read.parquet(output), run_sql(SQL["kpi_day_overview"], awkward_dir)
    )


def test_kpi_job_resumes_from_imported_state(run, read, tmp_path, capsys):
    run("import-kpi --store STORE --data DATA --prefix shop")
    run(
        "kpi --store STORE --files LOG --prefix shop --group night --interval 0 --drain"
    )
    run("compact --store STORE")
    assert "counters/20240228/" in capsys.readouterr().out

    daily_df = read("kpis", "--day 20240228").filter("grain = 'day'")
    assert rows(daily_df.select("prefix", "total", "success")) == [("shop", 42, 2)]
    run(f"read top-provinces --store STORE --format json --output {tmp_path / 'top'}")
    [top_province] = (
        json.loads(path.read_text()) for path in (tmp_path / "top").glob("*.json")
    )
    assert (top_province["province_name"], top_province["success"]) == ("北京", 2)


def test_landing_job_respects_commit_limit(run, read):
    run("import-landing --store STORE --data DATA")
    run("land --store STORE --files LOG --commit-limit 1 --interval 0 --drain")
    assert rows(read("values").select("msg_offset")) == [(1,), (2,)]
    health_df = read("batch-health", "--files LOG")
    assert rows(health_df.select("records", "backlog_offsets")) == [(1, 0), (1, 1)]


def test_kafka_topic_does_not_require_partition_count(spark, run, monkeypatch):
    mock_start = mock.Mock()
    monkeypatch.setattr(landing_job, "start_landing_job", mock_start)
    run("land --store STORE --kafka broker:9092 --topic notices --max-rate 500 --drain")
    options = mock_start.call_args.args[0].options(
        create_empty_df(spark, POSITIONS_SCHEMA)
    )
    assert (options["subscribe"], options["startingOffsets"]) == ("notices", "earliest")
    assert options["maxOffsetsPerTrigger"] == "1000"


@pytest.mark.parametrize(
    ("command", "view", "count"),
    [
        ("watch leaderboard --files LOG --interval 0 --drain", "leaderboard", 1),
        ("watch payer-sessions --files LOG --interval 0 --drain", "payer-sessions", 3),
        ("watch-payments --data DATA --interval 0 --drain", "unconfirmed-payments", 1),
        ("land --files LOG --topic notices --interval 0 --drain", "values", 3),
        ("load-status --data DATA", "order-status", 1),
        ("backfill --data DATA", "history", 1),
        ("restate --data DATA", "day-totals", 1),
        ("repair-counters --data DATA --day 20240228", "corrections", 11),
        ("summarise-payers --data DATA", "rolling-payers", 1),
        ("apply-commits --data DATA", "offsets", 1),
    ],
)
def test_command_output_is_readable_from_store(run, read, command, view, count):
    run(f"{command} --store STORE")
    assert read(view).count() == count


def test_risk_scoring_requires_trained_model(run, capsys):
    with pytest.raises(ValueError, match="no risk model"):
        run("score-risk --store STORE --data DATA")
    run("train-risk --store STORE --data DATA")
    run("score-risk --store STORE --data DATA")
    assert capsys.readouterr().out.count("|notices|") == 3


def test_stop_file_stops_job(spark, run, tmp_path):
    (tmp_path / "stop").touch()
    run(f"split --files LOG --output STORE --stop-file {tmp_path / 'stop'}")
    assert spark.streams.active == []


def test_sigterm_stops_job_with_batches_committed(spark, run, read, monkeypatch):
    def drain_then_send_sigterm(job, _seconds):
        job.query.processAllAvailable()
        signal.raise_signal(signal.SIGTERM)
        return False

    monkeypatch.setattr(StreamJob, "wait", drain_then_send_sigterm)
    run("land --store STORE --files LOG --interval 0")
    assert spark.streams.active == []
    assert read("values").count() == 3


@pytest.mark.parametrize(
    "line",
    [
        "kpi --store STORE --kafka broker:9092",
        "kpi --store STORE --kafka broker:9092 --topic notices:0",
        "land --store STORE --files LOG --max-rate 1000",
        "land --store STORE --files LOG --commit-limit 0 --drain",
        "kpi --store STORE --kafka broker:9092 --topic notices:1 --max-rate 1000 --interval 0",
        "read offsets --store STORE --day 20240228",
        "query no_such_query --data DATA",
    ],
)
def test_invalid_arguments_exit_with_error_message(run, line, capsys):
    with pytest.raises(SystemExit):
        run(line)
    assert "error:" in capsys.readouterr().err
