"""Check the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.builders import add_table_file, make_log_record
from topuplens.operators.offsets import get_table_positions, unread
from topuplens.plans import analysis, kpis, positions
from topuplens.plans.catalog import QUERIES
from topuplens.sources.logs import FileLog
from topuplens.sources.tables import STORED_OFFSETS, TOPIC_LOG

# Methods above this bytecode size are not JIT-compiled and run much slower in the JVM interpreter.
JIT_LIMIT = 8000


@pytest.fixture
def session(spark):
    """Return a session with AQE disabled, so the plan and generated code are known before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_overview_prunes_columns_and_parses_json_once(session, sample_dir, explain):
    plan = explain(kpis.kpi_day_overview(session, sample_dir))
    assert "ReadSchema: struct<msg_value:string>" in plan.replace(
        "msg_offset:bigint,", ""
    )
    assert plan.count("from_json") == 1
    assert "partial_sum" in plan


def test_all_grains_use_single_scan(session, sample_dir, explain):
    assert explain(kpis.kpi_all_grains(session, sample_dir)).count("ReadSchema") == 1


def test_slowest_orders_applies_top_n_before_shuffle(session, sample_dir, explain):
    plan = explain(analysis.slowest_orders(session, sample_dir))
    assert "EqualTo(bussiness_rst,0000)" in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_stored_offset_filter_is_pushed_down(session, sample_dir, explain):
    positions_df = get_table_positions(
        STORED_OFFSETS.read(session, sample_dir), "raw-loader"
    )
    plan = explain(unread(TOPIC_LOG.read(session, sample_dir), positions_df))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_offset", plan)


def test_min_offset_is_pushed_down_for_many_partitions(session, sample_dir, explain):
    positions_df = session.sql(
        "FROM range(1000) SELECT 't' topic, id partition_id, id + 7 next_offset"
    )
    plan = explain(unread(TOPIC_LOG.read(session, sample_dir), positions_df))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,7\)", plan)


@pytest.mark.parametrize("partitions", [16, 32, 64, 1000])
def test_multi_topic_offset_filter_stays_under_jit_limit(
    session, explain, tmp_path, partitions
):
    log_df = FileLog(
        add_table_file(tmp_path, TOPIC_LOG, [make_log_record(0, None)])
    ).records(session)
    positions_df = session.range(partitions).selectExpr(
        "concat('t', id % 4) topic", "id div 4 partition_id", "id + 7 next_offset"
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(unread(log_df, positions_df), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT
