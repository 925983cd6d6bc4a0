"""Tests for validation and KPIs, using synthetic messages and hand-calculated results."""

from decimal import Decimal

import pytest

from tests.builders import (
    make_dataframe,
    make_message,
    make_notice,
    make_orders_df,
    make_log_record,
)
from tests.comparing import assert_results_equal, rows
from topuplens.operators import kpi, notices
from topuplens.operators.digest import digested
from topuplens.operators.offsets import offset_ranges
from topuplens.sources.provinces import standard_provinces
from topuplens.sources.tables import TOPIC_LOG


def make_recharge_message(
    result_code, request_id, province_code, fee=None, notify_time=None
):
    return make_message(
        bussinessRst=result_code,
        requestId=request_id,
        provinceCode=province_code,
        chargefee=fee,
        receiveNotifyTime=notify_time,
    )


EXAMPLE = [
    (
        "order",
        make_recharge_message(
            "0000", "20190221101516333000001", "100", "50", "20190221101520000"
        ),
    ),
    (
        "order",
        make_recharge_message(
            "0000", "20190221101559999000002", "200", 30.5, "20190221101600499"
        ),
    ),
    (
        "order",
        make_recharge_message("1001", "20190221102000000000003", 100, "junk", "junk"),
    ),
    (
        "order",
        make_recharge_message(
            "0000", "20190220235959000000005", "200", 100, "20190221000001000"
        ),
    ),
    ("order", make_recharge_message("1001", "201902211030", "200")),
    (
        "order",
        make_recharge_message(
            "0000", "20190221112233444000007", "999", 10, "20190221112233444"
        ),
    ),
    (
        "order",
        make_recharge_message(
            "0000", "20190221112240000000008", "280", "20", "20190221112239000"
        ),
    ),
    ("order", make_recharge_message(None, "20190221120000000000013", "100")),
    ("other_service", make_message(serviceName="payNotifyReq")),
    ("other_service", make_message(serviceName="", requestId=None)),
    (
        "service_name_missing",
        make_message(serviceName=None, inner={"serviceName": "x"}),
    ),
    ("malformed_json", "{oops"),
    ("malformed_json", None),
    (
        "request_id_too_short",
        make_recharge_message("0000", "20190221113000", "100", 1, "20190221113001000"),
    ),
    ("request_id_too_short", make_recharge_message("1001", "20190221113", "100")),
    (
        "money_invalid",
        make_recharge_message("0000", "20190221113500000000012", "100", None, "junk"),
    ),
    (
        "time_invalid",
        make_recharge_message(
            "0000", "20190229113500000000014", "100", 1, "20190301113501000"
        ),
    ),
    (
        "time_invalid",
        make_recharge_message("0000", "20190221113500000000015", "100", 1),
    ),
]


@pytest.fixture
def log(spark):
    return make_dataframe(
        spark,
        TOPIC_LOG,
        [make_log_record(n, text) for n, (_, text) in enumerate(EXAMPLE)],
    )


@pytest.fixture
def orders(log):
    return notices.extract_log_orders(log)


def test_records_get_first_matching_category(log):
    categories = rows(notices.classify_records(log).select("msg_offset", "category"))
    assert [category for _, category in categories] == [
        category for category, _ in EXAMPLE
    ]


def test_orders_are_grouped_by_start_day(orders):
    assert rows(kpi.summarize_kpis(orders, "day")) == [
        ("20190220", 1, 1, Decimal("100.00"), 2000, 1.0, 2000.0),
        ("20190221", 7, 4, Decimal("110.50"), 3167, 4 / 7, 791.75),
    ]


def test_hourly_totals_include_failed_orders(orders):
    assert rows(kpi.success_by_hour(orders)) == [
        ("20190220", "23", 1, 1, 1.0),
        ("20190221", "10", 4, 2, 0.5),
        ("20190221", "11", 2, 2, 1.0),
        ("20190221", "12", 1, 0, 0.0),
    ]


def test_minute_with_only_failures_has_zero_revenue(orders):
    assert rows(kpi.revenue_by_minute(orders)) == [
        ("20190220", "23", "59", 1, 100),
        ("20190221", "10", "15", 2, Decimal("80.50")),
        ("20190221", "10", "20", 0, 0),
        ("20190221", "10", "30", 0, 0),
        ("20190221", "11", "22", 2, 30),
        ("20190221", "12", "00", 0, 0),
    ]


def test_top_by_success_breaks_ties_by_name_descending(orders, provinces):
    top_df = kpi.top_by_success(orders, provinces).filter("day = '20190221'")
    assert rows(top_df.select("place", "province_name", "total")) == [
        (1, "广东", 2),
        (2, "四川", 1),
        (3, "北京", 3),
        (4, "UNKNOWN", 1),
    ]


def test_top_by_rate_breaks_ties_by_order_count(spark, provinces):
    results_by_province = {
        "100": "0000 1",
        "200": "0000 0000 1 1",
        "280": "1",
        "047": "0000",
    }
    archive = [
        make_notice(provinceCode=province_code, bussinessRst=result_code)
        for province_code in results_by_province
        for result_code in results_by_province[province_code].split()
    ]
    top_df = kpi.top_by_rate(make_orders_df(spark, archive), provinces, places=3)
    assert rows(top_df.select("place", "province_code")) == [
        (1, "047"),
        (2, "200"),
        (3, "100"),
    ]


def test_mean_duration_is_null_for_day_without_successes(spark):
    failed_orders_df = make_orders_df(spark, [make_notice(bussinessRst="1001")])
    assert rows(kpi.summarize_kpis(failed_orders_df, "day")) == [
        ("20240228", 1, 0, 0, 0, 0.0, None)
    ]


def test_grains_can_be_rolled_up_from_the_cube(orders):
    assert_results_equal(
        kpi.aggregate_all_grains(kpi.build_kpi_cube(orders)),
        kpi.aggregate_all_grains(orders),
    )


def test_json_amounts_preserve_digits_beyond_double_precision(spark):
    fees = ["1234567890123456.78", "1.00499999999999999999"]
    texts = [make_message(chargefee="FEE").replace('"FEE"', fee) for fee in fees]
    log_df = make_dataframe(
        spark, TOPIC_LOG, [make_log_record(n, text) for n, text in enumerate(texts)]
    )
    assert rows(notices.extract_log_orders(log_df).select("money")) == [
        (1,),
        (Decimal(fees[0]),),
    ]


def test_fields_after_very_long_string_are_parsed(spark):
    text = '{"note":"' + "é😀" * 500_000 + '",' + make_message()[1:]
    assert (
        notices.extract_log_orders(
            make_dataframe(spark, TOPIC_LOG, [make_log_record(0, text)])
        ).count()
        == 1
    )


def test_service_filter_is_configurable(log):
    assert rows(
        notices.extract_log_orders(log, service="payNotifyReq").select("msg_offset")
    ) == [(8,)]


def test_digest_matches_separately_computed_cube_rejects_and_ranges(spark, awkward_dir):
    log_df = TOPIC_LOG.read(spark, awkward_dir)
    rejected_df = notices.filter_rejected(notices.classify_records(log_df))
    with digested(log_df) as digest:
        assert_results_equal(
            digest.sums, kpi.build_kpi_cube(notices.extract_log_orders(log_df))
        )
        assert_results_equal(
            digest.rejects, rejected_df.select(*digest.rejects.columns)
        )
        assert_results_equal(digest.ranges, offset_ranges(log_df))


def test_standard_provinces_have_distinct_names(spark):
    names_by_code = dict(rows(standard_provinces(spark)))
    assert len(set(names_by_code.values())) == 31
    assert names_by_code["891"] == "西藏"
