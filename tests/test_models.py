"""Compare fitted models with brute-force implementations, and with baselines on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from statistics import NormalDist, fmean, pstdev

import numpy as np
import pytest

from tests.builders import at, make_dataframe, make_notice, make_orders_df, to_naive_utc
from tests.comparing import assert_results_equal, query_orders, records, rows
from topuplens.models import (
    anomalies,
    duration_mixture,
    failure_factors,
    failure_risk,
    load_clusters,
    volume_forecast,
)
from topuplens.operators import scaling
from topuplens.plans import learning
from topuplens.sources.tables import PROVINCES


def brute_force_mixture(xs):
    overall_mean = fmean(xs)
    overall_stddev = pstdev(xs)
    components = [
        (
            0.5,
            NormalDist(overall_mean + sign * overall_stddev, max(overall_stddev, 0.01)),
        )
        for sign in (-1, 1)
    ]
    for _ in range(20):
        densities = [
            [weight * normal.pdf(x) for weight, normal in components] for x in xs
        ]
        components = []
        for k in (0, 1):
            responsibilities = [pair[k] / sum(pair) for pair in densities]
            mean = fmean(xs, responsibilities)
            stddev = math.sqrt(fmean([(x - mean) ** 2 for x in xs], responsibilities))
            components.append(
                (fmean(responsibilities), NormalDist(mean, max(stddev, 0.01)))
            )
    (_, fast), (slow_weight, slow) = sorted(
        components, key=lambda component: component[1].mean
    )
    return len(xs), math.exp(fast.mean), math.exp(slow.mean), slow_weight


def test_duration_modes_match_row_level_fit(spark, data_dir):
    samples = query_orders(
        """SELECT province_code, list(ln(times_ms)) FROM past WHERE times_ms > 0
        GROUP BY 1 HAVING count(*) >= 30""",
        data_dir,
    )
    expected = {
        code: pytest.approx(brute_force_mixture(xs), rel=1e-8) for code, xs in samples
    }
    actual = rows(learning.duration_mixture_fit(spark, data_dir))
    assert actual
    assert {row[0]: row[1:] for row in actual} == expected


def test_duration_modes_are_unchanged_without_broadcast(spark, monkeypatch):
    rng = random.Random(8)
    notices = [
        make_notice(provinceCode=None, ms=round(rng.lognormvariate(8, 1)))
        for _ in range(200)
    ]
    notices += [make_notice(provinceCode="same", ms=700)] * 30 + [
        make_notice(provinceCode="few")
    ] * 29
    orders_df = make_orders_df(spark, notices)
    modes_df = duration_mixture.fit_duration_modes(orders_df, iterations=4)
    assert rows(modes_df)[1:] == [
        ("same", 30, pytest.approx(700), pytest.approx(700), 0.5)
    ]
    monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", 0)
    assert_results_equal(duration_mixture.fit_duration_modes(orders_df, 4), modes_df)


def test_failure_factors_match_row_level_fit(spark, data_dir):
    orders = [
        ([("province", code), ("hour", hour), ("day", day)], failed)
        for code, hour, day, failed in query_orders(
            "SELECT province_code, hour, day, 1 - success FROM past WHERE started_at IS NOT NULL",
            data_dir,
        )
    ]
    base_rate = fmean(failed for _, failed in orders)
    totals = Counter(level for levels, _ in orders for level in levels)
    failures = Counter(level for levels, failed in orders if failed for level in levels)
    factors = dict.fromkeys(totals, 1.0)
    for dimension in [0, 1, 2] * 20:
        expected_failures = Counter()
        for levels, _ in orders:
            expected_failures[levels[dimension]] += base_rate * math.prod(
                factors[level] for level in levels
            )
        for level in expected_failures:
            factors[level] *= (
                failures[level] and failures[level] / expected_failures[level]
            )

    assert {
        row[:2]: row[2:] for row in rows(learning.failure_factor_fit(spark, data_dir))
    } == {
        level: (totals[level], failures[level], pytest.approx(factors[level], rel=1e-9))
        for level in totals
    }


def test_failure_factors_are_zero_without_failures(spark):
    assert rows(
        failure_factors.fit_failure_factors(make_orders_df(spark, [make_notice()]), 2)
    ) == [
        ("day", "20240228", 1, 0, 0.0),
        ("hour", "12", 1, 0, 0.0),
        ("province", "100", 1, 0, 0.0),
    ]


def test_clusters_converge_and_fit_no_worse_than_peak_hour_grouping(spark, data_dir):
    counts = defaultdict(lambda: np.zeros(24))
    for code, hour in query_orders(
        """SELECT province_code, hour FROM past JOIN provinces USING (province_code)
        WHERE started_at IS NOT NULL""",
        data_dir,
    ):
        counts[code][int(hour)] += 1
    actual = rows(learning.province_load_clusters(spark, data_dir))
    codes = sorted(counts)
    assert [row[:3] for row in actual] == [
        (c, counts[c].sum(), counts[c].argmax()) for c in codes
    ]

    curves = np.array([counts[code] / counts[code].sum() for code in codes])

    def compute_distances(labels):
        """Return each curve's squared distance to its assigned and nearest centroids."""
        centroids = {
            label: curves[labels == label].mean(axis=0) for label in set(labels)
        }
        distances = {
            label: ((curves - centroid) ** 2).sum(axis=1)
            for label, centroid in centroids.items()
        }
        assigned_distances = np.array(
            [distances[label][n] for n, label in enumerate(labels)]
        )
        return assigned_distances, np.min(list(distances.values()), axis=0)

    assigned_distances, nearest_distances = compute_distances(
        np.array([row[3] for row in actual])
    )
    baseline_distances, _ = compute_distances(
        np.digitize([row[2] for row in actual], [12, 17])
    )
    assert assigned_distances == pytest.approx(nearest_distances)
    assert assigned_distances.sum() <= baseline_distances.sum() + 1e-12


def test_all_three_clusters_are_used_even_if_all_peaks_are_in_the_afternoon(
    spark, provinces
):
    peaks = {"100": 0, "200": 0, "280": 2, "047": 4}
    orders_df = make_orders_df(
        spark, [make_notice(at(hours=peaks[code]), provinceCode=code) for code in peaks]
    )
    result_df = load_clusters.cluster_load_curves(orders_df, provinces)
    cluster_by_province = dict(rows(result_df.select("province_code", "cluster")))
    assert cluster_by_province["100"] == cluster_by_province["200"]
    assert set(cluster_by_province.values()) == {0, 1, 2}


def log_loss(predictions):
    return -fmean(
        math.log(risk if failed else 1 - risk) for failed, risk in predictions
    )


def test_failure_risk_log_loss_is_within_tolerance_of_province_baseline(
    spark, data_dir
):
    sql_template = "province_code, 1 - success FROM {} WHERE started_at IS NOT NULL"
    training = query_orders(f"SELECT {sql_template.format('past')}", data_dir)
    held_out = query_orders(
        f"SELECT topic, partition_id, msg_offset, {sql_template.format('live')} ORDER BY 1, 2, 3",
        data_dir,
    )
    totals = Counter(code for code, _ in training)
    failures = Counter(code for code, failed in training if failed)
    overall_rate = (failures.total() + 1) / (totals.total() + 2)
    baseline = [
        (failed, (failures[code] + 20 * overall_rate) / (totals[code] + 20))
        for *_, code, failed in held_out
    ]

    actual = rows(learning.recharge_failure_model(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*position, failed) for *position, _, failed in held_out
    ]
    assert all(0 < row[4] < 1 for row in actual)
    assert log_loss(row[3:] for row in actual) <= 1.03 * log_loss(baseline)


def test_failure_risk_learns_high_risk_payer_without_target_leakage(spark):
    training = [make_notice(payer="bad", bussinessRst="1001")] * 100 + [
        make_notice(payer="good")
    ] * 300
    model = failure_risk.train_failure_risk(
        make_orders_df(spark, training)
    ).checkpoint()
    held_out = [
        make_notice(payer=payer, bussinessRst=result, ms=ms)
        for payer in ("bad", "good", "unseen")
        for result, ms in (("0000", 5), ("1001", 9000))
    ]
    scored_df = failure_risk.score_failure_risk(make_orders_df(spark, held_out), model)
    bad, good, unseen = rows(
        scored_df.select("payer", "failure_probability").distinct()
    )
    assert good[1] < unseen[1] < 0.5 < bad[1]


def test_payer_with_single_order_gets_a_weight(spark):
    training = [
        make_notice(payer="once", bussinessRst="1001"),
        *[make_notice(payer="often")] * 99,
    ]
    model = failure_risk.train_failure_risk(make_orders_df(spark, training))
    assert 0 < model.filter("level = '=once'").first().weight < 0.1


def test_forecast_error_is_within_tolerance_of_four_week_mean_baseline(spark, data_dir):
    hourly_counts = Counter(
        query_orders(
            "SELECT province_code, date_trunc('hour', started_at) FROM past", data_dir
        )
    )
    [(last_date,)] = query_orders("SELECT max(arrived_at)::DATE FROM archive", data_dir)
    first_hour = datetime.combine(last_date - timedelta(days=6), time())
    province_hours = [
        (code, first_hour + timedelta(hours=n))
        for code, _ in rows(PROVINCES.read(spark, data_dir))
        for n in range(168)
    ]

    def compute_baseline(code, hour):
        return fmean(
            hourly_counts[code, hour - timedelta(weeks=n)] for n in (1, 2, 3, 4)
        )

    actual = rows(learning.hourly_volume_forecast(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*key, hourly_counts[key], compute_baseline(*key)) for key in province_hours
    ]
    observed, baseline, forecast = np.array([row[2:] for row in actual]).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert ((forecast - observed) ** 2).sum() <= 1.05 * (
        (baseline - observed) ** 2
    ).sum()


def test_forecast_follows_trend_without_test_week_leakage(spark):
    history = [
        make_notice(at(weeks=week - 4))
        for week in range(4)
        for _ in range(100 + 10 * week)
    ]
    provinces_df = make_dataframe(spark, PROVINCES, [("100", "北京")])

    def backtest_first_hour(test_week_orders):
        orders_df = make_orders_df(spark, history + [make_notice()] * test_week_orders)
        backtest_df = volume_forecast.backtest_week(
            orders_df, provinces_df, int(at().timestamp()) // 3600
        )
        return rows(backtest_df)[0][2:]

    _, baseline, forecast = backtest_first_hour(0)
    assert baseline == 115 and 135 < forecast < 150
    assert backtest_first_hour(900) == (900, baseline, forecast)


def generate_traffic(rng, days, get_overrides=lambda hour, code: {}):
    """Generate about 40 orders an hour in each of two provinces over `days`, starting at midnight."""
    notices = []
    for hour in range(days.start * 24, days.stop * 24):
        for code in ("100", None):
            params = {"orders": 40, "rate": 0.9, "fee": 1, "ms": 1} | get_overrides(
                hour, code
            )
            notices += [
                make_notice(
                    at(hours=hour - 12, seconds=rng.randrange(3600)),
                    provinceCode=code,
                    bussinessRst="0000" if rng.random() < params["rate"] else "1001",
                    chargefee=params["fee"] * rng.choice([10, 30, 50]),
                    ms=round(params["ms"] * rng.lognormvariate(7, 0.6)),
                )
                for _ in range(rng.binomialvariate(params["orders"] * 10, 0.1))
            ]
    return notices


@pytest.fixture(scope="module")
def unusual(spark):
    """Detect anomalous intervals in live traffic, with bounds in hours since its first midnight."""
    baselines = anomalies.fit_baselines(
        make_orders_df(spark, generate_traffic(random.Random(11), range(-14, 0)))
    )

    def detect(notices):
        intervals = rows(
            anomalies.detect_anomalous_intervals(
                make_orders_df(spark, notices), baselines
            )
        )
        midnight = to_naive_utc(at(hours=-12))
        hour = timedelta(hours=1)
        return {
            (*row[:4], *((timestamp - midnight) // hour for timestamp in row[4:6]))
            for row in intervals
        }

    return detect


def test_normal_traffic_has_no_anomalies(unusual):
    assert unusual(generate_traffic(random.Random(12), range(3))) == set()


@pytest.mark.parametrize(
    ("days", "orders", "hours"),
    [
        (3, 0, range(24, 48)),
        (2, 4, range(48)),
        (4, 4, range(24, 72)),
        (2, 4, range(6, 18)),
    ],
)
def test_national_volume_drop_is_one_interval_even_with_zero_orders(
    unusual, days, orders, hours
):
    def get_overrides(hour, _code):
        return {"orders": orders} if hour in hours else {}

    assert unusual(generate_traffic(random.Random(13), range(days), get_overrides)) == {
        ("nation", None, "volume", "low", hours.start, hours.stop)
    }


def test_unseen_province_falls_back_to_national_baseline(unusual):
    failures = [
        make_notice(at(minutes=n), provinceCode="new", bussinessRst="1001")
        for n in range(9)
    ]
    detected = unusual(
        [
            *generate_traffic(random.Random(14), range(1)),
            *failures,
            make_notice(provinceCode="stray"),
        ]
    )
    assert ("province", "new", "success_rate", "low", 12, 13) in detected
    assert {code for _, code, *_ in detected} == {"new"}


def test_recent_orders_rescale_low_volume_baseline(spark):
    def triple_volume(_hour, _code):
        return {"orders": 120}

    rng = random.Random(15)
    history = generate_traffic(rng, range(-14, 0))
    recent = generate_traffic(rng, range(-2, 0), triple_volume)
    baselines = anomalies.fit_baselines(
        make_orders_df(spark, history), make_orders_df(spark, recent)
    )
    live_df = make_orders_df(spark, generate_traffic(rng, range(1), triple_volume))
    assert baselines.level == pytest.approx(3, rel=0.05)
    assert rows(anomalies.detect_anomalous_intervals(live_df, baselines)) == []


def test_detects_injected_anomalies_without_false_positives(spark):
    injected = {
        ("100", "success_rate", "low", 5): {"rate": 0.3},
        ("100", "volume", "low", 23): {"orders": 0},
        (None, "duration", "high", 30): {"ms": 5},
        (None, "money", "high", 40): {"fee": 4},
    }

    def get_overrides(hour, code):
        for (target_code, _, _, start_hour), overrides in injected.items():
            if target_code == code and start_hour <= hour < start_hour + 3:
                return overrides
        return {}

    rng = random.Random(9)
    baselines = anomalies.fit_baselines(
        make_orders_df(spark, generate_traffic(rng, range(-14, 0)))
    )
    live_df = make_orders_df(spark, generate_traffic(rng, range(2), get_overrides))
    detected = rows(anomalies.detect_anomalous_intervals(live_df, baselines))
    expected = {
        (
            *key,
            to_naive_utc(at(hours=start_hour - 12)),
            to_naive_utc(at(hours=start_hour - 9)),
        )
        for *key, start_hour in injected
    }
    assert {
        row[1:6] for row in detected if row[0] == anomalies.PROVINCE_SCOPE
    } == expected
    # Each province has half of the traffic, so the same intervals may also be flagged nationally.
    assert {row[2:6] for row in detected} == {row[1:] for row in expected}


def test_platform_growth_does_not_mask_stalled_feed(spark):
    def get_overrides(hour, code):
        return {"orders": 20 if code == "100" and hour in (9, 10) else 120}

    rng = random.Random(10)
    baselines = anomalies.fit_baselines(
        make_orders_df(spark, generate_traffic(rng, range(-14, 0)))
    )
    live_df = make_orders_df(spark, generate_traffic(rng, range(2), get_overrides))
    *growth, stall = records(
        anomalies.detect_anomalous_intervals(live_df, baselines).orderBy("scope")
    )
    assert {(row["scope"], row["metric"], row["direction"]) for row in growth} == {
        (anomalies.NATIONAL_SCOPE, "volume", "high")
    }
    assert (stall["metric"], stall["direction"], stall["hours"]) == ("volume", "low", 2)
    assert stall["traffic_level"] == pytest.approx(3, rel=0.05)


def test_log_has_few_anomalous_hours(spark, data_dir):
    intervals = records(learning.kpi_anomaly_detection(spark, data_dir))
    [(hour_count, province_count)] = query_orders(
        """SELECT date_diff('hour', min(arrived_at), max(arrived_at)) AS hours,
        count(DISTINCT province_code) FROM live""",
        data_dir,
    )
    assert (
        sum(interval["hours"] for interval in intervals)
        < 0.1 * hour_count * province_count
    )
    for interval in intervals:
        assert math.isfinite(interval["score"])
        assert (interval["observed"] > interval["expected"]) == (
            interval["direction"] == "high"
        )
