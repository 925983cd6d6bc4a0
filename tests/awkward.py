"""Generate small random tables with frequent ties, boundary values and malformed data.

All data, including the corrupted text, is synthetic. Timestamps fall on a coarse grid around two
midnights and a month end, so that gaps of exactly 10, 30 and 60 minutes occur.
The data is skewed: one payer and one province each account for a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from tests.builders import (
    PROVINCE_NAMES,
    at,
    make_message_fields,
    make_notice,
    make_log_record,
)
from topuplens.sources import tables

PARTITION_START_OFFSETS = {
    ("notices", 0): 2**18 - 150,
    ("notices", 1): 2**32 - 40,
    ("notices", 2): 2**53 + 1,
    ("notices-resend", 0): 0,
}
EXTRA_PROVINCES = [
    (f"6{n}", name) for n, name in enumerate("ab Ab é ｚ 𝒜 Z zz UNKNOWN".split())
]
PROVINCE_CODES = [code for code, _ in PROVINCE_NAMES + EXTRA_PROVINCES] + [
    None,
    "",
    " 100",
    47,
    "999",
]
EDGE_CASE_START_TIMES = [
    datetime(*date, 23, 58, tzinfo=UTC)
    for date in ((1, 6, 15), (1582, 10, 10), (1969, 12, 31), (9999, 6, 15))
]
INVALID_FIELD_VALUES = {
    "serviceName": [
        None,
        "",
        "payNotifyReq",
        "rechargenotifyreq",
        "reChargeNotifyReq ",
        "a/b=%",
    ],
    "bussinessRst": [None, "", "0000 ", 0],
    "requestId": [
        None,
        "20240228",
        "202402281200",
        "0" * 23,
        "20240230120000000001",
        "../a:b=%😀c d/efghijkl",
        "２０２４０２２８１２００００００００",
    ],
    "chargefee": [
        None,
        "",
        "NaN",
        "¥5",
        "-3.005",
        " 1e1 ",
        "0",
        12.5,
        "1" * 17,
        "9" * 16,
    ],
    "receiveNotifyTime": [None, "soon", "2024-02-28 12:00:00", "20240228120060000"],
}
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "[]",
    '"x"',
    "null",
    "7",
    "{",
    '{"a":1}}',
    '{"a":1}{"b":2}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[tables.InputTable, list[tuple]]:
    rng = random.Random(seed)
    log_rows = _generate_log_rows(rng, 700)
    recharges, payments = _generate_archive_rows(rng, 600)
    return {
        tables.TOPIC_LOG: log_rows,
        tables.RECHARGE_NOTICES: recharges,
        tables.PAYMENT_NOTICES: payments,
        tables.PROVINCES: PROVINCE_NAMES + EXTRA_PROVINCES,
        tables.STORED_OFFSETS: _generate_stored_offsets(rng),
        tables.OFFSET_HASHES: _generate_offset_hashes(rng),
        tables.BATCH_RANGES: _generate_batch_ranges(rng),
        tables.COUNTER_STORE: _generate_counter_entries(rng),
        tables.LANDED_VALUES: [
            (row[-1], rng.choice([1, 1, 3])) for row in rng.choices(log_rows, k=60)
        ],
        tables.RECENT_NOTICES: recharges[::2],
    }


def _random_time(rng: random.Random) -> datetime:
    midnight = at(days=rng.choice([-7, 0, 0, 1, 1]), hours=12)
    jitter_us = rng.choice([0, 0, 0, 1, 1000])
    return midnight + timedelta(
        minutes=10 * rng.randint(-18, 18), microseconds=jitter_us
    )


def _random_payer(rng: random.Random) -> str | None:
    return rng.choice(["dealer", "dealer", "dealer", None, "", "Dealer", "a", "b", "𝒜"])


def _random_order_args(rng: random.Random) -> dict:
    """Return random keyword arguments for ``make_message_fields``."""
    order_args = {
        "start": (
            rng.choice(EDGE_CASE_START_TIMES)
            if rng.random() < 0.03
            else _random_time(rng)
        ),
        "serial": rng.randrange(2),
        "ms": rng.choice([-20_000, -1, 0, 500, 500, 16_384, rng.randrange(90_000)]),
        "provinceCode": "100" if rng.random() < 0.3 else rng.choice(PROVINCE_CODES),
        "bussinessRst": rng.choice(["0000", "0000", "0000", "1001", "E2"]),
        "chargefee": rng.choice(["10", "10.00", "49.995", 30]),
    }
    if rng.random() < 0.3:
        field = rng.choice(list(INVALID_FIELD_VALUES))
        order_args[field] = rng.choice(INVALID_FIELD_VALUES[field])
    return order_args


def _random_message(rng: random.Random) -> str:
    extra_fields = [
        {},
        {"channel": "app"},
        {"channel": None},
        {"trace": {"requestId": "}"}},
        {"é": [1]},
    ]
    text = json.dumps(
        make_message_fields(**_random_order_args(rng)) | rng.choice(extra_fields),
        ensure_ascii=rng.random() < 0.5,
    )
    if rng.random() > 0.15:
        return text
    escaped = text.replace("reCharge", "re\\u0043harge").replace(
        "requestId", "request\\u0049d"
    )
    malformed = [
        text[:-1],
        text + "x",
        f"INFO {text}",
        f"[{text}]",
        rng.choice(INVALID_JSON_OBJECTS),
    ]
    return rng.choice([f" {text}\n", escaped, "{ }", *malformed])


def _generate_log_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    next_offsets = dict(PARTITION_START_OFFSETS)
    rows = []
    for _ in range(n_rows):
        topic, partition = topic_partition = rng.choice(list(next_offsets))
        value = (
            rng.choice(rows)[-1]
            if rows and rng.random() < 0.1
            else _random_message(rng)
        )
        partition_args = {"topic": topic, "partition": partition}
        rows.append(
            make_log_record(
                next_offsets[topic_partition],
                value,
                time=_random_time(rng),
                key=_random_payer(rng),
                **partition_args,
            )
        )
        next_offsets[topic_partition] += rng.choices([1, 2, 3000], [80, 19, 1])[0]
    return rows


def _generate_archive_rows(
    rng: random.Random, n_orders: int
) -> tuple[list[tuple], list[tuple]]:
    recharges, payments = [], []
    for _ in range(n_orders):
        order_args = _random_order_args(rng)
        logged_at = _random_time(rng)
        recharge = make_notice(
            payer=_random_payer(rng), logged_at=logged_at, **order_args
        )
        recharges += [recharge] * rng.choice([0, 1, 1, 1, 2])
        payment_lag = timedelta(
            minutes=rng.choice([-10, 0, 10, 20]), microseconds=rng.choice([-1, 0, 1])
        )
        order_args["chargefee"] = rng.choice([order_args["chargefee"]] * 4 + ["11"])
        payments += [
            make_notice(logged_at=logged_at + payment_lag, **order_args)
        ] * rng.choice([0, 1, 1, 2])
    return recharges, payments


def _random_offset_near(rng: random.Random, start: int) -> int:
    return max(0, start + rng.choice([-5, 0, 10**6, *rng.sample(range(400), 6)]))


def _generate_stored_offsets(rng: random.Random) -> list[tuple]:
    start_offsets = PARTITION_START_OFFSETS | {("retired", 0): 5}
    return [
        (*topic_partition, _random_offset_near(rng, start), group)
        for group in ("raw-loader", "raw", "Raw-Loader", "")
        for topic_partition, start in rng.sample(sorted(start_offsets.items()), 4)
    ]


def _generate_offset_hashes(rng: random.Random) -> list[tuple]:
    entries = {
        (f"{topic}-{group}", str(partition)): str(_random_offset_near(rng, start))
        for group in ("kpi-main", "resend", "a-b", "")
        for (topic, partition), start in PARTITION_START_OFFSETS.items()
    }
    entries |= {
        ("notices-kpi-main", "1"): "-1",
        ("notices-kpi-main", "01"): str(2**40),
        ("notices-kpi-main", "x"): "1",
        ("notices-kpi-main", "9"): "1" * 19,
        ("notices", "0"): "1",
        ("retired-kpi-main", "0"): "007",
    }
    return [(*key, value) for key, value in entries.items()]


def _generate_batch_ranges(rng: random.Random) -> list[tuple]:
    rows = [("idle", "retired", 0, 3, 3, at())]
    for group in ("kpi-legacy", "g2"):
        for topic_partition, from_offset in PARTITION_START_OFFSETS.items():
            for _ in range(25):
                from_offset += rng.choice([0, 0, 0, 0, -15, -60, 9])
                until_offset = from_offset + rng.choice([-2, 0, 10, 20, 30, 30, 1500])
                row = (
                    group,
                    *topic_partition,
                    from_offset,
                    until_offset,
                    at(seconds=rng.randrange(12)),
                )
                rows += [row] * rng.choice([1, 1, 1, 2])
                from_offset = until_offset
    return rows


def _generate_counter_entries(rng: random.Random) -> list[tuple]:
    province_names = [name for _, name in EXTRA_PROVINCES] + [
        "北京",
        "广东",
        "四川",
        "",
        "a:b",
    ]
    fields_by_suffix = {
        "": [
            "total",
            "success",
            "money",
            "times",
            "total-23",
            "success-23",
            "total-7",
            "total-ab",
        ],
        ":m": ["s-2350", "m-2350", "s-0000", "m-123", "total"],
        ":total": province_names,
        ":success": province_names,
        ":success:z": province_names,
        ":z": ["北京"],
    }
    values = [
        "0",
        "1",
        "2",
        "2",
        "-3",
        "007",
        "+1",
        "1.0",
        "39.700000000000003",
        "",
        "9" * 19,
    ]
    return [
        (f"{prefix}{day}{suffix}", field, rng.choice(values))
        for prefix in ("kpi:", "kpi2:", ":", "a:b:", "")
        for day in ("20240228", "20249999", "2024022", "202402281", "2024022x")
        for suffix in fields_by_suffix
        for field in fields_by_suffix[suffix]
        if rng.random() < 0.9
    ]
