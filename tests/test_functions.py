"""Tests for the message, number and timestamp parsers, using Python's as a reference.

All malformed input in this module is synthetic.
"""

import json
import random
import subprocess
import sys
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.functions import (
    array,
    col,
    map_keys,
    timestamp_micros,
    unix_seconds,
    when,
)

from tests.builders import make_message
from topuplens.functions import messages, numbers, times


def evaluate(spark, column_fn, texts):
    """Return a dict mapping each input string to its column expression result."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def parse_json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def generate_malformed_messages(count):
    """Return every prefix of a valid message, plus edge cases and small random mutations."""
    message = make_message(
        note='say "}" \\ é', trace={"requestId": "inner", "hops": [1, {}]}, n=-1.5
    )
    texts = {message[:length] for length in range(len(message) + 1)}
    texts |= {
        None,
        "{}",
        " {\n} ",
        "{,}",
        "{}{}",
        "{} }",
        f"[{message}]",
        f"\t{message}\r\n",
    }
    texts |= {
        message + message,
        f"{message},{message}",
        "{'requestId':'1'}",
        '{"a":1,}',
        '{"a":{}',
    }
    rng = random.Random(1)
    while len(texts) < count:
        pos = rng.randrange(len(message))
        texts.add(
            message[:pos]
            + rng.choice(["", *'{}[]",: \\x'])
            + message[pos + rng.randrange(3) :]
        )
    return texts


def test_parse_json_fields_requires_single_complete_object(spark):
    def extract_fields(text):
        fields = messages.parse_json_fields(text, ["requestId", "note"])
        return when(
            messages.is_complete_object(fields),
            array(fields["requestId"], fields["note"]),
        )

    for text, actual in evaluate(
        spark, extract_fields, generate_malformed_messages(4000)
    ).items():
        body = parse_json_object(text)
        assert actual == (
            None if body is None else [body.get("requestId"), body.get("note")]
        ), text


def test_parse_json_map_has_closing_sentinel_only_for_single_complete_object(spark):
    def extract_keys(text):
        return map_keys(messages.parse_json_map(text))

    for text, actual in evaluate(
        spark, extract_keys, generate_malformed_messages(2000)
    ).items():
        body = parse_json_object(text)
        if body is None:
            assert messages.CLOSING_MEMBER not in (actual or []), text
        else:
            assert set(actual) == {*body, messages.CLOSING_MEMBER}, text


def test_json_numbers_preserve_original_digits(spark):
    literals = [
        "39.700000000000003",
        "0.0001",
        "20240228120000000.5",
        "-0.5",
        "12345678.9",
        "7",
    ]
    texts = {
        f'{{"note": "x\\": 1.5", "in": {{"n": 0.1}}, "n" :\n{n} }}': n for n in literals
    }
    actual = evaluate(
        spark, lambda text: messages.parse_json_fields(text, ["n", "note"]), texts
    )
    assert {text: row[:2] for text, row in actual.items()} == {
        text: (number, 'x": 1.5') for text, number in texts.items()
    }


def test_closing_sentinel_differs_between_processes():
    program = (
        "from topuplens.functions.messages import CLOSING_MEMBER; print(CLOSING_MEMBER)"
    )
    root = Path(__file__).parents[1]
    subprocess_sentinel = subprocess.check_output(
        [sys.executable, "-c", program], cwd=root, text=True
    )
    assert subprocess_sentinel.strip() != messages.CLOSING_MEMBER


def test_object_validation_handles_extra_fields_and_malformed_decimals(spark):
    texts = ['{"topuplens_closed":"x","a":"b"}', '{"topuplens_closed":true} junk }']
    texts += [
        '{"topuplens_broken":"x"}',
        '{"a":01.5}',
        '{"a":1.5.2}',
        '{"a":1.5e}',
        '{"a":1.}',
    ]
    texts.append(json.dumps({"note": 'long ": 1.5 \\' * 50_000, "a": 0.5}))

    def is_valid_object(text):
        return messages.is_complete_object(messages.parse_json_fields(text, ["a"]))

    actual = evaluate(spark, is_valid_object, texts)
    assert actual == {text: parse_json_object(text) is not None for text in texts}


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        "50": "50.00",
        " +1.005 ": "1.01",
        "-1.005": "-1.01",
        ".5": "0.50",
        "5.": "5.00",
        "1.5E2": "150.00",
        "39.700000000000003": "39.70",
        "0.00499999999999999999999999999999999999999999": "0.00",
        "9999999999999999.994": "9999999999999999.99",
        "0" * 60 + "7": "7.00",
        "1e-999999999": "0.00",
        "0e999999999": "0.00",
    }
    actual = evaluate(spark, numbers.amount, expected)
    assert actual == {text: Decimal(value) for text, value in expected.items()}


def test_invalid_and_oversized_amounts_are_null(spark):
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1,5",
        "1 0",
        "５０",
        "1\n",
        "\t1",
        "1e",
        "0x10",
    ]
    oversized = ["9999999999999999.995", "1e16", "1e400", "1e999999999"]
    assert set(evaluate(spark, numbers.amount, invalid + oversized).values()) == {None}


def test_counters_and_offsets_accept_only_plain_integers(spark):
    texts = ["7", "007", "-7", "+7", " 7", "7.0", "", "9" * 18, "1" * 19, "9" * 19]

    def parse_valid_values(parser):
        return {
            text: n
            for text, n in evaluate(spark, parser, texts).items()
            if n is not None
        }

    assert parse_valid_values(numbers.offset_number) == {
        text: int(text) for text in ("7", "007", "9" * 18)
    }
    assert parse_valid_values(numbers.integer).keys() == {
        "7",
        "007",
        "-7",
        "9" * 18,
        "1" * 19,
    }


def reference_epoch_millis(text):
    if not (text and len(text) == 17 and text.isascii() and text.isdigit()):
        return None
    parts = [int(text[:4]), *(int(text[pos : pos + 2]) for pos in range(4, 14, 2))]
    try:
        timestamp = datetime(*parts, int(text[14:]) * 1000, tzinfo=UTC)
    except ValueError:
        return None
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def test_timestamps_follow_gregorian_calendar(spark):
    rng = random.Random(2)
    years = [0, 1, 999, 1582, 1900, 1969, 2000, 2023, 2024, 9999]
    texts = {
        f"{year:04d}{month:02d}{day:02d}235959999"
        for year in years
        for month in range(14)
        for day in (0, 1, 10, 28, 29, 30, 31, 32)
    }
    texts |= {f"20240310{rng.randrange(250_000_000):09d}" for _ in range(1000)}
    valid = "20240229120000000"
    texts |= {
        valid[:pos] + char + valid[pos + 1 :]
        for pos in range(17)
        for char in " +-.e\n\x7f２"
    }
    texts |= {
        None,
        "",
        valid[:-1],
        valid + "0",
        "20161231235960000",
        "20240229240000000",
    }

    actual = evaluate(
        spark,
        lambda text: times.digits_to_epoch_millis(times.parse_timestamp_digits(text)),
        texts,
    )
    assert actual == {text: reference_epoch_millis(text) for text in texts}


def test_floor_to_period_rounds_down_before_and_after_epoch(spark):
    def get_period_start(micros):
        return unix_seconds(
            times.floor_to_period(timestamp_micros(micros.cast("bigint")), 2)
        )

    actual = evaluate(
        spark, get_period_start, ["-2000001", "-1", "0", "1999999", "2000000"]
    )
    assert actual == {"-2000001": -4, "-1": -2, "0": 0, "1999999": 0, "2000000": 2}
