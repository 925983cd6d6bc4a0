"""Build input rows and tables for tests. All messages, accounts and amounts are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from topuplens.operators.notices import extract_archive_orders
from topuplens.sources.tables import ALL_TABLES, RECHARGE_NOTICES, InputTable

NOON = datetime(2024, 2, 28, 12, tzinfo=UTC)
PROVINCE_NAMES = [
    ("100", "北京"),
    ("200", "广东"),
    ("280", "四川"),
    ("047", "Twin"),
    ("048", "Twin"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**elapsed: float) -> datetime:
    """Return ``NOON`` shifted by the given ``timedelta`` arguments."""
    return NOON + timedelta(**elapsed)


def to_naive_utc(time: datetime) -> datetime:
    """Strip the time zone from a UTC datetime to match the output of ``comparing.rows``."""
    return time.replace(tzinfo=None)


def format_timestamp(time: datetime) -> str:
    return f"{time.year:04d}{time:%m%d%H%M%S}{time.microsecond // 1000:03d}"


def make_message_fields(
    start: datetime = NOON, serial: int = 0, ms: int = 1000, **overrides: object
) -> dict:
    """Build the fields of a successful recharge notice. Override a field with None to omit it."""
    defaults = {
        "serviceName": "reChargeNotifyReq",
        "bussinessRst": "0000",
        "requestId": f"{format_timestamp(start)}{serial:06d}",
        "provinceCode": "100",
        "chargefee": "10",
        "receiveNotifyTime": format_timestamp(start + timedelta(milliseconds=ms)),
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not None
    }


def make_message(*args: object, **overrides: object) -> str:
    return json.dumps(make_message_fields(*args, **overrides))


def make_log_record(
    offset: int,
    value: str | None,
    *,
    partition: int = 0,
    topic: str = "notices",
    time: datetime = NOON,
    key: str | None = "acct-1",
) -> tuple:
    """Build a topic log row."""
    return topic, partition, offset, time, key, value


def make_notice(
    start: datetime = NOON,
    *,
    payer: str | None = "acct-1",
    logged_at: datetime | None = None,
    **overrides: object,
) -> tuple:
    """Build a recharge or payment archive row. Accepts :func:`make_message_fields` arguments."""
    fields = make_message_fields(start, **overrides)
    field_names = (
        "requestId",
        "provinceCode",
        "bussinessRst",
        "chargefee",
        "receiveNotifyTime",
    )
    values = (str(fields[name]) if name in fields else None for name in field_names)
    return *values, payer, logged_at or start


def make_arrow_table(table: InputTable, rows: Iterable[Sequence]) -> pa.Table:
    columns = [column.split() for column in table.schema.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table: InputTable, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_orders_df(spark: SparkSession, notices: Iterable[Sequence]) -> DataFrame:
    return extract_archive_orders(make_dataframe(spark, RECHARGE_NOTICES, notices))


def add_table_file(data_dir: Path, table: InputTable, rows: Iterable[Sequence]) -> str:
    """Atomically add a Parquet file to a table's directory and return the directory path."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(table_dir)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[InputTable, Iterable[Sequence]]
) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])), table.path(data_dir)
        )
    return str(data_dir)
