"""Compare Spark results with DuckDB's, and with each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from topuplens.plans.inputs_sql import LOG_ORDERS_CTE, ARCHIVE_ORDERS_CTE
from topuplens.sources.tables import ALL_TABLES
from topuplens.streaming.runner import StreamJob


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def query_orders(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the ``live`` (log orders) and ``past`` (archive orders) CTEs."""
    result = run_sql(f"WITH {LOG_ORDERS_CTE}, {ARCHIVE_ORDERS_CTE} {query}", data_dir)
    return list(zip(*(column.to_pylist() for column in result.columns)))


def _normalize_timestamps(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def records(result: DataFrame | pa.Table) -> list[dict]:
    return _normalize_timestamps(result).to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, nulls first, using float columns as the last sort keys."""
    table = _normalize_timestamps(result)
    sort_keys = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by(
        [(key.name, "ascending") for key in sort_keys], null_placement="at_start"
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def drain_and_count_input_rows(job: StreamJob) -> int:
    """Drain a job and return the total input rows of its batches, including repeated scans."""
    job.drain()
    return sum(progress.numInputRows for progress in job.query.recentProgress)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_timestamps(actual)
    expected = _normalize_timestamps(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- is not ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(rows(actual), rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
