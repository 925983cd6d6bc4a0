"""Compare catalog queries with their reference SQL, run in DuckDB."""

import re
from pathlib import Path

import pytest

from tests.comparing import assert_results_equal, run_sql
from topuplens.plans.catalog import QUERIES, SQL


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    expected = run_sql(SQL[name], sample_dir)
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_sql(SQL[name], awkward_dir)
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_documentation_lists_every_query():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", page, re.MULTILINE)) == set(QUERIES)
