"""Registry of the predefined queries and their reference SQL, keyed by query name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topuplens.plans import (
    analysis,
    analysis_sql,
    estimates,
    intake,
    intake_sql,
    kpis,
    kpis_sql,
    learning,
    positions,
    positions_sql,
    stored,
    stored_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    kpis,
    analysis,
    positions,
    stored,
    upkeep,
    streams,
    estimates,
    learning,
)
_SQL_MODULES = (
    intake_sql,
    kpis_sql,
    analysis_sql,
    positions_sql,
    stored_sql,
    upkeep_sql,
    streams_sql,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

SQL: dict[str, str] = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in _SQL_MODULES
    if hasattr(module, name.upper())
}
