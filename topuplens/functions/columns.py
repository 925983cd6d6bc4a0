"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    lit,
    struct,
    substring,
)

Built = TypeVar("Built")


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient. Unlike ``/``, this stays exact beyond 53 bits."""
    return call_function("div", dividend, lit(divisor))


def first_bytes(text: Column | str, num_bytes: Column | int) -> Column:
    """Return a string's leading bytes. Unlike a string ``substring``, this counts no characters."""
    return substring(as_column(text).cast("binary"), 1, num_bytes).cast("string")


def pushdown_barrier(*columns: Column) -> Column:
    """Project expensive named columns while blocking predicate pushdown through them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse a message once per reference. It does not inline through a generator, so the values are
    emitted by a single-row generator.
    """
    return inline(array(struct(*columns)))


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds large column expressions, per Spark application.

    Every column operation is a call into the JVM, and a stream reuses the same expressions in
    every micro-batch.
    """
    cached_build = lru_cache(lambda _spark_context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
