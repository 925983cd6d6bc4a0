"""Strict parsers for numeric strings, and exact arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when, zeroifnull

from topuplens.functions.columns import as_column

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

_MANTISSA = r"[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)"
_ZERO = r"[+-]?(?:0++[.]?0*+|[.]0++)"
_DECIMAL = rf"^ *{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,5}})? *\z"
_EFFECTIVELY_ZERO = rf"^ *(?:{_MANTISSA}[eE]-0*+[0-9]{{6,}}|{_ZERO}[eE][+-]?[0-9]+) *\z"


def amount(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero to cents; null unless it fits ``MONEY``.

    A plain cast is not enough: it accepts non-ASCII digits and surrounding control characters,
    and it throws on ``1e-999999999``. Values that underflow are parsed as 0.
    """
    return coalesce(
        when(text.rlike(_DECIMAL), text.try_cast(MONEY)),
        when(text.rlike(_EFFECTIVELY_ZERO), lit(0).cast(MONEY)),
    )


def integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign; null on invalid input or 64-bit overflow."""
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def offset_number(text: Column) -> Column:
    """Parse a partition id or offset of 1 to 18 ASCII digits; null for any other input."""
    return when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))


def as_money(total: Column | str) -> Column:
    """Cast a total to ``MONEY_SUM``, the type used by all reports, replacing null with 0."""
    return zeroifnull(total).cast(MONEY_SUM)


def sum_money(column: Column | str) -> Column:
    """Return the exact sum of the amounts in a group, or 0 if there are none."""
    return as_money(F.sum(column))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide in double precision, returning null if the divisor is 0."""
    return try_divide(as_column(dividend).cast("double"), divisor)
