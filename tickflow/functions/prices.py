"""Predicates, arithmetic and formatting for prices, which may be zero, negative or NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    isnan,
    lit,
    replace,
    rint,
    try_divide,
    when,
)

from tickflow.functions import ColumnOrName, as_column

# Spark's cast alone would also accept hexadecimal floats and suffixes such as "1d".
_NUMERIC_PATTERN = (
    r"\A\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*\z"
)


def is_finite(price: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    price = as_column(price)
    return (price > -math.inf) & (price < math.inf)


def is_valid_price(price: ColumnOrName) -> Column:
    """Return whether the price is finite and positive, as required for ratios and logarithms."""
    price = as_column(price)
    return (price > 0) & (price < math.inf)


def finite_or_null(price: ColumnOrName) -> Column:
    """Replace non-finite prices with null so that aggregates skip them."""
    return when(is_finite(price), as_column(price))


def parse_price(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity as a double; return null for anything else."""
    text = as_column(text)
    return when(text.rlike(_NUMERIC_PATTERN), text.try_cast("double"))


def pct_change(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base``, or null if ``base`` is 0 or the result isn't finite."""
    return finite_or_null(try_divide(as_column(price) - as_column(base), base) * 100)


def is_rising(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return whether ``last >= first``. False if either is NaN, which Spark sorts above all numbers."""
    first, last = as_column(first), as_column(last)
    return when(first.isNotNull(), (last >= first) & ~isnan(last))


def round_to_cents(price: ColumnOrName) -> Column:
    """Round to two decimal places by scaling in double precision and rounding half to even."""
    return rint(as_column(price) * 100) / 100


def format_price(price: ColumnOrName) -> Column:
    """Format a price like ``41,250.10``; return null if it isn't finite."""
    return format_number(finite_or_null(price), 2)


def format_pct_change(pct: ColumnOrName, minutes: int) -> Column:
    """Format a percent change like ``+1.25% (10m)``. A negative value keeps its sign even if it rounds to zero."""
    digits = replace(format_number(F.abs(pct), 2), lit(","))
    sign = when(as_column(pct) < 0, "-").otherwise("+")
    return concat(sign, digits, lit(f"% ({minutes}m)"))
