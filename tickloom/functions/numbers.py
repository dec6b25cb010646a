"""Numeric parsing for the feed and precision-preserving arithmetic on stored amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_replace,
    rint,
    try_divide,
    try_sum,
    when,
)

from tickloom.schema import AMOUNT_TYPE

TICKS_PER_UNIT = 100_000

_HIGH_UNIT = 10**16
_PLAIN_NUMBER = r"^\s*([+-]?)(?=\.?\d)(\d*)(?:\.\d*)?\s*\z"


def parse_amount(text: Column) -> Column:
    """Parse a string as a scale-5 decimal, rounding half away from zero; null if invalid or too large.

    Exponents outside the range of a double, as in `1e-99999999`, bypass the decimal
    cast, which would stall or fail the task.
    """
    magnitude = when(
        text.contains("e") | text.contains("E"), F.abs(text.try_cast("double"))
    )
    return (
        when(magnitude == 0, lit(0).cast(AMOUNT_TYPE))
        .when(magnitude == math.inf, lit(None))
        .otherwise(text.try_cast(AMOUNT_TYPE))
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a string as an int, truncating any fractional part; null if invalid or too large."""
    digits = regexp_replace(text, _PLAIN_NUMBER, r"$1\0$2")
    return digits.try_cast("int")


def to_ticks(amount: Column | str) -> Column:
    """Convert an amount to ticks (units of 10^-5) as a double, exact for amounts below 10^10.

    Quotients of tick counts are correctly rounded, so equal ratios give equal doubles.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    return rint(amount.cast("double") * TICKS_PER_UNIT)


def split_high_low(amount: str) -> tuple[Column, Column]:
    """Split an amount into high- and low-order parts that can each be summed without overflow."""
    high = expr(f"{amount} div {_HIGH_UNIT}").cast("decimal(28,0)")
    return high, expr(f"{amount} % {_HIGH_UNIT}").cast("decimal(28,5)")


def parts_to_ticks(high: Column, low: Column) -> Column:
    """Convert the parts returned by `split_high_low`, or their sums, to ticks."""
    return high.cast("double") * float(_HIGH_UNIT * TICKS_PER_UNIT) + to_ticks(low)


def ratio(amount: Column | str, base: Column | str) -> Column:
    """Return `amount / base` as a double. Decimal division would keep only six decimal places."""
    return try_divide(to_ticks(amount), to_ticks(base))


def relative_change(amount: Column | str, base: Column | str) -> Column:
    """Return `amount / base - 1` as a double."""
    base_ticks = to_ticks(base)
    return try_divide(to_ticks(amount) - base_ticks, base_ticks)


def percent_to_fraction(percent: Column) -> Column:
    """Convert a feed percentage to the fraction used in reports."""
    return percent.cast("double") / 100


def mean_amount(amount: Column) -> Column:
    """Aggregate the mean from the exact decimal sum, falling back to doubles on overflow."""
    exact_mean = try_divide(try_sum(amount).cast("double"), count(amount))
    return coalesce(exact_mean, avg(amount.cast("double")))
