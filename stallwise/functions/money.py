"""Sums, means and percentages that are deterministic regardless of partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.sources.schemas import MONEY, MONEY_TOTAL


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def or_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if it has no non-null values."""
    return or_zero(total(amount))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide integers or decimals, rounding the exact quotient half away from zero.

    Decimal division already rounds at the sixth place, so 0.0049996 would become 0.005 and then
    0.01. Truncating the quotient one digit past `places` (at most 5) avoids double rounding.
    Returns null if the denominator is zero.
    """
    scale_factor = F.lit(Decimal(10 ** (places + 1)))
    scaled = numerator * scale_factor
    divisible = scaled - F.try_mod(scaled, denominator)
    return F.round(F.try_divide(divisible, denominator * scale_factor), places)


def mean_amount(amount_sum: Column, amount_count: Column) -> Column:
    """Compute the mean amount from a sum and a count, rounded to whole cents."""
    return rounded_ratio(amount_sum, amount_count).cast(MONEY)


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, to two decimal places; null if `whole` is zero."""
    return rounded_ratio(part * 100, whole).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`; exactly 100 if they are equal."""
    return ratio(part, whole) * 100
