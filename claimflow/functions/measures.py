"""Column expressions shared by reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.parsing import as_column


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact even for counts beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals; null if `denominator` is 0.

    Rounding uses integer arithmetic to avoid floating-point error: as a double, 23 of 160 is just below 14.375.
    """
    numerator = as_column(numerator).cast("long")
    denominator = as_column(denominator).cast("long")
    return F.when(
        denominator > 0,
        integer_divide(numerator * 20_000 + denominator, denominator * 2) / 100,
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index that is continuous across years."""
    return F.year(date) * 12 + F.month(date) - 1


def month_partition_key(date: Column | str) -> Column:
    """Return an integer yyyyMM partition key such as 202503, or 0 for a null date."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def lookup_constant(mapping: Mapping, key: Column) -> Column:
    """Look up `key` in a small mapping of constants, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
