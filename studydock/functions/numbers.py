"""Numeric expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative integers, rounding half up; return null if the denominator is 0.

    Integer arithmetic keeps rounding exact for sums that would lose precision as doubles.
    """
    numerator = numerator.cast("bigint")
    denominator = denominator.cast("bigint")
    ratio = F.call_function("div", 2 * numerator + denominator, 2 * denominator)
    return F.when(denominator != 0, ratio.cast("int"))


def rounded_mean(value: Column | str) -> Column:
    """Aggregate function: return the mean of non-negative integers, rounded half up."""
    return rounded_ratio(F.sum(value), F.count(value))


def bucket(value: Column, upper_bounds: Mapping[str, int | None]) -> Column:
    """Return the first label whose upper bound exceeds the value; None means unbounded."""
    return F.coalesce(
        *(
            F.when(value.isNotNull() if bound is None else value < bound, label)
            for label, bound in upper_bounds.items()
        )
    )


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
