"""Numeric parsing and exact arithmetic on amounts with two decimal places."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, substring_index, when


def to_integer(text: Column) -> Column:
    """Parse the integer part of a plain decimal string. Return null for other input or on 64-bit overflow.

    The value is never cast to a double, so IDs above 2^53 do not lose precision.
    """
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(r"^[+-]?\d+(\.\d*)?\z"), integer_part).when(
        text.rlike(r"^[+-]?\.\d+\z"), 0
    )


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for other input, such as `1,150` or `NaN`."""
    return when(
        text.rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"),
        text.try_cast("double"),
    )


def cents(amount: Column) -> Column:
    """Convert a two-decimal amount to whole cents to avoid floating-point error in sums and comparisons."""
    return rint(amount * 100)


def ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the quotient rounded half away from zero, or null if the denominator is not positive."""
    return when(denominator > 0, F.round(numerator / denominator, decimals))


def percent_above(amount: Column, base: Column) -> Column:
    """Return the percentage by which a two-decimal `amount` exceeds `base`, or null if `base` is not positive."""
    base_cents = cents(base)
    return ratio((cents(amount) - base_cents) * 100, base_cents, 2)


def band(value: Column, lowest_label: str, thresholds: Mapping[float, str]) -> Column:
    """Bin a value by inclusive lower thresholds, using `lowest_label` below the minimum. Nulls are preserved."""
    label = when(value < min(thresholds), lowest_label)
    for threshold in sorted(thresholds, reverse=True):
        label = label.when(value >= threshold, thresholds[threshold])
    return label
