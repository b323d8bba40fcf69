"""Lenient parsing of user-entered numbers. Invalid input becomes null and never fails a job, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    regexp_replace,
    replace,
    trim,
    when,
)

from daybook.functions.text import empty_to_null

# Stricter than a cast, which would also accept '3d', 'nan' and hexadecimal.
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Much finer than measurement precision, but much coarser than floating-point summation error.
_SIGNIFICANT_DECIMALS = 8


def number(text: Column) -> Column:
    """Parse a finite double: an optional sign, digits with at most one decimal point, and an optional exponent."""
    value = when(text.rlike(_NUMBER), text).try_cast("double")
    # Infinity * 0 is NaN, which becomes null. Avoiding a conditional lets Spark parse once for both uses of the value.
    return nanvl(value + value * 0, lit(None).cast("double"))


def local_number(text: Column) -> Column:
    """Parse a :func:`number`, also accepting the decimal comma used by some phone locales."""
    return number(replace(text, lit(","), lit(".")))


def whole_number(text: Column) -> Column:
    """Parse a :func:`number` as a 32-bit integer, rounding half away from zero."""
    return F.round(number(trim(text))).try_cast("int")


def grouped_count(text: Column) -> Column:
    """Parse a count with any thousands separator by removing all non-digit characters."""
    return empty_to_null(regexp_replace(text, "[^0-9]+", "")).try_cast("int")


def round_total(total: Column | str, decimals: int = 0) -> Column:
    """Round a sum of doubles so that ties round consistently regardless of summation order."""
    return F.round(F.round(total, _SIGNIFICANT_DECIMALS), decimals)


def zero_if_tiny(value: Column) -> Column:
    """Replace near-zero values with zero to remove floating-point noise."""
    return when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(isnotnull(value), least(greatest(value, lit(low)), lit(high)))


def array_median(column: str) -> Column:
    """Return the exact median of a short array column, or null if the array is empty."""
    sorted_expr = f"sort_array({column})"
    return expr(
        f"(get({sorted_expr}, int((size({column}) - 1) / 2)) + get({sorted_expr}, int(size({column}) / 2))) / 2"
    )
