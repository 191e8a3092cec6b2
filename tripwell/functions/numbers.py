"""Numeric helpers for trip data, where values may be NaN, infinite, out of range or strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    rint,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+(\.0+)? *\z"
_BILLION = 1_000_000_000


def is_finite(value: Column) -> Column:
    """Check that a value is not NaN or infinite; null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_whole_number(value: Column) -> Column:
    """Check for a whole number. False for NaN and infinities, where the subtraction yields NaN."""
    return value - rint(value) == 0


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def cast_or_null(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value, returning null if it is invalid, e.g. 1.5 as an integer or `N` as a number."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        value = when(value.rlike(_INTEGER_PATTERN), substring_index(value, ".", 1))
    elif isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        value = when(value.rlike(_NUMBER_PATTERN), value)
    elif isinstance(source_type, DecimalType) and isinstance(target_type, IntegralType):
        value = when(value % 1 == 0, value)
    elif isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        # Exclude 2^63, which Spark would clamp to the maximum bigint.
        value = when(is_whole_number(value) & (value < 2.0**63), value)
    return value.try_cast(target_type)


def to_cents(amount: Column | str) -> Column:
    """Convert to integer cents, rounding half away from zero; null unless it fits decimal(18,2).

    Casting a double to a decimal goes through a string, which is slow. Only amounts that are very
    large or close to half a cent need it; the rest are rounded as doubles, with the same result.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    rounded_cents = rint(amount * 100)
    is_safe_to_round = (F.abs(amount) < 1e11) & (
        F.abs(amount * 100 - rounded_cents) < 0.49
    )
    exact_cents = amount.try_cast("decimal(18,2)") * 100
    return when(is_safe_to_round, rounded_cents.cast("bigint")).otherwise(
        exact_cents.cast("bigint")
    )


def cents_to_decimal(total_cents: Column) -> Column:
    """Convert cents to the decimal(28,2) amount used in all reports, treating null as 0."""
    return (zeroifnull(total_cents).cast("decimal(30,0)") / 100).cast("decimal(28,2)")


def sum_cents(cents: Column) -> Column:
    """Sum `to_cents` values beyond 64 bits. Two integer sums are far faster than a decimal sum."""
    billions = call_function("div", cents, lit(_BILLION))
    return F.sum(billions).cast("decimal(19,0)") * _BILLION + F.sum(cents % _BILLION)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly. Unlike a sum of doubles, the result does not depend on row order."""
    return cents_to_decimal(sum_cents(to_cents(amount)))
