"""Column expressions for monetary amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TYPE = "decimal(18,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def money(amount: Column | str) -> Column:
    """Cast an amount to a decimal with two places, treating null as 0."""
    return or_zero(amount).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is 0 or null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the result of `safe_divide` as a percentage."""
    return 100 * safe_divide(numerator, denominator)
