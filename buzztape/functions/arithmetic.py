"""Null-safe flags, percentages and decimal-accurate rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 + epsilon, where epsilon exceeds the relative error accumulated by a few double-precision operations.
_ROUNDING_CORRECTION = 1 + 2.0**-50

# Represents any quoted price exactly: up to 15 integer digits and 8 fractional digits.
_PRICE_DECIMAL_TYPE = "decimal(23, 8)"


def null_to_false(condition: Column) -> Column:
    """Return the condition with nulls replaced by false."""
    return F.coalesce(condition, F.lit(False))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def exact_sum(column: str) -> Column:
    """Sum a bigint column, returning null instead of raising an error on overflow."""
    return F.expr(exact_sum_sql(column))


def exact_sum_sql(column: str) -> str:
    """Return the SQL expression for ``exact_sum``."""
    return f"try_cast(sum(cast({column} AS decimal(20, 0))) AS bigint)"


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def percent_change(end_value: Column, start_value: Column) -> Column:
    """Return the percent change from ``start_value`` to ``end_value``, or null if ``start_value`` is zero."""
    return F.try_divide(end_value - start_value, start_value) * 100


def round_half_away(ratio: Column, decimal_places: int) -> Column:
    """Round a ratio of integers half away from zero, correcting for floating-point error.

    23/40 is exactly 0.575, but the nearest double is slightly smaller. Scaling the value away from zero by
    its error bound rounds such ties correctly without the cost of decimal arithmetic.
    """
    scale = 10.0**decimal_places
    # Adding 0.0 normalizes negative zero.
    return F.rint(ratio * (scale * _ROUNDING_CORRECTION)) / scale + 0.0


def return_pct(end_col: str, start_col: str) -> Column:
    """Compute the percent return between two price columns, rounded half away from zero to four decimals.

    Uses double arithmetic and falls back to decimal division only for returns near a rounding tie.
    If a price has floating-point noise and is not an exact decimal quote, a return within rounding error
    of a tie is treated as a tie.
    """
    return F.expr(return_pct_sql(end_col, start_col))


def return_pct_sql(end_col: str, start_col: str) -> str:
    """Return the SQL expression for ``return_pct``."""
    scaled_return = f"(({end_col} - {start_col}) / nullif({start_col}, 0) * 1e6)"
    end_decimal, start_decimal = (
        f"try_cast({price} AS {_PRICE_DECIMAL_TYPE})" for price in (end_col, start_col)
    )
    return f"""
        sign({scaled_return}) * CASE
            WHEN abs(abs({scaled_return} - rint({scaled_return})) - 5e-1) < 1e-3
                AND {end_decimal} = {end_col} AND {start_decimal} = {start_col}
            THEN (abs({end_decimal} - {start_decimal}) * 2000000 + abs({start_decimal})) div (2 * abs({start_decimal}))
            ELSE rint(abs({scaled_return}) * {_ROUNDING_CORRECTION!r}d + 1e-9)
        END / 1e4 + 0d
    """
