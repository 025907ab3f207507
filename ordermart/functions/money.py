"""Exact decimal arithmetic. Amounts and rounded ratios are never converted to floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif

from ordermart.schemas import TOTAL


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts; null if there are none."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def ratio(
    numerator: Column, denominator: Column, scale: int, digits: int = 20
) -> Column:
    """Return the quotient as ``decimal(digits, scale)``, rounded HALF_UP; null if undefined.

    Spark's decimal division already rounds, which can cause double-rounding errors. Integer
    division with one extra decimal place only truncates, so the final rounding is unaffected.
    """
    working_scale = scale + 1
    truncated = call_function(
        "div", numerator * lit(Decimal(10**working_scale)), nullif(denominator, lit(0))
    )
    rounded = F.round(truncated * lit(Decimal(1).scaleb(-working_scale)), scale)
    return rounded.cast(f"decimal({digits},{scale})")


def percent(part: Column, whole: Column, scale: int, digits: int = 20) -> Column:
    """Return ``part`` as an exact percentage of ``whole``; null if ``whole`` is zero."""
    return ratio(part * 100, whole, scale, digits)
