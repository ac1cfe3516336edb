"""Exact decimal arithmetic for monetary amounts.

Amounts stay decimal from the scan to the report, so totals do not depend on partitioning.
Sums do not convert currencies; use ``operators.currency`` to convert them first.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

MONEY_TYPE = "decimal(22,2)"


def to_money(amount: Column) -> Column:
    """Cast an amount to two decimal places for reporting, rounding half away from zero."""
    return amount.cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return to_money(coalesce(amount, lit(0)))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``, returning 0 if there are no non-null values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return money_or_zero(F.sum(amount if where is None else when(where, amount)))


def decimal_lit(number: Decimal | float | int) -> Column:
    """Create a decimal literal so that threshold comparisons are not coerced to floating point."""
    return lit(Decimal(str(number)))


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round half away from zero to ``scale`` decimals; return null on division by zero.

    Both operands must have at most two decimal places. Spark's decimal division already rounds,
    so rounding again could turn 0.00499... into 0.005 and then 0.01. Truncating the quotient to
    ``scale + 1`` decimal places avoids this double rounding.
    """
    scaled = numerator.cast("decimal(28,2)") * 10 ** (scale + 1)
    divisor = denominator.cast("decimal(28,2)")
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(28,0)"
    )
    return F.round(truncated * lit(Decimal(1).scaleb(-scale - 1)), scale)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimals, or null if ``whole`` is 0."""
    return to_money(ratio(part.cast("decimal(24,2)") * 100, whole, 2))
