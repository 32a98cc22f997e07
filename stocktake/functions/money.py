"""Money formatting as column expressions (no Python worker involved)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"


def money_text(price: Column | str) -> Column:
    """Price as plain text with exactly two decimals.

    Rounds half away from zero, uses no thousands separator and no exponent,
    and puts any minus sign first: 1234.5 -> '1234.50', -5 -> '-5.00'.
    NULL stays NULL.
    """
    col = F.col(price) if isinstance(price, str) else price
    return F.round(col.cast(MONEY), 2).cast("string")


def format_dollars(price: Column | str) -> Column:
    """'$' followed by :func:`money_text`: -5 -> '$-5.00', 2.675 -> '$2.68'."""
    return F.concat(F.lit("$"), money_text(price))
