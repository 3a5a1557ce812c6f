"""Exact money arithmetic: amounts arrive as doubles, totals are decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,2)"


def to_cents(amount: Column) -> Column:
    """Round a double amount half away from zero to cents, as an exact decimal.

    Null for what no decimal of 38 digits holds (NaN, infinity, 1e36 and more); sums leave such amounts out.
    """
    return F.round(amount, 2).try_cast(CENTS)


def sum_cents(amount: Column) -> Column:
    """Exact sum of amounts each first rounded to cents; 0 over no rows."""
    return F.coalesce(F.sum(to_cents(amount)), F.lit(0).cast(CENTS)).cast(CENTS)


def truncate_units(total: Column) -> Column:
    """Cut a decimal total toward zero to a whole 64-bit number; larger totals give the nearest such number."""
    whole = F.when(total >= 0, F.floor(total)).otherwise(F.ceil(total))
    lowest, highest = (F.lit(n).cast("decimal(38,0)") for n in (-(2**63), 2**63 - 1))
    return F.when(total.isNotNull(), F.least(F.greatest(whole, lowest), highest)).cast("long")
