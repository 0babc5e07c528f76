"""Money in exact cents.

Amounts are `decimal(16,2)`.  Arithmetic that must not lose a cent is done on
whole cents in `decimal(38,0)`, which holds any product of two amounts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"
CENTS = "decimal(38,0)"


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast(CENTS)


def from_cents(cents: Column) -> Column:
    """Whole cents back to money; an amount too large for money is null, not an error."""
    return (cents.cast("decimal(38,2)") / 100).try_cast(MONEY)


def line_amount(price: Column, quantity: Column) -> Column:
    """Price x quantity as money (null if it does not fit)."""
    return (price * quantity).try_cast(MONEY)


def line_amount_cents(price: Column, quantity: Column) -> Column:
    return (to_cents(price) * quantity.cast(CENTS)).cast(CENTS)


def floor_div(n: Column, d: Column) -> Column:
    """Floor division of whole numbers by a positive divisor, exactly.

    n - pmod(n, d) is a multiple of d, so the decimal division is exact and
    cannot overflow the way a division into a long could.
    """
    return ((n - F.pmod(n, d)) / d).cast(CENTS)


def half_up_share(p: Column, a: Column, o: Column) -> Column:
    """round half up (p * a / o) on whole cents, exactly; 0 when o is 0.

    Computed as floor((2*p*a + o) / (2*o)) for o > 0, which never passes
    through a rounded fractional value.
    """
    two = F.lit(2).cast(CENTS)
    num = (two * p * a + o).cast(CENTS)
    den = (two * o).cast(CENTS)
    return F.when(o == 0, F.lit(0).cast(CENTS)).otherwise(floor_div(num, den)).cast(CENTS)
