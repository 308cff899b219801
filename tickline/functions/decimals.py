"""Exact decimal arithmetic for prices and returns.

Prices are ``decimal(20,8)``.  Returns are ratios rounded half-up (away
from zero on ties) to 8 places.  Spark's decimal division keeps only 17
places for these operands, so rounding its quotient again could double
round.  Instead the ratio is computed on integer units of 1e-8, which is
exact for every representable price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(20,8)"
SCORE = "decimal(10,8)"
VALUE = "decimal(38,16)"

def _scale() -> Column:
    return F.lit(100000000).cast("decimal(9,0)")


def _units(c: Column) -> Column:
    """Value of a scale-8 decimal as a whole number of 1e-8 units."""
    return (c.cast(PRICE) * _scale()).cast("decimal(38,0)")


def ratio_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-up to 8 places, exactly.

    NULL when either side is NULL or the denominator is not positive.
    """
    n = _units(numerator)
    d = _units(denominator)
    twice = (F.abs(n) * _scale() * F.lit(2)).cast("decimal(38,0)") + d
    dd = (d * F.lit(2)).cast("decimal(38,0)")
    # integer division without a rounded intermediate: subtract the remainder
    q = ((twice - twice % dd) / dd).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    # a narrow integer times 1e-8 keeps all 8 places (a wide quotient would
    # have its scale cut to 6 by Spark's precision rules)
    unit = F.lit("0.00000001").cast("decimal(9,8)")
    out = (signed.cast("decimal(28,0)") * unit).cast(PRICE)
    return F.when(d > 0, out)


def change_ratio(new: Column, old: Column) -> Column:
    """``(new - old) / old`` rounded half-up to 8 places (subtract first)."""
    return ratio_half_up(new.cast(PRICE) - old.cast(PRICE), old)


def momentum_score(momentum: Column) -> Column:
    """``clamp(0.5 + momentum / 0.20, 0, 1)``; exact for 8-place input."""
    raw = F.lit(0.5).cast("decimal(3,2)") + momentum * F.lit(5)
    clamped = F.when(raw < 0, F.lit(0)).when(raw > 1, F.lit(1)).otherwise(raw)
    return F.when(momentum.isNotNull(), clamped.cast(SCORE))


def momentum_action(momentum: Column, threshold: float = 0.02) -> Column:
    """BUY at momentum >= threshold, SELL at <= -threshold, else HOLD."""
    t = F.lit(str(threshold)).cast("decimal(10,8)")
    return (
        F.when(momentum.isNull(), F.lit(None).cast("string"))
        .when(momentum >= t, "BUY")
        .when(momentum <= -t, "SELL")
        .otherwise("HOLD")
    )


def product_units(quantity: Column, price: Column) -> Column:
    """``quantity x price`` as a whole number of 1e-16 units, which sums exactly."""
    return (_units(quantity) * _units(price)).cast("decimal(38,0)")


def from_product_units(units: Column) -> Column:
    """The ``decimal(38,16)`` value of :func:`product_units` or of a sum of them.

    Spark would cut the scale of a plain quotient, so the whole part and the
    16 places are put back together.
    """
    one = F.lit(10**16).cast("decimal(17,0)")
    places = (units % one).cast("decimal(16,0)")
    whole = ((units - places) / one).cast("decimal(21,0)")
    return (whole + places * F.lit("0.0000000000000001").cast("decimal(16,16)")).cast(VALUE)


def exact_product(quantity: Column, price: Column) -> Column:
    """``quantity x price`` as ``decimal(38,16)`` without rounding."""
    return from_product_units(product_units(quantity, price))
