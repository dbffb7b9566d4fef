"""Money and ratio expressions shared by every revenue figure.

Revenue is summed as exact decimals and rounded only for output, so a
total does not depend on the order in which partitions are added up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

REVENUE_TYPE = DecimalType(38, 6)


def line_revenue(quantity: Column | str = "quantity",
                 unit_price: Column | str = "unit_price",
                 discount_percent: Column | str = "discount_percent") -> Column:
    """Signed revenue of one order line, exact to six decimal places.

    quantity x unit_price x (100 - discount_percent) / 100. Returns are negative
    quantities and so subtract; a null input gives null. The division by 100 is a
    multiplication by the decimal literal 0.01, which keeps the value exact.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount_percent) if isinstance(discount_percent, str) else discount_percent
    return (q.cast(DecimalType(10, 0)) * p * (F.lit(Decimal(100)) - d)
            * F.lit(Decimal("0.01"))).cast(REVENUE_TYPE)


def money(c: Column, places: int = 2) -> Column:
    """Round half away from zero, then present as a double."""
    return F.round(c, places).cast(DoubleType())


def exact_ratio(numerator: Column, denominator: Column, places: int, scale: int = 1) -> Column:
    """numerator x scale / denominator rounded half away from zero, as a double.

    Inputs hold at most six decimal places. Both are turned into whole numbers of
    millionths, so that Spark's decimal division keeps fourteen fractional digits;
    rounding that quotient gives the same result as rounding the exact rational.
    A zero or null denominator gives null.
    """
    million = F.lit(Decimal(1_000_000))
    num = (numerator.cast(DecimalType(38, 6)) * million * F.lit(Decimal(scale))).cast(DecimalType(24, 0))
    den = (denominator.cast(DecimalType(38, 6)) * million).cast(DecimalType(22, 0))
    return F.round(F.when(den != 0, num / den), places).cast(DoubleType())
