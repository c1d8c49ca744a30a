"""Rate arithmetic: percent per period to growth factors and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_factor(rate) -> Column:
    """Percent rate to growth factor: 0.05 % becomes 1.0005."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.lit(1.0) + r / F.lit(100.0)


def compound_from_product(product) -> Column:
    """Product of growth factors to a compounded rate in percent; empty gives 0."""
    p = F.col(product) if isinstance(product, str) else product
    return (F.coalesce(p, F.lit(1.0)) - F.lit(1.0)) * F.lit(100.0)


def compound_rate(rate) -> Column:
    """Aggregate: compounded rate in percent, unrounded and not annualised.

    A plain product of factors (not a sum of logarithms), so a factor of zero
    gives exactly -100 and all-zero rates give exactly 0.  Spark computes it as
    a partial product per task and a final product per group.
    """
    return compound_from_product(F.product(growth_factor(rate)))
