"""Rating classes and exact rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality classes by mean rating: strictly above each bound, best first.
QUALITY_BANDS = (("star", 8), ("good", 7), ("average", 6))
LOWEST_QUALITY = "bad"


def quality_class(rating_tenths_sum: Column, rating_count: Column) -> Column:
    """Class of the mean rating, compared exactly.

    The mean is ``sum / count`` with ratings in tenths; ``mean > b`` is tested
    as ``sum > 10 * b * count`` so that 7.9, 8.3 and 7.8 (mean exactly 8) stay
    ``good``.  No rated film gives the lowest class.
    """
    expr = None
    for label, bound in QUALITY_BANDS:
        cond = (rating_count > 0) & (rating_tenths_sum > F.lit(10 * bound) * rating_count)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_QUALITY))


def rating_tenths(rating: Column) -> Column:
    """A decimal(3,1) rating as a whole number of tenths."""
    return (rating * 10).cast("bigint")


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact ``total / count`` rounded half away from zero, as decimal(20, scale).

    Dividing whole-number decimals keeps enough digits for an exact rounding,
    unlike ``avg`` on decimals, which rounds to four extra places first.
    """
    exact = F.try_divide(total.cast("decimal(20,0)"), count.cast("decimal(20,0)"))
    return F.round(exact, scale).cast(f"decimal(20,{scale})")
