"""Money and rounding helpers.

Money is summed as ``decimal(18,2)`` so totals are exact and do not depend
on how rows are split across partitions; it becomes ``double`` only in the
final projection of a report. Rounding is half away from zero, as in
ordinary bookkeeping: 2851.865 becomes 2851.87.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.columns import as_column


def money(value: Column | str, places: int = 2) -> Column:
    """An exact decimal amount rounded half away from zero, as double."""
    return F.round(as_column(value), places).cast("double")


def half_up_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, as double.

    The numerator is an exact decimal or integer total whose value times
    ``10**places`` is a whole number (money in cents, a sum of ratings);
    the denominator is a positive count. The quotient is formed in integer
    arithmetic, so no intermediate rounding can push a value across a
    rounding boundary, however large the counts are. A null input or a zero
    denominator gives null.
    """
    num = as_column(numerator)
    den = as_column(denominator).cast("long")
    scale = 10**places
    scaled = (num * F.lit(scale)).cast("long")
    top = F.abs(scaled) * 2 + den
    bottom = den * 2
    whole = F.when(den > 0, F.call_function("div", top, bottom))
    signed = F.when(scaled < 0, -whole).otherwise(whole)
    return (signed.cast("decimal(20,0)") / F.lit(scale)).cast("double")

