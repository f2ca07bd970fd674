"""Exact money arithmetic: truncating integer division and decimal rounding half away from
zero, computed on integers so no floating point or intermediate rounding is involved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero; NULL for a zero or NULL divisor."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def ratio_rounded(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Both inputs are integers (sums and counts). The quotient is formed exactly as
    ``sign * ((|n| * 2 * 10^p + d) div (2 * d)) / 10^p`` for ``d > 0``, so a value just
    below a half is never pushed over it by an intermediate rounding. Returns
    ``decimal(38, places)``; NULL when either input is NULL or ``d`` is 0.
    """
    scale = 10**places
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    sign = F.when(d < 0, -1).otherwise(1) * F.when(n < 0, -1).otherwise(1)
    abs_d = F.abs(d)
    units = F.call_function("div", F.abs(n) * (2 * scale) + abs_d, F.nullif(abs_d * 2, F.lit(0)))
    return (units.cast("decimal(38,0)") * sign / F.lit(scale)).cast(f"decimal(38,{places})")


def mean_rounded(values: Column, places: int = 2) -> Column:
    """Aggregate: mean of the non-NULL integer ``values``, rounded half away from zero."""
    return ratio_rounded(F.sum(values), F.count(values), places)


def percent_text(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` to exactly two decimals followed by ``%``; just ``%`` when the
    share is unknown (as concatenation that skips NULLs gives)."""
    share = ratio_rounded(part * F.lit(100).cast("decimal(38,0)"), whole, 2)
    return F.concat_ws("", share.cast("string"), F.lit("%"))
