"""Exact rounding helpers.

Reports round ratios and averages half away from zero.  Rounding a double
(or a decimal quotient already cut to six places) can land on the wrong side
of a tie, so ratios are rounded from their exact numerator and denominator
with integer division, which is exact for any size of group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    """Columns pass through, names become columns, anything else a literal."""
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def half_up_quotient(num, den, scale: int) -> Column:
    """Round ``num / den`` to ``scale`` places, half away from zero, exactly.

    ``num`` and ``den`` must be exact numbers (integers or decimals).  The
    result is a ``decimal(38, scale)``; NULL when either side is NULL or the
    denominator is 0.
    """
    num, den = _col(num), _col(den)
    factor = 2 * 10**scale
    n = F.abs(num).cast("decimal(38,4)")
    d = F.abs(den).cast("decimal(38,4)")
    magnitude = F.call_function("div", n * F.lit(factor) + d, d * F.lit(2))
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    exact = (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    return F.when(den != 0, exact)


def half_up_ratio(num, den, scale: int) -> Column:
    """As :func:`half_up_quotient`, returned as a double for reports."""
    return half_up_quotient(num, den, scale).cast("double")


def exact_mean(values: Column, scale: int = 2) -> Column:
    """Mean of the non-NULL exact values, rounded half away from zero.

    Use inside ``agg``: the sum is exact (decimal) and the count is integral.
    """
    return half_up_ratio(F.sum(values), F.count(values), scale)


def round_double(x, scale: int) -> Column:
    """Round a double half away from zero at its printed decimal value.

    Spark rounds a double through its shortest decimal representation, so
    2.675 rounds to 2.68 as written, not as stored in binary.
    """
    return F.round(_col(x).cast("double"), scale)


def round_half_away(x, scale: int) -> Column:
    """Round a double's own value (not its printed form) half away from zero.

    ``sign(x) * floor(|x| * 10^s + 0.5) / 10^s`` in double arithmetic: a sum
    such as 15.024999999999995 rounds to 15.02, as the value it is.
    """
    v = _col(x).cast("double")
    k = float(10**scale)
    return F.signum(v) * F.floor(F.abs(v) * F.lit(k) + F.lit(0.5)) / F.lit(k)


def money(x) -> Column:
    """Cast an exact sum to the reporting money type ``decimal(38,2)``."""
    return _col(x).cast("decimal(38,2)")


def money_sum(x, where: Column | None = None) -> Column:
    """Exact sum of amounts (optionally filtered), 0 over no amount."""
    value = _col(x) if where is None else F.when(where, _col(x))
    return money(F.coalesce(F.sum(value), F.lit(0)))
