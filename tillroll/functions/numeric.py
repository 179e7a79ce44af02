"""Exact arithmetic helpers.

Business reports round ratios of integers ("percent of sales, 2 decimals"). Floating point makes
such results depend on summation order and on how halves are represented, so the helpers here
work on whole numbers in ``decimal(38,0)`` and round half away from zero, exactly, before a
single final conversion to double. Zero denominators give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(num: Column | str, den: Column | str) -> Column:
    """Integer division truncated toward zero (SQL ``div``); NULL when ``den`` is 0 or NULL."""
    n, d = _col(num).cast("long"), _col(den).cast("long")
    exact = (n - n % d).cast(WIDE) / d.cast(WIDE)
    return F.when(d != 0, exact.cast("long"))


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 2, factor: int = 1) -> Column:
    """``num * factor / den`` rounded half away from zero to ``scale`` places, as a double.

    Computed on whole numbers: ``q = (2 * factor * 10^scale * |num| + |den|) div (2 * |den|)``,
    then ``sign * q / 10^scale``. Exact for any integer inputs that fit in 38 digits.
    """
    n, d = _col(num).cast(WIDE), _col(den).cast(WIDE)
    unit = 10**scale
    top = F.abs(n) * F.lit(2 * factor * unit) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    q = ((top - top % bottom) / bottom).cast(WIDE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (q != 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(unit)))


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round a double half away from zero by its shortest decimal text, as SQL ``ROUND`` does."""
    return F.round(_col(value).cast("decimal(38,9)"), scale).cast("double")


def percent(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den * 100`` as a double; NULL when ``den`` is 0."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d * 100.0)
