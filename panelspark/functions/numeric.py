"""Null-safe arithmetic and correlation expressions.

Division goes through ``try_divide`` so a zero divisor gives NULL rather than an
error (ANSI mode) or infinity. NaN is mapped to NULL on ingest so it cannot
poison sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL where ``c`` is NaN, else ``c``."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when either is NULL or ``den`` is zero."""
    return F.try_divide(_col(num), _col(den))


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL when fewer than two such rows exist or either side is constant there,
    instead of the NaN or error a plain ``corr`` can give.
    """
    a, b = _col(a), _col(b)
    sxx = F.regr_sxx(a, b)
    syy = F.regr_syy(a, b)
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.when((sxx > 0) & (syy > 0), sxx * syy)))


def no_negative_zero(c: Column | str) -> Column:
    """Turn -0.0 into 0.0 (adding +0.0 does that in IEEE arithmetic)."""
    return _col(c) + F.lit(0.0)
