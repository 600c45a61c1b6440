"""Rounding and safe arithmetic as native column expressions.

Reports round either half away from zero (SQL-style) or half to even (Python-style).  Both scale
first and round to an integer, so a value and its scaled form round the same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_up(c, digits: int = 0) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    scale = float(10 ** digits)
    return F.round(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_even(c, digits: int = 0) -> Column:
    """Round half to even to ``digits`` decimals."""
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def div(a, b) -> Column:
    """Floating-point ``a / b``; null when ``b`` is 0 or null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def pct(a, b) -> Column:
    """``100 * a / b`` as a double; null when ``b`` is 0."""
    return F.try_divide(F.lit(100.0) * _col(a).cast("double"), _col(b).cast("double"))


def div0(a, b) -> Column:
    """``a / b`` with 0 on an empty denominator."""
    return F.coalesce(div(a, b), F.lit(0.0))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 on empty input)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")
