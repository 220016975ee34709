"""Close-to-close percent moves as the screen defines them.

A move is ``round((close - prev) * 100 / prev, 2)``: multiplied before dividing,
rounded half up on the shortest decimal text of the double (so 9.995 rounds to
10.0), NULL when either close is NULL or the previous close is zero, NaN when an
operand is NaN. ``try_divide`` keeps a zero divisor NULL whatever the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_move(close, prev, scale: int = 2) -> Column:
    """Signed percent move from ``prev`` to ``close``, rounded to ``scale`` places."""
    close, prev = _col(close), _col(prev)
    return F.round(F.try_divide((close - prev) * F.lit(100.0), prev), scale)


def abs_pct_move(close, prev, scale: int = 2) -> Column:
    """Absolute percent move: ``abs(round(...))``, the screen's ``diff_close``."""
    return F.abs(pct_move(close, prev, scale))


def pct_change(new, base) -> Column:
    """Unrounded percent change ``(new - base) * 100 / base``; NULL on a zero or NULL base."""
    new, base = _col(new), _col(base)
    return F.try_divide((new - base) * F.lit(100.0), base)
