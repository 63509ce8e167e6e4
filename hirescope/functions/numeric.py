"""Exact rounding and percentile helpers.

Ratios are rounded half-up with integer arithmetic, so the stored decimal is
the one a person would write (binary floating point would turn 1/128 at six
places into either neighbour depending on the function).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: str, den: str, places: int) -> Column:
    """``num / den`` rounded half-up to ``places`` decimals, NULL when den is 0.

    ``num`` and ``den`` are SQL expressions over non-negative integers.
    Computes ``(2·num·10^p + den) div (2·den) / 10^p`` exactly.
    """
    scale = 10 ** places
    return F.expr(
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST((CAST({num} AS BIGINT) * {2 * scale} + CAST({den} AS BIGINT)) "
        f"div (2 * CAST({den} AS BIGINT)) AS DOUBLE) / {scale} END")


def half_up(col: Column, places: int) -> Column:
    """Round a double half-up on its shortest decimal text."""
    return F.round(col, places)


def percentile_to_int(value: Column) -> Column:
    """Continuous percentile to integer: 4 places first, then half to even."""
    return F.bround(F.round(value, 4), 0).cast("int")
