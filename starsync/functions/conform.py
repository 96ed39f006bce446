"""Casts that give source values the shape of warehouse columns.

All are native column expressions, so they stay inside whole-stage code generation.
Text lengths count Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bounded_string(c: Column | str, n: int) -> Column:
    """The first ``n`` characters of a text value, like a cast to a bounded text type.

    Nothing is trimmed or padded; null stays null.
    """
    return F.substring(_col(c).cast("string"), 1, n)


def fixed_string(c: Column | str, n: int) -> Column:
    """A text value cut or right-padded with blanks to exactly ``n`` characters.

    ``rpad`` both pads and truncates, which is what a fixed-width text cast does.
    """
    return F.rpad(_col(c).cast("string"), n, " ")


def whole_int(c: Column | str) -> Column:
    """A 32-bit integer; fractions are truncated toward zero."""
    return _col(c).cast("int")


def money(c: Column | str) -> Column:
    """An exact amount with four decimals (decimal(19,4)); never a float."""
    return _col(c).cast("decimal(19,4)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
