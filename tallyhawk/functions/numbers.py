"""Numeric helpers: half-up rounding and Python-like rendering of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(c: Column) -> Column:
    """Round half up to two places (Spark's ``round`` is HALF_UP)."""
    return F.round(c, 2)


def text2(c: Column) -> Column:
    """Render a value already rounded to 2 places the way Python prints it.

    ``20.0`` stays ``20.0``, ``20.50`` becomes ``20.5``; no exponent form.
    """
    return F.regexp_replace(F.format_string("%.2f", c), r"(\.\d)0$", "$1")


def fixed(c: Column, places: int) -> Column:
    """Fixed-point text with ``places`` decimals, half up, no grouping."""
    return F.format_string(f"%.{places}f", c)


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when the denominator is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(num / den)
