"""Numeric coercion and rounding with the semantics of the cleaning job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def decimal_text_value(stripped: Column) -> Column:
    """Double of already-trimmed text when it is plain decimal text, else null.

    Spark's own cast also accepts ``NaN``, ``inf``, ``1d`` and hex floats, so
    only text matching :data:`DECIMAL_TEXT` is cast.
    """
    return F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast("double"))


def finite(v: Column) -> Column:
    """The value unless it overflowed to an infinity."""
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def round_cents_half_even(c: Column) -> Column:
    """Round a double to cents by scaling, rounding ties to even and rescaling."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)
