"""Exact rounding and safe numeric coercion.

Rounding is half away from zero on the decimal value. Means that are
rounded afterwards are computed over decimals so the result does not depend
on the order in which partial sums are combined across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for exact means of sensor values (they carry at most a few decimals).
EXACT = "decimal(24,8)"


def round_half_away(value: Column, digits: int) -> Column:
    """Round a double half away from zero on its decimal representation."""
    return F.round(value, digits)


def exact_avg(value: Column) -> Column:
    """Mean of a double column computed over decimals (order independent)."""
    return F.avg(value.cast(EXACT))


def rounded_avg(value: Column, digits: int = 1, default: float | None = 0.0) -> Column:
    """Exact mean rounded half away from zero, as double; ``default`` when no value."""
    out = F.round(exact_avg(value), digits).cast("double")
    return out if default is None else F.coalesce(out, F.lit(default))


def rounded_sum(value: Column, digits: int = 1) -> Column:
    """Exact sum of doubles rounded half away from zero, as double."""
    return F.round(F.sum(value.cast(EXACT)), digits).cast("double")


def to_double(value: Column) -> Column:
    """Number from a number or numeric text; anything else null."""
    return value.try_cast("double")


def safe_double(value: Column, default: float) -> Column:
    return F.coalesce(value.try_cast("double"), F.lit(default))


def safe_long(value: Column, default: int) -> Column:
    return F.coalesce(value.try_cast("bigint"), F.lit(default))


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def exact_pct(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """numerator / denominator * 100 rounded half away from zero, computed in decimals."""
    num = numerator.cast("decimal(30,6)") * F.lit(100)
    return F.round(num / denominator.cast("decimal(30,6)"), digits).cast("double")


def pct_change(baseline: Column, value: Column, digits: int = 1,
               default: float | None = 0.0) -> Column:
    """(baseline - value) / baseline * 100 rounded; ``default`` when baseline <= 0 or null."""
    pct = exact_pct(baseline - value, baseline, digits)
    return F.when(baseline > 0, pct).otherwise(F.lit(default).cast("double"))
