"""Percentages, grades and display strings of the KPI reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Percentage rounded to two places: 0.0 when the denominator is not positive.

    n / d * 100 * 100 in double precision, from left to right, rounded half to even, then divided by 100.
    Rates are not capped at 100. Always apply it to sums, never average rates.
    """
    n, d = _col(numerator), _col(denominator)
    ratio = F.try_divide(n.cast("double"), d.cast("double"))
    return F.when(d > 0, F.rint(ratio * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0)).otherwise(F.lit(0.0))


def _neutral(v: Column) -> Column:
    return v.isNull() | (v == 0)


def grade_lower_better(value: Column | str, good_max: float, warn_max: float) -> Column:
    """'neutral' for NULL or 0, then 'good' up to good_max, 'warn' up to warn_max, else 'bad'."""
    v = _col(value)
    return (
        F.when(_neutral(v), "neutral")
        .when(v <= good_max, "good")
        .when(v <= warn_max, "warn")
        .otherwise("bad")
    )


def grade_higher_better(value: Column | str, good_min: float = 70.0, warn_min: float = 50.0) -> Column:
    """'neutral' for NULL or 0, then 'good' from good_min, 'warn' from warn_min, else 'bad'."""
    v = _col(value)
    return (
        F.when(_neutral(v), "neutral")
        .when(v >= good_min, "good")
        .when(v >= warn_min, "warn")
        .otherwise("bad")
    )


def volume_grade(value: Column | str) -> Column:
    """'active' when the volume is above 0, else 'neutral'."""
    v = _col(value)
    return F.when(v > 0, "active").otherwise("neutral")


def rate_text(value: Column | str, decimals: int) -> Column:
    """A rate with a fixed number of decimals and '%', without thousands separators.

    format_number rounds the exact binary value half to even, so 12.25 gives '12.2'.
    """
    return F.concat(F.regexp_replace(F.format_number(_col(value), decimals), ",", ""), F.lit("%"))


def volume_text(value: Column | str) -> Column:
    """A count with comma thousands separators and no decimals."""
    return F.format_number(_col(value), 0)
