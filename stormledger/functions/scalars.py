"""Scalar measures: log scales, storage keys, flags and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_target(x: Column) -> Column:
    """Natural ``ln(1 + x)``, the scale the damage models learn on."""
    return F.log1p(x)


def inverse_log_target(x: Column) -> Column:
    """Back from :func:`log_target` to the original scale."""
    return F.expm1(x)


def log10_plus_one(x: Column) -> Column:
    """Base-10 ``log10(x + 1)``, the scale of the humanitarian scatter."""
    return F.log10(x.cast("double") + F.lit(1.0))


def city_slug(name: Column) -> Column:
    """Storage key of a city: full lower case, every space an underscore."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is null or zero."""
    return F.when(den != 0, num / den)


def elevated(prob: Column, threshold: float = 0.5) -> Column:
    """A model score at or above the threshold."""
    return prob >= F.lit(threshold)


def high_warming(trend: Column, threshold: float = 0.5) -> Column:
    """A warming trend above the threshold, in degrees per decade."""
    return trend > F.lit(threshold)


def billions(usd: Column, digits: int | None = None) -> Column:
    """Dollars in billions, optionally rounded half-even at output."""
    out = usd / F.lit(1e9)
    return F.bround(out, digits) if digits is not None else out


def signed_trend_text(trend: Column, digits: int = 1) -> Column:
    """A trend as signed text, for example ``+0.4``."""
    return F.format_string(f"%+.{digits}f", trend)


def percent_text(ratio_pct: Column, digits: int = 2) -> Column:
    """A percentage for display, for example ``0.04%``."""
    return F.when(ratio_pct.isNotNull(), F.format_string(f"%.{digits}f%%", ratio_pct))


def thousands_text(x: Column) -> Column:
    """A count with thousands separators, for example ``12,345``."""
    return F.format_number(x.cast("double"), 0)


def billions_text(usd: Column, digits: int = 2) -> Column:
    """Dollars in billions for display, for example ``$3.43B``."""
    return F.when(usd.isNotNull(), F.format_string(f"$%.{digits}fB", usd / F.lit(1e9)))
