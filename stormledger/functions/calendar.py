"""Calendar parts of a day and the cyclic encoding of the day of year."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per year used by the cyclic encoding and by year spans.
DAYS_PER_YEAR = 365.25


def day_of_year(date: Column) -> Column:
    """Ordinal day of year, 1 to 366: dates after February shift by one in leap years."""
    return F.dayofyear(date)


def cyclic_day(doy: Column, period: float = DAYS_PER_YEAR) -> tuple[Column, Column]:
    """Sine and cosine of ``2π · doy / period``."""
    angle = F.lit(2.0 * math.pi) * doy.cast("double") / F.lit(period)
    return F.sin(angle), F.cos(angle)


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def span_years(first: Column, last: Column) -> Column:
    """Length of a date span in years of 365.25 days."""
    return F.datediff(last, first) / F.lit(DAYS_PER_YEAR)
