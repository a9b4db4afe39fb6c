"""Join helpers: broadcasting only bounded dimensions, and reading one-row aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_dimension(df: DataFrame) -> DataFrame:
    """Broadcast a dimension bounded by a fixed domain, not by the data.

    Country codes, country-year indicators and country-year disaster
    totals are bounded by the fixed list of countries and the calendar, so
    they stay small whatever the number of cities or readings.  Anything
    that grows with the data is left to the planner and adaptive execution.
    """
    return F.broadcast(df)


def scalar_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate as a dict; the single row is all that reaches the driver."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0].asDict()
