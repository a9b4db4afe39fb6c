"""Keeping the columns of a table that a job does not look at, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others inside one column ``others``, where new columns cannot clash with them."""
    rest = [f"`{c}`" for c in df.columns if c not in used]
    return df.select(*used, (F.struct(*rest) if rest else F.lit(0)).alias("others"))


def put_back(df: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The ``columns`` that a table had before :func:`set_aside`, in their order."""
    return df.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in columns])
