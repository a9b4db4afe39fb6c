"""Exact order statistics without gathering an unbounded group into one task.

``percentile`` and ``median`` keep every value of a group in one aggregation
buffer, which is fine for groups bounded by the calendar (one city's days)
but not for groups that grow with the data (all cities, all city-years).
Here equal values are counted first, so a value that most rows share is one
row.  The counted values are sorted by range over all tasks, and the counts of
earlier tasks tell where each value's ranks begin.

Quantiles of whole columns need no sort: mergeable sketches of all columns
bracket the wanted ranks in one pass, and only the values in the brackets are
counted and ranked (:func:`column_quantiles`).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.joins import scalar_row
from stormledger.operators.lineage import checkpointed

# Ranks that a quantile sketch finds are off by one in this many rows at most.
SKETCH_ACCURACY = 10_000


def _same(left: list[str], right: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(x).eqNullSafe(F.col(y)) for x, y in zip(left, right, strict=True)], F.lit(True))


def _pick(df: DataFrame, value: str, targets: dict[str, tuple], by: list[str]) -> DataFrame:
    """Values at target positions.  ``targets`` maps an output name to a function of
    the group size column returning (lower rank, upper rank, fraction).

    ``by`` must have few distinct values (years, classes); groups may be of any size.
    """
    counted = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).groupBy(*by, F.col(value).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    values = checkpointed(counted.orderBy(*by, "_v").withColumn("_pid", F.spark_partition_id()))
    parts = values.groupBy(*by, "_pid").agg(F.sum("_c").alias("_in"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(c).alias(f"_b_{c}") for c in by], F.col("_pid").alias("_at"),
                         F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_off"))
    sizes = values.groupBy(*by).agg(F.sum("_c").alias("_n"))
    specs = [F.struct(F.lit(name).alias("name"), lo.alias("lo"), hi.alias("hi"), frac.alias("frac"))
             for name, (lo, hi, frac) in ((k, f(F.col("_n"))) for k, f in targets.items())]
    wanted = sizes.select(*by, "_n", F.explode(F.array(*specs)).alias("t")).select(*by, "_n", "t.*")
    keys = [f"_b_{c}" for c in by]
    inside = Window.partitionBy("_pid", *by).orderBy("_v")
    # Both small sides have a row or a few for each task or quantile of each group.
    rows = (values.withColumn("_end", F.sum("_c").over(inside))
            .join(F.broadcast(parts), _same(["_pid", *by], ["_at", *keys])).drop("_at", *keys)
            .withColumn("_end", F.col("_end") + F.col("_off")).withColumn("_start", F.col("_end") - F.col("_c")))
    ranks = F.broadcast(wanted.select(*[F.col(c).alias(f"_b_{c}") for c in by], "_n", "name", "lo", "hi", "frac"))
    meets = ((F.col("lo") >= F.col("_start")) & (F.col("lo") < F.col("_end"))) | (
        (F.col("hi") >= F.col("_start")) & (F.col("hi") < F.col("_end")))
    hits = rows.join(ranks, _same(by, keys) & meets)
    pairs = hits.groupBy(*by, "_n", "name", "frac").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).withColumn(
        "_q", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("frac"))
    return pairs.groupBy(*by).agg(F.max("_n").alias("n"), *[
        F.max(F.when(F.col("name") == k, F.col("_q"))).alias(k) for k in targets])


def interpolated(q: float):
    """Position ``(n − 1)·q`` of the ascending values, interpolated linearly."""
    def spec(n: Column):
        pos = (n - 1).cast("double") * F.lit(q)
        lo = F.floor(pos).cast("bigint")
        return lo, F.ceil(pos).cast("bigint"), pos - lo
    return spec


def at_rank(rank_of_n):
    """The element at a 0-based rank computed from the group size."""
    def spec(n: Column):
        k = rank_of_n(n).cast("bigint")
        return k, k, F.lit(0.0)
    return spec


def exact_quantiles(df: DataFrame, value: str, quantiles: dict[str, float],
                    by: list[str] | None = None) -> DataFrame:
    """Per ``by`` group (or overall): ``n`` and each named quantile of the non-null values,
    interpolated linearly between neighbours.  Groups without values are absent."""
    return _pick(df, value, {k: interpolated(q) for k, q in quantiles.items()}, list(by or []))


def upper_median(df: DataFrame, value: str, by: list[str] | None = None, name: str = "upper_median") -> DataFrame:
    """The element at 0-based position ``floor(n / 2)`` of the ascending non-null values."""
    return _pick(df, value, {name: at_rank(lambda n: F.floor(n / 2))}, list(by or []))


def exact_median(df: DataFrame, value: str, by: list[str] | None = None, name: str = "median") -> DataFrame:
    """The interpolated median: the mean of the two middle values for an even count."""
    return exact_quantiles(df, value, {name: 0.5}, by)


def column_quantiles(df: DataFrame, wanted: dict[str, tuple[str, float]], interpolate: bool = True) -> dict[str, float | None]:
    """Exact quantiles of several columns at once, as numbers; None for a column without values.

    ``wanted`` maps a name to a column and a share from 0 to 1.  The quantile is
    interpolated between neighbours or, with ``interpolate`` off, the element at
    0-based position ``floor(n * share)`` of the n ascending values.  Nulls and NaN
    are no values.

    ``df`` is read four times and should be stored: for the numbers of values, for
    sketches that bracket the wanted ranks, for the numbers of values below the
    brackets, and for the values inside, which are about four in 10,000 and their
    ties.  No rows are sorted but those last, counted ones.
    """
    values = {c: F.when(~F.isnan(c), F.col(c).cast("double")) for c, _ in wanted.values()}
    sizes = scalar_row(df.agg(*[F.count(v).alias(c) for c, v in values.items()]))
    ranks: dict[str, tuple[int, int, float]] = {}
    for name, (column, share) in wanted.items():
        if n := sizes[column]:
            at = (n - 1) * share if interpolate else min(n - 1, math.floor(n * share))
            ranks[name] = math.floor(at), math.ceil(at), at - math.floor(at)
    if not ranks:
        return dict.fromkeys(wanted)

    def bracket(name: str) -> Column:
        n, (low, high, _) = sizes[wanted[name][0]], ranks[name]
        slack = 2 + 2 * n // SKETCH_ACCURACY
        ends = [max(0.0, (low - slack) / n), min(1.0, (high + 1 + slack) / n)]
        return F.percentile_approx(values[wanted[name][0]], ends, SKETCH_ACCURACY).alias(name)

    of = {name: values[wanted[name][0]] for name in ranks}
    brackets = scalar_row(df.agg(*map(bracket, ranks)))
    below = scalar_row(df.agg(*[F.count_if(v < brackets[name][0]).alias(name) for name, v in of.items()]))
    inside = F.array_compact(F.array(*[
        F.when(v.between(*brackets[name]), F.struct(F.lit(name).alias("name"), v.alias("value"), F.lit(below[name]).alias("below")))
        for name, v in of.items()]))
    counted = df.select(F.inline(inside)).groupBy("name", "below", "value").agg(F.count(F.lit(1)).alias("n"))
    end = F.col("below") + F.sum("n").over(Window.partitionBy("name").orderBy("value"))
    hit = reduce(lambda a, b: a | b, [
        (F.col("name") == name) & (F.col("end") > rank) & (F.col("end") - F.col("n") <= rank)
        for name, (low, high, _) in ranks.items() for rank in (low, high)])
    found: dict[str, list[float]] = {}
    for r in counted.withColumn("end", end).where(hit).orderBy("name", "value").collect():  # two values a name at most
        found.setdefault(r["name"], []).append(r["value"])
    return {name: found[name][0] + (found[name][-1] - found[name][0]) * ranks[name][2] if name in ranks else None for name in wanted}
