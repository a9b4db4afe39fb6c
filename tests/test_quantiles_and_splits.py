"""Distributed exact quantiles and seeded splits against brute force."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from stormledger.operators.quantiles import column_quantiles, exact_quantiles, upper_median


def _frame(spark, values, groups, parts):
    rows = [(g, None if v is None else float(v)) for g, v in zip(groups, values)]
    return spark.createDataFrame(rows, "g int, v double").repartition(parts)


def test_small_case_quartiles(spark):
    got = exact_quantiles(_frame(spark, [1, 2, 3, 10], [0] * 4, 3), "v", {"q1": 0.25, "m": 0.5, "q3": 0.75}).first()
    assert (got["q1"], got["m"], got["q3"]) == pytest.approx((1.75, 2.5, 4.75))
    assert upper_median(_frame(spark, [1, 2, 3, 10], [0] * 4, 2), "v").first()["upper_median"] == 3.0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=60), st.integers(1, 5))
def test_grouped_quantiles_match_numpy(spark, values, parts):
    groups = [i % 3 for i in range(len(values))]
    got = {r["g"]: r for r in exact_quantiles(_frame(spark, values, groups, parts), "v",
                                              {"q1": 0.25, "m": 0.5, "q3": 0.75}, by=["g"]).collect()}
    for g in range(3):
        vals = [v for v, gg in zip(values, groups) if gg == g and v is not None]
        if not vals:
            assert g not in got
            continue
        expect = np.quantile(np.array(vals, dtype=float), [0.25, 0.5, 0.75])
        assert (got[g]["q1"], got[g]["m"], got[g]["q3"]) == pytest.approx(tuple(expect))
        assert got[g]["n"] == len(vals)


def test_quantiles_of_several_columns_match_numpy(spark):
    rng = np.random.default_rng(8)
    n = 60_000
    columns = {"ties": np.where(rng.random(n) < 0.5, 0.0, 1.0), "days": rng.integers(0, 40, n).astype(float),
               "damage": rng.lognormal(20, 4, n), "few": np.where(np.arange(n) < 5, rng.normal(size=n), np.nan), "none": np.full(n, np.nan)}
    df = spark.createDataFrame(pd.DataFrame(columns)).withColumn("few", F.nanvl("few", F.lit(None))).repartition(6)
    wanted = {f"{c} {q}": (c, q) for c in columns for q in (0.0, 0.25, 0.5, 0.9, 1.0)}
    linear, element = column_quantiles(df, wanted), column_quantiles(df, wanted, interpolate=False)
    for name, (column, q) in wanted.items():
        values = np.sort(columns[column][~np.isnan(columns[column])])
        assert linear[name] == (pytest.approx(np.quantile(values, q), rel=1e-12) if len(values) else None)
        assert element[name] == (values[min(len(values) - 1, int(len(values) * q))] if len(values) else None)
    assert column_quantiles(df.limit(0), {"m": ("days", 0.5)}) == {"m": None}


def test_quantiles_where_most_values_are_equal(spark):
    rng = np.random.default_rng(5)
    values = [0.0 if i % 10 < 7 else float(v) for i, v in enumerate(rng.integers(0, 50, 4000))]
    df = _frame(spark, values, [i % 4 for i in range(4000)], 6)
    spec = {"q1": 0.25, "m": 0.5, "q3": 0.9}
    for row in exact_quantiles(df, "v", spec, by=["g"]).collect():
        mine = [v for i, v in enumerate(values) if i % 4 == row["g"]]
        assert row["n"] == len(mine)
        assert [row[k] for k in spec] == pytest.approx(list(np.quantile(mine, list(spec.values()))))
    assert upper_median(df, "v").first()["upper_median"] == sorted(values)[2000]
