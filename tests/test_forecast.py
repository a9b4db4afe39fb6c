"""Holt-Winters recursion, forecasts and the trend-plus-season model."""

import datetime
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.operators import forecast as fc


def test_recursion_small_case():
    y = np.array([14.0, 12.0, 16.0, 14.0])
    out, _ = fc.run_recursion(y, 0.5, 0.5, 0.5, 0.5, 10.0, 2.0, np.array([1.0, -1.0]), m=2)
    assert list(out[0, 0]) == pytest.approx([12.0, 11.75, 15.28125, 13.05859375])
    assert out[1, 0, -1] == pytest.approx(14.404296875)


def _monthly(spark, values, city="c", start=datetime.date(2010, 1, 1)):
    rows = []
    for i, v in enumerate(values):
        month = datetime.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
        rows.append((city, month, None if v is None else float(v)))
    return spark.createDataFrame(rows, "city string, month date, mean_temp double")


def _python_forecast(y, a, b, g, p, h=24, m=12):
    l0, b0, s0 = fc.initial_state(np.array(y, dtype=float), m)
    out, _ = fc.run_recursion(np.array(y, dtype=float), a, b, g, p, l0, b0, s0, m)
    level, trend, season = out[1, 0, -1], out[2, 0, -1], out[3, 0]
    t = len(y)
    res = []
    for k in range(1, h + 1):
        damped = sum(p ** i for i in range(1, k + 1))
        res.append(level + damped * trend + season[t - m + (k - 1) % m])
    return res


def test_forecast_matches_direct_recursion(spark):
    rng = np.random.default_rng(3)
    y = [10 + 5 * np.sin(2 * np.pi * i / 12) + 0.02 * i + rng.normal(0, 0.3) for i in range(40)]
    y[30] = None
    comp = fc.ets_components(_monthly(spark, y), fc.FIXED_PARAMS)
    got = [r["forecast"] for r in fc.ets_forecast(comp).orderBy("horizon").collect()]
    yy = [np.nan if v is None else v for v in y]
    p = fc.FIXED_PARAMS
    assert got == pytest.approx(_python_forecast(yy, p["alpha"], p["beta"], p["gamma"], p["phi"]), rel=1e-9)
    rows = comp.orderBy("month").collect()
    assert rows[30]["y"] is None and rows[30]["fitted"] is not None


def test_short_or_gappy_start_is_left_out(spark):
    short = fc.ets_components(_monthly(spark, [1.0] * 23, "short"), fc.FIXED_PARAMS)
    gappy = fc.ets_components(_monthly(spark, [1.0] * 5 + [None] + [1.0] * 30, "gappy"), fc.FIXED_PARAMS)
    assert short.count() == 0 and gappy.count() == 0


def test_fitted_parameters_recover_a_planted_season(spark):
    y = [15 + 8 * np.sin(2 * np.pi * i / 12) + 0.01 * i for i in range(96)]
    comp = fc.ets_components(_monthly(spark, y))
    table = fc.forecast_table(comp, fc.ets_forecast(comp)).first()
    assert table["is_plausible"]
    assert 0.0 <= table["beta_trend"] <= table["alpha_level"] <= 1.0
    assert table["gamma_seasonal"] <= 1.0 - table["alpha_level"] + 1e-12
    assert 0.8 <= table["phi_damping"] <= 0.995
    assert table["avg_temp_forecast_year1"] == pytest.approx(np.mean(y[-12:]) + 0.12, abs=0.5)


def test_seasonal_trend_model_recovers_trend(spark):
    days = [datetime.date(2016, 1, 1) + datetime.timedelta(days=i) for i in range(3 * 365)]
    rows = [("c", d, float(12 + 6 * np.cos(2 * np.pi * (i - 200) / 365.25) + 0.002 * i)) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "city string, date date, temperature_2m_mean double")
    model = fc.seasonal_trend_forecast(df, horizon=30)
    assert model.count() == len(days) + 30
    fitted = model.where(~F.col("is_forecast")).select(F.avg(F.abs(F.col("y") - F.col("yhat")))).first()[0]
    assert fitted < 0.2
    change = fc.trend_change(model).select("trend_change_c_per_decade").first()[0]
    assert change == pytest.approx(0.002 * 3652.5, rel=0.15)


FORECAST_CASES = [
    ("components", "ets_monthly_components", "ETS_MONTHLY_COMPONENTS_SQL"),
    ("forecast", "ets_monthly_forecast", "ETS_MONTHLY_FORECAST_SQL"),
    ("table", "fixed_param_temp_forecasts", "FIXED_PARAM_TEMP_FORECASTS_SQL"),
    ("yearly", "yearly_fit_report", "YEARLY_FIT_REPORT_SQL"),
]


@pytest.mark.parametrize("name,job,sql", FORECAST_CASES, ids=[c[0] for c in FORECAST_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fixed_parameter_jobs_match_recursive_sql(spark, request, which, name, job, sql):
    from stormledger.plans import forecast as pf

    from conftest import check_against_sql
    check_against_sql(spark, request.getfixturevalue(which), getattr(pf, job), getattr(pf, sql), rel=1e-6)


def test_history_with_forecast_joins_at_the_last_year(spark):
    yearly = spark.createDataFrame([("a", 2020, 10.0, 300), ("a", 2021, 11.0, 300), ("b", 2021, 5.0, 300)],
                                   "city string, year int, mean_temp double, n_days bigint")
    fcst = spark.createDataFrame([("a", 12.0, 12.5)], "city string, avg_temp_forecast_year1 double, "
                                                      "avg_temp_forecast_year2 double")
    got = {(r["city"], r["year"]): (r["actual_temp"], r["forecast_temp"])
           for r in fc.history_with_forecast(yearly, fcst).collect()}
    assert got == {("a", 2020): (10.0, None), ("a", 2021): (11.0, 11.0), ("a", 2022): (None, 12.0),
                   ("a", 2023): (None, 12.5), ("b", 2021): (5.0, None)}


def test_parameter_search_keeps_no_steps_of_its_candidates():
    t = np.arange(120)
    y = 12 + 9 * np.sin(2 * np.pi * t / 12) + np.random.default_rng(3).normal(size=120)
    y[[30, 77]] = np.nan
    grid, init = fc._grid(), fc.initial_state(y)
    assert (fc.squared_errors(y, *grid, *init) == fc.run_recursion(y, *grid, *init)[1]).all()
    tracemalloc.start()
    try:
        fc.fit_parameters(y)
        assert tracemalloc.get_traced_memory()[1] < 4e6
    finally:
        tracemalloc.stop()


def test_history_with_forecast_computes_the_history_once(spark):
    yearly = spark.range(4).selectExpr("'A' AS city", "cast(2020 + id AS int) AS year", "cast(id AS double) AS mean_temp")
    ahead = spark.createDataFrame([("A", 5.0, 6.0)], "city string, avg_temp_forecast_year1 double, avg_temp_forecast_year2 double")
    found = fc.history_with_forecast(yearly, ahead)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
    assert sorted(tuple(r)[1:] for r in found.collect() if r["year"] > 2021) == [
        (2022, 2.0, None), (2023, 3.0, 3.0), (2024, None, 5.0), (2025, None, 6.0)]
