"""Rankings, heat waves, anomalies and display figures against SQL; forecasts and models as whole jobs."""

import numpy as np
import pytest
from stormledger.operators import forecast as fc
from stormledger.operators import risk
from stormledger.plans import forecast as pfc
from stormledger.plans import inputs
from stormledger.plans import models as pm
from stormledger.sources.tables import latest_version
from stormledger.sources.weather import upsert_weather


@pytest.mark.parametrize("n", [2, 5, 60, 215, 400, 760, 3650])
def test_trend_model_stays_near_what_was_seen(n):
    days = np.arange(17_000, 17_000 + n, dtype=float)
    temps = 12 + 12 * np.sin(2 * np.pi * days / 365.25) + 3 * np.random.default_rng(n).normal(size=n)
    _, yhat, _ = fc.fit_seasonal_trend(days, temps)
    assert temps.min() - 6 < yhat.min() and yhat.max() < temps.max() + 6
    assert n < 300 or yhat[-365:].max() - yhat[-365:].min() > 15


def test_forecast_checks_and_backtest(spark, small_dir):
    checks = pfc.forecast_plausibility(spark, small_dir).toPandas()
    table = pfc.fitted_temp_forecasts(spark, small_dir).toPandas().set_index("city")
    assert len(checks) == 2 * len(table)
    by_month = checks[checks.grain == "month"].set_index("city")
    assert (by_month.is_plausible == table.is_plausible.reindex(by_month.index)).all()
    errors = pfc.backtest_temp_forecasts(spark, small_dir).toPandas()
    assert len(errors) and errors.n_months.max() <= 24 and errors.mae_forecast.median() < 4


def test_reports_follow_the_stored_forecasts(spark, small_dir):
    table = pfc.build_temp_forecasts(spark, small_dir).toPandas().set_index("city")
    path = pfc._forecasts_path(spark, small_dir)
    built, trend = latest_version(spark, path), table.warming_trend_c_per_decade
    left_out = pfc.cities_without_forecast(spark, small_dir).toPandas()
    stored = inputs.stored_weather(spark, small_dir)
    assert {*table.index} | {*left_out.city} == {r["city"] for r in stored.select("city").distinct().collect()}
    assert not {*table.index} & {*left_out.city}

    summary = pfc.warming_trend_summary(spark, small_dir).toPandas().iloc[0]
    assert summary.to_numpy(dtype=float) == pytest.approx(trend.describe().to_numpy())
    fastest = pfc.fastest_warming(spark, small_dir).toPandas()
    assert fastest.city.tolist() == trend.sort_values(ascending=False).index[:3].tolist() and fastest["rank"].tolist() == [1, 2, 3]

    profile = pfc.city_profile(spark, small_dir).toPandas().set_index("city")
    assert {*profile.index} == {*table.index} | {*left_out.city}
    for city, row in profile.iterrows():
        if city in table.index:
            assert row.high_warming == (trend[city] > 0.5) and row.trend_text == f"{trend[city]:+.1f}°C/decade"
        else:
            assert row.high_warming is None and row.trend_text is None
    history = pfc.history_with_forecast(spark, small_dir).toPandas()
    ahead = history[history.actual_temp.isna()].groupby("city").forecast_temp.apply(list)
    for city, row in table.iterrows():
        assert ahead[city][-2:] == pytest.approx([row.avg_temp_forecast_year1, row.avg_temp_forecast_year2])
    assert latest_version(spark, path) == built  # nothing was fitted again


def test_cards_show_what_their_numbers_say(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, f"city string, {name} double")
    cards = risk.city_risk_cards(frame("total_damage_usd", [("a", 1234.54e9), ("b", 0.0), ("c", 2e8)]),
                                 frame("heat_risk_probability", [("a", 0.4961), ("b", 0.5)]),
                                 frame("high_risk_probability", [("a", 0.071), ("b", 1.0), ("c", 0.0)]))
    assert {r["city"]: (r["damage_text"], r["heat_risk_text"], r["heat_risk_badge"], r["high_risk_text"], r["high_risk_badge"])
            for r in cards.collect()} == {"a": ("$1234.5B", "50%", "Normal", "7%", "Normal"), "b": ("$0.0B", "50%", "Elevated", "100%", "Elevated"),
                                          "c": ("$0.2B", None, None, "0%", "Normal")}


def test_risk_cards_build_the_feature_table_once(spark, small_dir, monkeypatch):
    pm.train_heat_anomaly_model(spark, small_dir, trees=1, depth=1)
    pm.train_high_risk_classifier(spark, small_dir, trees=1, depth=1)
    built, build = [], inputs.feature_table
    monkeypatch.setattr(inputs, "feature_table", lambda *a: built.append(a) or build(*a))
    assert pm.city_risk_cards(spark, small_dir).count() > 0
    assert len(built) == 1
