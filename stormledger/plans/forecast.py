"""Forecasting jobs: Holt-Winters components, forecasts and summaries per city."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.scalars import high_warming, signed_trend_text
from stormledger.operators import features as feat
from stormledger.operators import forecast as fc
from stormledger.operators.lineage import checkpointed
from stormledger.operators.quantiles import exact_quantiles
from stormledger.operators.risk import _ranked_top
from stormledger.plans import inputs
from stormledger.plans.features import CURRENT_READINGS_SQL
from stormledger.session import warehouse_root
from stormledger.sources.tables import contents_tag, latest_version, read_current, replace_table, table_path
from stormledger.sources.weather import city_locations

log = logging.getLogger("stormledger")


def _ets_statement() -> str:
    """DuckDB statement of the fixed-parameter recursion, as a recursive query over months."""
    a, b, g, p = (fc.FIXED_PARAMS[k] for k in ("alpha", "beta", "gamma", "phi"))
    s1 = "r.s[1]"
    damped = f"(r.l + {p} * r.b)"
    yv = f"coalesce(m.mean_temp, {damped} + {s1})"
    lnew = f"({a} * ({yv} - {s1}) + {1 - a} * {damped})"
    bnew = f"({b} * ({lnew} - r.l) + {1 - b} * {p} * r.b)"
    snew = f"({g} * ({yv} - {damped}) + {1 - g} * {s1})"
    return f"""WITH RECURSIVE {CURRENT_READINGS_SQL},
mm AS (SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, avg(temperature_2m_mean) AS mean_temp
       FROM current GROUP BY 1, 2),
spans AS (SELECT city, min(month) AS f, max(month) AS l FROM mm GROUP BY city),
spine AS (SELECT city, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
monthly AS (SELECT s.city, s.month, mm.mean_temp, row_number() OVER (PARTITION BY s.city ORDER BY s.month) AS t
            FROM spine s LEFT JOIN mm ON mm.city = s.city AND mm.month = s.month),
init AS (SELECT city, avg(mean_temp) FILTER (WHERE t <= 12) AS l0,
                (avg(mean_temp) FILTER (WHERE t BETWEEN 13 AND 24) - avg(mean_temp) FILTER (WHERE t <= 12)) / 12 AS b0,
                list(mean_temp ORDER BY t) FILTER (WHERE t <= 12) AS y12
         FROM monthly GROUP BY city
         HAVING count(*) >= 24 AND count(mean_temp) FILTER (WHERE t <= 24) = 24),
rec AS (
  SELECT city, 0 AS t, l0 AS l, b0 AS b, list_transform(y12, lambda v: v - l0) AS s,
         CAST(NULL AS DOUBLE) AS fitted, CAST(NULL AS DOUBLE) AS season FROM init
  UNION ALL
  SELECT r.city, r.t + 1, {lnew}, {bnew}, list_append(r.s[2:], {snew}), {damped} + {s1}, {snew}
  FROM rec r JOIN monthly m ON m.city = r.city AND m.t = r.t + 1),
comp AS (SELECT m.city, m.month, m.t, m.mean_temp AS y, r.fitted, r.l AS level, r.b AS trend, r.season, r.s
         FROM rec r JOIN monthly m ON m.city = r.city AND m.t = r.t WHERE r.t >= 1),
last AS (SELECT * FROM comp WHERE (city, t) IN (SELECT city, max(t) FROM comp GROUP BY city)),
fc AS (SELECT city, CAST(month + INTERVAL (h) MONTH AS DATE) AS month, CAST(h AS INTEGER) AS horizon,
              level + {p} * (1 - pow({p}, h)) / (1 - {p}) * trend + s[1 + (h - 1) % 12] AS forecast
       FROM last, range(1, 25) hs(h))"""


ETS_MONTHLY_COMPONENTS_SQL = _ets_statement() + " SELECT city, month, y, fitted, level, trend, season FROM comp"
ETS_MONTHLY_FORECAST_SQL = _ets_statement() + " SELECT city, month, horizon, forecast FROM fc"
FIXED_PARAM_TEMP_FORECASTS_SQL = _ets_statement() + f"""
SELECT c.city, f.y1 AS avg_temp_forecast_year1, f.y2 AS avg_temp_forecast_year2,
       (c.l_last - c.l_first) / (date_diff('day', c.m_first, c.m_last) / 365.25) * 10 AS warming_trend_c_per_decade,
       {fc.FIXED_PARAMS["alpha"]} AS alpha_level, {fc.FIXED_PARAMS["beta"]} AS beta_trend,
       {fc.FIXED_PARAMS["gamma"]} AS gamma_seasonal, {fc.FIXED_PARAMS["phi"]} AS phi_damping,
       coalesce(f.missing = 0 AND f.lo >= c.y_lo - 2 AND f.hi <= c.y_hi + 2, false) AS is_plausible
FROM (SELECT city, arg_min(level, t) AS l_first, arg_max(level, t) AS l_last, min(month) AS m_first,
             max(month) AS m_last, min(y) AS y_lo, max(y) AS y_hi FROM comp GROUP BY city) c
JOIN (SELECT city, avg(forecast) FILTER (WHERE horizon <= 12) AS y1, avg(forecast) FILTER (WHERE horizon > 12) AS y2,
             min(forecast) AS lo, max(forecast) AS hi, count(*) FILTER (WHERE forecast IS NULL) AS missing
      FROM fc GROUP BY city) f ON f.city = c.city"""
CITIES_WITHOUT_FORECAST_SQL = _ets_statement() + """,
s AS (SELECT city, count(*) AS n_months, count(*) - count(mean_temp) AS n_missing,
             count(*) FILTER (WHERE t <= 24 AND mean_temp IS NULL) AS gaps FROM monthly GROUP BY city)
SELECT city, n_months, n_missing,
       CASE WHEN n_missing = n_months THEN 'no_data' WHEN n_months < 24 THEN 'short_history' ELSE 'early_gap' END AS reason
FROM s WHERE n_missing = n_months OR n_months < 24 OR gaps > 0"""
YEARLY_FIT_REPORT_SQL = _ets_statement() + """,
a AS (SELECT city, CAST(year(date) AS INTEGER) AS year, avg(temperature_2m_mean) AS actual_mean FROM current
      WHERE city IN (SELECT city FROM comp) GROUP BY 1, 2),
fi AS (SELECT city, CAST(year(month) AS INTEGER) AS year, avg(fitted) AS fitted_mean FROM comp GROUP BY 1, 2),
fo AS (SELECT city, CAST(year(month) AS INTEGER) AS year, avg(forecast) AS forecast_mean FROM fc GROUP BY 1, 2)
SELECT coalesce(a.city, fi.city, fo.city) AS city, coalesce(a.year, fi.year, fo.year) AS year,
       actual_mean, fitted_mean, forecast_mean
FROM a FULL JOIN fi ON fi.city = a.city AND fi.year = a.year
FULL JOIN fo ON fo.city = coalesce(a.city, fi.city) AND fo.year = coalesce(a.year, fi.year)"""


def _fixed_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components with the fixed parameters, checkpointed: forecasts and summaries read them
    several times, and the per-city recursion should run once."""
    return checkpointed(fc.ets_components(feat.monthly_mean(inputs.current_weather(spark, data_dir)),
                                          fc.FIXED_PARAMS))


def ets_monthly_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holt-Winters components per city-month with the fixed parameters."""
    return _fixed_components(spark, data_dir).select("city", "month", "y", "fitted", "level", "trend", "season")


def ets_monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 monthly forecasts per city from the fixed-parameter final state."""
    return fc.ets_forecast(_fixed_components(spark, data_dir))


def fixed_param_temp_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city forecast table with the fixed parameters."""
    comp = _fixed_components(spark, data_dir)
    return fc.forecast_table(comp, fc.ets_forecast(comp))


def yearly_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted and forecast yearly means per city."""
    current = inputs.current_weather(spark, data_dir)
    comp = _fixed_components(spark, data_dir)
    return fc.yearly_fit_report(current, comp, fc.ets_forecast(comp))


def fitted_temp_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city forecast table with least-squares parameters (not stored)."""
    comp = checkpointed(fc.ets_components(feat.monthly_mean(inputs.current_weather(spark, data_dir))))
    return fc.forecast_table(comp, fc.ets_forecast(comp))


def _forecasts_path(spark: SparkSession, data_dir: str) -> str:
    """Where the forecasts made from the present daily readings of a data folder are stored."""
    tag = contents_tag(spark, table_path(data_dir, "weather_daily"))
    return os.path.join(warehouse_root(spark), "forecasts", "city_temp_forecasts", tag)


def build_temp_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every city's monthly series, store the forecast table and log the checks.

    Cities without two complete first seasons cannot be fitted; they are
    listed beside the forecasts with the reason.  Implausible fits are kept and counted.
    """
    return store_temp_forecasts(spark, inputs.current_weather(spark, data_dir), _forecasts_path(spark, data_dir))


def store_temp_forecasts(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Fit and store forecasts of ``current`` readings at ``path``, and the cities without one below ``unfitted``."""
    monthly = checkpointed(feat.monthly_mean(current))
    comp = checkpointed(fc.ets_components(monthly))
    table = replace_table(fc.forecast_table(comp, fc.ets_forecast(comp)), path)
    skipped = replace_table(fc.unfitted_cities(monthly), os.path.join(path, "unfitted"))
    log.info("city_temp_forecasts: %s cities fitted, %s implausible; not fitted: %s", table.count(),
             table.where(~F.col("is_plausible")).count(), {r["reason"]: r["count"] for r in skipped.groupBy("reason").count().collect()})
    return table


def stored_temp_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored forecast table; it is built first when there is none for the present readings."""
    path = _forecasts_path(spark, data_dir)
    return build_temp_forecasts(spark, data_dir) if latest_version(spark, path) is None else read_current(spark, path)


def cities_without_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities that could not be given a temperature forecast, and why."""
    return fc.unfitted_cities(feat.monthly_mean(inputs.current_weather(spark, data_dir)))


def forecast_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ranges beside observed ranges, by month and by year; implausible ones are counted and stored as a list."""
    current = checkpointed(inputs.current_weather(spark, data_dir).select("city", "date", "temperature_2m_mean"))
    monthly = feat.monthly_mean(current)
    comp = checkpointed(fc.ets_components(monthly))
    ahead = fc.ets_forecast(comp)
    checks = checkpointed(fc.forecast_plausibility(monthly, feat.yearly_mean(current), ahead, fc.forecast_table(comp, ahead)))
    path = os.path.join(warehouse_root(spark), "forecasts", "implausible")
    bad = replace_table(checks.where(~F.col("is_plausible")), path)
    log.info("%s implausible forecasts, listed in %s", bad.count(), path)
    return checks


def backtest_temp_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the monthly forecasts over each city's last two years, against a seasonal average."""
    return fc.backtest(checkpointed(feat.monthly_mean(inputs.current_weather(spark, data_dir))))


def warming_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of the fitted warming trends."""
    table = stored_temp_forecasts(spark, data_dir)
    col = "warming_trend_c_per_decade"
    moments = table.agg(F.count(col).alias("count"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("std"),
                        F.min(col).alias("min"), F.max(col).alias("max"))
    qs = exact_quantiles(table, col, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return (moments.join(qs.drop("n"), how="left")
            .select("count", "mean", "std", "min", "q25", "median", "q75", "max"))


def fastest_warming(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` cities warming fastest per decade, implausible fits included."""
    return warming_ranks(stored_temp_forecasts(spark, data_dir), k)


def warming_ranks(table: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` rows of a forecast table with the greatest warming trend."""
    order = [F.col("warming_trend_c_per_decade").desc_nulls_last(), F.col("city").asc()]
    return (_ranked_top(table, order, k)
            .select("rank", "city", "warming_trend_c_per_decade",
                    F.bround("warming_trend_c_per_decade", 1).alias("trend_rounded"), "is_plausible"))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean temperature history with the two forecast years appended."""
    current = inputs.current_weather(spark, data_dir)
    return fc.history_with_forecast(feat.yearly_mean(current), stored_temp_forecasts(spark, data_dir))


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's location beside its forecast row, when it has one.

    ``high_warming`` flags trends above half a degree per decade and ``trend_text``
    is the trend as the city view shows it; both are null without a forecast.
    """
    locations = city_locations(inputs.stored_weather(spark, data_dir))
    trend = F.col("warming_trend_c_per_decade")
    return (locations.join(stored_temp_forecasts(spark, data_dir), "city", "left")
            .withColumn("high_warming", high_warming(trend))
            .withColumn("trend_text", F.when(trend.isNotNull(), F.concat(signed_trend_text(trend), F.lit("°C/decade")))))


def seasonal_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend-plus-season fit and two-year forecast per city."""
    return fc.seasonal_trend_forecast(inputs.current_weather(spark, data_dir))


def trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean of the trend-plus-season values and the trend change per decade."""
    return fc.trend_change(seasonal_trend_forecast(spark, data_dir))
