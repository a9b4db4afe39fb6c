"""Jobs of the extreme-heat workload: baselines, labels and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import climatology as clim
from stormledger.operators.splits import holdout_split as split_all
from stormledger.operators.splits import stratified_split as split_rows
from stormledger.plans import inputs
from stormledger.plans.features import CURRENT_READINGS_SQL

# DuckDB statements stating what the jobs return.  The baseline is computed
# by brute force over the other readings of the same city and day of year,
# and the label in whole numbers of ten-thousandths of a degree.
LOO_SQL = f"""WITH {CURRENT_READINGS_SQL},
r AS (SELECT city, date, CAST(dayofyear(date) AS INTEGER) AS day_of_year, temperature_2m_max
      FROM current WHERE temperature_2m_max IS NOT NULL),
o AS (SELECT a.city, a.date, a.day_of_year, a.temperature_2m_max, count(b.temperature_2m_max) AS n_other,
             avg(b.temperature_2m_max) AS m, var_pop(b.temperature_2m_max) AS v,
             min(b.temperature_2m_max) AS lo, max(b.temperature_2m_max) AS hi,
             CAST(round(a.temperature_2m_max * 10000) AS HUGEINT) AS t,
             sum(CAST(round(b.temperature_2m_max * 10000) AS HUGEINT)) AS s1,
             sum(CAST(round(b.temperature_2m_max * 10000) AS HUGEINT) * CAST(round(b.temperature_2m_max * 10000) AS HUGEINT)) AS s2
      FROM r a JOIN r b ON a.city = b.city AND a.day_of_year = b.day_of_year AND a.date <> b.date
      GROUP BY ALL),
loo AS (SELECT city, date, day_of_year, temperature_2m_max, n_other,
               CASE WHEN lo = hi THEN lo ELSE m END AS climo_mean,
               CASE WHEN lo = hi THEN 0.0 ELSE sqrt(greatest(v, 0)) END AS climo_std,
               n_other * t > s1 AND (n_other * t - s1) * (n_other * t - s1) >= 4 * (n_other * s2 - s1 * s1) AS hot
        FROM o),
labelled AS (SELECT * EXCLUDE (hot), CASE WHEN climo_std > 0 THEN (temperature_2m_max - climo_mean) / climo_std END AS zscore,
                    CAST(hot AS INTEGER) AS is_extreme_heat_day
             FROM loo)"""
LOO_CLIMATOLOGY_SQL = LOO_SQL + " SELECT * EXCLUDE (zscore, is_extreme_heat_day) FROM labelled"
EXTREME_HEAT_DAYS_SQL = LOO_SQL + " SELECT * FROM labelled"
EXTREME_HEAT_RATE_BY_CITY_SQL = LOO_SQL + """
SELECT city, count(*) AS n_days, count(*) FILTER (WHERE is_extreme_heat_day = 1) AS n_extreme,
       count(*) FILTER (WHERE is_extreme_heat_day = 1) / count(*) AS extreme_rate
FROM labelled GROUP BY city"""
HEAT_TRAINING_FRAME_SQL = LOO_SQL + """,
prior AS (
  SELECT city, date, lat, lon,
         lag(temperature_2m_max, 1) OVER w AS lag1_temp_max, lag(temperature_2m_max, 2) OVER w AS lag2_temp_max,
         CASE WHEN count(temperature_2m_max) OVER w3 = 3 THEN avg(temperature_2m_max) OVER w3 END AS trailing_3day_avg_temp,
         CASE WHEN count(temperature_2m_max) OVER w7 = 7 THEN avg(temperature_2m_max) OVER w7 END AS trailing_7day_avg_temp,
         CASE WHEN count(precipitation_sum) OVER w7 = 7 THEN avg(precipitation_sum) OVER w7 END AS trailing_7day_avg_precip
  FROM current
  WINDOW w AS (PARTITION BY city ORDER BY date),
         w3 AS (PARTITION BY city ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w7 AS (PARTITION BY city ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT p.city, p.date, p.lat, p.lon, sin(2 * pi() * l.day_of_year / 365.25) AS day_of_year_sin,
       cos(2 * pi() * l.day_of_year / 365.25) AS day_of_year_cos, lag1_temp_max, lag2_temp_max,
       trailing_3day_avg_temp, trailing_7day_avg_temp, trailing_7day_avg_precip, l.climo_mean, l.is_extreme_heat_day
FROM prior p JOIN labelled l ON l.city = p.city AND l.date = p.date
WHERE lag1_temp_max IS NOT NULL AND lag2_temp_max IS NOT NULL AND trailing_3day_avg_temp IS NOT NULL
  AND trailing_7day_avg_temp IS NOT NULL AND trailing_7day_avg_precip IS NOT NULL AND l.climo_std IS NOT NULL"""
NEXT_DAY_FEATURES_SQL = f"""WITH {CURRENT_READINGS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY date DESC) AS rn,
             dayofyear(max(date) OVER (PARTITION BY city) + INTERVAL 1 DAY) AS tdoy FROM current),
f AS (SELECT city, CAST(max(date) + INTERVAL 1 DAY AS DATE) AS target_date, arg_max(lat, date) AS rlat,
             arg_max(lon, date) AS rlon,
             max(temperature_2m_max) FILTER (WHERE rn = 1) AS lag1_temp_max,
             max(temperature_2m_max) FILTER (WHERE rn = 2) AS lag2_temp_max,
             avg(temperature_2m_max) FILTER (WHERE rn <= 3) AS trailing_3day_avg_temp,
             avg(temperature_2m_max) FILTER (WHERE rn <= 7) AS trailing_7day_avg_temp,
             avg(precipitation_sum) FILTER (WHERE rn <= 7) AS trailing_7day_avg_precip,
             avg(temperature_2m_max) FILTER (WHERE dayofyear(date) = tdoy) AS climo_mean
      FROM r GROUP BY city)
SELECT f.city, target_date, coalesce(c.lat, rlat) AS lat, coalesce(c.lon, rlon) AS lon,
       sin(2 * pi() * dayofyear(target_date) / 365.25) AS day_of_year_sin,
       cos(2 * pi() * dayofyear(target_date) / 365.25) AS day_of_year_cos,
       lag1_temp_max, lag2_temp_max, trailing_3day_avg_temp, trailing_7day_avg_temp, trailing_7day_avg_precip,
       climo_mean
FROM f LEFT JOIN cities c ON c.city = f.city"""


HEAT_WAVES_SQL = f"""WITH labelled AS ({EXTREME_HEAT_DAYS_SQL}),
hot AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS run
        FROM labelled WHERE is_extreme_heat_day = 1)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, max(temperature_2m_max) AS peak_temp_c,
       avg(temperature_2m_max - climo_mean) AS mean_excess_c
FROM hot GROUP BY city, run HAVING count(*) >= 3"""


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's runs of at least three extreme-heat days, with length and severity."""
    return clim.heat_waves(extreme_heat_days(spark, data_dir))


def loo_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out baseline per city-day."""
    return clim.loo_climatology(inputs.current_weather(spark, data_dir))


def extreme_heat_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-heat labels per city-day."""
    return clim.extreme_heat_days(inputs.current_weather(spark, data_dir))


def heat_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the next-day heat model."""
    return clim.heat_training_frame(inputs.current_weather(spark, data_dir))


def next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the day after each city's last reading."""
    return clim.next_day_features(inputs.current_weather(spark, data_dir), inputs.cities(spark, data_dir))


def extreme_heat_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of extreme-heat days per city."""
    return clim.extreme_heat_rate_by_city(extreme_heat_days(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified 80/20 split of the heat training rows."""
    frame = heat_training_frame(spark, data_dir).select("city", "date", "is_extreme_heat_day")
    return split_rows(frame, ["city", "date"], "is_extreme_heat_day").select(
        "city", "date", "is_extreme_heat_day", "is_test")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the feature rows."""
    return split_all(inputs.feature_table(spark, data_dir).select("city", "year"), ["city", "year"]).select(
        "city", "year", "is_test")
