"""Jobs of the risk dashboards: rankings, quadrants, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import risk
from stormledger.plans import inputs
from stormledger.plans.features import FEATURE_CTES

# DuckDB statements stating what each job returns, over views named like the landed tables.
CITY_SUMMARY_CTE = """
summary AS (
  SELECT city, country, lat, lon, avg(avg_temp_c) AS avg_temp_c,
         coalesce(CAST(sum(CAST(disaster_damage_usd AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS total_damage_usd
  FROM features GROUP BY city, country, lat, lon)"""

RISK_MATRIX_CTE = """
risk AS (
  SELECT *, CASE WHEN avg_gdp = 0 THEN NULL ELSE total_damage_usd / (avg_gdp * 10) * 100 END AS damage_pct_gdp
  FROM (SELECT city, country, avg(days_over_35c) AS avg_hot_days,
               coalesce(CAST(sum(CAST(disaster_damage_usd AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS total_damage_usd,
               CAST(avg(CAST(gdp_current_usd AS DECIMAL(38, 6))) AS DOUBLE) AS avg_gdp,
               CAST(avg(CAST(population AS DECIMAL(38, 6))) AS DOUBLE) AS avg_population
        FROM features GROUP BY city, country))"""

QUADRANTS_CTE = RISK_MATRIX_CTE + """,
med AS (SELECT quantile_cont(avg_hot_days, 0.5) AS hot_median, quantile_cont(damage_pct_gdp, 0.5) AS ratio_median
        FROM risk),
quad AS (
  SELECT city, country, avg_hot_days, damage_pct_gdp, hot_median, ratio_median,
         coalesce(avg_hot_days >= hot_median, false) AS high_heat,
         coalesce(damage_pct_gdp >= ratio_median, false) AS high_damage
  FROM risk, med)"""

HUMANITARIAN_CTE = """
hum AS (
  SELECT city, country, CAST(coalesce(sum(disaster_affected), 0) AS BIGINT) AS total_affected,
         CAST(coalesce(sum(disaster_deaths), 0) AS BIGINT) AS total_deaths, avg(population) AS avg_population
  FROM features GROUP BY city, country
  HAVING coalesce(sum(disaster_affected), 0) > 0 OR coalesce(sum(disaster_deaths), 0) > 0)"""

CITY_SUMMARY_SQL = f"WITH {FEATURE_CTES}, {CITY_SUMMARY_CTE} SELECT * FROM summary"
RISK_MATRIX_SQL = f"WITH {FEATURE_CTES}, {RISK_MATRIX_CTE} SELECT * FROM risk"
RISK_QUADRANTS_SQL = f"WITH {FEATURE_CTES}, {QUADRANTS_CTE} SELECT * FROM quad"
PRIORITY_CITIES_SQL = f"""WITH {FEATURE_CTES}, {QUADRANTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY damage_pct_gdp DESC, city) AS INTEGER) AS rank,
       city, country, avg_hot_days, damage_pct_gdp
FROM quad WHERE high_heat AND high_damage ORDER BY damage_pct_gdp DESC, city LIMIT 5"""
HUMANITARIAN_EXPOSURE_SQL = f"WITH {FEATURE_CTES}, {HUMANITARIAN_CTE} SELECT * FROM hum"
HUMANITARIAN_PRIORITY_SQL = f"""WITH {FEATURE_CTES}, {HUMANITARIAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_deaths DESC, city) AS INTEGER) AS rank,
       city, country, total_deaths, total_affected
FROM hum ORDER BY total_deaths DESC, city LIMIT 3"""
TOP_DAMAGE_CITIES_SQL = f"""WITH {FEATURE_CTES}, {CITY_SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_damage_usd DESC, city) AS INTEGER) AS rank,
       city, country, total_damage_usd, total_damage_usd / 1e9 AS damage_billions
FROM summary ORDER BY total_damage_usd DESC, city LIMIT 10"""
HUMANITARIAN_LOG_POINTS_SQL = f"""WITH {FEATURE_CTES}
SELECT city, country, year, log10(disaster_deaths + 1.0) AS log_deaths, log10(disaster_affected + 1.0) AS log_affected
FROM features"""
EXPOSURE_SCALES_SQL = f"""WITH {FEATURE_CTES}, {CITY_SUMMARY_CTE}
SELECT city, least(greatest((avg_temp_c - 10) / 20.0, 0.0), 1.0) AS temp_scale,
       sqrt(greatest(total_damage_usd, 1.0)) * 2.2 AS radius_app,
       3 + sqrt(total_damage_usd / greatest(1.0, (SELECT max(total_damage_usd) FROM summary))) * 14 AS radius_web
FROM summary"""
CITY_DAMAGE_RANKING_SQL = f"""WITH {FEATURE_CTES}, {CITY_SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_damage_usd DESC, city) AS INTEGER) AS rank, city, country, total_damage_usd,
       round(total_damage_usd / 1e9, 2) AS damage_billions
FROM summary"""
KPI_CARDS_SQL = f"""WITH {FEATURE_CTES}
SELECT unnest(['Cities Tracked', 'Global Avg Temp', 'Total Disaster Events', 'Total Damage (USD)']) AS label,
       unnest([CAST(count(DISTINCT city) AS VARCHAR), printf('%.1f°C', avg(avg_temp_c)),
               format('{{:,}}', CAST(coalesce(sum(disaster_event_count), 0) AS BIGINT)),
               printf('$%.1fB', coalesce(sum(disaster_damage_usd), 0) / 1e9)]) AS value
FROM features"""
DAMAGE_SHARE_SQL = f"""WITH {FEATURE_CTES}, {CITY_SUMMARY_CTE}
SELECT city, country, total_damage_usd, greatest(total_damage_usd, 1.0) AS floored_damage,
       greatest(total_damage_usd, 1.0) / (SELECT sum(greatest(total_damage_usd, 1.0)) FROM summary) AS share
FROM summary"""
GLOBAL_KPIS_SQL = f"""WITH {FEATURE_CTES}
SELECT count(DISTINCT city) AS n_cities, avg(avg_temp_c) AS avg_temp_c,
       CAST(coalesce(sum(disaster_event_count), 0) AS BIGINT) AS total_events,
       coalesce(sum(disaster_damage_usd), 0.0) AS total_damage_usd
FROM features"""
GLOBAL_KPIS_COUNTRY_DEDUP_SQL = f"""WITH {FEATURE_CTES},
pairs AS (SELECT country, year, max(disaster_event_count) AS e, max(disaster_damage_usd) AS d
          FROM features GROUP BY country, year)
SELECT (SELECT count(DISTINCT city) FROM features) AS n_cities, (SELECT avg(avg_temp_c) FROM features) AS avg_temp_c,
       CAST(coalesce(sum(e), 0) AS BIGINT) AS total_events, coalesce(sum(d), 0.0) AS total_damage_usd
FROM pairs"""
DAMAGE_HIERARCHY_SQL = f"""WITH {FEATURE_CTES},
c AS (SELECT country, city, sum(disaster_damage_usd) AS damage_usd FROM features GROUP BY country, city
      HAVING sum(disaster_damage_usd) > 0)
SELECT 'city' AS level, country, city, damage_usd FROM c
UNION ALL SELECT 'country', country, NULL, sum(damage_usd) FROM c GROUP BY country
UNION ALL SELECT 'total', NULL, NULL, sum(damage_usd) FROM c HAVING count(*) > 0"""
TEMPERATURE_DAMAGE_QUADRANTS_SQL = f"""WITH {FEATURE_CTES}, {CITY_SUMMARY_CTE},
t AS (SELECT avg_temp_c AS v, row_number() OVER (ORDER BY avg_temp_c) - 1 AS k,
             count(*) OVER () AS n FROM summary WHERE avg_temp_c IS NOT NULL),
d AS (SELECT total_damage_usd AS v, row_number() OVER (ORDER BY total_damage_usd) - 1 AS k,
             count(*) OVER () AS n FROM summary WHERE total_damage_usd IS NOT NULL),
div AS (SELECT (SELECT v FROM t WHERE k = n // 2) AS td, (SELECT v FROM d WHERE k = n // 2) AS dd)
SELECT city, avg_temp_c, total_damage_usd, td AS temp_divider, dd AS damage_divider,
       coalesce(avg_temp_c >= td, false) AS warm, coalesce(total_damage_usd >= dd, false) AS damaging
FROM summary, div"""
LABEL_HIGH_RISK_YEARS_SQL = f"""WITH {FEATURE_CTES},
r AS (SELECT city, year, CASE WHEN gdp_current_usd = 0 THEN NULL
                              ELSE disaster_damage_usd / gdp_current_usd * 100 END AS damage_pct_gdp FROM features),
t AS (SELECT quantile_cont(damage_pct_gdp, 0.75) AS threshold FROM r)
SELECT city, year, damage_pct_gdp, ln(1 + damage_pct_gdp) AS log_damage_pct, threshold,
       CAST(CASE WHEN damage_pct_gdp >= threshold THEN 1 ELSE 0 END AS INTEGER) AS is_high_risk_year
FROM r, t"""
TEMPERATURE_SPREAD_BY_YEAR_SQL = f"""WITH {FEATURE_CTES}
SELECT year, count(avg_temp_c) AS n, min(avg_temp_c) AS min_value, quantile_cont(avg_temp_c, 0.25) AS q1,
       quantile_cont(avg_temp_c, 0.5) AS median, quantile_cont(avg_temp_c, 0.75) AS q3, max(avg_temp_c) AS max_value
FROM features WHERE avg_temp_c IS NOT NULL GROUP BY year"""
DAILY_SPREAD_TOP_DAMAGE_CITIES_SQL = f"""WITH {FEATURE_CTES}, {CITY_SUMMARY_CTE},
top AS (SELECT city FROM summary ORDER BY total_damage_usd DESC, city LIMIT 10),
s AS (SELECT city, count(temperature_2m_mean) AS n, min(temperature_2m_mean) AS min_value,
             quantile_cont(temperature_2m_mean, 0.25) AS q1, quantile_cont(temperature_2m_mean, 0.5) AS median,
             quantile_cont(temperature_2m_mean, 0.75) AS q3, max(temperature_2m_mean) AS max_value
      FROM current WHERE temperature_2m_mean IS NOT NULL GROUP BY city)
SELECT top.city, coalesce(s.n, 0) AS n, min_value, q1, median, q3, max_value FROM top LEFT JOIN s USING (city)"""
DAMAGE_TARGET_PROFILE_SQL = f"""WITH {FEATURE_CTES}
SELECT count(*) AS n_rows, count(*) FILTER (WHERE disaster_damage_usd = 0) AS n_zero,
       count(*) FILTER (WHERE disaster_damage_usd > 0) AS n_positive, max(disaster_damage_usd) AS max_damage_usd,
       quantile_cont(disaster_damage_usd, 0.5) AS median_damage_usd
FROM features"""


def _pairs_sql(cols: list[str], zero_filled: bool) -> str:
    parts = []
    for a in cols:
        for b in cols:
            if zero_filled:
                x, y = f"coalesce(CAST({a} AS DOUBLE), 0)", f"coalesce(CAST({b} AS DOUBLE), 0)"
                r = (f"CASE WHEN var_pop({x}) > 0 AND var_pop({y}) > 0 "
                     f"THEN greatest(least(corr({x}, {y}), 1.0), -1.0) ELSE 0.0 END")
                parts.append(f"SELECT '{a}' AS col_x, '{b}' AS col_y, {r} AS r FROM features")
            else:
                x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
                pair = f"(SELECT {x} AS x, {y} AS y FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
                r = ("CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 "
                     "THEN greatest(least(corr(x, y), 1.0), -1.0) END")
                parts.append(f"SELECT '{a}' AS col_x, '{b}' AS col_y, {r} AS r FROM {pair}")
    return f"WITH {FEATURE_CTES} " + " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _pairs_sql(risk.CORRELATION_COLUMNS, zero_filled=False)
BROWSER_CORRELATION_MATRIX_SQL = _pairs_sql(risk.BROWSER_CORRELATION_COLUMNS, zero_filled=True)


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly temperature and total damage per city."""
    return risk.city_summary(inputs.feature_table(spark, data_dir))


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot days, damage, GDP, population and damage ratio per city."""
    return risk.risk_matrix(inputs.feature_table(spark, data_dir))


def risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities split on hot days and damage ratio against exact medians."""
    return risk.risk_quadrants(risk.risk_matrix(inputs.feature_table(spark, data_dir)))


def approx_risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities split on hot days and damage ratio against sketch medians."""
    return risk.approx_risk_quadrants(risk.risk_matrix(inputs.feature_table(spark, data_dir)))


def priority_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cities first in line for adaptation funding."""
    return risk.priority_cities(risk_quadrants(spark, data_dir))


def temperature_damage_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities split on mean temperature and total damage against upper medians."""
    return risk.temperature_damage_quadrants(city_summary(spark, data_dir))


def humanitarian_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """People affected and killed per city."""
    return risk.humanitarian_exposure(inputs.feature_table(spark, data_dir))


def humanitarian_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cities with most disaster deaths."""
    return risk.humanitarian_priority(humanitarian_exposure(spark, data_dir))


def top_damage_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most damaged cities, in billions of dollars."""
    return risk.top_damage_cities(city_summary(spark, data_dir), 10)


def city_damage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cities ranked by total damage, for the damage chart."""
    return risk.city_damage_ranking(city_summary(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline figures as display text."""
    return risk.kpi_cards(global_kpis(spark, data_dir))


def humanitarian_log_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-10 log points of deaths and people affected per city-year."""
    return risk.humanitarian_log_points(inputs.feature_table(spark, data_dir))


def exposure_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map scales per city."""
    return risk.exposure_scales(city_summary(spark, data_dir))


def damage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's share of total damage."""
    return risk.damage_share(city_summary(spark, data_dir))


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the feature table."""
    return risk.global_kpis(inputs.feature_table(spark, data_dir))


def global_kpis_country_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures counting each country-year once."""
    return risk.global_kpis_country_dedup(inputs.feature_table(spark, data_dir))


def damage_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage by country and city with subtotals and a total."""
    return risk.damage_hierarchy(inputs.feature_table(spark, data_dir))


def label_high_risk_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage ratio per city-year and the top-quartile label."""
    return risk.label_high_risk_years(inputs.feature_table(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of ten feature columns."""
    return risk.correlation_matrix(inputs.feature_table(spark, data_dir))


def browser_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's zero-filled correlations of nine feature columns."""
    return risk.browser_correlation_matrix(inputs.feature_table(spark, data_dir))


def temperature_spread_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of city mean temperatures per year."""
    return risk.temperature_spread_by_year(inputs.feature_table(spark, data_dir))


def daily_spread_top_damage_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature spread of the ten most damaged cities."""
    return risk.daily_spread_top_damage_cities(city_summary(spark, data_dir), inputs.stored_weather(spark, data_dir))


def approx_daily_spread_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature spread of every city from quantile sketches."""
    return risk.approx_spread_by_city(inputs.current_weather(spark, data_dir))


def damage_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the damage target before training."""
    return risk.damage_target_profile(inputs.feature_table(spark, data_dir))
