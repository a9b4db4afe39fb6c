"""Landing jobs: archive responses, indicator responses, the disaster sheet and their checks."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators.lineage import checkpointed
from stormledger.plans import inputs
from stormledger.session import warehouse_root
from stormledger.sources import disasters as dis
from stormledger.sources import indicators as ind
from stormledger.sources import weather as wx
from stormledger.sources.tables import is_stored, read_table, replace_table, table_path

log = logging.getLogger("stormledger")

# DuckDB statements stating what the landing jobs return.
PAYLOAD_CHECK_SQL = """
pl AS (SELECT DISTINCT * FROM weather_payloads),
chk AS (
  SELECT *, CASE
      WHEN http_status <> 200 THEN 'http_status'
      WHEN body IS NULL THEN 'no_body'
      WHEN NOT json_valid(body) THEN 'bad_json'
      WHEN json_type(body, '$.daily') IS DISTINCT FROM 'OBJECT'
        OR json_type(body, '$.daily.time') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.daily.temperature_2m_max') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.daily.temperature_2m_min') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.daily.temperature_2m_mean') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.daily.precipitation_sum') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.daily.windspeed_10m_max') IS DISTINCT FROM 'ARRAY' THEN 'no_daily'
      WHEN json_array_length(body, '$.daily.temperature_2m_max') <> json_array_length(body, '$.daily.time')
        OR json_array_length(body, '$.daily.temperature_2m_min') <> json_array_length(body, '$.daily.time')
        OR json_array_length(body, '$.daily.temperature_2m_mean') <> json_array_length(body, '$.daily.time')
        OR json_array_length(body, '$.daily.precipitation_sum') <> json_array_length(body, '$.daily.time')
        OR json_array_length(body, '$.daily.windspeed_10m_max') <> json_array_length(body, '$.daily.time')
        THEN 'ragged'
    END AS reason
  FROM pl)"""
REJECTED_WEATHER_PAYLOADS_SQL = f"WITH {PAYLOAD_CHECK_SQL} SELECT city, fetched_at, http_status, reason FROM chk WHERE reason IS NOT NULL"
_EXPAND_SQL = """
exp AS (
  SELECT v.city, c.country, c.lat, c.lon,
         CAST(json_extract_string(v.body, '$.daily.time[' || i || ']') AS DATE) AS date,
         CAST(json_extract(v.body, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS temperature_2m_max,
         CAST(json_extract(v.body, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) AS temperature_2m_min,
         CAST(json_extract(v.body, '$.daily.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temperature_2m_mean,
         CAST(json_extract(v.body, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation_sum,
         CAST(json_extract(v.body, '$.daily.windspeed_10m_max[' || i || ']') AS DOUBLE) AS windspeed_10m_max,
         v.fetched_at
  FROM valid v JOIN cities c ON c.city = v.city,
       range(CAST(json_array_length(v.body, '$.daily.time') AS BIGINT)) t(i))"""
LAND_WEATHER_PAYLOADS_SQL = f"""WITH {PAYLOAD_CHECK_SQL},
pending AS (SELECT * FROM cities WHERE city NOT IN (SELECT DISTINCT city FROM weather_daily)),
valid AS (SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC) AS _rn FROM chk
    WHERE reason IS NULL AND city IN (SELECT city FROM pending)) WHERE _rn = 1),
{_EXPAND_SQL}
SELECT * FROM exp"""
UPSERT_WEATHER_REFETCH_SQL = f"""WITH {PAYLOAD_CHECK_SQL},
valid AS (SELECT * FROM chk WHERE reason IS NULL),
{_EXPAND_SQL},
allrows AS (SELECT * FROM weather_daily UNION ALL SELECT * FROM exp)
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY fetched_at DESC) AS _rn FROM allrows) WHERE _rn = 1"""
PENDING_WEATHER_CITIES_SQL = f"""WITH {PAYLOAD_CHECK_SQL}
SELECT city, country, lat, lon, city IN (SELECT city FROM chk WHERE reason IS NULL) AS has_payload
FROM cities WHERE city NOT IN (SELECT DISTINCT city FROM weather_daily)"""
CONSOLIDATE_WEATHER_SQL = "SELECT * FROM weather_daily"
CONFLICTING_WEATHER_DAYS_SQL = """
WITH v AS (SELECT city, country, lat, lon, date, temperature_2m_max, temperature_2m_min, temperature_2m_mean,
                  precipitation_sum, windspeed_10m_max, fetched_at, count(*) AS copies FROM weather_daily GROUP BY ALL)
SELECT city, date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM v GROUP BY city, date HAVING count(*) >= 2"""
CITY_LOCATIONS_SQL = "SELECT DISTINCT city, country, lat, lon FROM weather_daily"
CITY_STORAGE_KEYS_SQL = """
SELECT city, replace(lower(city), ' ', '_') AS slug,
       count(*) OVER (PARTITION BY replace(lower(city), ' ', '_')) > 1 AS shared FROM cities"""
WEATHER_ROW_COUNT_CONSISTENCY_SQL = """
WITH c AS (SELECT city, count(*) AS n_rows FROM weather_daily GROUP BY city)
SELECT city, n_rows, (SELECT max(n_rows) FROM c) AS max_rows, n_rows = (SELECT max(n_rows) FROM c) AS consistent FROM c"""
UNMAPPED_COUNTRIES_SQL = """
SELECT country, count(*) AS city_count FROM cities WHERE country NOT IN (SELECT country FROM country_codes)
GROUP BY country"""


def _indicator_sql(select: str) -> str:
    from stormledger.plans.features import INDICATORS_SQL
    return f"WITH {INDICATORS_SQL} {select}"


def _disaster_sql(select: str) -> str:
    from stormledger.plans.features import DISASTERS_SQL
    return f"WITH {DISASTERS_SQL} {select}"


INDICATOR_RECORDS_SQL = _indicator_sql("SELECT * FROM records")
LAND_INDICATORS_SQL = _indicator_sql("SELECT * FROM ind")
INCOMPLETE_INDICATORS_SQL = _indicator_sql("SELECT * FROM ind WHERE gdp_current_usd IS NULL OR population IS NULL")
COUNTRIES_MISSING_INDICATORS_SQL = _indicator_sql("""
SELECT DISTINCT c.country, k.iso3 FROM cities c LEFT JOIN country_codes k ON k.country = c.country
WHERE c.country NOT IN (SELECT country FROM ind)""")
LOAD_DISASTERS_SQL = _disaster_sql("SELECT * FROM dis")
COUNTRIES_MISSING_DISASTERS_SQL = _disaster_sql(
    "SELECT iso3, country FROM country_codes WHERE iso3 NOT IN (SELECT iso3 FROM dis)")
DISASTER_DISTINCT_VALUES_SQL = _disaster_sql("""
SELECT DISTINCT 'disaster_group' AS column_name, disaster_group AS value FROM disaster_sheet
WHERE TRY_CAST(year AS DOUBLE) IS NOT NULL AND disaster_group IS NOT NULL
UNION SELECT DISTINCT 'disaster_subgroup', disaster_subroup FROM disaster_sheet
WHERE TRY_CAST(year AS DOUBLE) IS NOT NULL AND disaster_subroup IS NOT NULL
UNION SELECT DISTINCT 'iso3', iso3 FROM dis""")


def _stored_at(spark: SparkSession, *name: str) -> str:
    """Where a landed table lies below the warehouse folder."""
    return os.path.join(warehouse_root(spark), *name)


def set_aside(spark: SparkSession, payloads: DataFrame) -> None:
    """Store the responses that cannot be landed, with the reason."""
    replace_table(wx.rejected_weather_payloads(payloads), _stored_at(spark, "weather", "rejected"))


def land_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of listed cities that have no weather in ``data_dir`` yet.

    They are appended, one folder per city, to the landed weather below the
    warehouse folder, which skips cities that an earlier run has landed.
    Invalid responses are set aside there too.
    """
    payloads = checkpointed(wx.classify_payloads(inputs.weather_payloads(spark, data_dir)))
    set_aside(spark, payloads)
    rows = checkpointed(wx.land_weather_payloads(payloads, inputs.cities(spark, data_dir),
                                                 wx.stored_cities(spark, table_path(data_dir, "weather_daily"))))
    wx.append_by_city(rows, _stored_at(spark, "weather", "landed"))
    return rows


def run_weather_landing(spark: SparkSession, payloads_path: str, cities_path: str, store_path: str,
                        quarantine_path: str) -> DataFrame:
    """Land responses into the store at ``store_path``, one folder per city.

    Invalid responses are added to ``quarantine_path`` (a new version folder
    per run) with their reason.  Pending cities are computed against the
    store itself, so a rerun or a restart after a stop appends nothing
    already written.  The rows are staged below the checkpoint folder before
    the append, so the append writes exactly what was computed.  Returns the
    rows this run appended.
    """
    payloads = checkpointed(wx.classify_payloads(spark.read.parquet(payloads_path)))
    cities = spark.read.parquet(cities_path)
    # With an empty or missing store every listed city is pending; any other fault must stop the run.
    stored = wx.stored_cities(spark, store_path) if is_stored(spark, store_path) else cities.select("city").limit(0)
    replace_table(wx.rejected_weather_payloads(payloads), quarantine_path)
    rows = checkpointed(wx.land_weather_payloads(payloads, cities, stored))
    wx.append_by_city(rows, store_path)
    log.info("landed %s daily rows", rows.count())
    return rows


def rejected_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses that cannot be landed, with the first failed check."""
    return wx.rejected_weather_payloads(inputs.weather_payloads(spark, data_dir))


def consolidate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the consolidated daily table by all stored daily rows; fails when nothing is stored."""
    return run_consolidation(spark, table_path(data_dir, "weather_daily"), _stored_at(spark, "weather", "consolidated"))


def run_consolidation(spark: SparkSession, store_path: str, out_path: str) -> DataFrame:
    """Replace the consolidated daily table and log its rows, cities and date range."""
    table = replace_table(wx.consolidate_weather(spark, store_path), out_path)
    prof = table.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("city").alias("c"),
                     F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    log.info("weather_daily: %s rows, %s cities, %s to %s", prof["n"], prof["c"], prof["lo"], prof["hi"])
    return table


def upsert_weather_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings merged with valid responses, latest fetched values per city-day.

    The merged table is stored below the warehouse folder, and invalid responses are set aside there.
    """
    payloads = checkpointed(wx.classify_payloads(inputs.weather_payloads(spark, data_dir)))
    set_aside(spark, payloads)
    merged = wx.upsert_weather(inputs.stored_weather(spark, data_dir), payloads, inputs.cities(spark, data_dir))
    return replace_table(merged, _stored_at(spark, "weather", "merged"))


def run_weather_upsert(spark: SparkSession, store_path: str, payloads_path: str, cities_path: str,
                       out_path: str, quarantine_path: str) -> DataFrame:
    """Write the merged store as a new version of ``out_path`` and set invalid responses aside.

    The output is a new version folder (never the table being read), so a
    failed run leaves the previous store intact; merging again with the
    same responses gives the same rows.
    """
    payloads = checkpointed(wx.classify_payloads(spark.read.parquet(payloads_path)))
    replace_table(wx.rejected_weather_payloads(payloads), quarantine_path)
    merged = wx.upsert_weather(wx.consolidate_weather(spark, store_path), payloads, spark.read.parquet(cities_path))
    return replace_table(merged, out_path, partition_by=None)


def pending_weather_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed cities without stored weather and whether a valid response awaits them."""
    return wx.pending_weather_cities(inputs.cities(spark, data_dir), wx.stored_cities(spark, table_path(data_dir, "weather_daily")),
                                     inputs.weather_payloads(spark, data_dir))


def conflicting_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-days stored with differing readings."""
    return wx.conflicting_weather_days(inputs.stored_weather(spark, data_dir))


def city_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city locations of stored weather."""
    return wx.city_locations(inputs.stored_weather(spark, data_dir))


def city_storage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage key of each listed city and whether it is shared."""
    return wx.city_storage_keys(inputs.cities(spark, data_dir))


def weather_row_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per city against the largest count."""
    return wx.weather_row_counts(inputs.stored_weather(spark, data_dir))


def indicator_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed indicator record in long form."""
    return ind.indicator_records(read_table(spark, data_dir, "indicator_payloads"))


def land_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored table of GDP and population per coded country and year; log countries without records."""
    table = replace_table(inputs.indicator_table(spark, data_dir),
                          _stored_at(spark, "indicators", "worldbank"))
    missing = [r["iso3"] for r in ind.coded_countries_without_records(table, inputs.country_codes(spark, data_dir))
               .orderBy("iso3").collect()]
    log.info("indicators: %s rows; coded countries without records: %s", table.count(), missing)
    return table


def incomplete_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-years missing GDP or population."""
    return ind.incomplete_indicators(inputs.indicator_table(spark, data_dir))


def countries_missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries of listed cities without indicator rows."""
    return ind.countries_missing_indicators(inputs.cities(spark, data_dir), inputs.country_codes(spark, data_dir),
                                            inputs.indicator_table(spark, data_dir))


def unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries of listed cities that have no code."""
    return ind.unmapped_countries(inputs.cities(spark, data_dir), inputs.country_codes(spark, data_dir))


def load_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored table of cleaned climate disasters; log tracked countries without a kept row."""
    table = replace_table(inputs.disaster_table(spark, data_dir),
                          _stored_at(spark, "disasters", "emdat_disasters"))
    missing = [r["iso3"] for r in dis.countries_missing_disasters(inputs.country_codes(spark, data_dir), table)
               .orderBy("iso3").collect()]
    log.info("disasters: %s rows; tracked countries without a kept row: %s", table.count(), missing)
    return table


def countries_missing_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded countries without a kept climate disaster."""
    return dis.countries_missing_disasters(inputs.country_codes(spark, data_dir), inputs.disaster_table(spark, data_dir))


def disaster_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct groups, subgroups and kept codes, for review."""
    return dis.disaster_distinct_values(read_table(spark, data_dir, "disaster_sheet"),
                                        inputs.disaster_table(spark, data_dir))
