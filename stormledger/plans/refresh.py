"""Keeping the stored feature table current after new weather responses, without building it anew."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger import schemas
from stormledger.operators import features as feat
from stormledger.operators.lineage import checkpointed
from stormledger.plans import inputs
from stormledger.plans.features import (CITY_YEAR_WEATHER_SQL, DISASTERS_SQL, FEATURES_SQL, INDICATORS_SQL,
                                        build_city_year_features, features_path)
from stormledger.plans.ingest import UPSERT_WEATHER_REFETCH_SQL
from stormledger.sources import weather as wx
from stormledger.sources.tables import latest_version, read_partitions, replace_partitions

log = logging.getLogger("stormledger")

_REVISED_SQL = " OR ".join(f"a.{m} IS DISTINCT FROM b.{m}" for m in schemas.WEATHER_MEASURES)
REFRESH_CHANGED_FEATURES_SQL = f"""WITH merged AS ({UPSERT_WEATHER_REFETCH_SQL}),
before AS (SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY fetched_at DESC) AS _rn FROM weather_daily) WHERE _rn = 1),
changes AS (
  SELECT a.city, CAST(year(a.date) AS INTEGER) AS year, count(*) FILTER (WHERE b.city IS NULL) AS added_days,
         count(*) FILTER (WHERE b.city IS NOT NULL AND ({_REVISED_SQL})) AS revised_days
  FROM merged a LEFT JOIN before b ON b.city = a.city AND b.date = a.date GROUP BY 1, 2),
current AS (SELECT m.* REPLACE (c.country AS country, c.lat AS lat, c.lon AS lon) FROM merged m JOIN cities c ON c.city = m.city),
{CITY_YEAR_WEATHER_SQL}, {INDICATORS_SQL}, {DISASTERS_SQL}, {FEATURES_SQL}
SELECT f.*, h.added_days, h.revised_days FROM features f JOIN changes h ON h.city = f.city AND h.year = f.year
WHERE h.added_days + h.revised_days > 0"""


def refresh_changed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store again the city-years whose daily readings the landed responses change.

    Returns those rows with the number of days added and revised.  Stored days
    are read in full only for changed city-years.  In the stored feature table,
    which is built first where there is none, only years with such rows are
    written again, and all other rows stay as they are.
    """
    stored, cities = inputs.stored_weather(spark, data_dir), inputs.cities(spark, data_dir)
    responses = wx.valid_payloads(inputs.weather_payloads(spark, data_dir))
    fresh = checkpointed(wx.latest_readings(wx.explode_payloads(responses, cities)))
    before = wx.latest_readings(stored.join(fresh, ["city", "date"], "left_semi"))
    changes = checkpointed(feat.changed_city_years(before, fresh))

    def of_changed_years(rows: DataFrame) -> DataFrame:
        return rows.withColumn("year", F.year("date")).join(changes, ["city", "year"], "left_semi")

    merged = wx.latest_readings(of_changed_years(stored).unionByName(of_changed_years(fresh)))
    located = merged.drop("country", "lat", "lon").join(cities.select("city", "country", "lat", "lon"), "city")
    rows = feat.city_year_features(feat.city_year_weather(located), inputs.indicator_table(spark, data_dir),
                                   feat.country_year_disasters(inputs.disaster_table(spark, data_dir)))
    columns = schemas.CITY_YEAR_FEATURE_COLUMNS
    rows = checkpointed(rows.join(changes, ["city", "year"]).select(*columns, "added_days", "revised_days"))

    if latest_version(spark, features_path(spark)) is None:
        build_city_year_features(spark, data_dir)
    years = [r["year"] for r in rows.select("year").distinct().collect()]  # bounded by the calendar
    if years:
        others = read_partitions(spark, features_path(spark), "year").where(F.col("year").isin(years)).join(
            rows, ["city", "year"], "left_anti")
        replace_partitions(others.select(*columns).unionByName(rows.select(*columns)), features_path(spark), "year")
    log.info("city_year_features: %s city-years refreshed", rows.count())
    return rows
