"""Streaming jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.plans import inputs
from stormledger.plans.climatology import EXTREME_HEAT_DAYS_SQL
from stormledger.plans.features import CITY_YEAR_WEATHER_SQL, CURRENT_READINGS_SQL
from stormledger.plans.ingest import UPSERT_WEATHER_REFETCH_SQL
from stormledger.sources.tables import table_path
from stormledger.streaming import weather as st

# DuckDB statements of the final results: the batch results over the whole tables.
STREAM_CITY_YEAR_WEATHER_SQL = f"WITH {CURRENT_READINGS_SQL}, {CITY_YEAR_WEATHER_SQL} SELECT * FROM cyw"
STREAM_EXTREME_HEAT_ALERTS_SQL = EXTREME_HEAT_DAYS_SQL
STREAM_WEATHER_LANDING_SQL = UPSERT_WEATHER_REFETCH_SQL


def stream_city_year_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly city weather kept current by a stream over the stored readings."""
    return st.stream_city_year_weather(spark, table_path(data_dir, "weather_daily"))


def stream_extreme_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-heat labels kept current by a stream over the stored readings."""
    return st.stream_extreme_heat_alerts(spark, table_path(data_dir, "weather_daily"))


def stream_weather_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings and archive responses merged by a stream."""
    return st.stream_weather_landing(spark, table_path(data_dir, "weather_daily"),
                                     table_path(data_dir, "weather_payloads"), inputs.cities(spark, data_dir))
