"""Landed inputs of a data folder and the shared derivations built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators.features import city_year_features, city_year_weather, country_year_disasters
from stormledger.sources.disasters import load_disasters
from stormledger.sources.indicators import indicator_records, land_indicators
from stormledger.sources.tables import read_table
from stormledger.sources.weather import current_readings


def stored_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_daily")


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities")


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_codes")


def weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_payloads")


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current reading of every stored city-day."""
    return current_readings(stored_weather(spark, data_dir))


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP and population per coded country and year."""
    records = indicator_records(read_table(spark, data_dir, "indicator_payloads"))
    return land_indicators(records, country_codes(spark, data_dir))


def disaster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned climate disasters of coded countries."""
    return load_disasters(read_table(spark, data_dir, "disaster_sheet"), country_codes(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city-year feature table as one lazy plan."""
    return city_year_features(city_year_weather(current_weather(spark, data_dir)),
                              indicator_table(spark, data_dir),
                              country_year_disasters(disaster_table(spark, data_dir)))
