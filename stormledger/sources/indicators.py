"""Landed country indicator responses: GDP, population and other codes.

A response body is a JSON array ``[metadata, records]``; each record has a
year as text (``date``) and a ``value``.  Only the latest successful landing
of each country and indicator counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormledger import schemas
from stormledger.operators.joins import broadcast_dimension
from stormledger.sources.weather import latest_per_key

# Indicator codes of GDP in current US dollars and of total population.
GDP_CODE = "NY.GDP.MKTP.CD"
POPULATION_CODE = "SP.POP.TOTL"


def indicator_records(payloads: DataFrame) -> DataFrame:
    """Long form: one row per country, indicator and year with a non-null value.

    Per (iso3, indicator) the successful response with the latest
    ``fetched_at`` is used.  A body that is not an array of at least two
    elements, or whose second element is null, gives no rows.
    """
    ok = payloads.where(F.col("http_status") == 200).select("iso3", "indicator", "fetched_at", "body")
    latest = latest_per_key(ok, ["iso3", "indicator"])
    records_text = F.when(F.json_array_length("body") >= 2, F.get_json_object("body", "$[1]"))
    records = F.from_json(records_text, T.ArrayType(schemas.INDICATOR_RECORD))
    return (latest.select("iso3", "indicator", F.explode(records).alias("r"))
            .select("iso3", "indicator",
                    F.col("r.date").try_cast("int").alias("year"),
                    F.col("r.value").alias("value"))
            .where(F.col("value").isNotNull()))


def land_indicators(records: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per coded country and year with GDP and population.

    A year survives when either indicator has it; the other is then null.
    Countries whose code is not in ``codes`` are left out.
    """
    wanted = records.where(F.col("indicator").isin(GDP_CODE, POPULATION_CODE))
    wide = (wanted.groupBy("iso3", "year")
            .agg(F.max(F.when(F.col("indicator") == GDP_CODE, F.col("value"))).alias("gdp_current_usd"),
                 F.max(F.when(F.col("indicator") == POPULATION_CODE, F.col("value"))).alias("population")))
    names = broadcast_dimension(codes.select("iso3", "country"))
    return wide.join(names, "iso3", "inner").select("country", "iso3", "year", "gdp_current_usd", "population")


def incomplete_indicators(indicators: DataFrame) -> DataFrame:
    """Country-years missing GDP or population."""
    return indicators.where(F.col("gdp_current_usd").isNull() | F.col("population").isNull())


def coded_countries_without_records(indicators: DataFrame, codes: DataFrame) -> DataFrame:
    """Coded countries that have no indicator row at all."""
    return codes.select("iso3", "country").join(indicators.select("iso3").distinct(), "iso3", "left_anti")


def countries_missing_indicators(cities: DataFrame, codes: DataFrame, indicators: DataFrame) -> DataFrame:
    """Countries of listed cities with no indicator row; uncoded ones are always missing."""
    wanted = cities.select("country").distinct()
    have = indicators.select("country").distinct()
    coded = broadcast_dimension(codes.select("country", "iso3"))
    return wanted.join(have, "country", "left_anti").join(coded, "country", "left").select("country", "iso3")


def unmapped_countries(cities: DataFrame, codes: DataFrame) -> DataFrame:
    """Countries of listed cities without a code, with their number of cities."""
    coded = broadcast_dimension(codes.select("country"))
    return (cities.join(coded, "country", "left_anti")
            .groupBy("country").agg(F.count(F.lit(1)).alias("city_count")))
