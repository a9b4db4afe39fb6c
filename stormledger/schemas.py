"""Declared schemas of the landed inputs and of the built tables."""

from pyspark.sql import types as T

WEATHER_MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "windspeed_10m_max",
]

WEATHER_DAILY = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES],
    T.StructField("fetched_at", T.TimestampType()),
])

CITIES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

COUNTRY_CODES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("iso3", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

INDICATOR_PAYLOADS = T.StructType([
    T.StructField("iso3", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Header of the disaster profile export as read into text columns; the
# subgroup header is misspelt in the export itself.
DISASTER_SHEET_COLUMNS = [
    "year", "country", "iso", "disaster_group", "disaster_subroup",
    "disaster_type", "disaster_subtype", "total_events", "total_affected",
    "total_deaths", "total_damage_usd_original", "total_damage_usd_adjusted",
    "cpi",
]
DISASTER_SHEET = T.StructType([T.StructField(c, T.StringType()) for c in DISASTER_SHEET_COLUMNS])

# The daily arrays of one archive response.
WEATHER_BODY = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        *[T.StructField(m, T.ArrayType(T.DoubleType())) for m in WEATHER_MEASURES],
    ])),
])

INDICATOR_RECORD = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

CITY_YEAR_WEATHER_COLUMNS = [
    "city", "country", "lat", "lon", "year", "avg_temp_c", "max_temp_c",
    "min_temp_c", "total_precip_mm", "max_daily_precip_mm", "days_over_35c",
    "heavy_rain_days", "avg_max_windspeed",
]
DISASTER_MEASURES = ["disaster_event_count", "disaster_deaths", "disaster_affected", "disaster_damage_usd"]
CITY_YEAR_FEATURE_COLUMNS = CITY_YEAR_WEATHER_COLUMNS + ["gdp_current_usd", "population"] + DISASTER_MEASURES

# Yearly model inputs: weather aggregates and population.
YEAR_MODEL_FEATURES = [
    "avg_temp_c", "max_temp_c", "min_temp_c", "total_precip_mm",
    "max_daily_precip_mm", "days_over_35c", "heavy_rain_days",
    "avg_max_windspeed", "population",
]
# Next-day heat model inputs, all from days before the labelled day.
HEAT_MODEL_FEATURES = [
    "lat", "lon", "day_of_year_sin", "day_of_year_cos", "lag1_temp_max",
    "lag2_temp_max", "trailing_3day_avg_temp", "trailing_7day_avg_temp",
    "trailing_7day_avg_precip", "climo_mean",
]
