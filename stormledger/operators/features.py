"""City-year features: yearly weather aggregates joined to country figures.

Both facts reach year grain before they meet: daily readings are grouped
per city and year, disaster rows per country and year, and only then
joined.  GDP, population and disasters are country figures, so every city
of a country carries the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger import schemas
from stormledger.functions.calendar import month_start
from stormledger.operators.joins import broadcast_dimension

# A hot day reaches this daily maximum (°C); a heavy-rain day this total (mm).
HOT_DAY_C = 35.0
HEAVY_RAIN_MM = 50.0


def city_year_weather(current: DataFrame, hot: float = HOT_DAY_C, heavy: float = HEAVY_RAIN_MM) -> DataFrame:
    """Yearly weather per city, country, lat, lon and calendar year.

    Nulls are skipped; an all-null measure gives null.  A null reading is
    neither a hot day nor a heavy-rain day, and the thresholds are inclusive.
    """
    tmax, rain = F.col("temperature_2m_max"), F.col("precipitation_sum")
    return (current.groupBy("city", "country", "lat", "lon", F.year("date").alias("year"))
            .agg(F.avg("temperature_2m_mean").alias("avg_temp_c"),
                 F.max("temperature_2m_max").alias("max_temp_c"),
                 F.min("temperature_2m_min").alias("min_temp_c"),
                 F.sum("precipitation_sum").alias("total_precip_mm"),
                 F.max("precipitation_sum").alias("max_daily_precip_mm"),
                 F.count_if(tmax >= hot).alias("days_over_35c"),
                 F.count_if(rain >= heavy).alias("heavy_rain_days"),
                 F.avg("windspeed_10m_max").alias("avg_max_windspeed"))
            .select(*schemas.CITY_YEAR_WEATHER_COLUMNS))


def changed_city_years(before: DataFrame, fresh: DataFrame) -> DataFrame:
    """City-years in which ``fresh`` readings add days to ``before`` or revise them, with both counts.

    Both hold one reading per city and date.  A day is revised when a reading
    fetched later differs in any measure (a null equals a null).
    """
    measures = F.struct(*schemas.WEATHER_MEASURES)
    old = before.select("city", "date", measures.alias("_old"), F.col("fetched_at").alias("_then"))
    days = fresh.select("city", "date", measures.alias("_new"), "fetched_at").join(old, ["city", "date"], "left")
    added = F.col("_old").isNull()
    revised = ~added & (F.col("fetched_at") > F.col("_then")) & ~F.col("_old").eqNullSafe(F.col("_new"))
    return (days.groupBy("city", F.year("date").alias("year"))
            .agg(F.count_if(added).alias("added_days"), F.count_if(revised).alias("revised_days"))
            .where("added_days + revised_days > 0"))


def country_year_disasters(disasters: DataFrame) -> DataFrame:
    """Per country code and year: events, deaths, people affected and adjusted damage.

    Sums pre-aggregate map side, so a country holding most rows is no hot spot.
    """
    return (disasters.groupBy("iso3", "year")
            .agg(F.sum("total_events").alias("disaster_event_count"),
                 F.sum("total_deaths").alias("disaster_deaths"),
                 F.sum("total_affected").alias("disaster_affected"),
                 F.sum("total_damage_usd_adjusted").alias("disaster_damage_usd")))


def city_year_features(weather_years: DataFrame, indicators: DataFrame, disaster_years: DataFrame) -> DataFrame:
    """Left-join yearly weather to indicators, then to disasters through the indicator's code.

    A year without an indicator row therefore reports zero disasters, and
    unknown disaster figures become 0.  Both country-level sides are bounded
    by the fixed country list and year range and are broadcast; the city
    side is never shuffled for the joins.
    """
    ind = broadcast_dimension(indicators.select("country", "year", "iso3", "gdp_current_usd", "population"))
    dis = broadcast_dimension(disaster_years.withColumnRenamed("iso3", "_iso3").withColumnRenamed("year", "_year"))
    joined = (weather_years.join(ind, ["country", "year"], "left")
              .join(dis, (F.col("iso3") == F.col("_iso3")) & (F.col("year") == F.col("_year")), "left"))
    zero_long, zero_double = F.lit(0).cast("bigint"), F.lit(0.0)
    return joined.select(
        *schemas.CITY_YEAR_WEATHER_COLUMNS, "gdp_current_usd", "population",
        F.coalesce("disaster_event_count", zero_long).alias("disaster_event_count"),
        F.coalesce("disaster_deaths", zero_long).alias("disaster_deaths"),
        F.coalesce("disaster_affected", zero_long).alias("disaster_affected"),
        F.coalesce("disaster_damage_usd", zero_double).alias("disaster_damage_usd"),
    )


def monthly_mean(current: DataFrame, value: str = "temperature_2m_mean") -> DataFrame:
    """Per city and calendar month of its span: mean and count of non-null values.

    Every month from the city's first to its last month with a reading is
    present; months without readings hold a null mean and a count of 0.
    Each month row also emits the empty months since the previous one (a
    lag over the city's months), so gaps are filled in the same pass and
    within the city partitioning: no calendar spine and no join.
    """
    months = (current.groupBy("city", month_start(F.col("date")).alias("month"))
              .agg(F.avg(value).alias("mean_temp"), F.count(value).alias("n_days")))
    prev = F.lag("month").over(Window.partitionBy("city").orderBy("month"))
    gap = F.when(F.col("_prev").isNotNull() & (F.add_months(F.col("_prev"), 1) < F.col("month")),
                 F.sequence(F.add_months(F.col("_prev"), 1), F.add_months(F.col("month"), -1),
                            F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    empty = F.transform(gap, lambda m: F.struct(m.alias("month"), F.lit(None).cast("double").alias("mean_temp"),
                                                 F.lit(0).cast("bigint").alias("n_days")))
    this = F.array(F.struct(F.col("month"), F.col("mean_temp"), F.col("n_days")))
    return (months.withColumn("_prev", prev)
            .select("city", F.inline(F.concat(empty, this)))
            .select("city", "month", "mean_temp", "n_days"))


def yearly_mean(current: DataFrame, value: str = "temperature_2m_mean") -> DataFrame:
    """Per city and calendar year with a reading: mean and count of non-null values."""
    return (current.groupBy("city", F.year("date").alias("year"))
            .agg(F.avg(value).alias("mean_temp"), F.count(value).alias("n_days")))


def monthly_coverage(current: DataFrame, min_months: int = 24) -> DataFrame:
    """Per city with temperature data: its month span, months with and without data, and
    whether the span is long enough for a monthly seasonal forecast."""
    months = (current.where(F.col("temperature_2m_mean").isNotNull())
              .select("city", month_start(F.col("date")).alias("month")).distinct())
    span = F.months_between(F.col("last_month"), F.col("first_month")).cast("bigint") + 1
    return (months.groupBy("city")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count(F.lit(1)).alias("months_with_data"))
            .withColumn("months_missing", span - F.col("months_with_data"))
            .withColumn("forecastable", span >= min_months)
            .select("city", "first_month", "last_month", "months_with_data", "months_missing", "forecastable"))


def city_series(weather: DataFrame, city: str | None = None, value: str = "temperature_2m_mean") -> DataFrame:
    """The daily values of ``weather``, or those of one city, by city and date."""
    chosen = weather if city is None else weather.where(F.col("city") == F.lit(city))
    return chosen.select("city", "date", value).orderBy("city", "date")


def yearly_anomalies(monthly: DataFrame) -> DataFrame:
    """Per city and year, the mean difference of its months from the city's normal for those months.

    Months count alike, and a month without data counts neither in its year
    nor in the normal, so a year that lacks its winter does not look warm.
    """
    normal = F.avg("mean_temp").over(Window.partitionBy("city", F.month("month")))
    months = monthly.where(F.col("mean_temp").isNotNull()).withColumn("_diff", F.col("mean_temp") - normal)
    mean = F.round(F.avg("_diff"), 4)
    return (months.groupBy("city", F.year("month").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_months"), F.when(mean == 0, 0.0).otherwise(mean).alias("anomaly_c")))
