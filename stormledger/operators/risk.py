"""Risk reports over the city-year feature table.

Per-city aggregates shuffle on the city with map-side pre-aggregation.
Global figures (medians, totals, maxima) are one-row aggregates whose
single row is read as a scalar and applied as a literal; exact medians over
cities come from :mod:`stormledger.operators.quantiles`, which finds those of
several columns together and never holds all cities in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.scalars import (billions_text, elevated, log10_plus_one, log_target, percent_text, safe_ratio,
                                           thousands_text)
from stormledger.functions.stats import exact_avg, exact_sum
from stormledger.operators.correlation import correlations
from stormledger.operators.joins import scalar_row
from stormledger.operators.lineage import checkpointed
from stormledger.operators.quantiles import column_quantiles, exact_quantiles
from stormledger.sources.weather import current_readings

# The risk ratio spreads total damage over a fixed ten years.
RISK_YEARS = 10

# Feature columns correlated in the report, in display order.
CORRELATION_COLUMNS = [
    "avg_temp_c", "max_temp_c", "days_over_35c", "total_precip_mm", "heavy_rain_days",
    "avg_max_windspeed", "gdp_current_usd", "population", "disaster_damage_usd", "disaster_deaths",
]
# Feature columns of the dashboard's own correlation heat map, in display order.
BROWSER_CORRELATION_COLUMNS = [
    "avg_temp_c", "max_temp_c", "total_precip_mm", "days_over_35c", "gdp_current_usd",
    "population", "disaster_event_count", "disaster_deaths", "disaster_damage_usd",
]


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with ``rank`` 1..k.

    The limit is a distributed top-k (each task keeps k rows); numbering
    then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ranked_all(df: DataFrame, order: list) -> DataFrame:
    """Every row with its rank.

    The sort spreads over all tasks; within a task ranks go on from the
    number of rows in the tasks before it.
    """
    rows = checkpointed(df.orderBy(*order).withColumn("_task", F.spark_partition_id()))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    begins = rows.groupBy("_task").agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_task").orderBy(*order))
    return (rows.withColumn("_at", inside).join(F.broadcast(begins), "_task")
            .withColumn("rank", (F.col("_at") + F.col("_before")).cast("int")).drop("_task", "_at", "_before"))


def city_summary(features: DataFrame) -> DataFrame:
    """Per city with coordinates: mean of its yearly temperatures and its total damage."""
    return (features.groupBy("city", "country", "lat", "lon")
            .agg(F.avg("avg_temp_c").alias("avg_temp_c"),
                 F.coalesce(exact_sum(F.col("disaster_damage_usd")), F.lit(0.0)).alias("total_damage_usd")))


def risk_matrix(features: DataFrame, years: int = RISK_YEARS) -> DataFrame:
    """Per city: mean hot days, total damage, mean GDP and population, and yearly damage as % of GDP."""
    agg = (features.groupBy("city", "country")
           .agg(F.avg("days_over_35c").alias("avg_hot_days"),
                F.coalesce(exact_sum(F.col("disaster_damage_usd")), F.lit(0.0)).alias("total_damage_usd"),
                exact_avg(F.col("gdp_current_usd")).alias("avg_gdp"),
                exact_avg(F.col("population")).alias("avg_population")))
    ratio = safe_ratio(F.col("total_damage_usd"), F.col("avg_gdp") * F.lit(float(years))) * F.lit(100.0)
    return agg.withColumn("damage_pct_gdp", ratio)


def risk_quadrants(risk: DataFrame) -> DataFrame:
    """Cities split by hot days and damage ratio against their interpolated medians; ties go high."""
    risk = checkpointed(risk)
    medians = column_quantiles(risk, {"hot": ("avg_hot_days", 0.5), "ratio": ("damage_pct_gdp", 0.5)})
    return _quadrants(risk, medians["hot"], medians["ratio"])


def _quadrants(risk: DataFrame, hot_median, ratio_median) -> DataFrame:
    hm = F.lit(hot_median).cast("double")
    rm = F.lit(ratio_median).cast("double")
    return risk.select(
        "city", "country", "avg_hot_days", "damage_pct_gdp",
        hm.alias("hot_median"), rm.alias("ratio_median"),
        F.coalesce(F.col("avg_hot_days") >= hm, F.lit(False)).alias("high_heat"),
        F.coalesce(F.col("damage_pct_gdp") >= rm, F.lit(False)).alias("high_damage"))


def approx_risk_quadrants(risk: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Risk quadrants with medians from mergeable quantile sketches.

    Each median is a value of its column within ``1/accuracy`` relative rank
    error; the split follows exactly from the medians returned.
    """
    risk = checkpointed(risk)
    row = scalar_row(risk.agg(
        F.percentile_approx("avg_hot_days", 0.5, accuracy).alias("h"),
        F.percentile_approx("damage_pct_gdp", 0.5, accuracy).alias("r")))
    return _quadrants(risk, row["h"], row["r"])


def priority_cities(quadrants: DataFrame, k: int = 5) -> DataFrame:
    """Cities high on both axes, by damage ratio descending then city; the first ``k``."""
    both = quadrants.where(F.col("high_heat") & F.col("high_damage"))
    order = [F.col("damage_pct_gdp").desc(), F.col("city").asc()]
    return _ranked_top(both, order, k).select("rank", "city", "country", "avg_hot_days", "damage_pct_gdp")


def temperature_damage_quadrants(summary: DataFrame) -> DataFrame:
    """Cities split by mean temperature and total damage against upper medians (element floor(n/2))."""
    summary = checkpointed(summary)
    dividers = column_quantiles(summary, {"temp": ("avg_temp_c", 0.5), "damage": ("total_damage_usd", 0.5)}, interpolate=False)
    td, dd = (F.lit(dividers[k]).cast("double") for k in ("temp", "damage"))
    return summary.select(
        "city", "avg_temp_c", "total_damage_usd", td.alias("temp_divider"), dd.alias("damage_divider"),
        F.coalesce(F.col("avg_temp_c") >= td, F.lit(False)).alias("warm"),
        F.coalesce(F.col("total_damage_usd") >= dd, F.lit(False)).alias("damaging"))


def humanitarian_exposure(features: DataFrame) -> DataFrame:
    """Per city: people affected and killed over all years and mean population, for cities with any."""
    return (features.groupBy("city", "country")
            .agg(F.coalesce(F.sum("disaster_affected"), F.lit(0)).cast("bigint").alias("total_affected"),
                 F.coalesce(F.sum("disaster_deaths"), F.lit(0)).cast("bigint").alias("total_deaths"),
                 F.avg("population").alias("avg_population"))
            .where((F.col("total_affected") > 0) | (F.col("total_deaths") > 0)))


def humanitarian_priority(exposure: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cities with the most disaster deaths, ties by city."""
    order = [F.col("total_deaths").desc(), F.col("city").asc()]
    return _ranked_top(exposure, order, k).select("rank", "city", "country", "total_deaths", "total_affected")


def top_damage_cities(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most total damage, ties by city, with damage in billions."""
    order = [F.col("total_damage_usd").desc(), F.col("city").asc()]
    return (_ranked_top(summary, order, k)
            .select("rank", "city", "country", "total_damage_usd",
                    (F.col("total_damage_usd") / F.lit(1e9)).alias("damage_billions")))


def city_damage_ranking(summary: DataFrame) -> DataFrame:
    """All cities by total damage, ties by city, with damage in billions to two decimals."""
    order = [F.col("total_damage_usd").desc(), F.col("city").asc()]
    return _ranked_all(summary, order).select("rank", "city", "country", "total_damage_usd",
                                              F.round(F.col("total_damage_usd") / 1e9, 2).alias("damage_billions"))


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """The headline figures as labelled display text; a missing figure has no text."""
    figures = {
        "Cities Tracked": F.col("n_cities").cast("string"),
        "Global Avg Temp": F.when(F.col("avg_temp_c").isNotNull(), F.format_string("%.1f°C", "avg_temp_c")),
        "Total Disaster Events": thousands_text(F.col("total_events")),
        "Total Damage (USD)": billions_text(F.col("total_damage_usd"), 1),
    }
    return kpis.select(F.inline(F.array(*[F.struct(F.lit(k).alias("label"), v.alias("value")) for k, v in figures.items()])))


def city_risk_cards(summary: DataFrame, heat_scores: DataFrame, year_scores: DataFrame) -> DataFrame:
    """Each city's damage and both model scores, as numbers and as the city view shows them.

    Badges follow the unrounded scores.  A city without a score has neither text nor badge for it.
    """
    cards = (summary.select("city", "total_damage_usd").join(heat_scores.select("city", "heat_risk_probability"), "city", "left")
             .join(year_scores.select("city", "high_risk_probability"), "city", "left"))

    def shown(name: str) -> list[Column]:
        score = F.col(f"{name}_probability")
        badge = F.when(elevated(score), "Elevated").when(score.isNotNull(), "Normal")
        return [score, percent_text(score * 100, 0).alias(f"{name}_text"), badge.alias(f"{name}_badge")]

    return cards.select("city", "total_damage_usd", billions_text(F.col("total_damage_usd"), 1).alias("damage_text"),
                        *shown("heat_risk"), *shown("high_risk"))


def model_risk_quadrants(heat_scores: DataFrame, year_scores: DataFrame, divider: float = 0.5) -> DataFrame:
    """Cities with both model scores, split where a score reaches ``divider``."""
    heat, damage = F.col("heat_risk_probability"), F.col("high_risk_probability")
    name = F.concat(F.when(heat >= divider, "High Heat").otherwise("Low Heat"), F.lit(" / "),
                    F.when(damage >= divider, "High Damage Prob").otherwise("Low Damage Prob"))
    return (heat_scores.select("city", heat).join(year_scores.select("city", damage), "city")
            .select("city", heat, damage, name.alias("quadrant")))


def humanitarian_log_points(features: DataFrame) -> DataFrame:
    """Per city-year, base-10 log points of deaths and people affected."""
    return features.select("city", "country", "year",
                           log10_plus_one(F.col("disaster_deaths")).alias("log_deaths"),
                           log10_plus_one(F.col("disaster_affected")).alias("log_affected"))


def exposure_scales(summary: DataFrame, lo: float = 10.0, hi: float = 30.0) -> DataFrame:
    """Map scales per city: temperature on 0–1 (clamped) and two damage radii."""
    summary = checkpointed(summary)
    largest = scalar_row(summary.agg(F.max("total_damage_usd").alias("m")))["m"]
    d = max(1.0, largest if largest is not None else 1.0)
    temp = (F.col("avg_temp_c") - F.lit(lo)) / F.lit(hi - lo)
    return summary.select(
        "city",
        F.least(F.greatest(temp, F.lit(0.0)), F.lit(1.0)).alias("temp_scale"),
        (F.sqrt(F.greatest(F.col("total_damage_usd"), F.lit(1.0))) * F.lit(2.2)).alias("radius_app"),
        (F.lit(3.0) + F.sqrt(F.col("total_damage_usd") / F.lit(d)) * F.lit(14.0)).alias("radius_web"))


def damage_share(summary: DataFrame) -> DataFrame:
    """Each city's share of total damage, every city floored at one dollar."""
    floored = F.greatest(F.col("total_damage_usd"), F.lit(1.0))
    summary = checkpointed(summary)
    total = scalar_row(summary.agg(F.sum(floored).alias("t")))["t"]
    return summary.select("city", "country", "total_damage_usd", floored.alias("floored_damage"),
                          (floored / F.lit(total)).alias("share"))


def global_kpis(features: DataFrame) -> DataFrame:
    """Headline figures; country figures count once per city of the country."""
    return features.agg(
        F.count_distinct("city").alias("n_cities"),
        F.avg("avg_temp_c").alias("avg_temp_c"),
        F.coalesce(F.sum("disaster_event_count"), F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce(F.sum("disaster_damage_usd"), F.lit(0.0)).alias("total_damage_usd"))


def global_kpis_country_dedup(features: DataFrame) -> DataFrame:
    """Headline figures with each country-year's disaster figures counted once."""
    features = checkpointed(features)
    base = features.agg(F.count_distinct("city").alias("n_cities"), F.avg("avg_temp_c").alias("avg_temp_c"))
    pairs = (features.groupBy("country", "year")
             .agg(F.max("disaster_event_count").alias("e"), F.max("disaster_damage_usd").alias("d")))
    totals = pairs.agg(F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("total_events"),
                       F.coalesce(F.sum("d"), F.lit(0.0)).alias("total_damage_usd"))
    t = scalar_row(totals)
    return base.select("n_cities", "avg_temp_c",
                       F.lit(t["total_events"]).cast("bigint").alias("total_events"),
                       F.lit(t["total_damage_usd"]).cast("double").alias("total_damage_usd"))


def damage_hierarchy(features: DataFrame) -> DataFrame:
    """Damage of cities with any, with country subtotals and a grand total (a rollup)."""
    per_city = (features.groupBy("country", "city")
                .agg(exact_sum(F.col("disaster_damage_usd")).alias("damage_usd"))
                .where(F.col("damage_usd") > 0))
    rolled = (per_city.rollup("country", "city")
              .agg(F.sum("damage_usd").alias("damage_usd"), F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "city", "damage_usd")


def label_high_risk_years(features: DataFrame, q: float = 0.75) -> DataFrame:
    """Damage as % of GDP, its natural log1p, and label 1 at or above the global ``q`` quantile."""
    ratio = safe_ratio(F.col("disaster_damage_usd"), F.col("gdp_current_usd")) * F.lit(100.0)
    rows = checkpointed(features.select("city", "year", ratio.alias("damage_pct_gdp")))
    thr = F.lit(column_quantiles(rows, {"threshold": ("damage_pct_gdp", q)})["threshold"]).cast("double")
    return rows.select(
        "city", "year", "damage_pct_gdp", log_target(F.col("damage_pct_gdp")).alias("log_damage_pct"),
        thr.alias("threshold"),
        F.when(F.col("damage_pct_gdp") >= thr, 1).otherwise(0).cast("int").alias("is_high_risk_year"))


def correlation_matrix(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered column pair over pairwise-complete rows."""
    return correlations(features, cols or CORRELATION_COLUMNS)


def browser_correlation_matrix(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r with nulls read as 0 and constant columns giving 0."""
    cols = cols or BROWSER_CORRELATION_COLUMNS
    filled = features.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    return correlations(filled, cols).fillna(0.0, ["r"])


def temperature_spread_by_year(features: DataFrame) -> DataFrame:
    """Per year, minimum, interpolated quartiles and maximum of city mean temperatures."""
    qs = exact_quantiles(features, "avg_temp_c",
                         {"min_value": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max_value": 1.0}, by=["year"])
    return (qs.select("year", F.col("n").cast("bigint").alias("n"), "min_value", "q1", "median", "q3", "max_value"))


def spread_by_city(current: DataFrame, value: str = "temperature_2m_mean") -> DataFrame:
    """Per city, minimum, interpolated quartiles and maximum of a daily value.

    A city's days are bounded by the calendar, so an exact ``percentile``
    per city group is safe.
    """
    v = F.col(value)
    qs = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (current.where(v.isNotNull()).groupBy("city")
            .agg(F.count(v).alias("n"), F.min(v).alias("min_value"), qs.alias("_q"), F.max(v).alias("max_value"))
            .select("city", "n", "min_value", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max_value"))


def approx_spread_by_city(current: DataFrame, value: str = "temperature_2m_mean", accuracy: int = 10_000) -> DataFrame:
    """Per city, exact extremes and sketch quartiles of a daily value."""
    v = F.col(value)
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (current.where(v.isNotNull()).groupBy("city")
            .agg(F.count(v).alias("n"), F.min(v).alias("min_value"), qs.alias("_q"), F.max(v).alias("max_value"))
            .select("city", "n", "min_value", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max_value"))


def daily_spread_top_damage_cities(summary: DataFrame, weather: DataFrame, k: int = 10) -> DataFrame:
    """Daily mean temperature spread of the ``k`` most damaged cities; a city without readings has n 0.

    ``weather`` holds stored rows: other cities go before current readings are picked, which shuffles.
    """
    top = F.broadcast(checkpointed(top_damage_cities(summary, k).select("city")))  # at most k rows
    spread = spread_by_city(current_readings(weather.join(top, "city", "left_semi")))
    return (top.join(spread, "city", "left")
            .select("city", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "min_value", "q1", "median", "q3", "max_value"))


def damage_target_profile(features: DataFrame) -> DataFrame:
    """Zero and positive damage rows, maximum and interpolated median damage."""
    d = F.col("disaster_damage_usd")
    features = checkpointed(features.select("disaster_damage_usd"))
    counts = scalar_row(features.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(d == 0).alias("n_zero"),
                                     F.count_if(d > 0).alias("n_positive"), F.max(d).alias("max_damage_usd")))
    median = column_quantiles(features, {"median": ("disaster_damage_usd", 0.5)})["median"]
    row = (counts["n_rows"], counts["n_zero"], counts["n_positive"], counts["max_damage_usd"], median)
    return features.sparkSession.createDataFrame(
        [row], "n_rows bigint, n_zero bigint, n_positive bigint, max_damage_usd double, median_damage_usd double")


def latest_year_features(features: DataFrame) -> DataFrame:
    """Each city's row with the greatest year (a per-city group-limited window)."""
    w = Window.partitionBy("city").orderBy(F.col("year").desc())
    return features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
