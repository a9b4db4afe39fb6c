"""Feature-table jobs and risk reports against DuckDB statements of the same result."""

import pytest


def _feature_rows(spark, rows):
    from stormledger import schemas
    cols = schemas.CITY_YEAR_FEATURE_COLUMNS
    types = {"city": "string", "country": "string", "year": "int", "days_over_35c": "bigint",
             "heavy_rain_days": "bigint", "disaster_event_count": "bigint", "disaster_deaths": "bigint",
             "disaster_affected": "bigint"}
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in cols)
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema)


def test_country_figures_count_once_per_city_unless_deduplicated(spark):
    from stormledger.operators import risk
    base = {"country": "X", "year": 2020, "disaster_event_count": 1, "disaster_damage_usd": 100.0,
            "avg_temp_c": 20.0, "disaster_deaths": 0, "disaster_affected": 0, "days_over_35c": 0,
            "heavy_rain_days": 0}
    df = _feature_rows(spark, [dict(base, city="a"), dict(base, city="b")])
    assert risk.global_kpis(df).first()["total_damage_usd"] == 200.0
    assert risk.global_kpis_country_dedup(df).first()["total_damage_usd"] == 100.0


def test_disaster_without_indicator_row_counts_zero(spark):
    from stormledger.operators.features import city_year_features
    weather = spark.createDataFrame([("a", "X", 0.0, 0.0, 2020, 20.0, 30.0, 10.0, 100.0, 20.0, 0, 0, 5.0)],
                                    "city string, country string, lat double, lon double, year int, "
                                    "avg_temp_c double, max_temp_c double, min_temp_c double, "
                                    "total_precip_mm double, max_daily_precip_mm double, days_over_35c bigint, "
                                    "heavy_rain_days bigint, avg_max_windspeed double")
    indicators = spark.createDataFrame([("X", "XAA", 2019, 1e9, 1e6)],
                                       "country string, iso3 string, year int, gdp_current_usd double, "
                                       "population double")
    disasters = spark.createDataFrame([("XAA", 2020, 3, 1, 10, 5e6)],
                                      "iso3 string, year int, disaster_event_count bigint, disaster_deaths bigint, "
                                      "disaster_affected bigint, disaster_damage_usd double")
    row = city_year_features(weather, indicators, disasters).first()
    assert row["gdp_current_usd"] is None and row["disaster_damage_usd"] == 0.0 and row["disaster_event_count"] == 0


def test_hot_and_heavy_rain_thresholds_are_inclusive(spark):
    import datetime

    from stormledger.operators.features import city_year_weather
    rows = [("a", "X", 0.0, 0.0, datetime.date(2020, 1, d), t, 0.0, 0.0, r, 0.0)
            for d, t, r in [(1, 34.9, 49.9), (2, 35.0, 50.0), (3, None, None)]]
    df = spark.createDataFrame(rows, "city string, country string, lat double, lon double, date date, "
                                     "temperature_2m_max double, temperature_2m_min double, "
                                     "temperature_2m_mean double, precipitation_sum double, windspeed_10m_max double")
    row = city_year_weather(df).first()
    assert (row["days_over_35c"], row["heavy_rain_days"]) == (1, 1)


def _ratio_rows(spark, ratios):
    base = {"country": "X", "disaster_event_count": 0, "disaster_deaths": 0, "disaster_affected": 0,
            "days_over_35c": 0, "heavy_rain_days": 0}
    return _feature_rows(spark, [dict(base, city=f"c{i}", year=2020, gdp_current_usd=None if r is None else 100.0,
                                      disaster_damage_usd=0.0 if r is None else float(r))
                                 for i, r in enumerate(ratios)])


def test_high_risk_labels_small_cases(spark):
    from stormledger.operators import risk
    got = risk.label_high_risk_years(_ratio_rows(spark, [0, 0, 0, 0, 5])).orderBy("city").collect()
    assert got[0]["threshold"] == 0.0 and [r["is_high_risk_year"] for r in got] == [1, 1, 1, 1, 1]
    got = risk.label_high_risk_years(_ratio_rows(spark, [1, 2, 3, 4, None])).orderBy("city").collect()
    assert got[0]["threshold"] == pytest.approx(3.25) and [r["is_high_risk_year"] for r in got] == [0, 0, 0, 1, 0]
