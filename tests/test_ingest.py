"""Landing jobs against DuckDB statements, plus round trips of the stored-table jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stormledger.plans import ingest as pi
from stormledger.sources import disasters, indicators
from stormledger.sources import weather as wx
from stormledger.session import warehouse_root
from stormledger.sources.tables import latest_version, new_version, read_current, replace_table

from conftest import check_against_sql

CASES = [
    ("rejected", pi.rejected_weather_payloads, pi.REJECTED_WEATHER_PAYLOADS_SQL),
    ("land", pi.land_weather_payloads, pi.LAND_WEATHER_PAYLOADS_SQL),
    ("upsert", pi.upsert_weather_refetch, pi.UPSERT_WEATHER_REFETCH_SQL),
    ("pending", pi.pending_weather_cities, pi.PENDING_WEATHER_CITIES_SQL),
    ("consolidate", pi.consolidate_weather, pi.CONSOLIDATE_WEATHER_SQL),
    ("conflicts", pi.conflicting_weather_days, pi.CONFLICTING_WEATHER_DAYS_SQL),
    ("locations", pi.city_locations, pi.CITY_LOCATIONS_SQL),
    ("slugs", pi.city_storage_keys, pi.CITY_STORAGE_KEYS_SQL),
    ("row_counts", pi.weather_row_count_consistency, pi.WEATHER_ROW_COUNT_CONSISTENCY_SQL),
    ("unmapped", pi.unmapped_countries, pi.UNMAPPED_COUNTRIES_SQL),
    ("records", pi.indicator_records, pi.INDICATOR_RECORDS_SQL),
    ("indicators", pi.land_indicators, pi.LAND_INDICATORS_SQL),
    ("incomplete", pi.incomplete_indicators, pi.INCOMPLETE_INDICATORS_SQL),
    ("missing_ind", pi.countries_missing_indicators, pi.COUNTRIES_MISSING_INDICATORS_SQL),
    ("disasters", pi.load_disasters, pi.LOAD_DISASTERS_SQL),
    ("missing_dis", pi.countries_missing_disasters, pi.COUNTRIES_MISSING_DISASTERS_SQL),
    ("distinct", pi.disaster_distinct_values, pi.DISASTER_DISTINCT_VALUES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    check_against_sql(spark, request.getfixturevalue(which), job, sql)


def test_indicator_bodies(spark):
    # Indicator responses made up for the test.
    rows = [("XAA", "NY.GDP.MKTP.CD", 1, 200, '[{}, [{"date": "2020", "value": 2.5}, {"date": "2021", "value": null}]]'),
            ("XBB", "NY.GDP.MKTP.CD", 1, 200, "[{}, null]"),
            ("XCC", "NY.GDP.MKTP.CD", 1, 200, "[{}]"),
            ("XDD", "NY.GDP.MKTP.CD", 1, 502, None)]
    df = spark.createDataFrame(rows, "iso3 string, indicator string, t int, http_status int, body string") \
        .withColumn("fetched_at", F.timestamp_seconds("t"))
    got = indicators.indicator_records(df).collect()
    assert [(r["iso3"], r["year"], r["value"]) for r in got] == [("XAA", 2020, 2.5)]


def test_tag_rows_and_decimal_years(spark):
    cols = ", ".join(f"{c} string" for c in wx.schemas.DISASTER_SHEET_COLUMNS)
    # Sheet rows made up for the test, with a machine-tag row and blank years.
    base = ["X", "XAA", "Natural", "Hydrological", "Flood", "Flood", "1", "", "2", "", "5.5", ""]
    rows = [["#date+occurred"] + base, ["2016"] + base, ["2016.0"] + base, [""] + base, [None] + base]
    codes = spark.createDataFrame([("X", "XAA")], "country string, iso3 string")
    got = disasters.load_disasters(spark.createDataFrame(rows, cols), codes).collect()
    assert [r["year"] for r in got] == [2016, 2016]
    assert got[0]["total_affected"] is None and got[0]["total_damage_usd_adjusted"] == 5.5


def _payload_row(city, t, status, body):
    return (city, 0.0, 0.0, "2020-01-01", "2020-01-02", t, status, body)


def test_payload_reasons(spark):
    # Archive responses made up for the test, one per rejection reason.
    good = '{"daily": {"time": ["2020-01-01", "2020-01-02"], "temperature_2m_max": [1.0, null], ' \
           '"temperature_2m_min": [0.0, 0.0], "temperature_2m_mean": [0.5, 0.5], ' \
           '"precipitation_sum": [0.0, 0.0], "windspeed_10m_max": [3.0, 3.0]}}'
    ragged = good.replace('"windspeed_10m_max": [3.0, 3.0]', '"windspeed_10m_max": [3.0]')
    rows = [_payload_row("a", 1, 429, '{"error": true}'), _payload_row("b", 2, 200, None),
            _payload_row("c", 3, 200, good[:40]), _payload_row("d", 4, 200, '{"latitude": 1}'),
            _payload_row("e", 5, 200, ragged), _payload_row("f", 6, 200, good), _payload_row("f", 6, 200, good)]
    df = (spark.createDataFrame(rows, "city string, lat double, lon double, s string, e string, t int, "
                                      "http_status int, body string")
          .withColumn("start_date", F.to_date("s")).withColumn("end_date", F.to_date("e"))
          .withColumn("fetched_at", F.timestamp_seconds("t")).drop("s", "e", "t"))
    got = {r["city"]: r["reason"] for r in wx.rejected_weather_payloads(df).collect()}
    assert got == {"a": "http_status", "b": "no_body", "c": "bad_json", "d": "no_daily", "e": "ragged"}
    cities = spark.createDataFrame([("f", "Y", 1.0, 2.0)], "city string, country string, lat double, lon double")
    stored = spark.createDataFrame([], wx.schemas.WEATHER_DAILY)
    landed = wx.land_weather_payloads(df, cities, stored).orderBy("date").collect()
    assert [(r["date"].isoformat(), r["temperature_2m_max"], r["lat"]) for r in landed] == \
        [("2020-01-01", 1.0, 1.0), ("2020-01-02", None, 1.0)]


def test_landing_twice_appends_nothing(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    quarantine = store + "_quarantine"
    # Seed the store with the stored readings of the data folder.
    spark.read.parquet(os.path.join(small_dir, "weather_daily.parquet")).write.partitionBy("city").parquet(store)
    before = spark.read.parquet(store).count()
    first = pi.run_weather_landing(spark, os.path.join(small_dir, "weather_payloads.parquet"),
                                   os.path.join(small_dir, "cities.parquet"), store, quarantine).count()
    mid = spark.read.parquet(store).count()
    second = pi.run_weather_landing(spark, os.path.join(small_dir, "weather_payloads.parquet"),
                                    os.path.join(small_dir, "cities.parquet"), store, quarantine + "2").count()
    assert mid == before + first
    assert second == 0
    assert spark.read.parquet(store).count() == mid


def test_consolidate_fails_on_empty_store(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception):
        wx.consolidate_weather(spark, empty)


def test_upsert_is_idempotent(spark, odd_dir):
    merged = pi.upsert_weather_refetch(spark, odd_dir)
    again = wx.upsert_weather(merged, spark.read.parquet(os.path.join(odd_dir, "weather_payloads.parquet")),
                              spark.read.parquet(os.path.join(odd_dir, "cities.parquet")))
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0


def test_csv_export_reads_with_canonical_names(spark):
    # A two-row export made up for the test, with the tag row after the header.
    text = ('Year,Country,ISO,Disaster Group,Disaster Subroup,Disaster Type,Disaster Subtype,Total Events,'
            'Total Affected,Total Deaths,"Total Damage (USD, original)","Total Damage (USD, adjusted)",CPI\n'
            '#date+occurred,#country+name,#country+code,#cause+group,#cause+subgroup,#cause+type,#cause+subtype,'
            '#indicator+events,#affected+total,#affected+killed,#value+damage+original,#value+damage+adjusted,'
            '#indicator+cpi\n'
            '2019.0,"Land, North",XAA,Natural,Hydrological,Flood,Riverine flood,2,,3,1000.5,1200.25,80.1\n')
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "sheet.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    sheet = disasters.read_disaster_sheet(spark, folder)
    codes = spark.createDataFrame([("Land, North", "XAA")], "country string, iso3 string")
    got = disasters.load_disasters(sheet, codes).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["year"], r["country"], r["total_events"], r["total_affected"], r["total_damage_usd_adjusted"]) == \
        (2019, "Land, North", 2, None, 1200.25)


def test_display_formats(spark):
    from stormledger.functions import scalars
    row = spark.createDataFrame([(3429967253.2, 0.0422, 12345)], "d double, p double, n bigint").select(
        scalars.billions_text(F.col("d")).alias("b"), scalars.percent_text(F.col("p")).alias("p"),
        scalars.thousands_text(F.col("n")).alias("n")).first()
    assert (row["b"], row["p"], row["n"]) == ("$3.43B", "0.04%", "12,345")


def test_storing_jobs_write_new_versions(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(root, "consolidated")
    first = pi.run_consolidation(spark, os.path.join(small_dir, "weather_daily.parquet"), out)
    second = pi.run_consolidation(spark, os.path.join(small_dir, "weather_daily.parquet"), out)
    assert len([d for d in os.listdir(out) if d.startswith("version=")]) == 2
    assert read_current(spark, out).count() == first.count() == second.count()
    merged = pi.run_weather_upsert(spark, os.path.join(small_dir, "weather_daily.parquet"),
                                   os.path.join(small_dir, "weather_payloads.parquet"),
                                   os.path.join(small_dir, "cities.parquet"), os.path.join(root, "merged"),
                                   os.path.join(root, "quarantine"))
    expected = pi.upsert_weather_refetch(spark, small_dir)
    assert merged.exceptAll(expected.select(*merged.columns)).count() == 0
    assert read_current(spark, os.path.join(root, "merged")).count() == expected.count()
    ind = pi.land_indicators(spark, small_dir)
    dis = pi.load_disasters(spark, small_dir)
    assert read_current(spark, os.path.join(warehouse_root(spark), "indicators", "worldbank")).count() == ind.count() > 0
    assert read_current(spark, os.path.join(warehouse_root(spark), "disasters", "emdat_disasters")).count() == dis.count() > 0
    assert wx.consolidate_weather(spark, os.path.join(root, "merged")).count() == expected.count()  # the newest version alone


def test_landed_cities_are_whole_and_stay(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    rows = spark.createDataFrame([("A b", "2020-01-01", 1.0), ("É/c", "2020-01-01", 2.0), ("É/c", "2020-01-02", 3.0)],
                                 "city string, d string, t double")
    daily = rows.select("city", F.lit("X").alias("country"), F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"),
                        F.to_date("d").alias("date"), *[F.col("t").alias(m) for m in wx.schemas.WEATHER_MEASURES],
                        F.timestamp_seconds(F.lit(1)).alias("fetched_at"))
    wx.append_by_city(daily.where("city = 'A b'"), store)
    # What a run that stopped before moving its folders leaves behind is no part of the store.
    daily.where("date = '2020-01-01'").write.partitionBy("city").parquet(os.path.join(store, "_landing-stopped"))
    assert wx.consolidate_weather(spark, store).count() == 1
    wx.append_by_city(daily, store)
    wx.append_by_city(daily, store)
    assert latest_version(spark, wx._keys_path(spark, store))  # so the store is not searched for its cities
    assert sorted(r["city"] for r in wx.stored_cities(spark, store).collect()) == sorted(
        r["city"] for r in spark.read.parquet(store).select("city").distinct().collect())
    assert sorted(r["city"] for r in wx.consolidate_weather(spark, store).collect()) == ["A b", "É/c", "É/c"]


def test_unfinished_versions_are_not_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    replace_table(spark.range(3), path)
    os.makedirs(new_version(path))
    assert latest_version(spark, path) and read_current(spark, path).count() == 3
