"""Streaming jobs end in the same rows as their batch counterparts, whatever the arrival order."""

import os
import tempfile

from pyspark.sql import functions as F
from stormledger.operators.features import city_year_weather
from stormledger.sources import weather as wx
from stormledger.streaming import weather as st

from conftest import assert_same_rows


def _split_store(spark, odd_dir):
    """The stored readings split into three files, the latest landings arriving first."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "weather")
    weather = spark.read.parquet(os.path.join(odd_dir, "weather_daily.parquet"))
    cut = weather.select(F.percentile_approx("fetched_at", [0.33, 0.66]).alias("q")).first()["q"]
    parts = [weather.where(F.col("fetched_at") > cut[1]),
             weather.where((F.col("fetched_at") > cut[0]) & (F.col("fetched_at") <= cut[1])),
             weather.where(F.col("fetched_at") <= cut[0])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(root, f"part{i}"))
        for f in os.listdir(os.path.join(root, f"part{i}")):
            if f.endswith(".parquet"):
                os.makedirs(src, exist_ok=True)
                os.link(os.path.join(root, f"part{i}", f), os.path.join(src, f"{i}-{f}"))
    return src, weather


def test_city_year_weather_stream_matches_batch(spark, odd_dir):
    src, weather = _split_store(spark, odd_dir)
    got = st.stream_city_year_weather(spark, src, files_per_batch=1)
    again = st.stream_city_year_weather(spark, src, files_per_batch=1)
    expected = city_year_weather(wx.current_readings(weather))
    cols = expected.columns
    assert_same_rows(got.select(*cols).toPandas(), expected.toPandas())
    assert_same_rows(again.select(*cols).toPandas(), expected.toPandas())


def test_landing_stream_matches_upsert(spark, odd_dir):
    src, weather = _split_store(spark, odd_dir)
    payloads = os.path.join(odd_dir, "weather_payloads.parquet")
    cities = spark.read.parquet(os.path.join(odd_dir, "cities.parquet"))
    got = st.stream_weather_landing(spark, src, payloads, cities, files_per_batch=1)
    expected = wx.upsert_weather(weather, spark.read.parquet(payloads), cities)
    assert_same_rows(got.toPandas(), expected.select(*got.columns).toPandas())


def test_streams_keep_one_state_for_each_city(spark, odd_dir):
    src, weather = _split_store(spark, odd_dir)
    cities = weather.select("city").distinct().count()
    for job, name in ((st.stream_city_year_weather, "yearly_weather"), (st.stream_extreme_heat_alerts, "heat_labels")):
        job(spark, src)
        held = spark.read.format("statestore").load(os.path.join(st.stream_folder(spark, name, src), "checkpoint"))
        assert held.count() == cities
