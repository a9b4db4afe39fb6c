"""Streaming jobs over arriving daily readings and archive responses.

Each job reads its tables as file streams, with positions stored below the
warehouse folder, so a restart resumes from the last committed offsets.
Every micro-batch writes to a result folder named by batch id.  A batch
replayed after a failure writes the same rows again in a new attempt
folder; readers take one row per key, so a replay never duplicates or loses
rows and nothing is deleted.  Yearly weather and heat labels keep one city a key in
the state store, since each key costs far more than the readings in it; landed
readings are merged when they are read.
"""

from __future__ import annotations

import hashlib
import os
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from stormledger import schemas
from stormledger.functions.calendar import day_of_year
from stormledger.operators import climatology as clim
from stormledger.operators.features import city_year_weather
from stormledger.session import warehouse_root
from stormledger.sources.tables import folder_names, is_stored
from stormledger.sources import weather as wx
from stormledger.streaming import kernels

YEARLY_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("avg_temp_c", T.DoubleType()), T.StructField("max_temp_c", T.DoubleType()),
    T.StructField("min_temp_c", T.DoubleType()), T.StructField("total_precip_mm", T.DoubleType()),
    T.StructField("max_daily_precip_mm", T.DoubleType()), T.StructField("days_over_35c", T.LongType()),
    T.StructField("heavy_rain_days", T.LongType()), T.StructField("avg_max_windspeed", T.DoubleType()),
])
STATE_SCHEMA = T.StructType([T.StructField("readings", T.BinaryType())])
PLACE = ["city", "country", "lat", "lon"]
YEAR_READING_SCHEMA = T.StructType([
    *YEARLY_SCHEMA.fields[:len(PLACE)], T.StructField("day", T.IntegerType()), *[T.StructField(m, T.DoubleType()) for m in wx.MEASURES],
])
ALERT_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("day_of_year", T.IntegerType()), T.StructField("temperature_2m_max", T.DoubleType()),
    T.StructField("n_other", T.LongType()), T.StructField("climo_mean", T.DoubleType()),
    T.StructField("climo_std", T.DoubleType()), T.StructField("zscore", T.DoubleType()),
    T.StructField("is_extreme_heat_day", T.IntegerType()),
])
HEAT_READING_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("day", T.IntegerType()), T.StructField("temperature_2m_max", T.DoubleType()),
])


def stream_folder(spark: SparkSession, name: str, *sources: str) -> str:
    """Checkpoint and result folder of a streaming job over given sources."""
    tag = hashlib.sha1("|".join(os.path.abspath(s) for s in sources).encode()).hexdigest()[:12]
    return os.path.join(warehouse_root(spark), "streams", f"{name}-{tag}")


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one table: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _attempt_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}", f"attempt=a{uuid.uuid4().hex[:12]}")


def _batch_writer(results: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_attempt_folder(results, batch_id))
    return write


def _run(query_df: DataFrame, folder: str, output_mode: str, on_batch=None) -> None:
    q = (query_df.writeStream.outputMode(output_mode)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .foreachBatch(on_batch or _batch_writer(os.path.join(folder, "results")))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stored_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Everything that batches have written, with the ``batch_id`` of each row."""
    path = os.path.join(folder, "results")
    if not is_stored(spark, path):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    return spark.read.parquet(path)


def written_once(spark: SparkSession, folder: str) -> bool:
    """Whether a single attempt of a single batch has written all results, so that none replaces another."""
    path = os.path.join(folder, "results")
    batches = folder_names(spark, path)
    return len(batches) == 1 and len(folder_names(spark, os.path.join(path, batches[0]))) == 1


def latest_results(spark: SparkSession, folder: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Per key, the row written by the latest batch."""
    stored = stored_batches(spark, folder, schema)
    if not written_once(spark, folder):
        stored = wx.latest_per_key(stored, keys, "batch_id")
    return stored.select(*schema.names)


def _as_numbers(readings: DataFrame) -> DataFrame:
    """Readings with their date and time of landing as numbers, which Python takes over in whole columns."""
    return readings.withColumns({"day": F.unix_date("date"), "fetched": F.unix_micros("fetched_at")}).drop("date", "fetched_at")


def _with_dates(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date", F.date_from_unix_date("day")).drop("day")


def _year_update(key, batches, state):
    """Merge new readings into the state and give back all current readings of the years they touch."""
    rows, new = kernels.merged_readings(state.get[0] if state.exists else None, batches, wx.MEASURES)
    state.update((rows.tobytes(),))
    rows = rows[np.isin(kernels.year(rows["day"]), kernels.year(new))]
    yield pd.DataFrame({**{c: rows[c] for c in ["day", *wx.MEASURES]}, **dict(zip(PLACE, key, strict=True))})[YEAR_READING_SCHEMA.names]


def stream_city_year_weather(spark: SparkSession, weather_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep yearly city weather current as readings, backfills and revisions arrive.

    Runs the stream over everything available and returns the current
    yearly rows.  State per city holds its current readings; the years that a
    batch touches are summed up with the expressions of the batch job.
    """
    folder = stream_folder(spark, "yearly_weather", weather_path)
    readings = read_stream(spark, weather_path, schemas.WEATHER_DAILY, files_per_batch)
    touched = _as_numbers(readings).groupBy(*PLACE).applyInPandasWithState(
        _year_update, YEAR_READING_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    write = _batch_writer(os.path.join(folder, "results"))
    _run(touched, folder, "update", lambda batch, batch_id: write(city_year_weather(_with_dates(batch)), batch_id))
    return latest_results(spark, folder, ["city", "year"], YEARLY_SCHEMA)


def _season_update(key, batches, state):
    """Merge new readings into the state and give back all years' readings of the days of year they touch."""
    rows, new = kernels.merged_readings(state.get[0] if state.exists else None, batches, ["temperature_2m_max"])
    state.update((rows.tobytes(),))
    rows = rows[np.isin(kernels.day_of_year(rows["day"]), kernels.day_of_year(new))]
    yield pd.DataFrame({"city": key[0], "day": rows["day"], "temperature_2m_max": rows["temperature_2m_max"]})


def _label_writer(results: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        readings = _with_dates(batch).repartition("city").persist()  # state is updated once
        # A day of year without labels keeps a row without a date, which replaces what earlier batches said of it.
        alone = (readings.groupBy("city", day_of_year(F.col("date")).alias("day_of_year"))
                 .agg(F.count("temperature_2m_max").alias("n")).where("n < 2").drop("n"))
        labels = clim.extreme_heat_days(readings).unionByName(alone, allowMissingColumns=True)
        labels.write.parquet(_attempt_folder(results, batch_id))
        readings.unpersist()
    return write


def stream_extreme_heat_alerts(spark: SparkSession, weather_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Label arriving readings against the same day of year in the city's other years.

    State per city holds the current maxima of all years.  A
    batch reads its own rows only; the state adds the other years' readings of the
    same days, and these are labelled with the expressions of the batch job, so
    earlier days change as later years or revisions arrive.
    """
    folder = stream_folder(spark, "heat_labels", weather_path)
    readings = read_stream(spark, weather_path, schemas.WEATHER_DAILY, files_per_batch)
    touched = _as_numbers(readings.select("city", "date", "fetched_at", "temperature_2m_max")).groupBy("city").applyInPandasWithState(
        _season_update, HEAT_READING_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    _run(touched, folder, "update", _label_writer(os.path.join(folder, "results")))
    labels = stored_batches(spark, folder, ALERT_SCHEMA)
    if not written_once(spark, folder):
        age = F.rank().over(Window.partitionBy("city", "day_of_year").orderBy(F.desc("batch_id")))
        labels = labels.repartition("city").withColumn("_age", age).where("_age = 1").dropDuplicates(["city", "date", "day_of_year"])
    return labels.where("date is not null").select(*ALERT_SCHEMA.names)


def stream_weather_landing(spark: SparkSession, weather_path: str, payloads_path: str, cities: DataFrame,
                           files_per_batch: int | None = None) -> DataFrame:
    """Land stored readings and archive responses as they arrive; latest fetched values per city-day.

    Invalid responses go to a quarantine folder with their reason.  Rows are
    stored as they arrive, without state or shuffle, and the row with the
    greatest ``fetched_at`` is picked when the table is read.
    """
    folder = stream_folder(spark, "weather_landing", weather_path, payloads_path)
    stored = read_stream(spark, weather_path, schemas.WEATHER_DAILY, files_per_batch)
    payloads = read_stream(spark, payloads_path, schemas.WEATHER_PAYLOADS, files_per_batch)
    checked = wx.classify_payloads(payloads)
    quarantine = (checked.where(F.col("reason").isNotNull())
                  .select("city", "fetched_at", "http_status", "reason"))
    q = (quarantine.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", os.path.join(folder, "quarantine_checkpoint"))
         .trigger(availableNow=True).start(os.path.join(folder, "quarantine")))
    fresh = wx.explode_payloads(checked.where(F.col("reason").isNull()).drop("reason"), cities)
    both = stored.select(*wx.WEATHER_COLUMNS).unionByName(fresh)
    _run(both, folder, "append")
    q.awaitTermination()
    return wx.latest_readings(stored_batches(spark, folder, schemas.WEATHER_DAILY))
