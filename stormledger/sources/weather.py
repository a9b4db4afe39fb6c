"""Stored daily weather and landed archive responses.

The stored table holds one folder of daily rows per city, appended over
time.  A city-day can be stored more than once: exact repeats, and revised
readings landed later with a greater ``fetched_at``.  The *current* reading
of a city-day is the row with the greatest ``fetched_at``.

Archive responses carry the daily readings of one city as parallel JSON
arrays.  They are validated, exploded to one row per day in the JVM
(``from_json`` + ``arrays_zip`` + ``inline``) and merged with stored rows.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormledger import schemas
from stormledger.functions.scalars import city_slug
from stormledger.operators.joins import scalar_row
from stormledger.operators.lineage import checkpointed
from stormledger.session import warehouse_root
from stormledger.sources.tables import add_folders, contents_tag, is_stored, latest_version, read_current, replace_table

MEASURES = schemas.WEATHER_MEASURES
DAILY_ARRAYS = ["time", *MEASURES]
WEATHER_COLUMNS = [f.name for f in schemas.WEATHER_DAILY.fields]

# Reasons a landed response cannot be landed, in the order they are checked.
REJECT_REASONS = ["http_status", "no_body", "bad_json", "no_daily", "ragged"]


def latest_per_key(df: DataFrame, keys: list[str], order: str = "fetched_at") -> DataFrame:
    """Per key, the whole row with the greatest ``order`` value.

    A ``row_number`` window over the key, latest first, keeps the winning row
    intact, and the filter on the first row lets Spark limit each group map
    side before the shuffle.  Rows tied on the key and the ordering column
    are identical by contract, so the result does not depend on which tied
    row wins.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_readings(rows: DataFrame) -> DataFrame:
    """Per city and date, the whole row with the greatest ``fetched_at``.

    Rows are dealt by city before the ``row_number`` window over (city, date), so
    no input task has to put its rows in order first, and what follows by city
    (years, lags, baselines, forecasts) needs no further shuffle.  A city has at
    most one current row a calendar day.  Copies (equal in city, date and
    fetched_at) are identical, so which one wins does not matter; the winner's
    nulls stay null.
    """
    return latest_per_key(rows.select(*WEATHER_COLUMNS).repartition("city"), ["city", "date"])


def current_readings(weather: DataFrame) -> DataFrame:
    """The current reading of every stored city-day (see :func:`latest_readings`)."""
    return latest_readings(weather)


def consolidate_weather(spark, path: str) -> DataFrame:
    """Every stored daily row under ``path`` as one table with the declared schema.

    Of a table stored in versions only the newest is read.  Fails when
    nothing is stored: a missing folder raises on read and an empty one
    raises here, never giving an empty result.
    """
    df = spark.read.schema(schemas.WEATHER_DAILY).parquet(latest_version(spark, path) or path)
    if df.isEmpty():
        raise FileNotFoundError(f"no stored daily weather under {path}")
    return df.select(WEATHER_COLUMNS)  # a folder for each city puts city last


def _parsed(body: Column, kind: T.DataType) -> Column:
    """The text as one JSON value of ``kind`` in strict JSON, null when it is none or goes on after the value.

    The text is read as the first of two elements.  The other one holds the text's
    length, so it can only be found where it was put: right behind the value.
    """
    length = F.octet_length(body)
    pair = T.StructType([T.StructField("value", kind), T.StructField("length", T.IntegerType())])
    text = F.concat(F.lit('[{"value":'), body, F.lit('},{"length":'), length.cast("string"), F.lit("}]"))
    found = F.from_json(text, T.ArrayType(pair), {"allowSingleQuotes": "false"})
    return F.when((F.size(found) == 2) & (F.get(found, F.lit(1)).getField("length") == length), F.get(found, F.lit(0)).getField("value"))


def _reader(kind: T.DataType):
    return lambda x: x.try_cast(kind)


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Each landed response with ``reason``: null when valid, else the first failed check.

    ``_daily`` holds the daily arrays of valid responses.  Elements are read as text
    first, so one that is no number becomes null.  Only answers with status 200 are
    parsed, and once; those without daily values are then looked at again, to tell
    other JSON from broken text.  Responses that have been classified stay as they are.
    """
    if "reason" in payloads.columns:
        return payloads
    declared = schemas.WEATHER_BODY["daily"].dataType
    arrays = [f for f in declared.fields if isinstance(f.dataType, T.ArrayType)]
    texts = T.StructType([T.StructField("daily", T.StructType([T.StructField(f.name, T.ArrayType(T.StringType())) for f in arrays]))])
    body, text = F.col("body"), F.col("_text")
    read = payloads.withColumn("_text", _parsed(F.when(F.col("http_status") == 200, body), texts).getField("daily"))
    lacks = reduce(lambda a, b: a | b, [text.getField(a).isNull() for a in DAILY_ARRAYS], text.isNull())
    sizes = [F.size(text.getField(a)) for a in DAILY_ARRAYS]
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(body.isNull(), "no_body")
              .when(lacks, F.when(_parsed(body, T.StringType()).isNull() & ~body.rlike(r"^\s*null\s*$"), "bad_json").otherwise("no_daily"))
              .when(reduce(lambda a, b: a | b, [s != sizes[0] for s in sizes[1:]]), "ragged"))
    daily = F.struct(*[F.transform(text.getField(f.name), _reader(f.dataType.elementType)).alias(f.name) for f in arrays])
    return (read.withColumn("reason", reason).withColumn("_daily", F.when(F.col("reason").isNull(), daily)).drop("_text"))


def rejected_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Quarantine: distinct invalid responses with the first reason that applies.

    Copies share city and fetched_at, so the reason is found before
    deduplication and only the small quarantine rows are shuffled.
    """
    return (classify_payloads(payloads)
            .where(F.col("reason").isNotNull())
            .select("city", "fetched_at", "http_status", "reason")
            .dropDuplicates())


def valid_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that can be landed, with their parsed daily arrays in ``_daily``."""
    return classify_payloads(payloads).where(F.col("reason").isNull()).drop("reason")


def explode_payloads(valid: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per array position of each valid response.

    Country, lat and lon come from the city list (the request), never from
    the response's grid cell; responses of unlisted cities drop out.  The
    city list grows with the data, so the planner chooses the join from its
    size (adaptive execution broadcasts it only while it is small).
    """
    d = F.col("_daily")
    zipped = F.arrays_zip(*[d.getField(a).alias(a) for a in DAILY_ARRAYS])
    rows = (valid.select("city", "fetched_at", F.inline(zipped))
            .withColumn("date", F.try_to_date(F.col("time"), "yyyy-MM-dd"))
            .drop("time"))
    listed = cities.select("city", "country", "lat", "lon")
    return rows.join(listed, "city", "inner").select(*WEATHER_COLUMNS)


def latest_valid_payload_per_city(payloads: DataFrame) -> DataFrame:
    """Per city, its valid response with the latest ``fetched_at``."""
    v = valid_payloads(payloads)
    return latest_per_key(v.select("city", "fetched_at", "_daily"), ["city"])


def pending_cities(cities: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed cities whose name is not in ``stored`` (readings, or the table of stored cities)."""
    return cities.join(stored.select("city").distinct(), "city", "left_anti")


def land_weather_payloads(payloads: DataFrame, cities: DataFrame, stored: DataFrame) -> DataFrame:
    """Daily rows to append for listed cities that have no stored weather yet.

    Per such city its latest valid response is expanded; a city without a
    valid response gives nothing.  Running again after the rows are stored
    gives nothing, since those cities are no longer pending.
    """
    pending = pending_cities(cities.select("city", "country", "lat", "lon"), stored)
    latest = latest_valid_payload_per_city(payloads.join(pending.select("city"), "city", "left_semi"))
    return explode_payloads(latest, pending)


def pending_weather_cities(cities: DataFrame, stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Listed cities without stored weather, and whether a valid response is landed for them."""
    pending = pending_cities(cities.select("city", "country", "lat", "lon"), stored)
    ready = valid_payloads(payloads).select("city").distinct().withColumn("has_payload", F.lit(True))
    return (pending.join(ready, "city", "left")
            .select("city", "country", "lat", "lon",
                    F.coalesce(F.col("has_payload"), F.lit(False)).alias("has_payload")))


def upsert_weather(stored: DataFrame, payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """Merge valid responses into stored readings: per city-day the latest fetched values.

    A stored day absent from the responses keeps its row; a response day
    missing from storage is added.  The winning row's nulls stay null.
    Repeated responses expand to identical rows, which combine map side
    with the stored copies, so response bodies are never shuffled.
    Merging the result again with the same responses changes nothing.
    """
    fresh = explode_payloads(valid_payloads(payloads), cities)
    return latest_readings(stored.select(*WEATHER_COLUMNS).unionByName(fresh))


def with_listed_locations(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Readings with country and coordinates as the city list has them, so that a city has one of each.

    Cities that are no longer listed keep their own.
    """
    place = ["country", "lat", "lon"]
    listed = cities.select("city", F.struct(*place).alias("_listed"))
    return readings.join(listed, "city", "left").withColumns(
        {c: F.coalesce(F.col("_listed").getField(c), F.col(c)) for c in place}).select(readings.columns)


def conflicting_weather_days(weather: DataFrame) -> DataFrame:
    """City-days stored as at least two distinct rows, for review before merging.

    A null equals a null when rows are compared, as ``dropDuplicates`` does.
    """
    versions = (weather.groupBy(*WEATHER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("city", "date")
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
            .where(F.col("n_versions") >= 2))


def city_locations(weather: DataFrame) -> DataFrame:
    """Distinct city, country, lat and lon present in stored weather."""
    return weather.select("city", "country", "lat", "lon").distinct()


def city_storage_keys(cities: DataFrame) -> DataFrame:
    """Storage key per listed city, flagging keys that several cities share."""
    keyed = cities.select("city", city_slug(F.col("city")).alias("slug"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("slug")) > 1
    return keyed.withColumn("shared", shared)


def weather_row_counts(weather: DataFrame) -> DataFrame:
    """Stored rows per city beside the largest count of any city."""
    counts = checkpointed(weather.groupBy("city").agg(F.count(F.lit(1)).alias("n_rows")))
    top = scalar_row(counts.agg(F.max("n_rows").alias("max_rows")))["max_rows"]
    return (counts.withColumn("max_rows", F.lit(top).cast("bigint"))
            .withColumn("consistent", F.col("n_rows") == F.col("max_rows")))


def _keys_path(spark: SparkSession, store_path: str) -> str:
    return os.path.join(warehouse_root(spark), "weather", "stored_cities", contents_tag(spark, store_path))


def stored_cities(spark: SparkSession, store_path: str) -> DataFrame:
    """Names of the cities with stored weather, from a small table that belongs to the store's present contents.

    :func:`append_by_city` keeps it up to date.  Only a store that something else has
    written or changed is searched for its cities, once.
    """
    path = _keys_path(spark, store_path)
    if latest_version(spark, path) is None:
        return replace_table(spark.read.schema(schemas.WEATHER_DAILY).parquet(store_path).select("city").distinct(), path)
    return read_current(spark, path)


def append_by_city(rows: DataFrame, store_path: str) -> None:
    """Append daily rows to the store, one folder per city.

    Cities that are stored already are skipped.  The rows are written to a
    folder that readers ignore, and each city's folder then moves into the
    store in one step, so a stop leaves every city either whole or still to
    be landed.  The table of stored cities grows by the appended ones.
    """
    spark, new = rows.sparkSession, rows.select("city").distinct()
    known = new.limit(0)
    if is_stored(spark, store_path):
        known = stored_cities(spark, store_path)
        rows = rows.join(known, "city", "left_anti")
    staging = os.path.join(store_path, f"_landing-{uuid.uuid4().hex}")
    rows.write.partitionBy("city").parquet(staging)
    add_folders(spark, staging, store_path)
    replace_table(known.union(new).distinct(), _keys_path(spark, store_path))
