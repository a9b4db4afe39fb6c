"""Tables stored by partition and in buckets."""

import os
import tempfile

from pyspark.sql import functions as F
from stormledger.operators.features import city_year_weather
from stormledger.sources import tables


def _path(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_partitions_are_replaced_one_by_one(spark):
    path, rows = _path("t"), spark.createDataFrame([(1, "a", 2020), (2, None, 2021), (3, "c", None)], "x int, s string, year int")
    assert sorted(tables.replace_partitions(rows, path, "year", whole=True).collect(), key=str) == sorted(rows.collect(), key=str)
    newer = spark.createDataFrame([(9, "n", 2021), (8, "m", 2022)], "x int, s string, year int")
    tables.replace_partitions(newer, path, "year")
    found = tables.replace_partitions(newer.where("year = 2022").withColumn("x", F.lit(7)), path, "year")
    assert {tuple(r) for r in found.collect()} == {(1, "a", 2020), (9, "n", 2021), (7, "m", 2022), (3, "c", None)}
    assert {r["x"] for r in tables.replace_partitions(newer, path, "year", whole=True).collect()} == {9, 8}
    assert tables.replace_partitions(newer.limit(0), path, "year", whole=True).count() == 0
