"""Heat baselines, labels and training rows against brute-force DuckDB statements."""

import random
from fractions import Fraction
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from stormledger.plans import climatology as pc

from conftest import check_against_sql

CASES = [
    ("loo", pc.loo_climatology, pc.LOO_CLIMATOLOGY_SQL),
    ("extreme", pc.extreme_heat_days, pc.EXTREME_HEAT_DAYS_SQL),
    ("rate", pc.extreme_heat_rate_by_city, pc.EXTREME_HEAT_RATE_BY_CITY_SQL),
    ("frame", pc.heat_training_frame, pc.HEAT_TRAINING_FRAME_SQL),
    ("next_day", pc.next_day_features, pc.NEXT_DAY_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    check_against_sql(spark, request.getfixturevalue(which), job, sql)


def _days(spark, values, year0=2000):
    rows = [("c", "x", 0.0, 0.0, f"{year0 + i}-01-15", v, 0.0, 0.0, 0.0, 0.0) for i, v in enumerate(values)]
    return (spark.createDataFrame(rows, "city string, country string, lat double, lon double, d string, "
                                        "temperature_2m_max double, temperature_2m_min double, "
                                        "temperature_2m_mean double, precipitation_sum double, "
                                        "windspeed_10m_max double")
            .withColumn("date", F.to_date("d")).drop("d"))


def exact_label(values: list[Fraction], i: int) -> int:
    others = values[:i] + values[i + 1:]
    mean = sum(others) / len(others)
    return int(values[i] > mean and (values[i] - mean) ** 2 >= 4 * sum((v - mean) ** 2 for v in others) / len(others))
