"""Odd responses, constant columns and storage that later sessions find."""

from __future__ import annotations

import json
import subprocess
import sys

import numpy as np
import pandas as pd
from stormledger.operators.risk import browser_correlation_matrix
from stormledger.schemas import WEATHER_MEASURES
from stormledger.session import WAREHOUSE_CONF
from stormledger.sources.weather import classify_payloads


def test_response_text_must_be_one_json_value(spark):
    daily = {"time": ["2020-01-01"]} | {m: [1.5] for m in WEATHER_MEASURES}
    good = json.dumps({"latitude": 1.0, "longitude": 2.0, "daily": daily})
    quoted = json.dumps({"daily": daily | {WEATHER_MEASURES[0]: ["1.5"]}})
    bodies = {  # deliberately odd bodies, made up for the test
        "good": (good, None), "trailing": (good + " x", "bad_json"), "two": (good + "," + good, "bad_json"),
        "closed": (good + "] x", "bad_json"), "empty": ("", "bad_json"), "cut": (good[:-3], "bad_json"),
        "twice": (good[:-1] + ', "latitude": 3.0}', None), "quoted": (quoted, None), "other": ("[1, 2]", "no_daily"),
        "ragged": (json.dumps({"daily": daily | {"time": []}}), "ragged"), "none": (None, "no_body"),
        "single quotes": ("{'a':1}", "bad_json"), "one single quote": (good[:-1] + ", 'a': 1}", "bad_json"), "word": ("null", "no_daily"),
        "number": (" 5 ", "no_daily"), "closes itself": ("1},{", "bad_json"), "no daily": ('{"daily": null}', "no_daily"),
    }
    rows = [(k, 200, b) for k, (b, _) in bodies.items()]
    found = {r["city"]: r for r in classify_payloads(spark.createDataFrame(rows, "city string, http_status int, body string")).collect()}
    assert {k: r["reason"] for k, r in found.items()} == {k: want for k, (_, want) in bodies.items()}
    assert found["quoted"]["_daily"][WEATHER_MEASURES[0]] == [1.5]


def test_two_sessions_find_the_same_warehouse(tmp_path):
    script = ("import sys; from pyspark.sql import SparkSession; from stormledger.session import warehouse_root; "
              "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
              ".config('spark.checkpoint.dir', sys.argv[1]).getOrCreate(); print('AT', warehouse_root(s))")
    found = [subprocess.run([sys.executable, "-c", script, str(tmp_path)], capture_output=True, text=True, check=True,
                            timeout=120).stdout.split("AT ")[1] for _ in range(2)]
    assert found[0] == found[1] and WAREHOUSE_CONF
