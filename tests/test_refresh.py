"""Refreshing the stored feature table after new responses."""

import os
import tempfile

import pytest
from stormledger.plans.refresh import REFRESH_CHANGED_FEATURES_SQL, refresh_changed_features

from conftest import  check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refreshed_rows_match_sql(spark, request, which):
    check_against_sql(spark, request.getfixturevalue(which), refresh_changed_features, REFRESH_CHANGED_FEATURES_SQL)
