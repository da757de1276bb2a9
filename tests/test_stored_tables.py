"""Jobs over stored tables against SQL and plain Python."""

from __future__ import annotations

import zlib

import pytest
from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F
from kelpie.plans import listings, monthly

QUERIES = [
    (listings.listing_history, listings.LISTING_HISTORY_SQL),
    (monthly.distribution_drift, monthly.DISTRIBUTION_DRIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("query", "sql"), QUERIES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, query, sql, scale):
    assert_same_rows(query(spark, data_dir(scale)), sql, data_dir(scale))
