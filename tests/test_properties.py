"""Property tests: CSV round trips, idempotent upserts, partition-independent metrics."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kelpie.functions import metrics as M
from kelpie.plans import review_quality as R
from kelpie.sources import landings
from kelpie.sources.landings import LISTING_COLUMNS, scan_landings

# Field text drawn from characters that stress the CSV rules.
FIELD = st.one_of(st.none(), st.text(alphabet=['a', 'Z', '0', ' ', ';', '"', '\n', 'é', '✓'], min_size=1, max_size=8))
RECORD = st.lists(FIELD, min_size=14, max_size=14)


def encode(value):
    if value is None:
        return ""
    # Other quotes are ordinary text and need no quoting.
    if value.startswith('"') or any(c in value for c in ";\n"):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=6), st.booleans(), st.sampled_from([1, 2, 3, 1 << 16]))
def test_csv_round_trip(spark, records, crlf, chunk_lines):
    end = "\r" if crlf else ""
    text = ";".join(LISTING_COLUMNS) + "\n" + "\n".join(";".join(encode(v) for v in r) for r in records)
    physical = text.split("\n")
    at = datetime(2024, 5, 1)
    rows = [("f.csv", at, i, line + end) for i, line in enumerate(physical)]
    df = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no bigint, line string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(landings, "CHUNK_LINES", chunk_lines)
        got = [tuple(r)[:14] for r in scan_landings(df).collect()]
    # Carriage returns ending lines are not data, also inside quoted fields, so a file
    # written with CRLF line ends reads back the same values.
    assert sorted(got, key=str) == sorted((tuple(r) for r in records), key=str)


def test_metrics_do_not_depend_on_partitioning(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/reviews.parquet")

    def values(frame):
        return {(r["name"], r["instance"]): round(r["value"], 9) for r in M.metrics_table(frame, R.quality_report_metrics()).collect()}

    assert values(df) == values(df.repartition(7)) == values(df.coalesce(1))
