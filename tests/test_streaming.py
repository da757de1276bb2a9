"""Streaming jobs: exactly-once appends, restarts and re-delivered micro-batches."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from conftest import assert_same_rows
from kelpie.plans import streams as St
from kelpie.sources.landings import LISTING_COLUMNS, scan_landings
from kelpie.streaming import loads as S
from kelpie.workspace import new_area

LINES = "file_name string, landed_at timestamp_ntz, line_no bigint, line string"
HEADER = ";".join(LISTING_COLUMNS)


def landing(name, at, records):
    """Made-up landed file: a header line and the given record lines."""
    return [(name, at, 0, HEADER)] + [(name, at, i + 1, r) for i, r in enumerate(records)]


def test_append_stream_exactly_once_across_restarts(spark):
    area = new_area(spark, "stream-test")
    src, target, ck = f"{area}/src", f"{area}/target", f"{area}/ck"
    first = landing("a.csv", datetime(2024, 1, 1), ["1;x", '2;"multi\nline"'])
    second = landing("a.csv", datetime(2024, 1, 2), ["1;x"]) + landing("b.csv", datetime(2024, 1, 2), ["3;y"])
    spark.createDataFrame(first, LINES).coalesce(1).write.parquet(f"{src}/part-1")
    schema = spark.createDataFrame([], LINES).schema

    def run():
        S.append_landings(S.file_stream(spark, f"{src}/*", schema), target, ck)

    run()
    run()
    spark.createDataFrame(second, LINES).coalesce(1).write.parquet(f"{src}/part-2")
    run()
    got = S.read_epochs(spark, target, [*LISTING_COLUMNS, "file_name", "landed_at", S.STAMP])
    expected = scan_landings(spark.createDataFrame(first + second, LINES))
    assert Counter(tuple(r) for r in got.drop(S.STAMP).collect()) == Counter(tuple(r) for r in expected.collect())
    stamps = {r["landed_at"]: r[S.STAMP] for r in got.collect()}
    assert stamps[datetime(2024, 1, 1)] < stamps[datetime(2024, 1, 2)]


def test_two_streams_append_to_one_target(spark):
    area = new_area(spark, "stream-append-two")
    for name in ("a", "b"):
        spark.createDataFrame([(name,)], "k string").coalesce(1).write.parquet(f"{area}/{name}/1")
        stream = S.file_stream(spark, f"{area}/{name}/*", spark.createDataFrame([], "k string").schema)
        S.run_until_caught_up(stream, f"{area}/{name}-ck", lambda b, e: S.write_epoch(b, f"{area}/target", e))
        assert [r["k"] for r in S.latest_epoch(spark, f"{area}/target", ["k"]).collect()] == [name]
    assert sorted(r["k"] for r in S.read_epochs(spark, f"{area}/target", ["k"]).collect()) == ["a", "b"]


def test_dedupe_keeps_first_arrival_across_batches(spark):
    area = new_area(spark, "dedupe-test")
    schema = "review_id string, v string, ingested_at timestamp_ntz"
    # Made-up reviews: a repeated id, a null id, a tie on arrival and a later copy.
    spark.createDataFrame(
        [("a", "first", datetime(2024, 1, 1)), ("a", "copy", datetime(2024, 1, 2)), (None, "x", datetime(2024, 1, 1)),
         ("b", "lo", datetime(2024, 1, 1)), ("b", "hi", datetime(2024, 1, 1))],
        schema,
    ).coalesce(1).write.parquet(f"{area}/src/1")
    spark.createDataFrame(
        [("a", "later", datetime(2024, 2, 1)), ("c", "new", datetime(2024, 2, 1))], schema
    ).coalesce(1).write.parquet(f"{area}/src/2")
    stream = S.file_stream(spark, f"{area}/src/*", spark.createDataFrame([], schema).schema, max_files=1)
    S.dedupe_first_arrival(stream, "review_id", "ingested_at", f"{area}/target", f"{area}/ck")
    got = {r["review_id"]: r["v"] for r in S.read_epochs(spark, f"{area}/target", ["review_id", "v"]).collect()}
    assert got == {"a": "first", "b": "lo", "c": "new"}


def test_stream_metrics_match_sql(spark, sf001):
    assert_same_rows(St.stream_quality_metrics(spark, sf001), St.STREAM_QUALITY_METRICS_SQL, sf001)
    assert_same_rows(St.stream_late_review_split(spark, sf001), St.STREAM_LATE_SPLIT_SQL, sf001)
    assert_same_rows(St.stream_dedupe_reviews(spark, sf001), St.STREAM_DEDUPE_SQL, sf001)


def test_failed_micro_batch_is_replaced_on_restart(spark):
    import pytest

    area = new_area(spark, "stream-failure")
    schema = "k string, v int"
    spark.createDataFrame([("a", 1), ("b", 2)], schema).coalesce(1).write.parquet(f"{area}/src/1")
    stream = S.file_stream(spark, f"{area}/src/*", spark.createDataFrame([], schema).schema)

    def write_then_fail(batch, epoch_id):
        S.write_epoch(batch, f"{area}/target", epoch_id)
        raise RuntimeError("stopped after writing, before the batch was committed")

    with pytest.raises(Exception):
        S.run_until_caught_up(stream, f"{area}/ck", write_then_fail)
    S.run_until_caught_up(stream, f"{area}/ck", lambda b, e: S.write_epoch(b, f"{area}/target", e))
    S.run_until_caught_up(stream, f"{area}/ck", lambda b, e: S.write_epoch(b, f"{area}/target", e))
    got = Counter(tuple(r) for r in S.read_epochs(spark, f"{area}/target", ["k", "v"]).collect())
    assert got == Counter({("a", 1): 1, ("b", 2): 1})
