"""Quality metrics on hand-built rows with nulls, and on the test tables."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import assert_same_rows
from kelpie.functions import frequency
from kelpie.functions import metrics as M
from kelpie.plans import review_quality as R

SCHEMA = "review_id string, star_rating int, helpful_votes int, total_votes int, review_year int, insight string"

# Invented reviews with nulls, a repeated id and a lower-case insight.
ROWS = [
    ("r1", 5, 10, 12, 1995, "Y"),
    ("r2", 4, 3, 5, 1996, "N"),
    ("r2", 1, 0, 4, 2017, "N"),
    ("r3", None, 2, 2, 2018, "y"),
    (None, 3, None, 7, None, None),
    ("r4", 5, 8, 9, 2005, "Y"),
]

EXPECTED = {
    ("Size", "*"): 6,
    ("Completeness", "review_id"): 0.833333,
    ("Distinctness", "review_id"): 0.8,
    ("Mean", "star_rating"): 3.6,
    ("Compliance", "top star_rating"): 0.5,
    ("Correlation", "total_votes,star_rating"): 0.782081,
    ("Correlation", "total_votes,helpful_votes"): 0.93639,
    ("Compliance", "after-1996 review_year"): 0.666667,
    ("Compliance", "before-2017 review_year"): 0.666667,
    ("Compliance", "range1996to2017 review_year"): 0.5,
    ("Compliance", "values insight"): 0.666667,
}


def report(df):
    return {(r["name"], r["instance"]): round(r["value"], 6) for r in M.metrics_table(df, R.quality_report_metrics()).collect()}


def test_metrics_with_nulls(spark):
    assert report(spark.createDataFrame(ROWS, SCHEMA)) == EXPECTED


def test_empty_single_and_constant_inputs(spark):
    empty = report(spark.createDataFrame([], SCHEMA))
    assert empty == {("Size", "*"): 0}
    single = report(spark.createDataFrame(ROWS[:1], SCHEMA))
    assert ("Correlation", "total_votes,star_rating") not in single
    constant = report(spark.createDataFrame([(f"r{i}", 3, i, i, 2000, "Y") for i in range(5)], SCHEMA))
    assert ("Correlation", "total_votes,star_rating") not in constant
    assert constant[("Correlation", "total_votes,helpful_votes")] == 1.0


def test_one_scan_and_pruned_columns(spark, sf001):
    df = spark.read.parquet(f"{sf001}/reviews.parquet")
    plan = M.metrics_table(df, R.quality_report_metrics())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "review_body" not in plan.split("ReadSchema:")[1]


def test_partition_read_prunes(spark, sf001):
    from kelpie.sources.files import scan_partition
    from kelpie.operators.writers import write_partitioned
    from kelpie.workspace import new_area

    target = new_area(spark, "prune-test")
    write_partitioned(spark.read.parquet(f"{sf001}/reviews.parquet"), target, ["product_category"])
    part = scan_partition(spark, target, "product_category", "Electronics")
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(product_category" in plan
    assert "product_category" not in part.columns


@pytest.mark.parametrize(
    "fn, sql",
    [
        (R.quality_report, R.QUALITY_REPORT_SQL),
        (R.quality_report_by_category, R.QUALITY_BY_CATEGORY_SQL),
        (R.quality_report_by_marketplace, R.QUALITY_BY_MARKETPLACE_SQL),
        (R.review_uniqueness, R.UNIQUENESS_SQL),
        (R.review_unique_value_ratio, R.UNIQUE_VALUE_RATIO_SQL),
        (R.review_count_distinct, R.COUNT_DISTINCT_SQL),
        (R.review_entropy, R.ENTROPY_SQL),
        (R.review_mutual_information, R.MUTUAL_INFORMATION_SQL),
        (R.review_histogram, R.HISTOGRAM_SQL),
        (R.review_numeric_summary, R.NUMERIC_SUMMARY_SQL),
        (R.review_text_lengths, R.TEXT_LENGTH_SQL),
        (R.review_pattern_match, R.PATTERN_MATCH_SQL),
        (R.review_profile, R.PROFILE_SQL),
        (R.review_correlations, R.CORRELATION_MATRIX_SQL),
        (R.drop_exact_duplicates, R.DROP_DUPLICATES_SQL),
        (R.duplicate_keys_report, R.DUPLICATE_KEYS_SQL),
        (R.late_arrival_profile, R.LATE_ARRIVAL_SQL),
        (R.custom_sql, R.CUSTOM_SQL_SQL),
        (R.scan_reviews, R.SCAN_REVIEWS_SQL),
        (R.store_by_category, R.SCAN_REVIEWS_SQL),
    ],
)
def test_review_queries_match_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_review_queries_on_odd_and_small_tables(spark, scale):
    from conftest import data_dir

    folder = data_dir(scale)
    assert_same_rows(R.quality_report(spark, folder), R.QUALITY_REPORT_SQL, folder)
    assert_same_rows(R.review_entropy(spark, folder), R.ENTROPY_SQL, folder)


def test_approximate_metrics_within_bounds(spark, sf001):
    import duckdb

    path = f"{sf001}/reviews.parquet"
    exact = {
        c: duckdb.sql(f"SELECT count(DISTINCT {c}) FROM '{path}'").fetchall()[0][0]
        for c in ("review_id", "customer_id", "product_id", "product_title")
    }
    for r in R.review_approx_count_distinct(spark, sf001).collect():
        assert abs(r["value"] - exact[r["instance"]]) <= 0.1 * exact[r["instance"]]
    values = {
        c: sorted(v for (v,) in duckdb.sql(f"SELECT {c} FROM '{path}' WHERE {c} IS NOT NULL").fetchall())
        for c in ("helpful_votes", "total_votes", "review_year")
    }
    for r in R.review_approx_quantiles(spark, sf001).collect():
        vs = values[r["column_name"]]
        n, q, v = len(vs), r["quantile"], r["value"]
        below = sum(1 for x in vs if x < v) / n
        at_or_below = sum(1 for x in vs if x <= v) / n
        assert below <= q + 0.01 and at_or_below >= q - 0.01
    hist = R.review_vote_histogram(spark, sf001).orderBy("bucket").collect()
    votes = values["total_votes"]
    a, b = min(votes), max(votes)
    w = (b - a) / 10
    assert len(hist) == 10 and sum(h["count"] for h in hist) == len(votes)
    for h in hist:
        exact_count = sum(1 for x in votes if (a + h["bucket"] * w <= x < a + (h["bucket"] + 1) * w) or (h["bucket"] == 9 and x == b))
        assert abs(h["count"] - exact_count) <= 0.01 * len(votes)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3)), min_size=0, max_size=30))
def test_frequency_metrics_properties(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    u = {r["instance"]: r["value"] for r in frequency.uniqueness(df, ["k", "v"]).collect()}
    e = {r["instance"]: r["value"] for r in frequency.entropy(df, ["k", "v"]).collect()}
    for name, value in list(u.items()) + list(e.items()):
        assert value >= -1e-12 and not math.isnan(value)
    for name, value in u.items():
        assert value <= 1.0
    ks = [k for k, _ in rows if k is not None]
    if ks:
        expected = sum(1 for k in ks if ks.count(k) == 1) / len(ks)
        assert abs(u["k"] - expected) < 1e-9
    else:
        assert "k" not in u
    h = frequency.histogram(df, ["k"]).collect()
    if rows:
        assert abs(sum(r["ratio"] for r in h) - 1.0) < 1e-9
