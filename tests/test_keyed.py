"""Keyed-table operators and the listing jobs built on them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from kelpie.plans import listings as L

# Invented stored rows and an incoming batch: key id, ordering v, tie-breaker price.
STORED = [("1", "50", 2), ("2", "60", 2), ("3", "70", 2)]
BATCH = [("2", "61", 3), ("2", "62", 4), ("3", "71", 1), ("4", "80", 3), ("4", "81", 3), ("01", "55", 3)]
SCHEMA = "id string, price string, v int"


@pytest.mark.parametrize(
    "fn, sql",
    [
        (L.latest_update_per_id, L.LATEST_PER_KEY_SQL),
        (L.upsert_greatest_wins, L.UPSERT_GREATEST_WINS_SQL),
        (L.table_as_of_batch, L.TABLE_AS_OF_BATCH_SQL),
        (L.read_changes_since, L.READ_CHANGES_SINCE_SQL),
        (L.near_duplicate_keys, L.NEAR_DUPLICATE_KEYS_SQL),
        (L.listing_host_count_check, L.HOST_COUNT_CHECK_SQL),
        (L.update_value_types, L.DATA_TYPE_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_queries_match_sql(spark, fn, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(fn(spark, folder), sql, folder)


def test_time_travel_bounds(spark, sf001):
    snap = rows_of(L.snapshot(spark, sf001).select("id", *L.VALUE_COLUMNS))
    before = rows_of(L.table_as_of_batch(spark, sf001, -1).drop("commit_batch_id"))
    assert before == snap
    final = rows_of(L.table_as_of_batch(spark, sf001, 10**9))
    assert final == rows_of(L.table_as_of(L.snapshot(spark, sf001), L.updates(spark, sf001)))
    assert L.read_changes_since(spark, sf001, 10**9).count() == 0


def test_snapshot_diff_brute_force(spark, sf001):
    latest = {r["id"]: r for r in L.latest_update_per_id(spark, sf001).collect()}
    stored = {r["id"]: r for r in L.snapshot(spark, sf001).collect()}
    got = {r["id"]: (r["change"], r["changed_columns"]) for r in L.snapshot_diff(spark, sf001).collect()}
    assert set(got) == set(latest)
    for i, row in latest.items():
        if i not in stored:
            assert got[i] == ("added", None)
        else:
            diff = [c for c in L.VALUE_COLUMNS if row[c] != stored[i][c]]
            assert got[i] == ("changed" if diff else "unchanged", diff)


def test_typed_listings(spark):
    from kelpie.sources.landings import LISTING_COLUMNS

    # Invented listing fields covering every parse rule.
    raw = {c: None for c in LISTING_COLUMNS}
    cases = [
        dict(raw, id="1", price="$1,200.00", minimum_nights=" 3 ", last_review="2021-02-30", reviews_per_month="1.5",
             calculated_host_listings_count="99999999999", availability_365="-1"),
        dict(raw, id="2", price="N/A", minimum_nights="3.5", last_review="05/06/2020", reviews_per_month="abc",
             calculated_host_listings_count="+4", availability_365=""),
        dict(raw, id="3", price="-15", minimum_nights="", last_review="2020-5-6", reviews_per_month=" .5 ",
             calculated_host_listings_count="4x", availability_365="365"),
    ]
    df = spark.createDataFrame([tuple(c[k] for k in LISTING_COLUMNS) + (None,) for c in cases],
                               ", ".join(f"{c} string" for c in LISTING_COLUMNS) + ", last_upd_timestamp timestamp_ntz")
    got = {r["id"]: r for r in L.typed_listings(df).collect()}
    from datetime import date
    from decimal import Decimal

    assert got["1"]["price"] == Decimal("1200.00") and got["1"]["minimum_nights"] == 3
    assert got["1"]["last_review"] is None and got["1"]["calculated_host_listings_count"] is None
    assert got["1"]["availability_365"] == -1 and got["1"]["reviews_per_month"] == 1.5
    assert got["2"]["price"] is None and got["2"]["minimum_nights"] is None
    assert got["2"]["last_review"] == date(2020, 6, 5) and got["2"]["reviews_per_month"] is None
    assert got["2"]["calculated_host_listings_count"] == 4 and got["2"]["availability_365"] is None
    assert got["3"]["price"] == Decimal("-15.00") and got["3"]["last_review"] is None
    assert got["3"]["reviews_per_month"] == 0.5 and got["3"]["calculated_host_listings_count"] is None


def test_listing_quality_report_brute_force(spark, sf001):
    import re

    rows = L.snapshot(spark, sf001).collect()

    def num(text, money=False):
        if text is None:
            return None
        t = text.strip()
        if money:
            t = re.sub(r"^\$", "", t).replace(",", "")
        return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) else None

    got = {(r["name"], r["instance"]): r["value"] for r in L.listing_quality_report(spark, sf001).collect()}
    n = len(rows)
    prices = [num(r["price"], True) for r in rows]
    avail = [num(r["availability_365"]) for r in rows]
    assert got[("Size", "*")] == n
    assert got[("Mean", "price")] == pytest.approx(sum(p for p in prices if p is not None) / sum(p is not None for p in prices))
    assert got[("Compliance", "availability range")] == pytest.approx(sum(a is not None and 0 <= a <= 365 for a in avail) / n)
    assert got[("Compliance", "positive price")] == pytest.approx(sum(p is not None and p > 0 for p in prices) / n)
    hosts = [r["host_name"] for r in rows if r["host_name"] is not None]
    assert got[("Distinctness", "host_name")] == pytest.approx(len(set(hosts)) / len(hosts))
