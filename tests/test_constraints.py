"""Constraint verification, batch gates, row marks and suggestions."""

from __future__ import annotations

import pytest

CHECK_SCHEMA = (
    "check_id long, dataset string, check_level string, constraint_kind string, column_name string, "
    "column_name_2 string, predicate string, label string, min_value double, max_value double"
)


def test_suggest_then_verify_against_sql(spark, sf001):
    import duckdb

    from kelpie.plans import review_quality as R

    path = f"{sf001}/reviews.parquet"
    con = duckdb.connect()
    con.sql(f"CREATE VIEW early AS SELECT * FROM '{path}' WHERE ingested_at < TIMESTAMP '2010-01-01'")
    con.sql(f"CREATE VIEW late AS SELECT * FROM '{path}' WHERE ingested_at >= TIMESTAMP '2010-01-01'")
    schema = spark.read.parquet(path).schema
    expected = {}
    for f in schema.fields:
        c, t = f.name, f.dataType.simpleString()
        n, nn, d = con.sql(f"SELECT count(*), count({c}), count(DISTINCT {c}) FROM early").fetchall()[0]
        ln, lnn, ld = con.sql(f"SELECT count(*), count({c}), count(DISTINCT {c}) FROM late").fetchall()[0]
        if nn == n:
            expected[(c, "complete")] = lnn == ln
            if d == n:
                expected[(c, "unique")] = lnn == ln and ld == ln
        if t in ("int", "bigint") and nn > 0 and con.sql(f"SELECT min({c}) FROM early").fetchall()[0][0] >= 0:
            expected[(c, "non_negative")] = con.sql(f"SELECT count(*) FROM late WHERE {c} < 0").fetchall()[0][0] == 0
        if t == "string" and 1 <= d <= 120:
            bad = con.sql(
                f"SELECT count(*) FROM late WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT DISTINCT {c} FROM early WHERE {c} IS NOT NULL)"
            ).fetchall()[0][0]
            expected[(c, "allowed_values")] = bad == 0
    got = {(r["column_name"], r["rule"]): r["passed"] for r in R.suggest_then_verify(spark, sf001).collect()}
    assert got == expected


def test_lenient_predicates_leave_session_settings_alone(spark):
    from pyspark.sql import functions as F

    from kelpie.functions.metrics import lenient

    before = spark.conf.get("spark.sql.ansi.enabled")
    # Made-up values: one readable number, one unreadable text.
    df = spark.createDataFrame([("5",), ("N/A",)], "a string")
    got = [r[0] for r in lenient(df).select(F.expr("a >= 1")).collect()]
    assert sorted(got, key=str) == sorted([True, None], key=str)
    assert spark.conf.get("spark.sql.ansi.enabled") == before
    if before == "true":
        # The caller's own session keeps rejecting unreadable text.
        with pytest.raises(Exception):
            df.select(F.expr("a >= 1")).collect()
