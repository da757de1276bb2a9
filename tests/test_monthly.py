"""Monthly metrics, anomaly checks and incremental state."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest

from conftest import assert_same_rows, data_dir
from kelpie.plans import monthly as Mo


@pytest.mark.parametrize(
    "fn, sql",
    [
        (Mo.metrics_history_append, Mo.MONTHLY_METRICS_SQL),
        (Mo.anomaly_rate_of_change, Mo.RATE_OF_CHANGE_SQL),
        (Mo.incremental_metrics, Mo.INCREMENTAL_METRICS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_queries_match_sql(spark, fn, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(fn(spark, folder), sql, folder)


def test_online_normal_walk():
    months = [date(2020, m, 1) for m in range(1, 12)]
    sizes = [10, 10, 10, 10, 10, 10, 10, 10, 10, 100, 10]
    out = Mo.online_normal_flagger()(pd.DataFrame({"month": months, "size": sizes}))
    assert out["is_anomaly"].tolist() == [False] * 9 + [True, False]
    assert out["mean"].iloc[0] is None or pd.isna(out["mean"].iloc[0])
    assert out["mean"].iloc[10] == 10.0 and out["stddev"].iloc[10] == 0.0


def test_online_normal_warm_up():
    # Eleven months: ceil(0.1 * 11) = 2, so the first two only train the range.
    months = [date(2020, m, 1) for m in range(1, 12)]
    out = Mo.online_normal_flagger()(pd.DataFrame({"month": months, "size": [1, 1000] + [1] * 9}))
    assert not out["is_anomaly"].iloc[1]
    # Ten months: ceil(0.1 * 10) = 1, so the second month is already judged.
    out = Mo.online_normal_flagger()(pd.DataFrame({"month": months[:10], "size": [1, 1000] + [1] * 8}))
    assert out["is_anomaly"].iloc[1]


def test_online_normal_on_table(spark, sf001):
    got = Mo.anomaly_online_normal(spark, sf001).orderBy("month").toPandas()
    sizes = Mo.monthly_sizes(Mo.reviews(spark, sf001)).orderBy("month").toPandas()
    assert got["size"].tolist() == sizes["size"].tolist()
    expected = Mo.online_normal_flagger()(sizes)
    assert got["is_anomaly"].tolist() == expected["is_anomaly"].tolist()


def test_month_by_month_steps_match_all_at_once(spark, sf0001):
    from collections import Counter

    from pyspark.sql import functions as F

    from kelpie.workspace import new_area

    reviews = Mo.with_month(Mo.reviews(spark, sf0001))
    months = [r["month"] for r in reviews.select("month").distinct().orderBy("month").collect()][:6]
    expected = Mo.incremental_metrics(spark, sf0001)
    state = new_area(spark, "month-steps")
    for i, month in enumerate(months):
        rows = reviews.where(F.col("month") == F.lit(month)).drop("month")
        got = Mo.advance_month(spark, rows, str(month), state)
        if i == 2:
            got = Mo.advance_month(spark, rows, str(month), state)
        want = expected.where(F.col("month") == F.lit(month))
        norm = lambda df: Counter((r["month"], r["name"], r["instance"], round(r["value"], 9)) for r in df.collect())
        assert norm(got) == norm(want)
