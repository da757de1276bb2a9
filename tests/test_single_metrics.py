"""Single metrics, the analysis runner, typed scans, stamps and views against SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from kelpie.plans import review_metrics as RM


@pytest.mark.parametrize(
    "fn, sql",
    [
        (RM.review_size, RM.SIZE_SQL),
        (RM.review_completeness, RM.COMPLETENESS_SQL),
        (RM.review_distinctness, RM.DISTINCTNESS_SQL),
        (RM.review_mean, RM.MEAN_SQL),
        (RM.review_threshold_compliance, RM.THRESHOLD_SQL),
        (RM.review_range_compliance, RM.RANGE_SQL),
        (RM.review_values_compliance, RM.VALUES_SQL),
        (RM.review_correlation, RM.CORRELATION_SQL),
        (RM.reviews_metrics_table, RM.METRICS_TABLE_SQL),
        (RM.analyze_reviews, RM.ANALYZE_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(fn(spark, folder), sql, folder)
