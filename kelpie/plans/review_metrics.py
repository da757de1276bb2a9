"""Single quality metrics and the analysis runner over the whole review table.

Each metric kind of the quality report is also a query on its own, and ``analyze``
returns the first analysis run as one wide row (one column per metric) while
``metrics_table`` returns the same run as the long metrics table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions import metrics as M
from kelpie.sources.files import read_table

COMPLETENESS_COLUMNS = ("review_id", "star_rating", "insight", "review_body")
DISTINCTNESS_COLUMNS = ("review_id", "customer_id", "product_id")
MEAN_COLUMNS = ("star_rating", "helpful_votes", "total_votes")
# Single-bound rules of the quality report: label and SQL predicate.
THRESHOLD_RULES = (
    ("top star_rating", "star_rating >= 4.0"),
    ("after-1996 review_year", "review_year >= 1996"),
    ("before-2017 review_year", "review_year <= 2017"),
)
CORRELATION_PAIRS = (("total_votes", "star_rating"), ("total_votes", "helpful_votes"))


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The product-review table."""
    return read_table(spark, folder, "reviews")


def review_size(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the whole review table."""
    return M.metrics_table(reviews(spark, folder), [M.size()])


def review_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-null values of columns that may hold nulls."""
    return M.metrics_table(reviews(spark, folder), [M.completeness(c) for c in COMPLETENESS_COLUMNS])


def review_distinctness(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null values over non-null rows of the key-like columns."""
    return M.metrics_table(reviews(spark, folder), [M.distinctness(c) for c in DISTINCTNESS_COLUMNS])


def review_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null vote and rating columns."""
    return M.metrics_table(reviews(spark, folder), [M.mean(c) for c in MEAN_COLUMNS])


def review_threshold_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all reviews meeting each single-bound rule of the quality report."""
    return M.metrics_table(reviews(spark, folder), [M.compliance(label, p) for label, p in THRESHOLD_RULES])


def review_range_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all reviews whose year lies in 1996..2017, bounds included."""
    rule = M.rule_share("range1996to2017 review_year", F.col("review_year").between(1996, 2017))
    return M.metrics_table(reviews(spark, folder), [rule])


def review_values_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all reviews whose insight is exactly ``Y`` or ``N``."""
    rule = M.rule_share("values insight", F.col("insight").isin("Y", "N"))
    return M.metrics_table(reviews(spark, folder), [rule])


def review_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of total votes with the rating and with helpful votes."""
    return M.metrics_table(reviews(spark, folder), [M.correlation(a, b) for a, b in CORRELATION_PAIRS])


def first_run_metrics() -> list[M.Metric]:
    """The first analysis run of the original review job: size, completeness and
    distinctness of review_id, mean star rating, top-rating share, two correlations."""
    return [
        M.size(),
        M.completeness("review_id"),
        M.distinctness("review_id"),
        M.mean("star_rating"),
        M.compliance("top star_rating", "star_rating >= 4.0"),
        M.correlation("total_votes", "star_rating"),
        M.correlation("total_votes", "helpful_votes"),
    ]


def analyze_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The first run as one wide row, a column per metric named ``name(instance)``."""
    ms = first_run_metrics()
    wide = M.analyze(reviews(spark, folder), ms)
    return wide.select(*[F.col(f"m{i}").cast("double").alias(f"{m.name}({m.instance})") for i, m in enumerate(ms)])


def reviews_metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    """The first analysis run as the long metrics table."""
    return M.metrics_table(reviews(spark, folder), first_run_metrics())


def _metric_sql(parts: list[tuple[str, str, str, str]]) -> str:
    rows = "\n  UNION ALL ".join(
        f"SELECT '{e}' AS entity, '{i}' AS instance, '{n}' AS name, CAST(({v}) AS DOUBLE) AS value FROM reviews"
        for e, i, n, v in parts
    )
    return f"SELECT * FROM (\n  {rows}\n) WHERE value IS NOT NULL AND NOT isnan(value)"


SIZE_SQL = _metric_sql([("Dataset", "*", "Size", "count(*)")])
COMPLETENESS_SQL = _metric_sql(
    [("Column", c, "Completeness", f"count({c}) / count(*)") for c in COMPLETENESS_COLUMNS]
)
DISTINCTNESS_SQL = _metric_sql(
    [("Column", c, "Distinctness", f"count(DISTINCT {c}) / count({c})") for c in DISTINCTNESS_COLUMNS]
)
MEAN_SQL = _metric_sql([("Column", c, "Mean", f"avg({c})") for c in MEAN_COLUMNS])
THRESHOLD_SQL = _metric_sql(
    [("Column", label, "Compliance", f"count(*) FILTER (WHERE {p}) / count(*)") for label, p in THRESHOLD_RULES]
)
RANGE_SQL = _metric_sql(
    [("Column", "range1996to2017 review_year", "Compliance",
      "count(*) FILTER (WHERE review_year BETWEEN 1996 AND 2017) / count(*)")]
)
VALUES_SQL = _metric_sql(
    [("Column", "values insight", "Compliance", "count(*) FILTER (WHERE insight IN ('Y', 'N')) / count(*)")]
)
CORRELATION_SQL = _metric_sql(
    [("Multicolumn", f"{a},{b}", "Correlation", f"corr({a}, {b})") for a, b in CORRELATION_PAIRS]
)
METRICS_TABLE_SQL = _metric_sql(
    [
        ("Dataset", "*", "Size", "count(*)"),
        ("Column", "review_id", "Completeness", "count(review_id) / count(*)"),
        ("Column", "review_id", "Distinctness", "count(DISTINCT review_id) / count(review_id)"),
        ("Column", "star_rating", "Mean", "avg(star_rating)"),
        ("Column", "top star_rating", "Compliance", "count(*) FILTER (WHERE star_rating >= 4.0) / count(*)"),
        ("Multicolumn", "total_votes,star_rating", "Correlation", "corr(total_votes, star_rating)"),
        ("Multicolumn", "total_votes,helpful_votes", "Correlation", "corr(total_votes, helpful_votes)"),
    ]
)
ANALYZE_SQL = """
SELECT CAST(count(*) AS DOUBLE), count(review_id) / count(*), count(DISTINCT review_id) / count(review_id),
       avg(star_rating), count(*) FILTER (WHERE star_rating >= 4.0) / count(*),
       corr(total_votes, star_rating), corr(total_votes, helpful_votes)
FROM reviews
"""
