"""Quality jobs over the product-review table.

Each public function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Jobs that write (the partitioned layout read
by the quality report) write under the session's shared checkpoint folder.

SQL constants next to a job state the same result in plain SQL over the tables; tests run
them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions import frequency
from kelpie.functions import metrics as M
from kelpie.operators import profiling
from kelpie.operators.writers import write_partitioned
from kelpie.sources.files import read_table, scan_partition
from kelpie.workspace import new_area

def quality_report_metrics() -> list[M.Metric]:
    """The quality report's eleven metrics: the three analysis runs of the original
    review job, with its labels and predicates exactly as stated there."""
    return [
        M.size(),
        M.completeness("review_id"),
        M.distinctness("review_id"),
        M.mean("star_rating"),
        M.compliance("top star_rating", "star_rating >= 4.0"),
        M.correlation("total_votes", "star_rating"),
        M.correlation("total_votes", "helpful_votes"),
        M.compliance("after-1996 review_year", "review_year >= 1996"),
        M.compliance("before-2017 review_year", "review_year <= 2017"),
        M.compliance("range1996to2017 review_year", "review_year >= 1996 and review_year <= 2017"),
        M.compliance("values insight", "insight == 'Y' or insight == 'N'"),
    ]


REPORT_CATEGORY = "Electronics"


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The product-review table."""
    return read_table(spark, folder, "reviews")


def scan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review table under its own Parquet schema, every row unchanged."""
    return reviews(spark, folder)


def store_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reviews partitioned by product_category and read the stored table back."""
    target = new_area(spark, "reviews-by-category")
    write_partitioned(reviews(spark, folder), target, ["product_category"])
    stored = reviews(spark, folder)
    # With their schema, so that Spark does not guess the type of the partition values.
    return spark.read.schema(stored.schema).parquet(target).select(*stored.columns)


def quality_report_from_store(spark: SparkSession, store: str, category: str = REPORT_CATEGORY) -> DataFrame:
    """The eleven-metric report over one category of a review store partitioned by
    category. Only that partition is read (a partition filter, so other folders are never
    opened), and all eleven metrics come from one aggregate over that scan."""
    partition = scan_partition(spark, store, "product_category", category)
    return M.metrics_table(partition, quality_report_metrics())


def quality_report(spark: SparkSession, folder: str, category: str = REPORT_CATEGORY) -> DataFrame:
    """Store the reviews partitioned by category, then report on one category partition."""
    target = new_area(spark, "reviews-by-category")
    write_partitioned(reviews(spark, folder), target, ["product_category"])
    return quality_report_from_store(spark, target, category)


def quality_report_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven-metric report for every category at once: one grouped aggregate."""
    out = M.metrics_table(reviews(spark, folder), quality_report_metrics(), by=["product_category"])
    return out.select("product_category", "entity", "instance", "name", "value")


def quality_report_by_marketplace(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven-metric report per marketplace value as stored: ``us`` and a null
    marketplace are groups of their own, which shows what the feed's variants carry."""
    out = M.metrics_table(reviews(spark, folder), quality_report_metrics(), by=["marketplace"])
    return out.select("marketplace", "entity", "instance", "name", "value")


KEY_COLUMNS = ("review_id", "customer_id", "product_id")


def review_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-null rows whose value occurs once, for the key-like columns."""
    return frequency.uniqueness(reviews(spark, folder), KEY_COLUMNS)


def review_unique_value_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Values occurring once over all distinct values, for the key-like columns."""
    return frequency.unique_value_ratio(reviews(spark, folder), KEY_COLUMNS)


def review_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values of the identifying and categorical columns."""
    columns = ("review_id", "customer_id", "product_id", "product_title", "product_category", "marketplace")
    return M.metrics_table(reviews(spark, folder), [M.count_distinct(c) for c in columns])


def review_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Entropy of the value distribution of the categorical columns."""
    return frequency.entropy(reviews(spark, folder), ("marketplace", "product_category", "star_rating", "insight"))


def review_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual information of category with rating and of marketplace with insight."""
    pairs = (("product_category", "star_rating"), ("marketplace", "insight"))
    return frequency.mutual_information(reviews(spark, folder), pairs)


def review_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of every value, null included, of the categorical columns."""
    return frequency.histogram(reviews(spark, folder), ("star_rating", "insight", "marketplace"))


NUMERIC_COLUMNS = ("star_rating", "helpful_votes", "total_votes", "review_year")


def review_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum, sum and population stddev of the numeric columns."""
    ms = []
    for c in NUMERIC_COLUMNS:
        ms += [M.minimum(c), M.maximum(c), M.total(c), M.standard_deviation(c)]
    return M.metrics_table(reviews(spark, folder), ms)


def review_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest and longest text, in code points, of the string columns."""
    ms = []
    for c in ("review_id", "product_title", "review_headline", "review_body"):
        ms += [M.min_length(c), M.max_length(c)]
    return M.metrics_table(reviews(spark, folder), ms)


# Expected identifier shapes: review ids, product ids and marketplace codes.
ID_PATTERNS = {
    "review_id": "R[0-9A-Z]{12}",
    "product_id": "B[0-9A-Z]{9}",
    "marketplace": "[A-Z]{2}",
}


def review_pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all reviews whose identifiers fully match their expected shapes."""
    df = reviews(spark, folder)
    table = M.metrics_table(df, [M.size()] + [M.pattern_match(c, p) for c, p in ID_PATTERNS.items()])
    return table.where(F.col("name") == "PatternMatch")


def review_approx_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass distinct estimates (HyperLogLog++) of high-cardinality columns."""
    columns = ("review_id", "customer_id", "product_id", "product_title")
    out = M.metrics_table(reviews(spark, folder), [M.approx_count_distinct(c) for c in columns])
    return out


def review_approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass quantile estimates of the vote and year columns."""
    return profiling.approx_quantiles(
        reviews(spark, folder), ("helpful_votes", "total_votes", "review_year"), (0.1, 0.25, 0.5, 0.75, 0.9)
    )


def review_vote_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width buckets of total votes with exact bounds and counts."""
    return profiling.equal_width_histogram(reviews(spark, folder), "total_votes", 10)


def review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, completeness, distinct count and numeric summary of every column."""
    return profiling.profile_columns(reviews(spark, folder))


def review_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r and pair counts for every pair of numeric columns."""
    return profiling.correlation_matrix(reviews(spark, folder), NUMERIC_COLUMNS)


def review_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Constraints that hold on the whole review table."""
    return profiling.suggest_constraints(reviews(spark, folder))


# Reviews ingested before this instant train the suggestions; later ones test them.
SUGGESTION_SPLIT = "2010-01-01 00:00:00"


def suggest_then_verify(spark: SparkSession, folder: str, split: str = SUGGESTION_SPLIT) -> DataFrame:
    """Suggest constraints on earlier reviews and check each on the later ones alone."""
    df = reviews(spark, folder)
    cut = F.lit(split).cast("timestamp_ntz")
    earlier = df.where(F.col("ingested_at") < cut)
    later = df.where(F.col("ingested_at") >= cut)
    return profiling.check_suggestions(later, profiling.suggest_constraints(earlier))


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct review row; rows differing in any column are all kept."""
    return reviews(spark, folder).dropDuplicates()


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids on two or more rows: occurrences, distinct versions, first and last arrival.

    Versions are counted from a first aggregate over whole rows (one row per distinct
    version), so a repeated id never needs all of its rows in one task. Long texts are
    compared by digest.
    """
    df = reviews(spark, folder).where(F.col("review_id").isNotNull())
    same = [frequency.short_form(df, c).alias(f"_{c}") for c in df.columns if c not in ("review_id", "ingested_at")]
    versions = df.groupBy("review_id", "ingested_at", *same).agg(F.count(F.lit(1)).alias("copies"))
    out = versions.groupBy("review_id").agg(
        F.sum("copies").alias("occurrences"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return out.where(F.col("occurrences") >= 2).select(
        "review_id",
        F.col("occurrences").cast("bigint"),
        F.col("versions").cast("bigint"),
        "first_ingested_at",
        "last_ingested_at",
    )


# A review is late when it arrives this many days or more after its review date.
LATE_AFTER_DAYS = 30


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per review_year: rows, late rows (delay >= 30 days), their share and the longest delay."""
    df = reviews(spark, folder)
    delay = F.datediff(F.to_date("ingested_at"), F.col("review_date"))
    out = df.groupBy("review_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay >= LATE_AFTER_DAYS).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )
    return out.select(
        "review_year",
        F.col("rows").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        F.try_divide(F.col("late_rows"), F.col("rows")).cast("double").alias("late_share"),
        F.col("max_delay_days").cast("int"),
    )


def custom_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run a caller's parameterised statement over the reviews and store its result."""
    from kelpie.operators.sql import run_statement

    statement = (
        "SELECT product_category, count(*) AS reviews, avg(star_rating) AS mean_rating "
        "FROM reviews WHERE review_year >= :from_year GROUP BY product_category"
    )
    result = run_statement(spark, statement, {"reviews": reviews(spark, folder)}, {"from_year": 2010})
    target = new_area(spark, "custom-sql")
    result.write.parquet(target)
    return spark.read.parquet(target)


QUALITY_REPORT_SQL = """
WITH p AS (SELECT * FROM reviews WHERE product_category = 'Electronics'),
a AS (
  SELECT count(*) AS n, count(review_id) AS nid, count(DISTINCT review_id) AS did,
         avg(star_rating) AS mean_star,
         count(*) FILTER (WHERE star_rating >= 4.0) AS top,
         corr(total_votes, star_rating) AS c1, corr(total_votes, helpful_votes) AS c2,
         count(*) FILTER (WHERE review_year >= 1996) AS y1,
         count(*) FILTER (WHERE review_year <= 2017) AS y2,
         count(*) FILTER (WHERE review_year >= 1996 AND review_year <= 2017) AS y3,
         count(*) FILTER (WHERE insight = 'Y' OR insight = 'N') AS ins
  FROM p)
SELECT * FROM (
  SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(n AS DOUBLE) AS value FROM a
  UNION ALL SELECT 'Column', 'review_id', 'Completeness', nid / n FROM a WHERE n > 0
  UNION ALL SELECT 'Column', 'review_id', 'Distinctness', did / nid FROM a WHERE nid > 0
  UNION ALL SELECT 'Column', 'star_rating', 'Mean', mean_star FROM a
  UNION ALL SELECT 'Column', 'top star_rating', 'Compliance', top / n FROM a WHERE n > 0
  UNION ALL SELECT 'Multicolumn', 'total_votes,star_rating', 'Correlation', c1 FROM a
  UNION ALL SELECT 'Multicolumn', 'total_votes,helpful_votes', 'Correlation', c2 FROM a
  UNION ALL SELECT 'Column', 'after-1996 review_year', 'Compliance', y1 / n FROM a WHERE n > 0
  UNION ALL SELECT 'Column', 'before-2017 review_year', 'Compliance', y2 / n FROM a WHERE n > 0
  UNION ALL SELECT 'Column', 'range1996to2017 review_year', 'Compliance', y3 / n FROM a WHERE n > 0
  UNION ALL SELECT 'Column', 'values insight', 'Compliance', ins / n FROM a WHERE n > 0
) WHERE value IS NOT NULL AND NOT isnan(value)
"""

UNIQUENESS_SQL = """
WITH s AS (
  SELECT 'review_id' AS c, review_id AS v FROM reviews
  UNION ALL SELECT 'customer_id', CAST(customer_id AS VARCHAR) FROM reviews
  UNION ALL SELECT 'product_id', product_id FROM reviews),
f AS (SELECT c, v, count(*) AS k FROM s WHERE v IS NOT NULL GROUP BY c, v)
SELECT 'Column' AS entity, c AS instance, 'Uniqueness' AS name,
       sum(CASE WHEN k = 1 THEN 1 ELSE 0 END) / sum(k) AS value
FROM f GROUP BY c
"""

UNIQUE_VALUE_RATIO_SQL = """
WITH s AS (
  SELECT 'review_id' AS c, review_id AS v FROM reviews
  UNION ALL SELECT 'customer_id', CAST(customer_id AS VARCHAR) FROM reviews
  UNION ALL SELECT 'product_id', product_id FROM reviews),
f AS (SELECT c, v, count(*) AS k FROM s WHERE v IS NOT NULL GROUP BY c, v)
SELECT 'Column' AS entity, c AS instance, 'UniqueValueRatio' AS name,
       count(*) FILTER (WHERE k = 1) / count(*) AS value
FROM f GROUP BY c
"""

COUNT_DISTINCT_SQL = """
SELECT 'Column' AS entity, c AS instance, 'CountDistinct' AS name, CAST(v AS DOUBLE) AS value FROM (
  SELECT 'review_id' AS c, count(DISTINCT review_id) AS v FROM reviews
  UNION ALL SELECT 'customer_id', count(DISTINCT customer_id) FROM reviews
  UNION ALL SELECT 'product_id', count(DISTINCT product_id) FROM reviews
  UNION ALL SELECT 'product_title', count(DISTINCT product_title) FROM reviews
  UNION ALL SELECT 'product_category', count(DISTINCT product_category) FROM reviews
  UNION ALL SELECT 'marketplace', count(DISTINCT marketplace) FROM reviews)
"""

ENTROPY_SQL = """
WITH s AS (
  SELECT 'marketplace' AS c, marketplace AS v FROM reviews
  UNION ALL SELECT 'product_category', product_category FROM reviews
  UNION ALL SELECT 'star_rating', CAST(star_rating AS VARCHAR) FROM reviews
  UNION ALL SELECT 'insight', insight FROM reviews),
f AS (SELECT c, v, count(*) AS k FROM s WHERE v IS NOT NULL GROUP BY c, v),
t AS (SELECT c, sum(k) AS n FROM f GROUP BY c)
SELECT 'Column' AS entity, f.c AS instance, 'Entropy' AS name,
       -sum((k / n) * ln(k / n)) AS value
FROM f JOIN t USING (c) GROUP BY f.c
"""

MUTUAL_INFORMATION_SQL = """
WITH s AS (
  SELECT 'product_category,star_rating' AS p, product_category AS x, CAST(star_rating AS VARCHAR) AS y FROM reviews
  UNION ALL SELECT 'marketplace,insight', marketplace, insight FROM reviews),
j AS (SELECT p, x, y, count(*) AS c FROM s WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY p, x, y),
n AS (SELECT p, sum(c) AS n FROM j GROUP BY p),
mx AS (SELECT p, x, sum(c) AS cx FROM j GROUP BY p, x),
my AS (SELECT p, y, sum(c) AS cy FROM j GROUP BY p, y)
SELECT 'Multicolumn' AS entity, j.p AS instance, 'MutualInformation' AS name,
       sum((c / n) * ln((c / n) / ((cx / n) * (cy / n)))) AS value
FROM j JOIN n USING (p) JOIN mx USING (p, x) JOIN my USING (p, y) GROUP BY j.p
"""

HISTOGRAM_SQL = """
WITH s AS (
  SELECT 'star_rating' AS column_name, CAST(star_rating AS VARCHAR) AS v FROM reviews
  UNION ALL SELECT 'insight', insight FROM reviews
  UNION ALL SELECT 'marketplace', marketplace FROM reviews)
SELECT column_name, coalesce(v, 'NullValue') AS value, count(*) AS absolute,
       count(*) / (SELECT count(*) FROM reviews) AS ratio
FROM s GROUP BY column_name, v
"""

NUMERIC_SUMMARY_SQL = """
SELECT 'Column' AS entity, c AS instance, name, value FROM (
""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS c, '{n}' AS name, CAST({f}({c}) AS DOUBLE) AS value FROM reviews"
    for c in NUMERIC_COLUMNS
    for n, f in (("Minimum", "min"), ("Maximum", "max"), ("Sum", "sum"), ("StandardDeviation", "stddev_pop"))
) + "\n) WHERE value IS NOT NULL"

TEXT_LENGTH_SQL = """
SELECT 'Column' AS entity, c AS instance, name, value FROM (
""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS c, '{n}' AS name, CAST({f}(length({c})) AS DOUBLE) AS value FROM reviews"
    for c in ("review_id", "product_title", "review_headline", "review_body")
    for n, f in (("MinLength", "min"), ("MaxLength", "max"))
) + "\n) WHERE value IS NOT NULL"

PATTERN_MATCH_SQL = """
SELECT 'Column' AS entity, c AS instance, 'PatternMatch' AS name, value FROM (
  SELECT 'review_id' AS c, count(*) FILTER (WHERE regexp_full_match(review_id, 'R[0-9A-Z]{12}')) / count(*) AS value FROM reviews
  UNION ALL SELECT 'product_id', count(*) FILTER (WHERE regexp_full_match(product_id, 'B[0-9A-Z]{9}')) / count(*) FROM reviews
  UNION ALL SELECT 'marketplace', count(*) FILTER (WHERE regexp_full_match(marketplace, '[A-Z]{2}')) / count(*) FROM reviews
) WHERE value IS NOT NULL
"""

PROFILE_SQL_COLUMNS = (
    ("review_id", "string"), ("marketplace", "string"), ("customer_id", "bigint"), ("product_id", "string"),
    ("product_parent", "bigint"), ("product_title", "string"), ("product_category", "string"),
    ("star_rating", "int"), ("helpful_votes", "int"), ("total_votes", "int"), ("insight", "string"),
    ("review_headline", "string"), ("review_body", "string"), ("review_date", "date"), ("review_year", "int"),
    ("ingested_at", "timestamp_ntz"),
)

PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) / count(*) AS completeness, "
    f"count(DISTINCT {c}) AS distinct_values, "
    + (
        f"CAST(min({c}) AS DOUBLE) AS minimum, CAST(max({c}) AS DOUBLE) AS maximum, "
        f"avg({c}) AS mean, stddev_pop({c}) AS stddev"
        if t in ("int", "bigint")
        else "NULL::DOUBLE AS minimum, NULL::DOUBLE AS maximum, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev"
    )
    + " FROM reviews"
    for c, t in PROFILE_SQL_COLUMNS
)

CORRELATION_MATRIX_SQL = "\nUNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND NOT isnan(corr({a}, {b})) THEN corr({a}, {b}) END AS r FROM reviews"
    for i, a in enumerate(NUMERIC_COLUMNS)
    for b in NUMERIC_COLUMNS[i + 1:]
)

QUALITY_BY_CATEGORY_SQL = """
WITH a AS (
  SELECT product_category, count(*) AS n, count(review_id) AS nid, count(DISTINCT review_id) AS did,
         avg(star_rating) AS mean_star,
         count(*) FILTER (WHERE star_rating >= 4.0) AS top,
         corr(total_votes, star_rating) AS c1, corr(total_votes, helpful_votes) AS c2,
         count(*) FILTER (WHERE review_year >= 1996) AS y1,
         count(*) FILTER (WHERE review_year <= 2017) AS y2,
         count(*) FILTER (WHERE review_year >= 1996 AND review_year <= 2017) AS y3,
         count(*) FILTER (WHERE insight = 'Y' OR insight = 'N') AS ins
  FROM reviews GROUP BY product_category)
SELECT * FROM (
  SELECT product_category, 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(n AS DOUBLE) AS value FROM a
  UNION ALL SELECT product_category, 'Column', 'review_id', 'Completeness', nid / n FROM a
  UNION ALL SELECT product_category, 'Column', 'review_id', 'Distinctness', did / nid FROM a WHERE nid > 0
  UNION ALL SELECT product_category, 'Column', 'star_rating', 'Mean', mean_star FROM a
  UNION ALL SELECT product_category, 'Column', 'top star_rating', 'Compliance', top / n FROM a
  UNION ALL SELECT product_category, 'Multicolumn', 'total_votes,star_rating', 'Correlation', c1 FROM a
  UNION ALL SELECT product_category, 'Multicolumn', 'total_votes,helpful_votes', 'Correlation', c2 FROM a
  UNION ALL SELECT product_category, 'Column', 'after-1996 review_year', 'Compliance', y1 / n FROM a
  UNION ALL SELECT product_category, 'Column', 'before-2017 review_year', 'Compliance', y2 / n FROM a
  UNION ALL SELECT product_category, 'Column', 'range1996to2017 review_year', 'Compliance', y3 / n FROM a
  UNION ALL SELECT product_category, 'Column', 'values insight', 'Compliance', ins / n FROM a
) WHERE value IS NOT NULL AND NOT isnan(value)
"""

# The same report grouped by marketplace instead of category.
QUALITY_BY_MARKETPLACE_SQL = QUALITY_BY_CATEGORY_SQL.replace("product_category", "marketplace")

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM reviews"

DUPLICATE_KEYS_SQL = """
SELECT review_id, count(*) AS occurrences, count(DISTINCT reviews) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) >= 2
"""

LATE_ARRIVAL_SQL = """
SELECT review_year, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', review_date, CAST(ingested_at AS DATE)) >= 30) AS late_rows,
       count(*) FILTER (WHERE date_diff('day', review_date, CAST(ingested_at AS DATE)) >= 30) / count(*) AS late_share,
       CAST(max(date_diff('day', review_date, CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM reviews GROUP BY review_year
"""

CUSTOM_SQL_SQL = """
SELECT product_category, count(*) AS reviews, avg(star_rating) AS mean_rating
FROM reviews WHERE review_year >= 2010 GROUP BY product_category
"""

SCAN_REVIEWS_SQL = "SELECT * FROM reviews"
