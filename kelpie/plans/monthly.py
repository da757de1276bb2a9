"""Monthly quality of ingested reviews: metric history, anomaly checks and incremental state.

A month is a calendar month of ``ingested_at``; its rows are the reviews ingested in it.
The monthly series has one row per month, so the steps that walk it in order (previous
month, running state) work on a table of a few hundred rows, never on the reviews.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.functions import metrics as M
from kelpie.operators.writers import overwrite_partitions
from kelpie.sources.files import read_table
from kelpie.workspace import new_area

def monthly_metrics() -> list[M.Metric]:
    """The monthly metrics, with the quality report's definitions and labels."""
    return [
        M.size(),
        M.completeness("review_id"),
        M.mean("star_rating"),
        M.compliance("values insight", "insight == 'Y' or insight == 'N'"),
    ]


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the calendar month of ``ingested_at``."""
    return df.withColumn("month", F.to_date(F.date_trunc("month", F.col("ingested_at"))))


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The product-review table."""
    return read_table(spark, folder, "reviews")


def record_monthly_metrics(reviews_df: DataFrame, history: str) -> None:
    """Compute the monthly metrics of the given reviews and store them in the history table,
    partitioned by month. Months present in the input replace their earlier rows; other
    months stay as they are, so rerunning a month replaces it."""
    rows = M.metrics_table(with_month(reviews_df), monthly_metrics(), by=["month"])
    overwrite_partitions(rows.select("entity", "instance", "name", "value", "month"), history, ["month"])


def metrics_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly metrics for every month into a history table and read it back; the
    latest month is then rerun, replacing its rows."""
    df = reviews(spark, folder)
    history = new_area(spark, "monthly-metrics")
    record_monthly_metrics(df, history)
    last = with_month(df).agg(F.max("month").alias("m"))
    rerun = with_month(df).join(F.broadcast(last), F.col("month") == F.col("m"), "left_semi").drop("month")
    record_monthly_metrics(rerun, history)
    return spark.read.parquet(history).select("month", "entity", "instance", "name", "value")


def monthly_sizes(df: DataFrame) -> DataFrame:
    """Rows ingested per month, for months with rows."""
    return with_month(df).groupBy("month").agg(F.count(F.lit(1)).alias("size"))


def anomaly_rate_of_change(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose row count is above double or below half the previous month with data."""
    sizes = monthly_sizes(reviews(spark, folder))
    # One row per month: the ordered window runs over the monthly series only.
    previous = F.lag("size").over(Window.orderBy("month"))
    out = sizes.withColumn("previous_size", previous).where(F.col("previous_size").isNotNull())
    ratio = F.col("size") / F.col("previous_size")
    return out.select(
        "month", F.col("size").cast("bigint"), F.col("previous_size").cast("bigint"), ratio.cast("double").alias("ratio"),
        ((ratio > 2.0) | (ratio < 0.5)).alias("is_anomaly"),
    )


# How far from the mean, in standard deviations, a normal month may be.
NORMAL_DEVIATIONS = 3.0
# Share of the series, from its start, that only trains the range and is never flagged.
WARM_UP_SHARE = 0.1


def online_normal_flagger(deviations: float = NORMAL_DEVIATIONS, warm_up_share: float = WARM_UP_SHARE):
    """A pandas function over one series (``month, size``) that walks it in order and flags
    a point outside mean +- ``deviations`` stddev of the earlier unflagged points, once past
    the warm-up share. Flagged points are left out of later means.

    It is built as a closure so that tasks receive it whole, without importing this module.
    """

    def flag(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        values = [int(v) for v in series["size"].tolist()]
        warm_up = math.ceil(warm_up_share * len(values))
        kept: list[float] = []
        means, stds, flags = [], [], []
        for i, x in enumerate(values):
            if kept:
                mu = sum(kept) / len(kept)
                sd = math.sqrt(sum((v - mu) ** 2 for v in kept) / len(kept))
            else:
                mu = sd = None
            flagged = i >= warm_up and mu is not None and (x > mu + deviations * sd or x < mu - deviations * sd)
            means.append(mu)
            stds.append(sd)
            flags.append(bool(flagged))
            if not flagged:
                kept.append(float(x))
        return pd.DataFrame(
            {"month": series["month"].tolist(), "size": values, "mean": means, "stddev": stds, "is_anomaly": flags}
        )

    return flag


def anomaly_online_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Flag months whose count leaves the normal range learned from earlier months.

    The walk is sequential by nature; it runs in one pandas task per series over the
    monthly counts (one row per month), never over the reviews themselves.
    """
    sizes = monthly_sizes(reviews(spark, folder)).withColumn("series", F.lit("reviews"))
    flag = online_normal_flagger()
    out = sizes.groupBy("series").applyInPandas(
        lambda pdf: flag(pdf[["month", "size"]]),
        "month date, size bigint, mean double, stddev double, is_anomaly boolean",
    )
    return out


# Counters of the mergeable monthly state, summed across months.
STATE_COUNTERS = ("rows", "ids", "star_sum", "stars", "insight_ok", "new_ids")


def metrics_from_state(state: DataFrame) -> DataFrame:
    """The five incremental metrics from cumulative counters (one row per month)."""

    def cell(entity: str, instance: str, name: str, value) -> F.Column:
        return F.struct(
            F.lit(entity).alias("entity"), F.lit(instance).alias("instance"), F.lit(name).alias("name"),
            value.cast("double").alias("value"),
        )

    cells = F.array(
        cell("Dataset", "*", "Size", F.col("rows")),
        cell("Column", "review_id", "Completeness", F.try_divide(F.col("ids"), F.col("rows"))),
        cell("Column", "review_id", "Distinctness", F.try_divide(F.col("new_ids"), F.col("ids"))),
        cell("Column", "star_rating", "Mean", F.try_divide(F.col("star_sum"), F.col("stars"))),
        cell("Column", "values insight", "Compliance", F.try_divide(F.col("insight_ok"), F.col("rows"))),
    )
    out = state.select("month", F.inline(cells))
    return out.where(F.col("value").isNotNull()).select("month", "entity", "instance", "name", "value")


def monthly_state(df: DataFrame) -> DataFrame:
    """Mergeable metric state of each month's own rows.

    Sums and counts add up across months. For distinctness, a review id counts as new in
    the first month that holds it, so the number of distinct ids up to a month is the sum
    of new ids over the months so far.
    """
    m = with_month(df)
    first_seen = (
        m.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    own = m.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("review_id").alias("ids"),
        F.sum("star_rating").alias("star_sum"),
        F.count("star_rating").alias("stars"),
        F.count_if(F.col("insight").isin("Y", "N")).alias("insight_ok"),
    )
    return own.join(first_seen, "month", "left").fillna(0, ["new_ids"])


def incremental_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of all rows ingested up to each month, from saved mergeable state.

    Each month's state is computed from that month's rows alone and saved; the cumulative
    metrics fold the saved states in month order (a running sum over the monthly table),
    so no month's rows are read twice.
    """
    area = new_area(spark, "incremental-state")
    monthly_state(reviews(spark, folder)).write.parquet(area)
    state = spark.read.parquet(area)
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = state.select("month", *[F.sum(c).over(upto).alias(c) for c in STATE_COUNTERS])
    return metrics_from_state(sums)


def advance_month(spark: SparkSession, month_rows: DataFrame, month: str, state: str) -> DataFrame:
    """One incremental step: fold one month's reviews into the state saved under ``state``.

    The state holds ``counters`` (the cumulative counters after each month, one row per
    month) and ``seen`` (the review ids met so far, stored under the month that first met
    them). Only ``month_rows`` and that state are read. Both are written with dynamic
    partition overwrite under this month, so re-running a month replaces its step.
    Returns the month's cumulative metrics.
    """
    from kelpie.operators.writers import existing_schema

    counters_path, seen_path = f"{state}/counters", f"{state}/seen"
    m = F.lit(month).cast("date")
    partial = month_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("review_id").alias("ids"),
        F.coalesce(F.sum("star_rating"), F.lit(0)).alias("star_sum"),
        F.count("star_rating").alias("stars"),
        F.count_if(F.col("insight").isin("Y", "N")).alias("insight_ok"),
        F.lit(0).cast("bigint").alias("new_ids"),
    )
    ids = month_rows.where(F.col("review_id").isNotNull()).select("review_id").distinct()
    parts = [partial]
    if existing_schema(spark, seen_path) is not None:
        earlier = spark.read.parquet(seen_path).where(F.col("month") < m).select("review_id")
        ids = ids.join(earlier, "review_id", "left_anti")
    overwrite_partitions(ids.withColumn("month", m), seen_path, ["month"])
    fresh = spark.read.parquet(seen_path).where(F.col("month") == m)
    zeros = [F.lit(0).cast("bigint").alias(c) for c in STATE_COUNTERS if c != "new_ids"]
    parts.append(fresh.agg(*zeros, F.count(F.lit(1)).alias("new_ids")))
    if existing_schema(spark, counters_path) is not None:
        # The counters table has one row per month, so taking the latest is a tiny sort.
        previous = spark.read.parquet(counters_path).where(F.col("month") < m).orderBy(F.desc("month")).limit(1)
        parts.append(previous.select(*STATE_COUNTERS))
    step = parts[0]
    for part in parts[1:]:
        step = step.unionByName(part)
    cumulative = step.agg(*[F.sum(c).cast("bigint").alias(c) for c in STATE_COUNTERS]).withColumn("month", m)
    overwrite_partitions(cumulative, counters_path, ["month"])
    return metrics_from_state(spark.read.parquet(counters_path).where(F.col("month") == m))


MONTHLY_METRICS_SQL = """
WITH m AS (SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS month FROM reviews),
a AS (SELECT month, count(*) AS n, count(review_id) AS nid, avg(star_rating) AS mean_star,
             count(*) FILTER (WHERE insight = 'Y' OR insight = 'N') AS ins FROM m GROUP BY month)
SELECT * FROM (
  SELECT month, 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(n AS DOUBLE) AS value FROM a
  UNION ALL SELECT month, 'Column', 'review_id', 'Completeness', nid / n FROM a
  UNION ALL SELECT month, 'Column', 'star_rating', 'Mean', mean_star FROM a
  UNION ALL SELECT month, 'Column', 'values insight', 'Compliance', ins / n FROM a
) WHERE value IS NOT NULL
"""

RATE_OF_CHANGE_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month, count(*) AS size FROM reviews GROUP BY 1),
l AS (SELECT month, size, lag(size) OVER (ORDER BY month) AS previous_size FROM s)
SELECT month, size, previous_size, size / previous_size AS ratio,
       (size / previous_size > 2.0 OR size / previous_size < 0.5) AS is_anomaly
FROM l WHERE previous_size IS NOT NULL
"""

INCREMENTAL_METRICS_SQL = """
WITH m AS (SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS month FROM reviews),
months AS (SELECT DISTINCT month FROM m),
a AS (SELECT k.month, count(*) AS n, count(r.review_id) AS nid, count(DISTINCT r.review_id) AS did,
             avg(r.star_rating) AS mean_star, count(*) FILTER (WHERE r.insight = 'Y' OR r.insight = 'N') AS ins
      FROM months k JOIN m r ON r.month <= k.month GROUP BY k.month)
SELECT * FROM (
  SELECT month, 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(n AS DOUBLE) AS value FROM a
  UNION ALL SELECT month, 'Column', 'review_id', 'Completeness', nid / n FROM a
  UNION ALL SELECT month, 'Column', 'review_id', 'Distinctness', CASE WHEN nid > 0 THEN did / nid END FROM a
  UNION ALL SELECT month, 'Column', 'star_rating', 'Mean', mean_star FROM a
  UNION ALL SELECT month, 'Column', 'values insight', 'Compliance', ins / n FROM a
) WHERE value IS NOT NULL
"""


# Review columns with few distinct values.
CATEGORICAL_COLUMNS = ("marketplace", "product_category", "star_rating", "insight")


def value_drift(rows: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """How far the distribution of each column's values moved from one period to the next with rows.

    ``distance`` is the greatest absolute difference between the shares that a value has of the
    rows of both periods; a value that one of them lacks has share 0 there, and null is a value. Rows
    are counted where they are read, so only distinct values of a period are shuffled.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = rows.select(period, F.inline(cells)).groupBy(period, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per period.
    periods = rows.groupBy(period).agg(F.count(F.lit(1)).alias("rows"))
    in_order = Window.orderBy(period)
    periods = periods.withColumn("previous", F.lag(period).over(in_order)).withColumn("next", F.lead(period).over(in_order))
    shares = counts.join(F.broadcast(periods), period).withColumn("share", F.col("n") / F.col("rows"))
    # Every share counts for its own period, and against the next one.
    sides = F.array(
        F.struct(F.col(period).alias("at"), F.col("share").alias("change")), F.struct(F.col("next").alias("at"), (-F.col("share")).alias("change"))
    )
    changes = shares.select("column_name", "value", F.inline(sides)).groupBy("column_name", "value", "at").agg(F.sum("change").alias("change"))
    distances = changes.groupBy("column_name", "at").agg(F.max(F.abs("change")).alias("distance"))
    known = periods.where("previous is not null").select(F.col(period).alias("at"), "previous")
    return distances.join(F.broadcast(known), "at").select(F.col("at").alias(period), "column_name", F.col("previous").alias(f"previous_{period}"), "distance")


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the values of each categorical review column moved from one ingest month to the next."""
    return value_drift(with_month(reviews(spark, folder)), "month", CATEGORICAL_COLUMNS)


DISTRIBUTION_DRIFT_SQL = """
WITH stacked AS (
    SELECT date_trunc('month', ingested_at)::DATE AS month, unnest([
        {'c': 'marketplace', 'v': marketplace}, {'c': 'product_category', 'v': product_category},
        {'c': 'star_rating', 'v': star_rating::VARCHAR}, {'c': 'insight', 'v': insight}]) AS cell
    FROM reviews
), cells AS (
    SELECT month, cell.c AS column_name, cell.v AS value, count(*) AS n FROM stacked GROUP BY ALL
), shares AS (
    SELECT month, column_name, value, n / sum(n) OVER (PARTITION BY month, column_name) AS share FROM cells
), months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS previous_month FROM (SELECT DISTINCT month FROM cells)
), sides AS (
    SELECT month, column_name, value, share FROM shares
    UNION ALL SELECT m.month, column_name, value, -share FROM shares JOIN months m ON m.previous_month = shares.month
), changes AS (
    SELECT month, column_name, value, abs(sum(share)) AS change FROM sides GROUP BY ALL
)
SELECT month, column_name, previous_month, max(change) AS distance
FROM changes JOIN months USING (month) WHERE previous_month IS NOT NULL GROUP BY ALL
"""
