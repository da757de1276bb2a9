"""Streaming jobs: tables read as streams of files, processed until caught up.

Each job runs its stream to the end of the available input and then once more from the
saved checkpoint, as a restart would, before reading its output back; the restart must
neither repeat nor skip anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.operators.keyed_table import KeyedTable
from kelpie.plans.listings import VALUE_COLUMNS
from kelpie.sources.files import read_table
from kelpie.sources.landings import LANDING, LISTING_COLUMNS
from kelpie.streaming import loads as S
from kelpie.workspace import new_area


def _stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = read_table(spark, folder, table).schema
    return S.file_stream(spark, S.table_glob(folder, table), schema)


def stream_csv_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed listing files from a stream, stamping each micro-batch."""
    area = new_area(spark, "stream-append")
    for _ in range(2):
        S.append_landings(_stream(spark, folder, "listing_lines"), f"{area}/target", f"{area}/checkpoint")
    return S.read_epochs(spark, f"{area}/target", [*LISTING_COLUMNS, *LANDING, S.STAMP])


def stream_upsert_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply update batches from a stream to the stored keyed listing table."""
    area = new_area(spark, "stream-upsert")
    snap = read_table(spark, folder, "listing_snapshot").select(
        *LISTING_COLUMNS, F.col(S.STAMP).cast("timestamp").alias(S.STAMP)
    )
    table = KeyedTable.create(spark, f"{area}/table", ["id"], snap)
    order = ["batch_id", "extracted_at", *VALUE_COLUMNS]
    for _ in range(2):
        S.upsert_batches(_stream(spark, folder, "listing_updates"), table, f"{area}/checkpoint", order)
    return table.read()


def stream_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-category quality metrics over the review stream."""
    area = new_area(spark, "stream-metrics")
    columns = ["product_category", "rows", "review_id_completeness", "mean_star_rating", "top_star_share",
               "insight_compliance"]
    for _ in range(2):
        agg = _stream(spark, folder, "reviews").groupBy("product_category").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("review_id").alias("ids"),
            F.avg("star_rating").alias("mean_star_rating"),
            F.count_if(F.col("star_rating") >= 4).alias("top"),
            F.count_if(F.col("insight").isin("Y", "N")).alias("insight_ok"),
        )
        out = agg.select(
            "product_category", F.col("rows").cast("bigint"),
            (F.col("ids") / F.col("rows")).alias("review_id_completeness"),
            F.col("mean_star_rating").cast("double"),
            (F.col("top") / F.col("rows")).alias("top_star_share"),
            (F.col("insight_ok") / F.col("rows")).alias("insight_compliance"),
        )
        S.complete_results(out, f"{area}/target", f"{area}/checkpoint")
    return S.latest_epoch(spark, f"{area}/target", columns)


# A review arriving this many hours or more after the start of its review date is late.
LATE_AFTER_HOURS = 72


def is_late(review_date: str = "review_date", arrival: str = "ingested_at") -> F.Column:
    """A review arriving 72 hours or more after the start of its review date, or without one."""
    start = F.col(review_date).cast("timestamp_ntz")
    return F.col(review_date).isNull() | (F.col(arrival) >= start + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"))


def stream_late_review_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write late reviews to a late table and count on-time and late rows per review date."""
    area = new_area(spark, "stream-late")
    columns = read_table(spark, folder, "reviews").columns

    def late_rows(batch: DataFrame, epoch: S.Epoch) -> None:
        S.write_epoch(batch.where(is_late()).select(*columns), f"{area}/late", epoch)

    for _ in range(2):
        S.run_until_caught_up(_stream(spark, folder, "reviews"), f"{area}/late-checkpoint", late_rows)
        counts = _stream(spark, folder, "reviews").groupBy("review_date").agg(
            F.count_if(~is_late()).alias("on_time"), F.count_if(is_late()).alias("late")
        )
        S.complete_results(counts, f"{area}/counts", f"{area}/counts-checkpoint")
    out = S.latest_epoch(spark, f"{area}/counts", ["review_date", "on_time", "late"])
    return out.select("review_date", F.col("on_time").cast("bigint"), F.col("late").cast("bigint"))


def stream_dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first arrival of each review id from the review stream."""
    area = new_area(spark, "stream-dedupe")
    columns = read_table(spark, folder, "reviews").columns
    for _ in range(2):
        S.dedupe_first_arrival(_stream(spark, folder, "reviews"), "review_id", "ingested_at", f"{area}/target",
                               f"{area}/checkpoint")
    return S.read_epochs(spark, f"{area}/target", columns)


STREAM_QUALITY_METRICS_SQL = """
SELECT product_category, count(*) AS rows, count(review_id) / count(*) AS review_id_completeness,
       avg(star_rating) AS mean_star_rating,
       count(*) FILTER (WHERE star_rating >= 4) / count(*) AS top_star_share,
       count(*) FILTER (WHERE insight IN ('Y', 'N')) / count(*) AS insight_compliance
FROM reviews GROUP BY product_category
"""

STREAM_LATE_SPLIT_SQL = """
SELECT review_date,
       count(*) FILTER (WHERE NOT (review_date IS NULL OR ingested_at >= CAST(review_date AS TIMESTAMP) + INTERVAL 72 HOURS)) AS on_time,
       count(*) FILTER (WHERE review_date IS NULL OR ingested_at >= CAST(review_date AS TIMESTAMP) + INTERVAL 72 HOURS) AS late
FROM reviews GROUP BY review_date
"""

STREAM_DEDUPE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM reviews WHERE review_id IS NOT NULL)
QUALIFY row_number() OVER (
  PARTITION BY review_id ORDER BY ingested_at ASC, marketplace DESC NULLS LAST, customer_id DESC NULLS LAST,
  product_id DESC NULLS LAST, product_parent DESC NULLS LAST, product_title DESC NULLS LAST,
  product_category DESC NULLS LAST, star_rating DESC NULLS LAST, helpful_votes DESC NULLS LAST,
  total_votes DESC NULLS LAST, insight DESC NULLS LAST, review_headline DESC NULLS LAST,
  review_body DESC NULLS LAST, review_date DESC NULLS LAST, review_year DESC NULLS LAST) = 1
"""
