"""Jobs over the keyed listing table and its update batches.

``listing_snapshot`` is the stored keyed table (key ``id``, unique); ``listing_updates``
holds changed listings in numbered batches, all fields as strings. Keys compare as exact
strings and rows with a null key are never written.

Replaying batches in order does not need a loop: applying batch after batch, where each
batch's row for an id replaces the stored one, leaves for every id the row of the
greatest batch that wrote it. So the table after any batch ``B`` is one aggregate over
the updates with ``batch_id <= B`` joined onto the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.functions import metrics as M
from kelpie.functions import parsing as P
from kelpie.operators import keyed
from kelpie.operators.keyed_table import KeyedTable, reject_null_keys
from kelpie.operators.profiling import data_type_classes
from kelpie.sources.files import read_table
from kelpie.sources.landings import LISTING_COLUMNS
from kelpie.workspace import new_area

# Listing columns after the key, in table order; the tie-breakers for equal times.
VALUE_COLUMNS = LISTING_COLUMNS[1:]


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The stored keyed listing table."""
    return read_table(spark, folder, "listing_snapshot")


def updates(spark: SparkSession, folder: str) -> DataFrame:
    """Changed listings in numbered batches, all fields as strings."""
    return read_table(spark, folder, "listing_updates")


def latest_update_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's update with the greatest extracted_at; ties to the greater batch_id, then
    to the greater listing values in table order."""
    return keyed.latest_per_key(updates(spark, folder), ["id"], ["extracted_at", "batch_id"], VALUE_COLUMNS)


def batch_winners(upd: DataFrame, through_batch: int | None = None) -> DataFrame:
    """The row each id holds after replaying batches (up to ``through_batch``) in order:
    its row from the greatest batch that wrote it, within that batch the greatest
    extracted_at, then the greater listing values. Adds ``commit_batch_id``."""
    rows = reject_null_keys(upd, ["id"])
    if through_batch is not None:
        rows = rows.where(F.col("batch_id") <= F.lit(through_batch))
    won = keyed.pick_per_key(rows, ["id"], ["batch_id", "extracted_at", *VALUE_COLUMNS])
    return won.withColumnRenamed("batch_id", "commit_batch_id")


def table_as_of(snap: DataFrame, upd: DataFrame, through_batch: int | None = None) -> DataFrame:
    """The keyed table right after batch ``through_batch`` (all batches when None):
    ``id``, the 13 listing columns and ``commit_batch_id`` (null if no batch wrote the id)."""
    won = batch_winners(upd, through_batch).select("id", *VALUE_COLUMNS, "commit_batch_id")
    kept = snap.join(won.select("id"), "id", "left_anti").select(
        "id", *VALUE_COLUMNS, F.lit(None).cast("bigint").alias("commit_batch_id")
    )
    return kept.unionByName(won)


# Default batch for the time-travel and incremental reads.
DEFAULT_BATCH = 1


def table_as_of_batch(spark: SparkSession, folder: str, batch: int = DEFAULT_BATCH) -> DataFrame:
    """Time travel: the keyed listing table right after batch ``batch`` was applied."""
    return table_as_of(snapshot(spark, folder), updates(spark, folder), batch)


def read_changes_since(spark: SparkSession, folder: str, batch: int = DEFAULT_BATCH) -> DataFrame:
    """Current rows of the ids whose last write came from a batch after ``batch``."""
    won = batch_winners(updates(spark, folder))
    return won.where(F.col("commit_batch_id") > F.lit(batch)).select("id", *VALUE_COLUMNS, "commit_batch_id")


def upsert_greatest_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every update into the stored table, the latest version of each id winning.

    Candidates are the stored row (its time is last_upd_timestamp) and every update (its
    time is extracted_at). The greatest time wins; on equal times an update beats the
    stored row, then the greater batch, then the greater listing values. The merged table
    is written as a new version of the keyed table and read back.
    """
    snap = snapshot(spark, folder)
    upd = reject_null_keys(updates(spark, folder), ["id"])
    stored = snap.select(
        "id", *VALUE_COLUMNS, F.col("last_upd_timestamp").alias("t"), F.lit(0).alias("source"),
        F.lit(None).cast("bigint").alias("batch_id"),
    )
    incoming = upd.select(
        "id", *VALUE_COLUMNS, F.col("extracted_at").alias("t"), F.lit(1).alias("source"), "batch_id"
    )
    won = keyed.pick_per_key(
        stored.unionByName(incoming), ["id"], ["t", "source", "batch_id", *VALUE_COLUMNS]
    )
    merged = won.select("id", *VALUE_COLUMNS, F.col("t").alias("last_upd_timestamp"), "batch_id")
    before = snap.select("id", *VALUE_COLUMNS, "last_upd_timestamp", F.lit(None).cast("bigint").alias("batch_id"))
    table = KeyedTable.create(spark, new_area(spark, "listings-merged"), ["id"], before)
    # Only ids whose winner is an update change; the stored row's buckets stay as they are.
    table.upsert(merged.where(F.col("batch_id").isNotNull()))
    return table.read()


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each updated id against the stored table: added, changed or unchanged, with
    the names of the changed listing columns in table order (null for added)."""
    after = latest_update_per_id(spark, folder).select("id", F.struct(*VALUE_COLUMNS).alias("a"))
    before = snapshot(spark, folder).select("id", F.struct(*VALUE_COLUMNS).alias("b"))
    joined = after.join(before, "id", "left")
    changed = keyed.changed_columns("b", "a", VALUE_COLUMNS)
    return joined.select(
        "id",
        F.when(F.col("b").isNull(), "added").when(F.size(changed) > 0, "changed").otherwise("unchanged").alias(
            "change"
        ),
        F.when(F.col("b").isNull(), F.lit(None).cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def near_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Listing ids written in several spellings (spaces, leading zeros) across both tables."""
    ids = snapshot(spark, folder).select("id").unionByName(updates(spark, folder).select("id"))
    return keyed.near_duplicate_keys(ids, "id")


# The room types a listing may have, exactly as written.
ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")


def listing_quality_metrics() -> list[M.Metric]:
    """The quality report's metric kinds over listing fields, numbers read from text."""
    price = P.money("price", "double")
    availability = P.decimal_number("availability_365")
    nights = P.decimal_number("minimum_nights")
    both = price.isNotNull() & nights.isNotNull()
    r = F.try_divide(
        F.regr_sxy(F.when(both, nights), F.when(both, price)),
        F.sqrt(F.regr_sxx(F.when(both, nights), F.when(both, price)) * F.regr_syy(F.when(both, nights), F.when(both, price))),
    )
    return [
        M.size(),
        M.completeness("id"),
        M.completeness("price"),
        M.completeness("host_name"),
        M.distinctness("id"),
        M.distinctness("host_name"),
        M.Metric("Column", "price", "Mean", F.avg(price)),
        M.rule_share("availability range", availability.between(0, 365)),
        M.rule_share("positive price", price > 0),
        M.rule_share("values room_type", F.col("room_type").isin(*ROOM_TYPES)),
        M.Metric("Multicolumn", "price,minimum_nights", "Correlation", r),
    ]


def listing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report's metric kinds over the stored listings, numbers read from text."""
    return M.metrics_table(snapshot(spark, folder), listing_quality_metrics())


def typed_listings(df: DataFrame) -> DataFrame:
    """Typed listing columns from their string fields; unreadable values become null."""
    return df.select(
        "id", "shape", "name", "host_name", "neighbourhood_group", "neighbourhood", "room_type",
        P.money("price", "decimal(12,2)").alias("price"),
        P.integer("minimum_nights").alias("minimum_nights"),
        P.integer("number_of_reviews").alias("number_of_reviews"),
        P.day("last_review").alias("last_review"),
        P.decimal_number("reviews_per_month", "double").alias("reviews_per_month"),
        P.integer("calculated_host_listings_count").alias("calculated_host_listings_count"),
        P.integer("availability_365").alias("availability_365"),
        "last_upd_timestamp",
    )


def cast_listing_types(spark: SparkSession, folder: str) -> DataFrame:
    """The stored listings with typed numbers and dates; unreadable values become null."""
    return typed_listings(snapshot(spark, folder))


def listing_host_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's declared per-host count against the host's actual listing count.

    Host counts come from one aggregate joined back on host_name; a host with a third of
    all listings is one row of that aggregate.
    """
    snap = snapshot(spark, folder)
    counts = snap.where(F.col("host_name").isNotNull()).groupBy("host_name").agg(
        F.count(F.lit(1)).alias("actual")
    )
    declared = P.integer("calculated_host_listings_count")
    out = snap.select("id", "host_name", declared.alias("declared")).join(counts, "host_name", "left")
    return out.select(
        "id", "host_name", "declared", F.col("actual").cast("bigint"),
        F.coalesce(F.col("declared") == F.col("actual"), F.lit(False)).alias("matches"),
    )


def update_value_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing-update column, how many values read as integral, fractional, boolean, other or null."""
    return data_type_classes(updates(spark, folder), LISTING_COLUMNS)


_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in VALUE_COLUMNS)
_COLS = ", ".join(VALUE_COLUMNS)

LATEST_PER_KEY_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM listing_updates WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, batch_id DESC, {_TIE_ORDER}) = 1
"""

UPSERT_GREATEST_WINS_SQL = f"""
WITH c AS (
  SELECT id, {_COLS}, last_upd_timestamp AS t, 0 AS src, CAST(NULL AS BIGINT) AS batch_id FROM listing_snapshot
  UNION ALL
  SELECT id, {_COLS}, extracted_at, 1, batch_id FROM listing_updates WHERE id IS NOT NULL)
SELECT id, {_COLS}, t AS last_upd_timestamp, batch_id FROM c
QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC, src DESC, batch_id DESC NULLS LAST, {_TIE_ORDER}) = 1
"""

_WINNERS = f"""
w AS (SELECT * FROM listing_updates WHERE id IS NOT NULL AND batch_id <= {{b}}
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, extracted_at DESC, {_TIE_ORDER}) = 1)"""

TABLE_AS_OF_BATCH_SQL = f"""
WITH {_WINNERS.format(b=DEFAULT_BATCH)}
SELECT id, {_COLS}, CAST(NULL AS BIGINT) AS commit_batch_id FROM listing_snapshot WHERE id NOT IN (SELECT id FROM w)
UNION ALL SELECT id, {_COLS}, batch_id FROM w
"""

READ_CHANGES_SINCE_SQL = f"""
WITH {_WINNERS.format(b=2**62)}
SELECT id, {_COLS}, batch_id AS commit_batch_id FROM w WHERE batch_id > {DEFAULT_BATCH}
"""

NEAR_DUPLICATE_KEYS_SQL = """
WITH ids AS (SELECT id FROM listing_snapshot UNION ALL SELECT id FROM listing_updates WHERE id IS NOT NULL),
n AS (SELECT id, CASE WHEN ltrim(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '0') = ''
                        AND regexp_replace(id, '^\\s+|\\s+$', '', 'g') <> '' THEN '0'
                      ELSE ltrim(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '0') END AS normal_id FROM ids)
SELECT normal_id, list_sort(list_distinct(list(id))) AS spellings, count(*) AS rows
FROM n GROUP BY normal_id HAVING count(DISTINCT id) >= 2
"""

HOST_COUNT_CHECK_SQL = """
WITH c AS (SELECT host_name, count(*) AS actual FROM listing_snapshot WHERE host_name IS NOT NULL GROUP BY host_name),
s AS (SELECT id, host_name,
             CASE WHEN regexp_full_match(trim(calculated_host_listings_count), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(calculated_host_listings_count) AS INTEGER) END AS declared
      FROM listing_snapshot)
SELECT id, s.host_name, declared, actual, coalesce(declared = actual, false) AS matches
FROM s LEFT JOIN c USING (host_name)
"""

DATA_TYPE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE regexp_full_match({c}, '[+-]?[0-9]+')) AS integral,
  count(*) FILTER (WHERE NOT regexp_full_match({c}, '[+-]?[0-9]+') AND regexp_full_match({c}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)')) AS fractional,
  count(*) FILTER (WHERE lower({c}) IN ('true', 'false')) AS boolean,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '[+-]?[0-9]+')
                   AND NOT regexp_full_match({c}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)') AND lower({c}) NOT IN ('true', 'false')) AS other
FROM listing_updates"""
    for c in LISTING_COLUMNS
)


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each listing with the period in which it was current.

    The stored row and all updates are placed by their own time, whichever batch brought them. Of
    several rows of an id and time the one that a merge would keep counts. Versions equal to the one
    before them are left out, so periods follow each other without gaps and the last one is open.
    Rows are reduced per id and time first; the versions of one id are then put in order together.
    """
    version = F.struct(*VALUE_COLUMNS).alias("version")
    stored = snapshot(spark, folder).select("id", F.col("last_upd_timestamp").alias("valid_from"), F.lit(0).alias("source"), F.lit(None).cast("bigint").alias("batch_id"), version)
    incoming = reject_null_keys(updates(spark, folder), ["id"]).select("id", F.col("extracted_at").alias("valid_from"), F.lit(1).alias("source"), "batch_id", version)
    rows = keyed.pick_per_key(stored.unionByName(incoming), ["id", "valid_from"], ["source", "batch_id", "version"])
    by_time = Window.partitionBy("id").orderBy("valid_from")
    first = F.row_number().over(by_time) == 1
    changed = rows.withColumn("changed", first | ~F.col("version").eqNullSafe(F.lag("version").over(by_time))).where("changed")
    return changed.select("id", "version.*", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


LISTING_HISTORY_SQL = f"""
WITH rows AS (
    SELECT id, last_upd_timestamp AS valid_from, 0 AS source, NULL::BIGINT AS batch_id, {", ".join(VALUE_COLUMNS)} FROM listing_snapshot
    UNION ALL SELECT id, extracted_at, 1, batch_id, {", ".join(VALUE_COLUMNS)} FROM listing_updates WHERE id IS NOT NULL
), one_each AS (
    SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY id, valid_from
        ORDER BY source DESC, batch_id DESC NULLS LAST, {", ".join(c + " DESC NULLS LAST" for c in VALUE_COLUMNS)}) = 1
), versions AS (
    SELECT *, ({", ".join(VALUE_COLUMNS)}) AS version FROM one_each
), changed AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from) = 1
        OR version::VARCHAR IS DISTINCT FROM lag(version::VARCHAR) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, {", ".join(VALUE_COLUMNS)}, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM changed
"""
