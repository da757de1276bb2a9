"""Loading landed listing CSV files into tables, and the bookkeeping around loads.

``listing_lines`` holds the physical lines of landed files; :mod:`kelpie.sources.landings`
turns them into records. A *landing* is one ``(file_name, landed_at)``; a file that lands
twice is loaded twice.

Landings are applied in ``landed_at`` order, ties by ``file_name``. All landings pending
in one run are written in a single Spark write whose result equals applying them one at a
time: each landing gets its own load time (the run's time plus its position in landing
order, in microseconds), so rows of one landing share a stamp and later landings have
later stamps. A run therefore costs one distributed write, not one job per file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions.ordering import with_ordinal
from kelpie.functions import parsing as P
from kelpie.operators import keyed
from kelpie.operators.keyed_table import KeyedTable
from kelpie.operators.writers import append_table, create_table_if_absent, insert_select, overwrite_jdbc, read_jdbc
from kelpie.sources.files import read_table
from kelpie.sources.landings import LANDING, LISTING_COLUMNS, landing_records, parse_records, scan_landings
from kelpie.workspace import cut_lineage, new_area

STAMP = "last_upd_timestamp"
# Columns a listing record must have.
FIELD_COUNT = len(LISTING_COLUMNS)


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The physical lines of landed listing CSV files."""
    return read_table(spark, folder, "listing_lines")


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every landing as 14 string columns plus the landing's name and time."""
    return scan_landings(lines(spark, folder))


def landing_order(landings: DataFrame) -> DataFrame:
    """One row per landing with ``landing_ordinal``: 1 for the first in landed_at order,
    ties by file_name. ``landings`` holds ``file_name, landed_at`` (repeats allowed), for
    example the raw landed lines, which is far cheaper than the parsed records."""
    return with_ordinal(landings.select(*LANDING).distinct(), list(LANDING), "landing_ordinal")


def stamp_by_landing(records: DataFrame, landings: DataFrame, column: str = STAMP) -> DataFrame:
    """Stamp each record with its landing's load time: the run's time plus the landing's
    position in landing order, in microseconds. The landing list has one row per file."""
    order = landing_order(landings)
    run_time = F.unix_micros(F.current_timestamp())
    stamped = records.join(order, list(LANDING))
    return stamped.withColumn(column, F.timestamp_micros(run_time + F.col("landing_ordinal")))


def append_load(records: DataFrame, landings: DataFrame, target: str) -> None:
    """Append every landing to the path table ``target``, each stamped with its load time."""
    rows = stamp_by_landing(records, landings).select(*LISTING_COLUMNS, STAMP)
    append_table(rows, target)


def job_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing into a new path table by append and read the table back."""
    target = new_area(spark, "listings-append")
    append_load(scan_csv(spark, folder), lines(spark, folder), target)
    return spark.read.parquet(target)


def upsert_load(table: KeyedTable, records: DataFrame, landings: DataFrame) -> None:
    """Write landings by key into a keyed table: for each id, the last record in file order
    of the last landing holding it replaces the stored row or is inserted. Records with a
    null id are rejected."""
    stamped = stamp_by_landing(records.where(F.col("id").isNotNull()), landings)
    ordered = stamped.select(*LISTING_COLUMNS, STAMP, "landing_ordinal", "line_no")
    latest = keyed.pick_per_key(ordered, ["id"], ["landing_ordinal", "line_no"])
    table.upsert(latest.select(*LISTING_COLUMNS, STAMP))


def job_upsert_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the listing snapshot as a keyed table, load every landing into it by key and
    read the table back."""
    snap = read_table(spark, folder, "listing_snapshot").select(
        *LISTING_COLUMNS, F.col(STAMP).cast("timestamp").alias(STAMP)
    )
    table = KeyedTable.create(spark, new_area(spark, "listings-keyed"), ["id"], snap)
    landed = lines(spark, folder)
    upsert_load(table, parse_records(landing_records(landed)), landed)
    return table.read()


LISTING_TABLE_DDL = ", ".join(f"{c} string" for c in LISTING_COLUMNS)


def sql_load(spark: SparkSession, records: DataFrame, table: str, location: str, view: str) -> None:
    """Expose records under a temporary name, create the catalog table at ``location``
    unless it exists, and insert the records by column position."""
    records.select(*LISTING_COLUMNS).createOrReplaceTempView(view)
    create_table_if_absent(spark, table, LISTING_TABLE_DDL, location)
    insert_select(spark, table, view)


def job_sql_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landings through SQL into a new catalog table and read it back by name."""
    suffix = uuid.uuid4().hex[:10]
    table = f"listings_sql_{suffix}"
    sql_load(spark, scan_csv(spark, folder), table, new_area(spark, "listings-sql"), f"landed_{suffix}")
    return spark.table(table)


def warehouse_load(
    records: DataFrame, landings: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Replace a database table with each landing in turn, in landing order.

    Every landing replaces the whole table, so a reader always sees one landing, and after the
    run the last one. The records are parsed once and stored apart by landing, so each step reads
    its own landing only; the driver holds the names and times of the landings.
    """
    spark, part = records.sparkSession, F.xxhash64(*LANDING).alias("_landing")
    area = new_area(spark, "parsed-landings")
    parted = records.select("*", part)
    parted.hint("rebalance", "_landing").write.partitionBy("_landing").parquet(area)
    stored = spark.read.schema(parted.schema).parquet(area)
    for landing in landings.select(*LANDING, part).distinct().orderBy("landed_at", "file_name").collect():
        file_name, landed_at = (F.col(c).eqNullSafe(F.lit(landing[c])) for c in LANDING)
        own = stored.where((F.col("_landing") == landing["_landing"]) & file_name & landed_at)
        overwrite_jdbc(own.select(*LISTING_COLUMNS), url, table, properties)


# An in-process Derby database: it lives inside the Spark JVM and opens no port.
EMBEDDED_WAREHOUSE_URL = "jdbc:derby:memory:kelpie_warehouse;create=true"


def job_warehouse_load(spark: SparkSession, folder: str, url: str = EMBEDDED_WAREHOUSE_URL) -> DataFrame:
    """Replace a database table with the landings in order and read it back over JDBC."""
    table = f"LISTINGS_{uuid.uuid4().hex[:10].upper()}"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if url.startswith("jdbc:derby:") else {}
    warehouse_load(scan_csv(spark, folder), lines(spark, folder), url, table, props)
    out = read_jdbc(spark, url, table, props)
    return out.select(*[F.col(c.upper()).alias(c) if c.upper() in out.columns else F.col(c) for c in LISTING_COLUMNS])


def quarantine_split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed records into loadable rows and bad records with a reason.

    ``field_count``: other than 14 fields; ``missing_id``: id null or blank after trimming.
    """
    reason = F.when(F.col("field_count") != FIELD_COUNT, "field_count").when(P.trimmed("id").isNull(), "missing_id")
    tagged = records.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(*LISTING_COLUMNS, *LANDING)
    bad = tagged.where(F.col("reason").isNotNull()).select(
        *LANDING, "line_no", "reason", F.col("field_count").cast("int"), "raw"
    )
    return good, bad


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write good records to the target and bad ones to a quarantine table; return the
    quarantine read back."""
    # Parsed once into the shared checkpoint folder; both writes read that copy.
    records = cut_lineage(parse_records(landing_records(lines(spark, folder))))
    good, bad = quarantine_split(records)
    area = new_area(spark, "listings-quarantine")
    good.write.parquet(f"{area}/target")
    bad.write.parquet(f"{area}/quarantine")
    return spark.read.parquet(f"{area}/quarantine")


def landing_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: records, malformed records, id and price completeness, room-type share."""
    from kelpie.plans.listings import ROOM_TYPES

    landed = lines(spark, folder)
    records = parse_records(landing_records(landed))
    per = records.groupBy(*LANDING).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("field_count") != FIELD_COUNT).alias("bad_field_count"),
        F.count("id").alias("ids"),
        F.count("price").alias("prices"),
        F.count_if(F.col("room_type").isin(*ROOM_TYPES)).alias("rooms"),
    )
    # Every landing gets a row, also one whose file holds nothing but a header.
    out = landed.select(*LANDING).distinct().join(per, list(LANDING), "left")
    return out.select(
        *LANDING,
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("bad_field_count"), F.lit(0)).cast("bigint").alias("bad_field_count"),
        F.try_divide(F.col("ids"), F.col("records")).cast("double").alias("id_completeness"),
        F.try_divide(F.col("prices"), F.col("records")).cast("double").alias("price_completeness"),
        F.try_divide(F.col("rooms"), F.col("records")).cast("double").alias("room_type_compliance"),
    )


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """The log of load attempts."""
    return read_table(spark, folder, "load_runs")


def succeeded(status: Column) -> Column:
    """Whether a logged status means success: trimmed, any case, ``SUCCEEDED``."""
    return F.coalesce(F.upper(P.trimmed(status)) == "SUCCEEDED", F.lit(False))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each successful attempt's reported row count against its file's record count (over
    the file's first landing)."""
    records = landing_records(lines(spark, folder)).where(~F.col("is_header"))
    first = lines(spark, folder).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    counts = records.join(first, list(LANDING), "left_semi").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records")
    )
    files = first.join(counts, "file_name", "left").select(
        "file_name", F.coalesce(F.col("records"), F.lit(0)).alias("records")
    )
    done = runs(spark, folder).where(succeeded(F.col("status")))
    out = done.join(files, "file_name", "left")
    return out.select(
        "run_id", "file_name", "load_mode", "rows_written", F.col("records").cast("bigint"),
        F.coalesce(F.col("rows_written") == F.col("records"), F.lit(False)).alias("matches"),
    )


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """How well the run log and the landed files refer to each other, as two metrics."""
    log = runs(spark, folder).select("file_name")
    landed = lines(spark, folder).select("file_name").distinct()
    named = log.select("file_name").distinct()
    forward = log.join(landed.withColumn("hit", F.lit(True)), "file_name", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("k")
    )
    backward = landed.join(named.withColumn("hit", F.lit(True)), "file_name", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("k")
    )

    def shaped(df: DataFrame, instance: str) -> DataFrame:
        return df.where(F.col("n") > 0).select(
            F.lit("Multicolumn").alias("entity"), F.lit(instance).alias("instance"),
            F.lit("ReferentialIntegrity").alias("name"), (F.col("k") / F.col("n")).cast("double").alias("value"),
        )

    return shaped(forward, "load_runs.file_name,listing_lines.file_name").unionByName(
        shaped(backward, "listing_lines.file_name,load_runs.file_name")
    )


def dispatch_arguments(events: DataFrame) -> DataFrame:
    """The arguments a load script receives, read from each invocation event.

    Keys match exactly; ``input_path`` falls back to ``INPUT_PATH`` when absent; a missing
    key gives null. Events that are not JSON objects are rejected (left out).
    """
    keys = F.json_object_keys("event_body")
    body = F.col("event_body")

    def value(key: str) -> Column:
        return F.get_json_object(body, f"$['{key}']")
    input_path = F.when(F.array_contains(keys, "input_path"), value("input_path")).otherwise(value("INPUT_PATH"))
    return events.where(keys.isNotNull()).select(
        "run_id", "request_id",
        value("SCRIPT_BUCKET").alias("script_bucket"),
        value("SPARK_SCRIPT").alias("script"),
        input_path.alias("input_path"),
        value("output_path").alias("output_path"),
    )


def job_dispatch_event(spark: SparkSession, folder: str) -> DataFrame:
    """The script arguments of every logged invocation event."""
    return dispatch_arguments(runs(spark, folder))


REFERENTIAL_INTEGRITY_SQL = """
SELECT 'Multicolumn' AS entity, 'load_runs.file_name,listing_lines.file_name' AS instance, 'ReferentialIntegrity' AS name,
       count(*) FILTER (WHERE file_name IN (SELECT file_name FROM listing_lines)) / count(*) AS value
FROM load_runs HAVING count(*) > 0
UNION ALL
SELECT 'Multicolumn', 'listing_lines.file_name,load_runs.file_name', 'ReferentialIntegrity',
       count(*) FILTER (WHERE file_name IN (SELECT file_name FROM load_runs)) / count(*)
FROM (SELECT DISTINCT file_name FROM listing_lines) HAVING count(*) > 0
"""

DISPATCH_EVENT_SQL = """
SELECT run_id, request_id,
       json_extract_string(event_body, '$.SCRIPT_BUCKET') AS script_bucket,
       json_extract_string(event_body, '$.SPARK_SCRIPT') AS script,
       CASE WHEN list_contains(json_keys(event_body), 'input_path') THEN json_extract_string(event_body, '$.input_path')
            ELSE json_extract_string(event_body, '$.INPUT_PATH') END AS input_path,
       json_extract_string(event_body, '$.output_path') AS output_path
FROM load_runs
"""
