"""Table writers: append, partitioned and partition-replacing writes, compaction, catalog
tables and external databases.

Writers call Spark's own writers; the additions here are the checks Spark does not make
(a Parquet append accepts any schema silently) and the layouts the jobs rely on. Writes
never repartition by a data key, so a category holding a third of all rows is still
written by every task that holds some of it, not by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised before writing when a DataFrame does not fit its target's columns."""


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def existing_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of the table at ``path``, or None when nothing has been written there."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def check_schema(df: DataFrame, target: StructType) -> None:
    """Require the same column names (case-insensitive), order and types as the target."""
    if _describe(df.schema) != _describe(target):
        raise SchemaMismatch(
            f"columns {_describe(df.schema)} do not match the target's {_describe(target)}"
        )


def append_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Append rows to a path table after checking names and types against what is stored.

    A first append creates the table. A rerun appends the same rows again.
    """
    current = existing_schema(df.sparkSession, path, fmt)
    if current is not None:
        check_schema(df, current)
    df.write.format(fmt).options(**options).mode("append").save(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df`` stored as one folder per partition value."""
    df.write.format(fmt).mode("overwrite").partitionBy(*columns).save(path)


def overwrite_partitions(df: DataFrame, path: str, columns: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; all other partitions stay as they are."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .save(path)
    )


def table_size_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """``(bytes, data files)`` of the table at ``path``, from a distributed file listing.

    The ``binaryFile`` source reads a file's content only when its ``content`` column is
    selected, so summing ``length`` lists the files without opening them. Hidden and
    underscore-prefixed files (commit markers, checksums) are skipped as by every reader.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("files")).first()
    return int(row["bytes"]), int(row["files"])


def compact(spark: SparkSession, table: str, target_file_bytes: int) -> str:
    """Rewrite a catalog table stored as many small files into files of about the target size.

    The rows are rewritten to a new folder next to the old one, in
    ``ceil(bytes / target)`` files estimated from the old files. The scan already packs
    small files into read partitions, and ``coalesce`` merges those without a shuffle.
    Many tiny files carry much per-file overhead, so the rewritten data can be far smaller
    than the estimate; if it then spans more than ``ceil(new bytes / target) + 1`` files,
    the (now small) rewrite is rewritten once more with that count and the first rewrite,
    which this call made, is removed. The table is switched with one
    ``ALTER TABLE ... SET LOCATION``: readers see the old files or the new ones, never a
    mix. The old folder is left in place for whoever wrote it to remove once no reader
    needs it. Returns the new location.
    """
    from kelpie.workspace import remove_own_folder

    target = max(1, target_file_bytes)
    location = table_location(spark, table)
    fmt = table_format(spark, table)
    size, _ = table_size_bytes(spark, location)
    new_location = f"{location.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"
    spark.table(table).coalesce(max(1, -(-size // target))).write.format(fmt).save(new_location)
    new_size, new_files = table_size_bytes(spark, new_location)
    wanted = max(1, -(-new_size // target))
    if new_files > wanted + 1:
        first = new_location
        new_location = f"{location.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"
        spark.read.format(fmt).load(first).coalesce(wanted).write.format(fmt).save(new_location)
        remove_own_folder(spark, first)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{escape_sql_string(new_location)}'")
    spark.catalog.refreshTable(table)
    return new_location


def escape_sql_string(text: str) -> str:
    """Text made safe inside a single-quoted SQL literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def quote_identifier(name: str) -> str:
    """A possibly dotted name with each part in backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def table_location(spark: SparkSession, table: str) -> str:
    """Where a catalog table's files are."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {table} has no location")


def table_format(spark: SparkSession, table: str) -> str:
    """The data source a catalog table is stored with."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r["col_name"] == "Provider":
            return r["data_type"]
    return "parquet"


def create_table_if_absent(
    spark: SparkSession,
    table: str,
    schema: StructType | str,
    location: str,
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with columns, location and properties.

    An existing table is left exactly as it is, even if its columns differ.
    """
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema.fields
    )
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(
            f"'{escape_sql_string(k)}' = '{escape_sql_string(v)}'" for k, v in properties.items()
        ) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING {fmt} "
        f"LOCATION '{escape_sql_string(location)}'{props}"
    )


def insert_select(spark: SparkSession, table: str, view: str, by_name: bool = False) -> None:
    """``INSERT INTO table SELECT * FROM view``: by position, or by name when asked."""
    spark.sql(f"INSERT INTO {table} {'BY NAME ' if by_name else ''}SELECT * FROM {quote_identifier(view)}")


def register_external_table(
    spark: SparkSession, table: str, location: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Make files already at ``location`` queryable as ``table``; no file is copied or moved.

    Without a schema the columns come from the files. Returns the table read by name.
    """
    if schema is None:
        spark.catalog.createTable(table, path=location, source=fmt)
    else:
        spark.catalog.createTable(table, path=location, source=fmt, schema=schema)
    return spark.table(table)


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace the whole content of a table in an external database reached over JDBC."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).mode(
        "overwrite"
    ).save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table of an external database over JDBC."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()


def stamp_load_time(df: DataFrame, column: str = "last_upd_timestamp", at: str | None = None) -> DataFrame:
    """Add or replace a load-time column holding the same instant on every row."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)
