"""File sources: Parquet, one partition of a partitioned table, delimited text, typed reads.

All readers are plain ``spark.read`` calls, so Catalyst prunes columns and pushes filters
into the scan. No reader infers a schema from the data: CSV columns are strings and
Parquet uses its footer, or the schema the caller imposes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet under its own schema; every stored row, unchanged."""
    return spark.read.parquet(path)


def table_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(table_path(folder, table))


def scan_partition(spark: SparkSession, root: str, column: str, value: str) -> DataFrame:
    """Read one ``column=value`` partition of a partitioned Parquet table.

    The filter on the partition column is resolved against the directory listing
    (``PartitionFilters`` in the plan), so only that partition's files are opened. As with
    reading the partition's folder directly, the partition column is not returned.
    """
    return spark.read.parquet(root).where(F.col(column) == F.lit(value)).drop(column)


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ";",
    header: bool = True,
    multiline: bool = False,
    escape: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read delimited text with a header, every column a string unless a schema is given.

    With the defaults this is the plain ``header`` + ``sep`` read: a quoted field holding
    a line feed splits its record. ``multiline=True`` with ``escape='"'`` keeps such records
    whole and reads ``""`` as one quote; a multi-line file is then read by one task.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("inferSchema", False)
    if multiline:
        reader = reader.option("multiLine", True)
    if escape is not None:
        reader = reader.option("escape", escape)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def readable_uri(location: str) -> str:
    """Rewrite ``s3://`` to the ``s3a://`` scheme the Hadoop S3 connector reads."""
    if location.startswith("s3://"):
        return "s3a://" + location[len("s3://"):]
    return location


def scan_with_schema(
    spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``location`` in format ``fmt`` under an imposed schema.

    Columns the files lack read as null; file columns the schema does not name are not
    read at all.
    """
    return spark.read.format(fmt).schema(schema).load(readable_uri(location))
