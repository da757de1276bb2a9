"""Catalog typing, catalog reads and schema drift on small tables built by the tests."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from kelpie.workspace import new_area

DECLARED = {
    "string": "string", "bigint": "bigint", "INT": "int", "smallint": "smallint", "decimal": "decimal(10,0)",
    "decimal(10,2)": "decimal(10,2)", "array": "array<string>", "map": "map<string,string>", "struct": "struct<>",
    "array<int>": "array<int>", "varchar(20)": "string", "interval": "string", None: "string",
    "struct<x:int,y:string>": "struct<x:int,y:string>", "map<string,bigint>": "map<string,bigint>",
    "timestamp": "timestamp", "date": "date", "double": "double", "float": "float", "boolean": "boolean",
    "binary": "binary", "char": "string", "no such type": "string", "array<nosuch>": "string",
}


def entry_table(spark, location, columns):
    """A made-up catalog entry for database db, table t, at ``location``."""
    rows = [(i, "db", "t", location, i, name, t) for i, (name, t) in enumerate(columns)]
    return spark.createDataFrame(
        rows,
        "entry_id long, database_name string, table_name string, location string, column_position int, "
        "column_name string, column_type string",
    )


def test_readable_uri():
    from kelpie.sources.files import readable_uri

    assert readable_uri("s3://bucket/path") == "s3a://bucket/path"
    assert readable_uri("/local/path") == "/local/path"


def test_compaction_keeps_rows_and_bounds_files(spark, sf0001):
    from kelpie.operators.writers import compact, table_location, table_size_bytes

    reviews = spark.read.parquet(f"{sf0001}/reviews.parquet")
    small = new_area(spark, "compact-test")
    reviews.repartition(40).write.parquet(small)
    name = f"small_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{small}'")
    before = Counter(map(tuple, spark.table(name).collect()))
    size, files_before = table_size_bytes(spark, small)
    target = 16 * 1024
    new_location = compact(spark, name, target)
    assert table_location(spark, name).rstrip("/").endswith(new_location.rsplit("/", 1)[-1])
    _, files_after = table_size_bytes(spark, new_location)
    assert files_after <= -(-size // target) + 1 and files_after < files_before
    assert Counter(map(tuple, spark.table(name).collect())) == before
