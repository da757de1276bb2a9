"""Caller-supplied SQL over named inputs.

Inputs are exposed as temporary views under their names and the statement runs with
named parameters bound by Spark (``:name`` markers), so values are never pasted into the
SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def expose(inputs: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)


def select_from_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame and select all of its columns through SQL."""
    df.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM `{name}`")


def run_statement(
    spark: SparkSession, statement: str, inputs: Mapping[str, DataFrame], params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Expose ``inputs`` by name, then run ``statement`` with ``params`` bound by name."""
    expose(inputs)
    return spark.sql(statement, args=dict(params or {}))
