"""Metrics over value frequencies: uniqueness, unique-value ratio, entropy, mutual
information and histograms.

These need the count of every distinct value, not just an aggregate. Several columns
are measured in one scan: each row is stacked into ``(column_name, value)`` pairs (values
as text, which is exact for strings, integers, dates and timestamps) and one
``groupBy(column_name, value).count()`` builds every frequency table at once. The count
is combined map-side before the shuffle, so a value held by a third of all rows costs one
partial count per task, never one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings up to this many bytes are compared as they are.
SHORT_BYTES = 32


def short_form(df: DataFrame, column: str) -> Column:
    """A column whose values are equal where those of ``column`` are, for grouping and counting.

    Long strings are replaced by their SHA-256, so that a shuffle never carries whole texts.
    """
    value = F.col(f"`{column}`")
    if df.schema[column].dataType.typeName() != "string":
        return value
    raw = value.cast("binary")
    return F.when(F.octet_length(raw) <= SHORT_BYTES, raw).otherwise(F.concat(F.lit(b"#"), F.unhex(F.sha2(raw, 256))))


def stack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (input row, column): ``column_name, value`` with the value as text."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(F.inline(cells))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, count`` for every value of every column, null included."""
    return stack_columns(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def _metric_rows(per_column: DataFrame, name: str) -> DataFrame:
    out = per_column.select(
        F.lit("Column").alias("entity"),
        F.col("column_name").alias("instance"),
        F.lit(name).alias("name"),
        F.col("value").cast("double").alias("value"),
    )
    return out.where(F.col("value").isNotNull())


def uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Share of non-null rows whose value occurs on exactly one row."""
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    per_column = counts.groupBy("column_name").agg(
        F.try_divide(F.sum(F.when(F.col("count") == 1, F.lit(1)).otherwise(F.lit(0))), F.sum("count")).alias(
            "value"
        )
    )
    return _metric_rows(per_column, "Uniqueness")


def unique_value_ratio(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values occurring exactly once, over all distinct non-null values."""
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    per_column = counts.groupBy("column_name").agg(
        F.try_divide(F.count_if(F.col("count") == 1), F.count(F.lit(1))).alias("value")
    )
    return _metric_rows(per_column, "UniqueValueRatio")


def entropy(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shannon entropy (natural log) of each column's non-null value distribution."""
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    per_column = counts.groupBy("column_name").agg(
        F.sum(F.col("count") * F.ln(F.col("count"))).alias("s"), F.sum("count").alias("n")
    )
    # -sum(c/n ln(c/n)) = ln(n) - sum(c ln c)/n
    value = F.ln(F.col("n")) - F.col("s") / F.col("n")
    return _metric_rows(per_column.where(F.col("n") > 0).select("column_name", value.alias("value")), "Entropy")


def mutual_information(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Mutual information (natural log) of each column pair over rows where both are present."""
    cells = F.array(
        *[
            F.struct(
                F.lit(f"{a},{b}").alias("pair"),
                F.col(a).cast("string").alias("x"),
                F.col(b).cast("string").alias("y"),
            )
            for a, b in pairs
        ]
    )
    joint = (
        df.select(F.inline(cells))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("pair", "x", "y")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # Marginals and totals are aggregates of the joint table joined back on their keys;
    # the per-pair totals have one row per pair, so broadcasting them is bounded.
    cx = joint.groupBy("pair", "x").agg(F.sum("c").alias("cx"))
    cy = joint.groupBy("pair", "y").agg(F.sum("c").alias("cy"))
    n = joint.groupBy("pair").agg(F.sum("c").alias("n"))
    joint = joint.join(cx, ["pair", "x"]).join(cy, ["pair", "y"]).join(F.broadcast(n), "pair")
    term = (F.col("c") / F.col("n")) * F.ln((F.col("c") / F.col("cx")) * (F.col("n") / F.col("cy")))
    per_pair = joint.groupBy("pair").agg(F.sum(term).alias("value"))
    return per_pair.select(
        F.lit("Multicolumn").alias("entity"),
        F.col("pair").alias("instance"),
        F.lit("MutualInformation").alias("name"),
        F.col("value").cast("double").alias("value"),
    )


def histogram(df: DataFrame, columns: Sequence[str], null_label: str = "NullValue") -> DataFrame:
    """``column_name, value, absolute, ratio``: every value with its row count and share of
    all rows; nulls form one value written ``null_label``."""
    counts = value_counts(df, columns)
    # Every row gives each column one value, so a column's counts sum to the row count.
    # That total has one row per column: broadcasting it is bounded by the column list.
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("rows"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name",
        F.coalesce(F.col("value"), F.lit(null_label)).alias("value"),
        F.col("count").alias("absolute"),
        F.try_divide(F.col("count"), F.col("rows")).cast("double").alias("ratio"),
    )
