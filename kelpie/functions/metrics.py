"""Data-quality metrics as aggregate columns.

A :class:`Metric` is a label (entity, instance, name) and one aggregate ``Column`` that
yields a double or null. Any list of metrics is evaluated together in one ``agg`` over one
scan (:func:`analyze`), globally or per group, and reshaped into the long metrics table
``entity, instance, name, value`` (:func:`metrics_table`), where undefined metrics (null)
are left out.

Rules shared by every metric:

- ``Size`` counts all rows; the ratios divide by it or by the non-null count with
  ``try_divide``, so an empty input gives null rather than an error.
- ``Compliance`` counts rows where the SQL predicate is true; null counts as false and the
  predicate never filters rows, so the denominator stays the whole table.
- ``Correlation`` is Pearson's r over rows where both columns are present, built from
  ``regr_sxy / sqrt(regr_sxx * regr_syy)``; constant, one-row and empty inputs give null.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

METRICS_TABLE_DDL = "entity string, instance string, name string, value double"


@dataclass(frozen=True)
class Metric:
    """One named aggregate. ``value`` must be an aggregate expression returning a number."""

    entity: str
    instance: str
    name: str
    value: Column


def _rows() -> Column:
    return F.count(F.lit(1))


def size() -> Metric:
    """Number of rows."""
    return Metric("Dataset", "*", "Size", _rows().cast("double"))


def completeness(column: str) -> Metric:
    """Share of rows where the column is not null."""
    return Metric("Column", column, "Completeness", F.try_divide(F.count(F.col(column)), _rows()))


def distinctness(column: str) -> Metric:
    """Distinct non-null values over non-null rows."""
    c = F.col(column)
    return Metric("Column", column, "Distinctness", F.try_divide(F.count_distinct(c), F.count(c)))


def count_distinct(column: str) -> Metric:
    """Exact number of distinct non-null values."""
    return Metric("Column", column, "CountDistinct", F.count_distinct(F.col(column)).cast("double"))


def approx_count_distinct(column: str, rsd: float = 0.02) -> Metric:
    """HyperLogLog++ estimate; ``rsd`` is the relative standard deviation of the sketch."""
    return Metric(
        "Column", column, "ApproxCountDistinct", F.approx_count_distinct(F.col(column), rsd).cast("double")
    )


def mean(column: str) -> Metric:
    """Mean of the non-null values."""
    return Metric("Column", column, "Mean", F.avg(F.col(column)).cast("double"))


def minimum(column: str) -> Metric:
    """Least non-null value."""
    return Metric("Column", column, "Minimum", F.min(F.col(column)).cast("double"))


def maximum(column: str) -> Metric:
    """Greatest non-null value."""
    return Metric("Column", column, "Maximum", F.max(F.col(column)).cast("double"))


def total(column: str) -> Metric:
    """Sum of the non-null values."""
    return Metric("Column", column, "Sum", F.sum(F.col(column)).cast("double"))


def standard_deviation(column: str) -> Metric:
    """Population standard deviation of the non-null values."""
    return Metric("Column", column, "StandardDeviation", F.stddev_pop(F.col(column)).cast("double"))


def min_length(column: str) -> Metric:
    """Shortest value in Unicode code points (``char_length`` counts code points)."""
    return Metric("Column", column, "MinLength", F.min(F.char_length(F.col(column))).cast("double"))


def max_length(column: str) -> Metric:
    """Longest value in Unicode code points."""
    return Metric("Column", column, "MaxLength", F.max(F.char_length(F.col(column))).cast("double"))


def rule_share(label: str, condition: Column, name: str = "Compliance") -> Metric:
    """Share of all rows where ``condition`` is true; null counts as false."""
    return Metric("Column", label, name, F.try_divide(F.count_if(F.coalesce(condition, F.lit(False))), _rows()))


def compliance(label: str, predicate: str) -> Metric:
    """Share of all rows meeting a SQL predicate (``==`` is accepted as equality).

    Aggregate over :func:`lenient` rows when the predicate may compare a string column with
    a number, so that unreadable strings become null instead of failing.
    """
    return rule_share(label, F.expr(predicate))


def pattern_match(column: str, pattern: str) -> Metric:
    """Share of all rows whose value fully matches a Java regular expression."""
    # Unlike "$", "\\z" does not accept a line feed at the end of the value.
    open_end = pattern.removesuffix("$") if not pattern.endswith("\\$") else pattern
    whole = f"^(?:{open_end.removeprefix('^')})\\z"
    return rule_share(column, F.col(column).rlike(whole), name="PatternMatch")


def correlation(first: str, second: str) -> Metric:
    """Pearson r over rows where both columns are present."""
    a, b = F.col(first), F.col(second)
    r = F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))
    return Metric("Multicolumn", f"{first},{second}", "Correlation", r)


def in_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """The same rows as a DataFrame of another session of the same application."""
    name = f"kelpie_shared_{uuid.uuid4().hex}"
    df.createOrReplaceGlobalTempView(name)
    bound = session.table(f"global_temp.{name}").select("*")
    df.sparkSession.catalog.dropGlobalTempView(name)
    return bound


def lenient(df: DataFrame) -> DataFrame:
    """The same rows, bound to a child session whose casts are lenient (ANSI off).

    Expressions applied to the result are analysed there, so a string compared with a
    number that cannot be read as one yields null instead of failing the job. Spark fixes
    a cast's mode when a DataFrame is analysed, so the result keeps this behaviour when
    combined with DataFrames of the caller's session, whose settings are never changed.
    """
    child = df.sparkSession.newSession()
    child.conf.set("spark.sql.ansi.enabled", "false")
    child.conf.set("spark.sql.session.timeZone", df.sparkSession.conf.get("spark.sql.session.timeZone"))
    return in_session(df, child)


def analyze(df: DataFrame, metrics: Sequence[Metric], by: Sequence[str] = ()) -> DataFrame:
    """Evaluate all ``metrics`` in one aggregate: one wide row, or one row per group of ``by``.

    Column ``m{i}`` holds the value of ``metrics[i]``.
    """
    values = [m.value.alias(f"m{i}") for i, m in enumerate(metrics)]
    if by:
        return df.groupBy(*by).agg(*values)
    return df.agg(*values)


def metrics_table(df: DataFrame, metrics: Sequence[Metric], by: Sequence[str] = ()) -> DataFrame:
    """Long metrics table ``[*by], entity, instance, name, value`` with undefined metrics dropped."""
    wide = analyze(df, metrics, by)
    return melt_metrics(wide, metrics, by)


def melt_metrics(wide: DataFrame, metrics: Sequence[Metric], by: Sequence[str] = ()) -> DataFrame:
    """Reshape the output of :func:`analyze` into one row per defined metric."""
    cells = F.array(
        *[
            F.struct(
                F.lit(m.entity).alias("entity"),
                F.lit(m.instance).alias("instance"),
                F.lit(m.name).alias("name"),
                F.col(f"m{i}").cast("double").alias("value"),
            )
            for i, m in enumerate(metrics)
        ]
    )
    long = wide.select(*by, F.inline(cells))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))
