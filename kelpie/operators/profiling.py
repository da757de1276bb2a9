"""Column profiling: what a table holds, measured in as few scans as possible.

Every function here is a fixed number of aggregates over the input, never a loop over
rows. Where a second pass depends on the first (suggested allowed values), the first
pass returns one small row per column and the second is bounded by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from kelpie.functions.frequency import short_form, stack_columns

INTEGRAL_TYPES = (IntegerType, LongType)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, distinct``: exact distinct non-null values of each column.

    Kept apart from other aggregates on purpose: Spark plans many distinct counts with one
    Expand, and mixing ordinary aggregates into that Expand multiplies their inputs too.
    """
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_distinct(short_form(df, c)).alias(f"d{i}") for i, c in enumerate(columns)])
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("distinct")) for i, c in enumerate(columns)]
    )
    return wide.select(F.inline(cells))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: data_type, completeness, distinct_values, and for int and bigint
    columns minimum, maximum, mean and population stddev (null otherwise).

    Two aggregates: ordinary ones in one pass, distinct counts in another; their results
    have one row per column and are joined on the column name.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(field.dataType, INTEGRAL_TYPES):
            aggs += [
                F.min(c).cast("double").alias(f"lo{i}"),
                F.max(c).cast("double").alias(f"hi{i}"),
                F.avg(c).cast("double").alias(f"mu{i}"),
                F.stddev_pop(c).cast("double").alias(f"sd{i}"),
            ]
    wide = df.agg(*aggs)
    nulld = F.lit(None).cast("double")
    cells = []
    for i, field in enumerate(df.schema.fields):
        numeric = isinstance(field.dataType, INTEGRAL_TYPES)
        cells.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.try_divide(F.col(f"n{i}"), F.col("rows")).cast("double").alias("completeness"),
                (F.col(f"lo{i}") if numeric else nulld).alias("minimum"),
                (F.col(f"hi{i}") if numeric else nulld).alias("maximum"),
                (F.col(f"mu{i}") if numeric else nulld).alias("mean"),
                (F.col(f"sd{i}") if numeric else nulld).alias("stddev"),
            )
        )
    summary = wide.select(F.inline(F.array(*cells)))
    out = summary.join(distinct_counts(df), "column_name")
    return out.select(
        "column_name", "data_type", "completeness", F.col("distinct").alias("distinct_values"),
        "minimum", "maximum", "mean", "stddev",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (a before b): ``column_a, column_b, n, r``.

    ``n`` counts rows where both are non-null; ``r`` is null below two such rows or when
    either column is constant over them. One aggregate computes all pairs.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x, y = F.col(a), F.col(b)
        aggs += [
            F.regr_count(y, x).alias(f"n{k}"),
            F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"r{k}"),
        ]
    wide = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.col(f"n{k}").cast("bigint").alias("n"),
            F.when(F.col(f"n{k}") >= 2, F.col(f"r{k}")).cast("double").alias("r"),
        )
        for k, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*cells)))


# Classes of a string value, tested in this order; anything else is "other".
INTEGRAL_PATTERN = "^[+-]?[0-9]+\\z"
FRACTIONAL_PATTERN = "^[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)\\z"
BOOLEAN_VALUES = ("true", "false")


def data_type_classes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, per string column, values that are null, integral, fractional, boolean or other.

    Values are classified as stored, without trimming. The five counts sum to the row count.
    """
    v = F.col("value")
    cls = (
        F.when(v.isNull(), "nulls")
        .when(v.rlike(INTEGRAL_PATTERN), "integral")
        .when(v.rlike(FRACTIONAL_PATTERN), "fractional")
        .when(F.lower(v).isin(*BOOLEAN_VALUES), "boolean")
        .otherwise("other")
    )
    stacked = stack_columns(df, columns).withColumn("cls", cls)
    counts = [F.count_if(F.col("cls") == k).alias(k) for k in ("nulls", "integral", "fractional", "boolean", "other")]
    return stacked.groupBy("column_name").agg(*counts)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """``column_name, quantile, value`` from Spark's mergeable quantile sketch.

    The rank error is at most ``1 / accuracy`` of the non-null count; all columns are
    sketched in one pass. Columns with no non-null value give no rows.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)])
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("values"))
            for i, c in enumerate(columns)
        ]
    )
    per_column = wide.select(F.inline(cells)).where(F.col("values").isNotNull())
    return per_column.select(
        "column_name", F.inline(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("value")))
    ).select("column_name", F.col("quantile").cast("double"), F.col("value").cast("double"))


def equal_width_histogram(df: DataFrame, column: str, buckets: int = 10) -> DataFrame:
    """Equal-width buckets over ``[min, max]`` of a numeric column: ``bucket, low, high, count``.

    Bucket ``i`` holds ``low <= v < high`` and the last bucket also holds the maximum. Bounds
    come from one aggregate and counts from a second; both are exact. When every value is
    equal, one bucket holds them all. No rows when the column has no value.
    """
    v = F.col(column).cast("double")
    # Two numbers and a count: the bounds are read on the driver to build the bucket index.
    bounds = df.agg(F.min(v).alias("a"), F.max(v).alias("b"), F.count(v).alias("n")).first()
    spark = df.sparkSession
    schema = "bucket int, low double, high double, count bigint"
    if bounds["n"] == 0:
        return spark.createDataFrame([], schema)
    a, b = float(bounds["a"]), float(bounds["b"])
    if a == b:
        return spark.createDataFrame([(0, a, b, int(bounds["n"]))], schema)
    w = (b - a) / buckets
    index = F.least(F.floor((v - F.lit(a)) / F.lit(w)), F.lit(buckets - 1)).cast("int")
    counts = (
        df.where(v.isNotNull()).select(index.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return grid.join(counts, "bucket", "left").select(
        "bucket",
        (F.lit(a) + F.col("bucket") * F.lit(w)).cast("double").alias("low"),
        F.when(F.col("bucket") == buckets - 1, F.lit(b))
        .otherwise(F.lit(a) + (F.col("bucket") + 1) * F.lit(w))
        .cast("double")
        .alias("high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


# Most distinct values a string column may have to get an allowed-values suggestion.
MAX_ALLOWED_VALUES = 120


def column_stats(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, data_type, rows, non_null, distinct, minimum``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema.fields):
        aggs.append(F.count(F.col(field.name)).alias(f"n{i}"))
        if isinstance(field.dataType, INTEGRAL_TYPES):
            aggs.append(F.min(F.col(field.name)).cast("bigint").alias(f"m{i}"))
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("rows").alias("rows"),
                F.col(f"n{i}").alias("non_null"),
                (F.col(f"m{i}") if isinstance(f.dataType, INTEGRAL_TYPES) else F.lit(None).cast("bigint")).alias(
                    "minimum"
                ),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.inline(cells)).join(distinct_counts(df), "column_name")


def suggest_constraints(df: DataFrame) -> DataFrame:
    """Propose constraints that hold on ``df``: ``column_name, rule, allowed``.

    Rules: ``complete`` (no null), ``unique`` (no null, no repeated value), ``non_negative``
    (int or bigint with a value and none negative) and ``allowed_values`` (string columns
    with 1 to 120 distinct values; ``allowed`` lists them in binary string order).

    The first pass is one aggregate over all columns. Its one-row-per-column result picks
    the low-cardinality string columns, and a second aggregate collects their values; each
    set is at most 120 values by the first pass, so the collected result is bounded.
    """
    stats = column_stats(df).collect()
    rows = []
    low_card = []
    for s in stats:
        if s["non_null"] == s["rows"]:
            rows.append((s["column_name"], "complete", None))
            if s["distinct"] == s["rows"]:
                rows.append((s["column_name"], "unique", None))
        if s["data_type"] in ("int", "bigint") and s["non_null"] > 0 and s["minimum"] >= 0:
            rows.append((s["column_name"], "non_negative", None))
        if s["data_type"] == "string" and 1 <= s["distinct"] <= MAX_ALLOWED_VALUES:
            low_card.append(s["column_name"])
    spark = df.sparkSession
    base = spark.createDataFrame(rows, "column_name string, rule string, allowed array<string>")
    if not low_card:
        return base
    sets = df.agg(*[F.sort_array(F.collect_set(F.col(c))).alias(f"s{i}") for i, c in enumerate(low_card)])
    allowed = sets.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit("allowed_values").alias("rule"),
                        F.col(f"s{i}").alias("allowed"),
                    )
                    for i, c in enumerate(low_card)
                ]
            )
        )
    )
    return base.unionByName(allowed)


def check_suggestions(df: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Check suggested constraints on another DataFrame: ``column_name, rule, passed``.

    ``complete``: no null; ``unique``: no null and no repeat; ``non_negative``: no negative
    value; ``allowed_values``: every non-null value is in the list. The suggestions are a
    small table (one row per column and rule) and are read on the driver to build one
    aggregate over ``df``.
    """
    rules = suggestions.collect()
    aggs = [F.count(F.lit(1)).alias("rows")]
    checks = []
    for k, r in enumerate(rules):
        c = F.col(r["column_name"])
        if r["rule"] == "complete":
            aggs.append(F.count(c).alias(f"v{k}"))
            checks.append(F.col(f"v{k}") == F.col("rows"))
        elif r["rule"] == "unique":
            aggs += [F.count(c).alias(f"v{k}"), F.count_distinct(short_form(df, r["column_name"])).alias(f"u{k}")]
            checks.append((F.col(f"v{k}") == F.col("rows")) & (F.col(f"u{k}") == F.col("rows")))
        elif r["rule"] == "non_negative":
            aggs.append(F.count_if(c < 0).alias(f"v{k}"))
            checks.append(F.col(f"v{k}") == 0)
        elif r["rule"] == "allowed_values":
            allowed = list(r["allowed"] or [])
            aggs.append(F.count_if(c.isNotNull() & ~c.isin(*allowed)).alias(f"v{k}"))
            checks.append(F.col(f"v{k}") == 0)
        else:
            raise ValueError(f"unknown rule {r['rule']!r}")
    if not rules:
        return df.sparkSession.createDataFrame([], "column_name string, rule string, passed boolean")
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(r["column_name"]).alias("column_name"),
                F.lit(r["rule"]).alias("rule"),
                F.coalesce(checks[k], F.lit(False)).alias("passed"),
            )
            for k, r in enumerate(rules)
        ]
    )
    return wide.select(F.inline(cells))


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
