"""Find patterns in text as spans with their positions, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A span holds code points start up to, not including, end.
SPAN = "struct<kind:string,start:bigint,end:bigint,value:string,before:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_groups(values: Column) -> Column:
    """An array cut into groups of about as many elements as there are groups.

    Work that grows with the square of a group's length then stays small for very long arrays.
    """

    def cut(values: Column) -> Column:
        step = F.ceil(F.sqrt(F.greatest(F.size(values), F.lit(1)))).cast("int")
        return let(step, lambda step: F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), step), lambda at: F.slice(values, at, step)))

    return let(values, cut)


def sums_before(numbers: Column) -> Column:
    """For each number of an array the sum of those before it."""

    def running(start: Column, numbers: Column) -> Column:
        empty = F.struct(start.cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("all"))
        add = lambda state, n: F.struct((state["at"] + n).alias("at"), F.concat(state["all"], F.array(state["at"])).alias("all"))
        return F.aggregate(numbers, empty, add)["all"]

    def by_group(groups: Column) -> Column:
        totals = F.transform(groups, lambda g: F.aggregate(g, F.lit(0).cast("bigint"), lambda total, n: total + n))
        return F.flatten(F.zip_with(groups, running(F.lit(0), totals), lambda g, start: running(start, g)))

    return let(in_groups(numbers), by_group)


def find_spans(text: Column, kind: str, pattern: str, context: int = 30) -> Column:
    """All matches of ``pattern``, leftmost first and without overlap, as an array of ``SPAN``.

    ``before`` holds up to ``context`` characters in front of a match. Splitting at the pattern
    gives the gaps between matches, whose lengths give the positions. Quantifiers in
    ``pattern`` should be possessive where nothing follows them, so that very long runs need
    neither deep recursion nor repeated attempts.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def place(part: Column, at: Column) -> Column:
        start = at + F.char_length(part["gap"])
        return F.struct(
            F.lit(kind).alias("kind"),
            start.cast("bigint").alias("start"),
            (start + F.char_length(part["value"])).cast("bigint").alias("end"),
            part["value"].alias("value"),
            F.right(part["gap"], F.lit(context)).alias("before"),
        )

    def place_all(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: (F.char_length(p["gap"]) + F.char_length(p["value"])).cast("bigint"))
        return F.zip_with(parts, sums_before(lengths), place)

    parts = let(found, lambda found: F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("value")))
    return F.when(text.rlike(pattern), let(parts, place_all)).otherwise(F.array().cast(f"array<{SPAN}>"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart_from(spans: Column, others: Column) -> Column:
    """Those ``spans`` that overlap none of ``others``.

    The others are looked through in groups of neighbours, of which a span can overlap only few.
    """
    places = F.sort_array(F.transform(others, lambda o: F.struct(o["start"].alias("start"), o["end"].alias("end"))))
    with_ends = lambda g: F.struct(g[0]["start"].alias("start"), F.array_max(F.transform(g, lambda o: o["end"])).alias("end"), g.alias("held"))

    def overlaps(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def apart(groups: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(groups, lambda g: overlaps(g, s) & F.exists(g["held"], lambda o: overlaps(o, s))))

    found = let(F.transform(in_groups(places), with_ends), apart)
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(found)


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)
