"""Fingerprints of documents by one-permutation MinHash.

Every shingle of five words is hashed once. The high bits of a hash choose one of ``BINS`` bins,
and each bin keeps its least hash. An empty bin borrows from a bin that it probes in an order of
its own (optimal densification), so short texts can be compared as well. Of every bin only the
low ``BITS`` bits are kept, packed into longs. Equal bits by chance are allowed for when two
fingerprints are compared.

A fingerprint takes built-in functions on one row: the text's hashes are sorted together with
one marker per bin, so the first entry of each bin is its least hash, or the marker if the bin
is empty.

Nulls and odd rows: a null text is an empty one. A text of fewer than five words is one shingle,
and so is an empty text. Equal texts have equal fingerprints. Other columns are kept.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.llm.texts import read_documents

BINS = 256
BITS = 4
SHINGLE_WORDS = 5
# Bins that an empty bin probes one by one; after them it takes the filled bin of least hash.
PROBES = 16
PER_LONG = 64 // BITS
# Hashes are cut to 63 bits, so that they sort by bin.
BIN_SHIFT = 63 - (BINS - 1).bit_length()


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _probes() -> list[list[int]]:
    rnd = random.Random(17)
    return [[rnd.randrange(BINS) for _ in range(BINS)] for _ in range(PROBES)]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A positive hash of every run of ``words`` words."""
    parts = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    hashes = F.transform(parts, lambda w: F.xxhash64(w))
    run = lambda found, i: F.xxhash64(*[F.get(found, i + k) for k in range(words)])
    shingles = let(hashes, lambda found: F.transform(F.sequence(F.lit(0), F.greatest(F.size(found) - words, F.lit(0))), lambda i: run(found, i)))
    return F.transform(shingles, lambda h: F.shiftrightunsigned(h, 1))


def bin_minima(hashes: Column) -> Column:
    """The least hash of each bin in turn; an empty bin holds its marker, the largest value it can have."""
    markers = F.array(*[F.lit(((b + 1) << BIN_SHIFT) - 1).cast("long") for b in range(BINS)])
    first = lambda every: F.filter(every, lambda h, i: (i == 0) | (F.shiftright(h, BIN_SHIFT) != F.shiftright(F.get(every, i - 1), BIN_SHIFT)))
    return let(F.sort_array(F.concat(hashes, markers)), first)


def densified(minima: Column) -> Column:
    """``minima`` with empty bins filled from the first filled bin that each probes."""
    in_bin = (1 << BIN_SHIFT) - 1
    filled = lambda h: F.when(h.bitwiseAND(F.lit(in_bin)) != in_bin, h)
    tables = [F.array(*[F.lit(b) for b in table]) for table in _probes()]

    def fill(every: Column) -> Column:
        def one(h: Column, i: Column) -> Column:
            probed = [filled(F.get(every, F.get(table, i))) for table in tables]
            rest = F.array_min(F.transform(F.filter(every, lambda x: filled(x).isNotNull()), lambda x: F.struct(F.xxhash64(i, F.shiftright(x, BIN_SHIFT)).alias("o"), x.alias("h"))))
            # A borrowed hash is mixed with its bin, or all bins of a short text would agree by one chance.
            return F.coalesce(filled(h), F.xxhash64(F.coalesce(*probed, rest["h"]), i))

        return F.transform(every, one)

    return let(minima, fill)


def packed(minima: Column) -> Column:
    """The low bits of all bins, as an array of longs."""

    def pack(every: Column) -> Column:
        part = lambda i: F.slice(every, i * PER_LONG + 1, F.lit(PER_LONG))
        add = lambda bits, h: F.shiftleft(bits, BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << BITS) - 1)))
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), lambda i: F.aggregate(part(i), F.lit(0).cast("long"), add))

    return let(minima, pack)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The packed fingerprint of a text, as an array of longs."""
    return packed(densified(bin_minima(shingle_hashes(text, words))))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    low = F.lit(0x1111111111111111)

    def different(x: Column) -> Column:
        for shift in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(low))

    unequal = F.aggregate(F.zip_with(a, b, lambda x, y: different(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - unequal / BINS - chance) / (1 - chance))


def as_text(packed_bits: Column) -> Column:
    return F.array_join(F.transform(packed_bits, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


# Documents that are sorted together, and the most ranges that ids are cut into.
RANGE_ROWS = 4000
MAX_RANGES = 4096


def _range_of(number: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` lie below ``number``, found in two steps; -1 for null."""
    parts = [cuts[i : i + 64] for i in range(0, len(cuts), 64)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values]).cast("array<bigint>")
    below = lambda values: F.size(F.filter(values, lambda c: c < number))
    found = let(below(longs([p[-1] for p in parts])), lambda i: i * 64 + F.coalesce(below(F.get(F.array(longs([]), *map(longs, parts)), i + 1)), F.lit(0)))
    return F.when(number.isNull(), -1).otherwise(found)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document that follows in descending ``doc_id``.

    The first document follows the last. Those with the same id are ordered by their text, and
    those without id come last. Ids are cut into ranges at approximate quantiles and each range
    is sorted by itself, behind it a copy of the first document of the next range.
    """
    ranges = min(MAX_RANGES, docs.count() // RANGE_ROWS + 1)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 100_000)).first()[0] if shares else []
    placed = docs.withColumn("_range", _range_of(F.col("doc_id"), sorted(set(cuts or []))))
    highest = {r[0]: r[1] for r in placed.groupBy("_range").agg(F.max("doc_id")).collect()}
    if not highest:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    used = sorted(highest, reverse=True)
    before = F.create_map(*[F.lit(x) for first, after in zip(used, used[1:] + used[:1]) for x in (after, first)])
    tops = [i for i in highest.values() if i is not None]
    first = placed.where(F.col("doc_id").isin(tops) | (F.lit(-1 in highest) & F.col("doc_id").isNull()))
    copies = first.groupBy("_range").agg(F.min(F.struct("text", *[c for c in columns if c != "text"])).alias("f"))
    copies = copies.select(before[F.col("_range")].alias("_range"), "f.*", F.lit(True).alias("_copy"))
    order = Window.partitionBy("_range").orderBy("_copy", F.col("doc_id").desc_nulls_last(), "text")
    every = placed.withColumn("_copy", F.lit(False)).unionByName(copies, allowMissingColumns=True)
    followed = every.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return followed.where(~F.col("_copy")).drop("_range", "_copy")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every stored document and of an edited copy, and how alike they look.

    In the copy, the last third of the text gives way to the beginning of the next document.
    """
    docs = read_documents(spark, folder, "doc_id", "text").withColumn("bits", fingerprint(F.col("text")))
    n_chars = F.char_length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next_text", F.lit(1), third))
    found = with_next(docs, ["text", "bits"]).select("doc_id", n_chars.cast("long").alias("n_chars"), "bits", "next_bits", edited.alias("edited"))
    found = found.withColumn("edited_bits", fingerprint(F.col("edited")))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("bits")).alias("fingerprint"),
        as_text(F.col("edited_bits")).alias("edited_fingerprint"),
        likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
        likeness(F.col("bits"), F.col("next_bits")).alias("near_next"),
    )
