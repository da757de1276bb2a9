"""Near-duplicate documents by SimHash fingerprints that differ in a few bits only.

Fingerprints within ``distance`` bits of each other meet in the middle: each emits all its
variants within half that distance, and the fingerprints that share a variant are linked with
the least of them, so a group of any size needs one link per member. For an odd distance a
wider ring of variants is compared with the inner ones; of its bits, all lie in one half of
the fingerprint, since of ``2 m + 1`` differing bits one half holds ``m + 1``.

Before that, fingerprints are dropped that have no other one near in either half: of two
fingerprints within the distance, one half differs in no more than half of it.

Nulls and odd rows: a null or empty text has fingerprint zero and is linked like any other.
Equal texts share their fingerprint, which is compared once. A null ``doc_id`` never names a
component unless all its members lack one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.components import connected_components
from kelpie.llm.texts import read_documents, slices
from kelpie.workspace import cut_lineage

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: each bit is set if it is in over half the shingles' hashes."""
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    common = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(common, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``digest`` of the text and ``fingerprint`` (both signed longs) of every document."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = pa.array([simhash(t or b"", words) for t in texts], pa.int64())
            columns = [batch.column("doc_id"), batch.column("digest"), found]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "fingerprint"])

    numbered = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text")
    return numbered.mapInArrow(fingerprint, "doc_id long, digest long, fingerprint long")


def masks(bits: range, count: int) -> list[int]:
    """All 64-bit masks with ``count`` of the given bits set, as signed longs."""
    found = (sum(1 << b for b in chosen) for chosen in combinations(bits, count))
    return [m - (1 << 64) if m >> 63 else m for m in found]


def _with_variants(rows: DataFrame, value: str, flips: list[int]) -> DataFrame:
    """One row for each of ``flips``: the ``fingerprint`` and ``value`` with those bits flipped."""
    flipped = rows.withColumn("flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])))
    return flipped.withColumn("variant", F.col(value).bitwiseXOR(F.col("flip"))).drop("flip", *({value} - {"fingerprint"}))


def _meeting(rows: DataFrame, value: str, flips: list[int], held: DataFrame) -> DataFrame:
    """The variants of ``rows`` that ``held`` has too, with its columns.

    Spark takes the variants to be as small as ``rows``, of which they are many times as many. Merged,
    they are never gathered by the driver to be sent to all tasks.
    """
    return _with_variants(rows, value, flips).hint("merge").join(held, "variant")


def near_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) between fingerprints that connect all those within ``distance`` bits.

    ``distinct`` has one row per ``fingerprint``. Every link is within the distance; pairs that
    are linked through a third fingerprint within it may be left out.
    """
    inner = distance // 2
    low, high = range(32), range(32, 64)
    # Each half with the other one blanked; the side keeps equal halves of both sides apart.
    half = distinct.select(
        "fingerprint",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)).alias("half")),
                F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fingerprint", 32).alias("half")),
            )
        ).alias("h"),
    ).select("fingerprint", (F.col("h.half") * 2 + F.col("h.side")).alias("half"))
    held = half.groupBy(F.col("half").alias("variant")).agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
    flips = [m for n in range(inner + 1) for m in masks(range(1, 33), n)]
    other = (F.col("lo") != F.col("fingerprint")) | (F.col("hi") != F.col("fingerprint"))
    near = _meeting(half, "half", flips, held).where(other).select("fingerprint").distinct()
    near = cut_lineage(near)

    ball = [m for n in range(inner + 1) for m in masks(range(64), n)]
    ring = [m for side in (low, high) for m in masks(side, inner + 1)] if distance % 2 else []
    least = _with_variants(near, "fingerprint", ball).groupBy("variant").agg(F.min("fingerprint").alias("b"))
    met = _meeting(near, "fingerprint", ball + ring, least).where(F.col("b") != F.col("fingerprint"))
    checked = met.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= distance)
    return checked.select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The ``fingerprint`` and group of every document.

    ``component_id`` is the least ``doc_id`` that links reach. The document to keep of a group
    has this id, and its text the digest ``kept_digest``; ``digest`` is the document's own.
    What is known of every fingerprint is joined by merging, so the driver never gathers it.
    """
    found = cut_lineage(fingerprints(docs, words))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    distinct = found.groupBy("fingerprint").agg(F.min(order).alias("first"))
    parts = connected_components(near_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(parts.hint("merge"), distinct["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    groups = rooted.join(least.hint("merge"), "root").select("fingerprint", F.col("least.doc_id").alias("component_id"), F.col("least.digest").alias("kept_digest"))
    return found.join(groups.hint("merge"), "fingerprint").select("doc_id", "digest", "fingerprint", "component_id", "kept_digest")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents of least ``doc_id`` of every group of near duplicates, with all their columns."""
    groups = near_duplicates(docs, words, distance)
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("digest") == F.col("kept_digest"))
    kept = groups.where(is_first).select(F.struct("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    keyed = docs.withColumn("_id", F.struct(F.col("doc_id").cast("long").alias("doc_id"))).withColumn("_digest", F.xxhash64("text"))
    # Merging deals the documents by the columns that their repeats are dropped by, so it costs no further shuffle.
    return keyed.join(kept.hint("merge"), ["_id", "_digest"]).dropDuplicates(["_id", "_digest"]).drop("_id", "_digest")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash and the near-duplicate group of every stored document."""
    groups = near_duplicates(read_documents(spark, folder, "doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
