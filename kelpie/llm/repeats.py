"""Remove passages that occur more than once in a corpus, by rolling hashes of sampled positions.

A byte is removed if it lies in a string of ``length`` bytes that starts at two places or more.
A suffix array would find these by sorting all positions. Here, positions are grouped by the hash
of the half ``length`` that follows, and only those that share it are compared further.

Ranking every position would shuffle many times the corpus. Positions are therefore sampled by
their content: of the prefixes of half the length in each string of full length, the one with
the least hash stands for it. Equal strings choose it at the same place, so a sample of about
one in fifty positions misses no repeat. Then:

1. Sampled positions are grouped by the rank of their prefix; unique ones are dropped.
2. Those that also agree in all bytes that a string through them can hold are repeats.
3. What is left lies at the ends of repeats. There, the strings from each single position are
   compared by the hashes of their halves.

Nulls and odd rows: a null text is an empty one and loses nothing, like all texts shorter than
``length``. Repeated rows repeat each other and lose all. Matches never cross documents. Columns
``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` of the input are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.llm.texts import RunHasher, mixed, read_documents, slices, whole_groups
from kelpie.workspace import new_area

REPEAT_BYTES = 200
# Contexts that a task compares at once, and the most of one prefix. Those of more common
# prefixes are compared by shuffling the rank of each string instead.
BATCH_ROWS = 8_000
GROUP_ROWS = 30_000
KEY = ["_key", "_size"]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(values)] = values
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def sampled(prefixes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose prefix hash is the least of some ``width`` neighbours."""
    least = sliding_least(prefixes, width)
    around = np.zeros(len(prefixes) + width - 1, np.uint64)
    around[width - 1 : width - 1 + len(least)] = least
    return np.flatnonzero(prefixes == ~sliding_least(~around, width))


def sample_positions(docs: DataFrame, length: int) -> DataFrame:
    """Sampled positions ``at`` of every text, the ``rank`` of their prefix and of all bytes ``around`` them."""
    half, width = length // 2, length - length // 2 + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                if len(text) < length:
                    continue
                hasher = RunHasher(np.frombuffer(text, np.uint8))
                prefixes = hasher.every(half)
                at = sampled(prefixes, width)
                first, last = np.maximum(at - width + 1, 0), np.minimum(at + length, len(text))
                # Where the text begins or ends is part of the surroundings.
                edges = mixed(((at - first) * (length + 1) + last - at).astype(np.uint64))
                found.append((np.full(len(at), row), at, prefixes[at], hasher.runs(first, last) ^ edges))
            if found:
                row, at, rank, around = (np.concatenate(x) for x in zip(*found))
                keys = [batch.column(k).take(pa.array(row)) for k in KEY]
                columns = [*keys, pa.array(at), pa.array(rank.view(np.int64)), pa.array(around.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=[*KEY, "at", "rank", "around"])

    return docs.select(*KEY, "text").mapInArrow(sample, "_key long, _size long, at long, rank long, around long")


def string_ranks(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``length`` bytes in the ``bytes`` of a table: its rank, an id of its place, its row and its start."""
    half, parts = length // 2, table.column("bytes").to_pylist()
    hasher = RunHasher(np.frombuffer(b"".join(parts), np.uint8))
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(parts)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offset + np.repeat(np.cumsum(sizes) - sizes, counts)
    rank = mixed(hasher.runs(at, at + half)) ^ hasher.runs(at + half, at + length)
    start = table.column("first").to_numpy()[row] + offset
    # One place may be reached from several sampled positions.
    place = mixed(table.column("_key").to_numpy().view(np.uint64))[row] + start.astype(np.uint64)
    return rank, place, row, start


def all_string_ranks(table: pa.Table, length: int) -> list[np.ndarray]:
    """``string_ranks`` of a table of any size, whose bytes are hashed in small parts."""
    found = []
    for first in range(0, table.num_rows, 1000):
        rank, place, row, start = string_ranks(table.slice(first, 1000), length)
        found.append((rank, place, row + first, start))
    return [np.concatenate(x) for x in zip(*found)]


def strings_within_groups(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated strings among contexts of the same ``rank``, as spans of their texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "rank", BATCH_ROWS, lambda b: b.num_rows):
            rank, place, row, start = all_string_ranks(table, length)
            order = np.argsort(rank)
            edges = np.flatnonzero(np.diff(rank[order], prepend=~rank[order[:1]]))
            repeated = np.minimum.reduceat(place[order], edges) != np.maximum.reduceat(place[order], edges)
            hits = np.sort(order[np.repeat(repeated, np.diff(edges, append=len(order)))])
            row, start = row[hits], start[hits]
            turns = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-9) != 1))
            last = np.append(turns[1:], len(row))[: len(turns)] - 1
            keys = [table.column(k).combine_chunks().take(pa.array(row[turns])) for k in KEY]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(start[turns]), pa.array(start[last] + length)], names=[*KEY, "start", "end"])

    return contexts.repartition("rank").sortWithinPartitions("rank").mapInArrow(compare, "_key long, _size long, start long, end long")


def strings_across_tasks(contexts: DataFrame, length: int) -> DataFrame:
    """The same for ranks with too many contexts for one task: the rank of every string is shuffled."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes", 1 << 20):
            table = pa.Table.from_batches([batch])
            rank, place, row, start = string_ranks(table, length)
            keys = [batch.column(k).take(pa.array(row)) for k in KEY]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(start), pa.array(rank.view(np.int64)), pa.array(place.view(np.int64))], names=[*KEY, "start", "rank", "place"]
            )

    strings = contexts.mapInArrow(spread, "_key long, _size long, start long, rank long, place long")
    repeated = strings.groupBy("rank").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b")
    return strings.join(repeated, "rank").select(*KEY, "start", (F.col("start") + length).alias("end"))


def mark_positions(docs: DataFrame, length: int) -> DataFrame:
    """For each text, by ``KEY``: the spans ``copied`` around sampled positions that agree in all
    bytes with others, and the ``places`` of those that agree with others in their prefix only."""
    reach = length - length // 2
    same_rank, same_bytes = Window.partitionBy("rank"), Window.partitionBy("rank", "around").orderBy("around")
    before, after = (f(F.lit(True)).over(same_bytes).isNotNull() for f in (F.lag, F.lead))
    ranked = (
        sample_positions(docs, length)
        .withColumn("differ", F.min("around").over(same_rank) != F.max("around").over(same_rank))
        .withColumn("common", F.count("*").over(same_rank) > GROUP_ROWS)
        .withColumn("copied", before | after)
        # One of each set of equal surroundings is compared with the different ones of its rank.
        .withColumn("open", F.col("differ") & ~before)
        .where("copied or open")
        .withColumn("start", F.greatest(F.col("at") - reach, F.lit(0)))
        .withColumn("end", F.least(F.col("at") + length, F.col("_size")))
    )
    return ranked.groupBy(*KEY).agg(
        F.collect_set(F.when(F.col("copied"), F.struct("start", "end"))).alias("copied"),
        F.collect_set(F.when(F.col("open"), F.struct("start", "end", "rank", "common"))).alias("places"),
    )


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``spans`` (start and end in bytes) that repeated strings cover, by the ``KEY`` of a text."""
    spark, area = docs.sparkSession, new_area(docs.sparkSession, "repeats")
    mark_positions(docs, length).write.parquet(area)
    marks = spark.read.parquet(area)
    cut = lambda p: F.struct(
        p["rank"].alias("rank"), p["start"].alias("first"),
        F.substring(F.col("text").cast("binary"), (p["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int")).alias("bytes"),
    )

    def contexts(common: bool) -> DataFrame:
        """The bytes around open places. All columns of ``docs`` stay, so that this join and the
        one that removes the spans share one shuffle of the texts."""
        wanted = marks.select(*KEY, F.filter("places", lambda p: p["common"] == common).alias("_places")).where(F.size("_places") > 0)
        others = [c for c in docs.columns if c not in (*KEY, "text")]
        joined = docs.join(wanted, KEY).select(*KEY, F.struct(F.lit(0), *others).alias("others"), F.explode(F.transform("_places", cut)).alias("c"))
        return joined.select(*KEY, "others", "c.*")

    ends = strings_within_groups(contexts(False), length)
    if marks.where(F.exists("places", lambda p: p["common"])).head(1):
        ends = ends.union(strings_across_tasks(contexts(True), length))
    ends = ends.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("ends"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return marks.join(ends, KEY, "left").select(*KEY, F.concat("copied", F.coalesce("ends", none)).alias("spans"))


def character_edge(text: bytes, at: int, step: int) -> int:
    """The nearest place from ``at`` on, in the direction of ``step``, that parts no UTF-8 character."""
    for _ in range(3):
        if 0 < at < len(text) and text[at] & 0xC0 == 0x80:
            at += step
    return at


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the bytes left of each text, and what was removed.

    Adds ``n_bytes`` before, ``n_removed`` of them and ``n_spans``, the number of gaps. With
    ``whole_characters``, characters that a repeat begins or ends within are removed too.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    keyed = docs.drop(*added).withColumn("text", F.coalesce("text", F.lit("")))
    keyed = keyed.withColumn("_key", F.xxhash64("text")).withColumn("_size", F.octet_length("text").cast("long"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                kept, at, n_spans = [], 0, 0
                end = -1
                found = [(s["start"], s["end"]) for s in spans or []]
                if whole_characters:
                    found = [(character_edge(text, a, -1), character_edge(text, b, 1)) for a, b in found]
                for span in sorted(found):
                    if span[0] > end:
                        kept.append(text[at : span[0]])
                        n_spans += 1
                    end = at = max(end, span[1])
                kept.append(text[at:])
                left = b"".join(kept)
                rows.append((left, len(text), len(text) - len(left), n_spans))
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "spans"]
            out = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, *out], names=[*(n for n in batch.schema.names if n != "spans"), *added])

    marked = keyed.join(repeated_spans(keyed, length), KEY, "left").drop(*KEY)
    schema = marked.drop("spans").schema.simpleString()[7:-1]
    return marked.mapInArrow(remove, f"{schema},kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every stored document."""
    found = remove_repeats(read_documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
