"""Near-duplicate embeddings by counting collisions on many one-dimensional projections.

Vectors are projected on random directions. Along each direction only the upper tail is dense
in near-duplicates and thin in all others, so a direction's window holds the vectors whose
projection lies beyond a threshold. Pairs that meet in at least ``MIN_COLLISIONS`` windows are
verified by their exact cosine. The number of directions follows from the threshold: a pair
right at the wanted cosine must reach that count with probability ``RECALL``; closer pairs meet
more often.

Equal vectors are compared once. A window with very many vectors is cut into parts, and every
two parts are compared in a task of their own, so no task holds an unbounded group. A pair is
verified in the first window that it shares, and a task returns one row per vector, not pairs.

Nulls and odd rows: vectors that are null or zero, or hold null or non-finite components, link
with nothing, and vectors of different length never link. Rows with the same id are linked by
their vectors like others. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.components import connected_components
from kelpie.workspace import cut_lineage

MIN_COSINE = 0.95
MIN_COLLISIONS = 2
RECALL = 0.999
# Vectors that a window is meant to hold, the least share of all that it takes, and the most
# vectors of one part.
WINDOW_ROWS = 64
LEAST_SHARE = 1 / 1000
PART_ROWS = 512
# Directions whose windows are handled together.
BLOCK = 16


def tail(x: float) -> float:
    """The share of a normal distribution beyond ``x``."""
    return 0.5 * math.erfc(x / math.sqrt(2))


def calibrate(rows: int, cosine: float = MIN_COSINE) -> tuple[float, int]:
    """The threshold of the windows, and how many directions give a pair at ``cosine`` its count."""
    share = min(0.1, max(LEAST_SHARE, WINDOW_ROWS / max(rows, 1)))
    low, high = 0.0, 6.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if tail(middle) > share else (low, middle)
    step = 0.002
    spread = math.sqrt(1 - min(cosine, 0.999999) ** 2)
    both = sum(
        math.exp(-x * x / 2) / math.sqrt(2 * math.pi) * tail((low - cosine * x) / spread) * step
        for x in (low + (i + 0.5) * step for i in range(int(6 / step)))
    )
    expected = 1.0
    while sum(math.exp(-expected) * expected**k / math.factorial(k) for k in range(MIN_COLLISIONS)) > 1 - RECALL:
        expected += 0.1
    return low, math.ceil(expected / both)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector scaled to length one as little-endian doubles, or null."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for values in batch.column("embedding").to_pylist():
                vector = np.array([math.nan if v is None else v for v in values or []], "<f8")
                largest = np.abs(vector).max(initial=0)
                usable = np.isfinite(largest) and largest > 0
                vector = vector / largest if usable else vector
                found.append((vector / np.sqrt(vector @ vector)).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found, pa.binary())], names=["vec_id", "unit"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(scale, "vec_id long, unit binary")


def with_windows(distinct: DataFrame, threshold: float, directions: int) -> DataFrame:
    """Add ``windows``, the numbers of the directions along which a vector lies beyond the threshold."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        along: dict[int, np.ndarray] = {}
        for batch in batches:
            units, found = batch.column("unit").to_pylist(), []
            for first in range(0, len(units), 256):
                part = units[first : first + 256]
                for n in {len(u) for u in part} - set(along):
                    along[n] = np.random.default_rng(n).standard_normal((n // 8, directions), np.float32)
                if len({len(u) for u in part}) == 1:
                    beyond = np.frombuffer(b"".join(part), "<f8").reshape(len(part), -1).astype(np.float32) @ along[len(part[0])] > threshold
                else:
                    beyond = np.stack([np.frombuffer(u, "<f8").astype(np.float32) @ along[len(u)] > threshold for u in part])
                found += [np.flatnonzero(row).tolist() for row in beyond]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=[*batch.schema.names, "windows"])

    return distinct.mapInArrow(project, f"{distinct.schema.simpleString()[7:-1]},windows:array<int>")


def _compare(unit: np.ndarray, copies: np.ndarray, side: np.ndarray | None, lists: list[np.ndarray], window: int, cosine: float):
    """Links of each vector within one window (or between its two sides), and a link to the least one it reaches."""
    who = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    met = np.concatenate(lists)
    names, column, held = np.unique(met, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(held > 1)
    place = np.full(len(names), -1)
    place[shared] = np.arange(len(shared))
    inside = place[column] >= 0
    hits = np.zeros((len(lists), len(shared)), np.float32)
    hits[who[inside], place[column[inside]]] = 1
    earlier = hits[:, names[shared] < window]
    near = (hits @ hits.T >= MIN_COLLISIONS) & (earlier @ earlier.T == 0)
    if side is not None:
        near &= side[:, None] != side[None, :]
    np.fill_diagonal(near, False)
    near[near] = np.einsum("ij,ij->i", *(unit[k] for k in np.nonzero(near))) >= cosine
    root = np.arange(len(lists))
    while True:
        least = np.minimum(root, np.where(near, root[None, :], len(root)).min(1))
        if (least == root).all():
            return near @ copies, root
        root = least


def window_links(marked: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """For every vector and window with links first found there: ``n`` rows linked, and a linked ``other``."""
    rows = marked.withColumn("window", F.explode("windows"))
    sizes = rows.groupBy(F.octet_length("unit").alias("size"), "window").agg(F.count("*").alias("rows"))
    large = F.broadcast(sizes.where(F.col("rows") > PART_ROWS).select("size", "window", F.ceil(F.col("rows") / PART_ROWS).cast("int").alias("parts")))
    rows = rows.withColumn("size", F.octet_length("unit")).join(large, ["size", "window"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    # Part p is compared with every part q, itself included.
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.struct(F.least(q, F.col("part")).alias("a"), F.greatest(q, F.col("part")).alias("b")))
    rows = rows.withColumn("m", F.explode(meetings)).withColumn("block", F.when(F.col("parts") == 1, F.floor(F.col("window") / BLOCK)).otherwise(-1 - F.col("window")))

    def link(table: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        table = table.sort_by("window")
        windows, keys = table.column("window").to_numpy(), table.column("key").to_numpy()
        part, copies = table.column("part").to_numpy(), table.column("copies").to_numpy()
        unit = np.frombuffer(b"".join(table.column("unit").to_pylist()), "<f8").reshape(len(keys), -1)
        lists = [np.array(x) for x in table.column("windows").to_pylist()]
        cuts = [0, *(np.flatnonzero(np.diff(windows)) + 1).tolist(), len(windows)]
        for a, b in zip(cuts, cuts[1:]):
            side = part[a:b] if (part[a:b] != part[a]).any() else None
            if side is None and part[a] not in own_part(table, a):
                continue
            n, root = _compare(unit[a:b], copies[a:b], side, lists[a:b], int(windows[a]), cosine)
            linked = np.flatnonzero(n)
            out.append((keys[a:b][linked], n[linked], keys[a:b][root[linked]]))
        found = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(x.astype(np.int64)) for x in found], names=["key", "n", "other"])

    def own_part(table: pa.Table, at: int) -> set[int]:
        """The part whose own pairs a meeting compares: none, unless it is a part with itself."""
        m = table.column("m")[at].as_py()
        return {m["a"]} if m["a"] == m["b"] else set()

    return rows.drop("rows").groupBy("size", "block", "m").applyInArrow(link, "key long, n long, other long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` to others and the least ``component_id`` that links reach."""
    units = cut_lineage(unit_vectors(vectors)).withColumn("key", F.xxhash64("unit"))
    usable = units.where("unit is not null")
    distinct = usable.groupBy("key", "unit").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    threshold, directions = calibrate(distinct.count(), cosine)
    marked = cut_lineage(with_windows(distinct, threshold, directions))
    links = cut_lineage(window_links(marked.drop("first"), cosine))
    roots = connected_components(links.select("key", "other")).select(F.col("node").alias("key"), "root")
    counts = links.groupBy("key").agg(F.sum("n").alias("n"))
    known = marked.select("key", "copies", "first").join(counts, "key", "left").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    known = known.join(least, "root").select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = units.where("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.select("key", "vec_id").join(known, "key").select("vec_id", "n_links", "component_id").union(alone)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding, and whether it stands for its group."""
    found = near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
