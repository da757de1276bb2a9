"""Mine hard negatives: vectors close to an anchor, but not so close as its positives, with another label.

Vectors are compared by the inner product of their components, taken as whole steps of 1/``STEPS``,
so every score is exact. An anchor's positives are the nearest vectors of its own label. The negatives
of an anchor and a positive are the nearest vectors of other labels whose score lies in a window set by
the positive's.

All vectors are packed by sort-tile-recursion: sorted and cut along one coordinate, then each slab
along the next, down to leaves of neighbours. Every node of the tree above them, an R-tree, knows the
least and greatest value of each coordinate, and so the interval of inner products that an anchor can
have below it. Nodes are opened best first; those outside of the window, or strictly below the last
score still wanted, never are. A task packs the vectors it reads into trees of bounded size, and takes
the scores found in one tree along to the next.

Anchors are handled in blocks of ``BLOCK_ANCHORS`` on average, each searched against all vectors. Only
the wanted results leave a task.

Nulls and odd rows: rows without an id or label take no part, nor do those whose vector is null or
empty or holds components that are null, no number, infinite or too large to count in steps. Vectors of different length never
meet. A row is never its own positive, nor is one with the same id; other repeated rows count each.
Other columns are ignored. A score beyond 64 bits counts as the largest or least such number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelpie.workspace import new_area

STEPS = 256
POSITIVES = 5
NEGATIVES = 10
# The window of a negative's score, in hundredths of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK_ANCHORS = 4096
TREE_ROWS = 1 << 14
LEAF_ROWS = 64
BRANCHES = 16
# Nodes that are opened at once.
OPENED = 32
LIMIT = (1 << 63) - 1
POINT = "vec_id long, label long, point binary, x double, y double"


def whole_points(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``point``, the components in whole steps, of all usable rows."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = []
            for values in batch.column("embedding").to_pylist():
                with np.errstate(over="ignore"):
                    steps = np.floor(STEPS * np.array([math.nan if v is None else v for v in values or []], "<f8"))
                points.append(steps if len(steps) and np.isfinite(steps).all() else None)
            columns = [pa.array([None if p is None else p.tobytes() for p in points], pa.binary())]
            columns += [pa.array([None if p is None else float(p[min(k, len(p) - 1)]) for p in points], pa.float64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns], names=["vec_id", "label", "point", "x", "y"])

    known = vectors.where("vec_id is not null and label is not null")
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")]
    return known.select(*columns).mapInArrow(scale, POINT).where("point is not null")


def tile(points: np.ndarray) -> np.ndarray:
    """The order of ``points`` by sort-tile-recursion, in which every ``LEAF_ROWS`` form a leaf."""

    def cut(rows: np.ndarray, coordinate: int) -> list[np.ndarray]:
        rows = rows[np.argsort(points[rows, coordinate], kind="stable")]
        leaves = -(-len(rows) // LEAF_ROWS)
        left = min(4, points.shape[1] - coordinate)
        slab = -(-leaves // math.ceil(leaves ** (1 / left))) * LEAF_ROWS
        if leaves < 2 or left < 2:
            return [rows]
        return [part for at in range(0, len(rows), slab) for part in cut(rows[at : at + slab], coordinate + 1)]

    return np.concatenate(cut(np.arange(len(points)), 0))


def products(points: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(points).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor) < 1 << 53:
        return (points @ anchor).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(point, anchor)) for point in points]
    return np.array([max(-LIMIT, min(LIMIT, s)) for s in exact], np.int64)


@dataclass
class Best:
    """The best scores found so far, highest first and by id among equals."""

    wanted: int
    scores: np.ndarray
    ids: np.ndarray

    @staticmethod
    def none(wanted: int) -> Best:
        return Best(wanted, np.empty(0, np.int64), np.empty(0, np.int64))

    def last(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.wanted else -LIMIT

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.wanted]
        self.scores, self.ids = scores[order], ids[order]


class Tree:
    """An R-tree over points of one length. Level 0 holds the leaves; the last level is the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = tile(points)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        low, high, size = self.points, self.points, LEAF_ROWS
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        while not self.boxes or len(low) > 1:
            starts = np.arange(0, len(low), size)
            low, high, size = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), BRANCHES
            self.boxes.append((low, high))

    def search(self, anchor: np.ndarray, anchor_id: int, accepts: Callable[[np.ndarray], np.ndarray], least: int, most: int, best: Best) -> None:
        """Add to ``best`` the points that ``accepts`` marks and whose score lies between ``least`` and ``most``."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        level = np.array([len(self.boxes) - 1])
        node, bound = np.zeros(1, np.int64), np.full(1, np.inf)
        while True:
            open_ = bound >= max(least, best.last())
            level, node, bound = level[open_], node[open_], bound[open_]
            if not len(node):
                return
            now = np.argpartition(-bound, OPENED)[:OPENED] if len(node) > OPENED else np.arange(len(node))
            leaves = node[now][level[now] == 0]
            if len(leaves):
                rows = (leaves[:, None] * LEAF_ROWS + np.arange(LEAF_ROWS)).ravel()
                rows = rows[rows < len(self.ids)]
                rows = rows[accepts(self.labels[rows]) & (self.ids[rows] != anchor_id)]
                scores = products(self.points[rows], anchor)
                inside = (scores >= max(least, best.last())) & (scores <= most)
                best.add(scores[inside], self.ids[rows][inside])
            opened = [(np.delete(level, now), np.delete(node, now), np.delete(bound, now))]
            for above in np.unique(level[now][level[now] > 0]).tolist():
                low, high = self.boxes[above - 1]
                below = (node[now][level[now] == above][:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
                below = below[below < len(low)]
                greatest, smallest = high[below] @ up + low[below] @ down, low[below] @ up + high[below] @ down
                # Sums beyond 53 bits are rounded, so bounds get that much slack.
                slack = 1e-12 * (np.abs(high[below]) + np.abs(low[below])) @ np.abs(anchor)
                within = smallest - slack <= most
                opened.append((np.full(within.sum(), above - 1), below[within], (greatest + slack)[within]))
            level, node, bound = map(np.concatenate, zip(*opened))


def read_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Tree]:
    """Trees of about ``TREE_ROWS`` rows, each of points of one length."""

    def plant(held: list[pa.RecordBatch]) -> Iterator[Tree]:
        table = pa.Table.from_batches(held)
        points, ids, labels = table.column("point").to_pylist(), table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        sizes = np.array([len(p) for p in points])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            yield Tree(ids[rows], labels[rows], np.frombuffer(b"".join(points[r] for r in rows), "<f8").reshape(len(rows), -1))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, TREE_ROWS):
            held.append(batch.slice(at, TREE_ROWS))
            if sum(b.num_rows for b in held) >= TREE_ROWS:
                yield from plant(held)
                held = []
    if held:
        yield from plant(held)


@dataclass
class Search:
    """One search over all points: for the anchor's own label, or for any other, within a window of scores."""

    anchor_id: int
    label: int
    point: np.ndarray
    same_label: bool
    least: int = -LIMIT
    most: int = LIMIT

    def accepts(self, labels: np.ndarray) -> np.ndarray:
        return (labels == self.label) == self.same_label


def run_searches(points: DataFrame, searches: list[Search], wanted: int) -> DataFrame:
    """``search`` (its place in the list), ``rank``, ``vec_id`` and ``score`` of the best points of each search."""
    shared = points.sparkSession.sparkContext.broadcast(searches)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best.none(wanted) for _ in shared.value]
        for tree in read_trees(batches):
            for search, best in zip(shared.value, found):
                if len(search.point) == tree.points.shape[1]:
                    tree.search(search.point, search.anchor_id, search.accepts, search.least, search.most, best)
        which = np.repeat(np.arange(len(found)), [len(b.ids) for b in found])
        columns = [np.concatenate([np.empty(0, np.int64), *x]) for x in ([b.ids for b in found], [b.scores for b in found])]
        yield pa.RecordBatch.from_arrays([*map(pa.array, (which, *columns))], names=["search", "vec_id", "score"])

    best = points.select("vec_id", "label", "point").mapInArrow(find, "search long, vec_id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select("search", "rank", "vec_id", "score")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on
    ``vec_id`` and ``label``. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    area = new_area(spark, "points")
    # Sorted by two coordinates first, so that a task gets neighbours; equal points are split by id.
    whole_points(vectors).repartitionByRange("x", "y", "vec_id").write.parquet(area)
    points = spark.read.schema(POINT).parquet(area)
    anchors = points.where(is_anchor)
    blocks = math.ceil(anchors.count() / BLOCK_ANCHORS)
    block = F.pmod(F.xxhash64("vec_id", "point"), F.lit(max(1, blocks)))
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for k in range(blocks):
        own = [Search(r.vec_id, r.label, np.frombuffer(r.point, "<f8"), True) for r in anchors.where(block == k).distinct().collect()]
        pairs = [(own[r.search], r.vec_id, r.score) for r in run_searches(points, own, positives).collect()]
        windows = [
            Search(a.anchor_id, a.label, a.point, False, -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100) for a, _, score in pairs
        ]
        schema = "search long, anchor_id long, positive_id long, positive_score long"
        names = spark.createDataFrame([(i, a.anchor_id, p, score) for i, (a, p, score) in enumerate(pairs)], schema)
        found = run_searches(points, windows, negatives).join(F.broadcast(names), "search")
        columns = ["anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
        out = out.union(found.select(*columns))
    return out
