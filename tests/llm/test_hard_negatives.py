"""Hard negatives against brute force on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kelpie.llm import hard_negatives
from kelpie.llm.hard_negatives import Tree, mine_hard_negatives, tile


def brute_force(rows: list[tuple]) -> set[tuple]:
    """(anchor, positive, rank, negative) and their scores, by comparing every anchor with all rows."""
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(256 * x) for x in v)
    ]
    out = set()
    for a, own, v in usable:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label) for i, label, w in usable if i != a and len(w) == len(v))
        for minus, positive, _ in [s for s in scored if s[2] == own][:5]:
            within = [(i, -s) for s, i, label in scored if label != own and -30 * minus <= -100 * s <= -90 * minus]
            out |= {(a, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(within[:10], 1)}
    return out


def made_rows() -> list[tuple]:
    rnd = np.random.default_rng(6)
    centres = rnd.standard_normal((5, 6))
    rows = [(i, (centres[i % 5] + rnd.standard_normal(6)).round(2).tolist(), int(rnd.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 2) for i in range(60)]
    odd = [None, [], [1.0, None] * 3, [math.nan] * 6, [math.inf] * 6, [1e308] * 6, [2.0, 1.0], [1.0, 1.0], [2.0, 0.5]]
    rows += [(470 + i, v, i % 2) for i, v in enumerate(odd)]
    return rows + [(500, rows[3][1], None), (None, rows[3][1], 1), (510, [1.0, 1.0], 0)]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rows = made_rows()
    vectors = spark.createDataFrame([(*r, "kept") for r in rows], "vec_id long, embedding array<double>, label int, point string")
    found = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_tree_prunes_what_no_window_reaches(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    rnd = np.random.default_rng(7)
    points = np.floor(rnd.standard_normal((4000, 2)) * 256)
    assert sorted(tile(points)) == list(range(4000))
    tree, seen = Tree(np.arange(4000), np.zeros(4000, int), points), []

    def accepts(labels: np.ndarray) -> np.ndarray:
        seen.append(len(labels))
        return labels == 0

    best = hard_negatives.Best.none(10)
    tree.search(np.array([300.0, 20.0]), -1, accepts, -hard_negatives.LIMIT, hard_negatives.LIMIT, best)
    scores = np.sort(points @ [300, 20])[::-1][:10]
    assert best.scores.tolist() == scores.tolist() and sum(seen) < 1000


def test_windows_over_small_trees(monkeypatch):
    for name, value in (("TREE_ROWS", 90), ("LEAF_ROWS", 4), ("BRANCHES", 3), ("OPENED", 2)):
        monkeypatch.setattr(hard_negatives, name, value)
    rnd = np.random.default_rng(8)
    points = rnd.integers(-9, 9, (700, 3)).astype(float)
    columns = [np.arange(700), rnd.integers(0, 3, 700), [p.tobytes() for p in points]]
    batch = pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["vec_id", "label", "point"])
    trees = list(hard_negatives.read_trees(iter([batch.slice(0, 333), batch.slice(333)])))
    assert sum(len(t.ids) for t in trees) == 700 and max(len(t.ids) for t in trees) < 180
    for anchor in range(40):
        search = hard_negatives.Search(anchor, int(columns[1][anchor]), points[anchor], anchor % 2 == 0, 20, 60)
        best = hard_negatives.Best.none(10)
        for tree in trees:
            tree.search(search.point, anchor, search.accepts, search.least, search.most, best)
        scores = (points @ points[anchor]).astype(int)
        wanted = [i for i in range(700) if i != anchor and 20 <= scores[i] <= 60 and (columns[1][i] == search.label) == search.same_label]
        wanted.sort(key=lambda i: (-scores[i], i))
        assert best.ids.tolist() == wanted[:10]


def test_products_beyond_exact_doubles():
    points = np.array([[2.0**40 + 1, 1.0], [2.0**60, 2.0**60]])
    assert hard_negatives.products(points, np.array([2.0**20, 1.0])).tolist() == [(2**40 + 1) * 2**20 + 1, hard_negatives.LIMIT]
