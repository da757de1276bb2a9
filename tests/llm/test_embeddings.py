"""Near-duplicate vectors against brute force on small made-up sets."""

from __future__ import annotations

import math

import numpy as np
from test_near_duplicates import groups

from kelpie.llm import embeddings


def vectors() -> list[list[float | None] | None]:
    rnd = np.random.default_rng(4)
    found: list[list[float | None] | None] = [None, [], [0.0] * 16, [1.0, None] * 8, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0], [2.0, 4.0]]
    for spread in (0.0, 0.03, 0.05, 0.07, 0.09):
        for _ in range(6):
            centre = rnd.standard_normal(16)
            found += [(rnd.uniform(0.1, 9) * (centre + spread * 2.5 * rnd.standard_normal(16))).tolist() for _ in range(12)]
    return found + [[1e-300] * 16, [1e300] * 16, [3.0] * 16]


def check(spark) -> None:
    rows = vectors()
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, key string")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(frame).collect()}
    usable = {i: np.array(v) / max(map(abs, v)) for i, v in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links = {
        (a, b)
        for a, x in usable.items()
        for b, y in usable.items()
        if a < b and len(x) == len(y) and x @ y / math.sqrt(x @ x) / math.sqrt(y @ y) >= 0.95
    }
    degree = {i: sum(i in pair for pair in links) for i in range(len(rows))}
    assert len(found) == len(rows)
    reported = sum(r.n_links for r in found.values())
    assert all(found[i].n_links <= n for i, n in degree.items()) and reported >= 0.99 * 2 * len(links)
    expected = groups(list(range(len(rows))), links)
    assert sum(found[i].component_id != root for i, root in expected.items()) <= 2


def test_links_match_brute_force(spark):
    check(spark)


def test_large_windows_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_ROWS", 10)
    check(spark)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicate_vectors(none).count() == 0
