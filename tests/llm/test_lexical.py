"""Ranked search against SQL that scores every document, on made-up and stored texts."""

from __future__ import annotations

import random

import numpy as np
from conftest import duck_rows, rows_of

from kelpie.llm import lexical


def store(spark, folder, documents, items) -> str:
    spark.createDataFrame(documents, "doc_id long, text string, score string").write.parquet(f"{folder}/spark/documents")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/spark/benchmark")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/spark/{name}").toPandas().to_parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_odd_texts_ties_and_repeats(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(lexical, "ITEM_BYTES", 200)
    rnd = random.Random(3)
    words = ["É", "é", "ab1", "AB1", "x-y", "日本", "the", "the", "the", *(f"w{k}" for k in range(60))]
    made = [" ".join(rnd.choices(words, k=rnd.choice((1, 5, 40)))) for _ in range(120)]
    texts = [None, "", " .,", "w1 " * 50_000, *made, *made[:40], *["w2 w3 the"] * 30]
    items = [None, "", "--", "absent", "The w1 W1 é", *(" ".join(rnd.choices(words, k=9)) for _ in range(30))]
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)]
    folder = store(spark, tmp_path, rows, [*enumerate(items), (4, items[4])])
    assert rows_of(lexical.ranked_documents(spark, folder)) == duck_rows(lexical.RANKED_DOCUMENTS_SQL, folder)


def test_stored_documents(spark, sf001):
    assert rows_of(lexical.ranked_documents(spark, sf001)) == duck_rows(lexical.RANKED_DOCUMENTS_SQL, sf001)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical.rank_documents(docs, items).collect()] == [(1, 1, 1)]


def test_treap_sums_and_bounds(monkeypatch):
    monkeypatch.setattr(lexical, "OPENED", 3)
    rnd = np.random.default_rng(5)
    grid = np.where(rnd.random((13, 70)) < 0.2, rnd.integers(1, 9, (13, 70)), 0)
    rows, columns = np.nonzero(grid)
    treap = lexical.Treap(rows, columns, grid[rows, columns], 70, 13)
    asked, weights = np.array([0, 4, 12]), np.array([3, 1, 2])
    sums = weights @ grid[asked]
    found, scores = treap.best(asked, weights, 1, 10)
    least = np.sort(sums)[-10]
    assert dict(zip(found.tolist(), scores.tolist())) == {c: s for c, s in enumerate(sums.tolist()) if s >= least}
