"""Fingerprints, links and components against brute force on small made-up data."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from kelpie.llm import simhash
from kelpie.llm.components import connected_components


def groups(nodes: list[int], links: set[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rnd = random.Random(2)
    order = rnd.sample(range(300), 300)
    chain = {(a, b) for a, b in zip(order[:100], order[1:100])}
    star = {(order[100], n) for n in order[101:200]}
    loose = {(order[200 + rnd.randrange(90)], order[200 + rnd.randrange(90)]) for _ in range(40)}
    links = chain | star | loose
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(list(links), "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: r for n, r in groups(list(range(300)), links).items() if n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_simhash(text: str) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in low).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    rnd = random.Random(4)
    # Made up for the test: texts with small edits, so that fingerprints lie close together.
    texts: list[str | None] = [None, "", " \n", "Ab", "aB", "a b", "É x\x1fy z w", "one two three " * 400]
    for _ in range(25):
        words = [f"w{rnd.randrange(10**6)}" for _ in range(rnd.choice((40, 400)))]
        for _ in range(5):
            texts.append(" ".join(words))
            words[rnd.randrange(len(words))] = "edit"
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    prints = {i: slow_simhash(t or "") for i, t in enumerate(texts)}
    for distance in (0, 2, 3):
        links = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance}
        found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs, 3, distance).collect()}
        assert found == {i: (prints[i], root) for i, root in groups(list(prints), links).items()}


def test_links_at_each_distance(spark):
    base = 0x8123_4567_89AB_CDEF
    flips = [0, 1, 1 << 63, 7, 1 << 40 | 3, 1 << 63 | 1 << 33 | 1, 15, 1 << 50 | 7 << 10]
    values = [(base ^ f) - (1 << 64) if (base ^ f) >> 63 else base ^ f for f in flips]
    for value, flip in zip(values[1:], flips[1:]):
        pair = spark.createDataFrame([(values[0],), (value,)], "fingerprint long")
        assert (simhash.near_links(pair).count() > 0) == (flip.bit_count() <= 3)


def test_variants_are_never_gathered(spark, monkeypatch):
    steps = []
    cut = simhash.cut_lineage
    monkeypatch.setattr(simhash, "cut_lineage", lambda df: steps.append(df) or cut(df))
    steps.append(simhash.near_links(spark.range(500).select(F.col("id").alias("fingerprint"))))
    for step in steps:
        assert step.collect()
        assert "BroadcastHashJoin" not in step._jdf.queryExecution().executedPlan().toString()


def test_kept_documents_are_never_gathered(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("text of number "), F.col("id") % 200).alias("text"))
    kept = simhash.keep_one_of_each(docs)
    assert 0 < len(kept.collect()) <= 200
    assert "BroadcastExchange" not in kept._jdf.queryExecution().executedPlan().toString()


def test_odd_ids(spark):
    docs = spark.createDataFrame([(None, "x y z"), (5, "x y z"), (5, "x y z"), (None, "alone here now")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
