"""Removed passages against a count of all strings, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kelpie.llm import repeats


def texts() -> list[str | None]:
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("abcdeé🙂") for _ in range(rnd.randrange(2, 8)))
    fresh = lambda n: " ".join(word() for _ in range(n))
    shared = [fresh(rnd.randrange(4, 30)) for _ in range(12)]
    found: list[str | None] = [None, "", "x", "a" * 39, "a" * 40, "a" * 41, "ab" * 90, "once " * 20]
    for _ in range(60):
        found.append(fresh(rnd.randrange(12)) + "".join(rnd.choice(shared) + fresh(rnd.randrange(4)) for _ in range(rnd.randrange(5))))
    return found + found[20:26]


def expected(texts: list[bytes], length: int) -> list[tuple[bytes, int, int, int]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * (len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((kept, len(t), len(t) - len(kept), sum(g and not before for g, before in zip(gone, [False, *gone]))))
    return out


@pytest.mark.parametrize("group_rows", [10_000, 3])
def test_removed_bytes_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    rows = [(i, t, 7) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_spans int")
    for length in (40, 41):
        found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, length).collect()}
        for i, row in enumerate(expected([(t or "").encode() for t in texts()], length)):
            assert found[i] == row, (length, i, texts()[i])


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "p" * 250), (None, "p" * 250), (3, "q"), (3, "r")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect()) == [(0, 250), (0, 250), (3, 0), (3, 0)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
