"""The toxicity model on made-up texts, in which invented stems stand for abusive words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from kelpie.llm import toxicity


def made_texts(n: int) -> list[tuple[str, int]]:
    rnd = random.Random(12)
    parts = ["ka", "to", "mi", "ren", "sul", "é", "po"]
    out = []
    for i in range(n):
        words = ["".join(rnd.choices(parts, k=rnd.choice((1, 2, 3)))) for _ in range(rnd.choice((20, 60, 200)))]
        toxic = i % 6 == 0
        for _ in range(1 + len(words) // 15 if toxic else 0):
            words.insert(rnd.randrange(len(words)), "Grux" + rnd.choice(parts))
        out.append((" ".join(words), int(toxic)))
    return out


def store(spark, folder, rows, labels) -> str:
    spark.createDataFrame(rows, "doc_id long, text string, score string, fold string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_held_out_documents_and_odd_rows(spark, tmp_path):
    made = made_texts(900)
    odd = [None, "", "... --", made[0][0], made[0][0] * 300]
    rows = [(i, t, "x", "y") for i, t in enumerate([t for t, _ in made] + odd)]
    labels = [(i, 1, toxic) for i, (_, toxic) in enumerate(made)] + [(3, 1, None), (5, 1, 7)]
    found = {r.doc_id: r for r in toxicity.toxicity_scores(spark, store(spark, tmp_path, rows, labels)).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    held_out = [i for i in range(900) if found[i].held_out]
    assert len(held_out) > 100 and sum(found[i].predicted == made[i][1] for i in held_out) >= 0.97 * len(held_out)
    assert [found[i].predicted for i in range(900, 905)] == [0, 0, 0, 1, 1]


def test_without_labels_of_both_kinds(spark, tmp_path):
    rows = [(i, f"a text {i}", "x", "y") for i in range(30)]
    none = store(spark, tmp_path / "none", rows, [])
    assert {r.score for r in toxicity.toxicity_scores(spark, none).collect()} == {0.0}
    ordinary = store(spark, tmp_path / "ordinary", rows, [(i, 1, 0) for i in range(30)])
    assert {r.score for r in toxicity.toxicity_scores(spark, ordinary).collect()} == {0.0}
    assert toxicity.toxicity_scores(spark, store(spark, tmp_path / "empty", [], [])).count() == 0


def plain_ratio(word_gram: str, counts: tuple[Counter, Counter]) -> float:
    """The log ratio of one gram by recursion over interpolated, discounted counts."""

    def chance(gram: str, c: Counter) -> float:
        if not gram:
            return 1 / 256
        alike = {g: n for g, n in c.items() if len(g) == len(gram) and g[:-1] == gram[:-1]}
        below = chance(gram[1:], c)
        total = sum(alike.values())
        if not total:
            return below
        return max(alike.get(gram, 0) - 0.75, 0) / total + 0.75 * sum(n > 0 for n in alike.values()) / total * below

    return float(np.log(chance(word_gram, counts[0]) / chance(word_gram, counts[1])))


def test_ratios_match_a_plain_recursion():
    texts = (["abab cab", "bad cab dad"], ["abba dad", "cabac aab a"])
    found = [np.unique(toxicity.find_grams([t.encode() for t in side])[0], return_counts=True) for side in texts]
    grams = np.union1d(found[0][0], found[1][0])
    counts = np.zeros((2, len(grams)))
    for side, (held, n) in enumerate(found):
        counts[side, np.searchsorted(grams, held)] = n
    plain = []
    for held, n in found:
        c = Counter({int(g).to_bytes(4, "big").lstrip(b"\0").decode(): int(k) for g, k in zip(held, n)})
        for size in (4, 3, 2):
            extended = {g for g in c if len(g) == size and c[g] > 0}
            for rest, k in Counter(g[1:] for g in extended).items():
                c[rest] += k
        plain.append(c)
    comparison = toxicity.compare(grams, counts)
    for gram in ("abab", " aba", "bad ", " cab", "dadx", "zzzz", " za", "b"):
        number = int.from_bytes(gram.encode(), "big")
        assert abs(comparison.ratios(np.array([number]))[0] - plain_ratio(gram, tuple(plain))) < 1e-9, gram
