"""The quality classifier and the byte model on small made-up corpora."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from kelpie.llm import ctw, quality

ODD = [None, "", " ", "A", "ab " * 3000, "\t\x0bAb aB\r\n", "é日本 x\x85y", "ab ab"]


def texts() -> list[str | None]:
    rnd = random.Random(1)
    return ODD + [" ".join(rnd.choice(("the", "cat", "sat", "on", "mat")) for _ in range(30)) for _ in range(40)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, 0.5) for i, t in enumerate(texts())] + [(None, "no id", 0.5), (9, "same id", 0.5)]
    spark.createDataFrame(rows, "doc_id long, text string, score double").write.parquet(f"{root}/documents.parquet")
    return root


def test_scores_of_words_and_bytes(spark, folder):
    rows = ctw.document_scores(spark, folder).collect()
    docs = [(i, t or "") for i, t in enumerate(texts())] + [(None, "no id"), (9, "same id")]
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs}
    words = lambda t: [*t.encode().lower().split(), None]
    counts = Counter(w for i, t in docs if not held[i] for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (i or -1, held[i], len(words(t)), sum(counts[w] > 0 for w in words(t)), total,
         round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words(t)), 6))
        for i, t in docs
    )
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    by_id = {r.doc_id: r.score for r in rows}
    assert by_id[0] == by_id[1] < 0 and all(math.isfinite(r.score) for r in rows)
    # White space, which the baseline leaves out, adds little where it is always a single space.
    assert all(r.score > 1.3 * r.base_score for r in rows if r.doc_id in range(10, 48))


def counted_steps(texts: list[bytes], more: list[bytes] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The distinct steps of all texts, and how often those of ``texts`` occur."""
    learned, every = ctw.find_steps(texts)[0], ctw.find_steps([*texts, *more])[0]
    steps = np.unique(every)
    return steps, np.bincount(np.searchsorted(steps, learned), minlength=len(steps))


def test_weights_equal_the_recursive_definition():
    rnd = random.Random(1)
    steps, c = counted_steps(["".join(rnd.choice("ab c") for _ in range(60)).encode() for _ in range(3)])
    found = ctw.code_steps(steps, c, ctw.mix_heads(*ctw.weigh_heads(steps, c)))
    kt = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(data: list[tuple[bytes, int, int]], depth: int) -> float:
        """Log probability of bits with their contexts, the nearest byte first, and their counts."""
        own = kt(sum(n for _, bit, n in data if not bit), sum(n for _, bit, n in data if bit))
        if depth == ctw.DEPTH:
            return own
        children = {x[depth] for x, _, _ in data}
        return np.logaddexp(own, sum(weighted([d for d in data if d[0][depth] == k], depth + 1) for k in children)) - math.log(2)

    rows = [((s >> 8).to_bytes(ctw.DEPTH, "big"), s & 255, n) for s, n in zip(steps.tolist(), c.tolist())]
    for k in range(0, len(rows), 9):
        context, symbol, _ = rows[k]
        expected = 0.0
        for level in range(8):
            bit = lambda s: s >> (7 - level) & 1
            data = [(x, bit(s), n) for x, s, n in rows if s >> (8 - level) == symbol >> (8 - level)]
            expected += weighted([*data, (context, bit(symbol), 1)], 0) - weighted(data, 0)
        assert math.isclose(found[k], expected / math.log(10), rel_tol=1e-6)


def test_probabilities_of_the_next_byte_sum_to_one():
    near = int.from_bytes(b"eht ni"[: ctw.DEPTH], "big") << 8
    for context in (near, near ^ 1 << 8, near ^ 1 << 8 * ctw.DEPTH):  # seen, seen in part, not seen
        steps, c = counted_steps([b"in the end", b"in then"])
        every = np.unique(np.append(steps, context + np.arange(256)))
        n = np.zeros(len(every), np.int64)
        n[np.searchsorted(every, steps)] = c
        code = ctw.code_steps(every, n, ctw.mix_heads(*ctw.weigh_heads(every, n)))
        assert math.isclose((10 ** code[every >> 8 == context >> 8]).sum(), 1)


def test_a_step_scores_the_same_whatever_shares_its_task():
    steps, c = counted_steps([b"there or then", b"theremin"], [b"other therefore"])
    heads = ctw.mix_heads(*ctw.weigh_heads(steps, c))
    whole, head = ctw.code_steps(steps, c, heads), steps >> 8 * (ctw.DEPTH + 1 - ctw.HEAD)
    for one in np.unique(head):
        assert np.allclose(ctw.code_steps(steps[head == one], c[head == one], heads), whole[head == one])


def test_the_order_of_words_counts(spark):
    rows = [(i, "the cat sat on the mat") for i in range(20)] + [(100, "the cat sat on the mat"), (101, "mat the on sat cat the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in ctw.score_documents(docs, docs.doc_id < 100).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 1
    assert ctw.score_documents(docs.limit(0), docs.doc_id < 100).count() == 0


def test_classifier_on_held_out_texts(spark):
    rnd = random.Random(3)
    make = lambda good: " ".join(f"{rnd.choice('abcdefgh')}{rnd.randrange(99)}" + ("" if good else "###") for _ in range(rnd.randrange(5, 60)))
    rows = [(i, make(i % 3 > 0), int(i % 3 > 0), 9.0) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, 1, 9.0), (901, "", 1, 9.0), (None, "x " * 9000, 1, 9.0)], "doc_id long, text string, label int, score double")
    weights = quality.learn_weights(docs.where("doc_id < 200"))
    found = {r.doc_id: r.score for r in quality.score_texts(docs.select("doc_id", "text", "score"), weights).collect()}
    assert len(found) == 303 and all(0 <= s <= 1 for s in found.values()) and found[900] == found[901]
    assert all((found[i] > 0.5) == (i % 3 > 0) for i in range(200, 300))
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (6, 1)], "doc_id long, quality int")
    assert {r.doc_id: r.label for r in quality.labelled_sample(docs.select("doc_id", "text"), labels).collect()} == {1: 0, 6: 1}


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    weights = quality.learn_weights(docs.withColumn("label", quality.F.lit(1)).limit(0))
    assert quality.score_texts(docs, weights).first().score == 0.5
    assert quality.score_texts(docs.limit(0), weights).count() == 0
