"""Fingerprints on small made-up texts, against the true share of common shingles."""

from __future__ import annotations

import hashlib
import random

from kelpie.llm import minhash


def test_edited_copies_and_estimates(spark, tmp_path):
    rnd = random.Random(8)
    texts = [None, "", "one", "a b c d", "é 🙂 x\ny", "w " * 6000]
    for _ in range(30):
        words = [f"w{rnd.randrange(5000)}" for _ in range(rnd.choice((12, 80, 900)))]
        texts += [" ".join(words), " ".join(words)]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, bits string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in minhash.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    errors = []

    def shingles(text: str) -> set[tuple[str, ...]]:
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, r.near_edited), (after, r.near_next)):
            a, b = shingles(text), shingles(other)
            errors.append(abs(len(a & b) / len(a | b) - near))
            assert 0 <= near <= 1 and (text != other or near == 1)
    assert found[0].fingerprint == found[1].fingerprint and found[6].fingerprint == found[7].fingerprint
    assert sum(errors) / len(errors) < 0.04 and max(errors) < 0.35


def test_next_document_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(minhash, "RANGE_ROWS", 3)
    ids = [None, None, 5, 5, *range(10, 200, 7), -4]
    docs = spark.createDataFrame([(i, f"t{n}") for n, i in enumerate(ids)], "doc_id long, text string")
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.text))
    expected = {r.text: n.text for r, n in zip(order, order[1:] + order[:1])}
    assert {r.text: r.next_text for r in minhash.with_next(docs, ["text"]).collect()} == expected
    assert minhash.with_next(docs.limit(0), ["text"]).count() == 0
    assert [r.next_text for r in minhash.with_next(docs.where("text = 't3'"), ["text"]).collect()] == ["t3"]
