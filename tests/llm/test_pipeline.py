"""The whole pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(3)
    prose = lambda n: " ".join(rnd.choice("abcdefghijk") + str(rnd.randrange(10**5)) for _ in range(n))
    shared, twin = prose(60), prose(80)
    texts = {i: prose(50) for i in range(60)}
    texts |= {i: " ".join(w + "###" for w in prose(50).split()) for i in range(60, 90)}
    # Made up for the test: an address and passages that occur twice.
    texts |= {100: twin, 101: twin, 102: f"{prose(30)} {shared}", 103: f"{shared} {prose(30)}", 104: f"{prose(20)} ann@example.com {prose(20)}", 105: None}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(None, prose(40), None, None, None), (5, texts[5], "en", "s", None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = corpus_pipeline.read_documents(spark, str(tmp_path)), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = f"{tmp_path}/{len(kept)}"
        stage(spark, docs, str(tmp_path)).write.parquet(out)
        docs = spark.read.parquet(out)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, single, unique, clean = kept
    assert {60, 70, 89}.isdisjoint(good) and {0, 59, 100, None} <= set(good)
    assert 100 in single and 101 not in single and len(single) == docs.count()
    assert shared in single[102] and len(unique[102]) < 300 and len(unique[103]) < 300
    assert "<EMAIL>" in clean[104] and "@" not in clean[104] and clean[100] == twin
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(clean)


def test_only_characters_cut_by_a_repeat_are_dropped(spark):
    rnd = random.Random(4)
    prose = lambda: " ".join(str(rnd.randrange(10**6)) for _ in range(40))
    # Made up for the test: replacement characters of the texts' own. The letters around the passage
    # share their last byte before it and their first byte after it.
    own, passage = "a \ufffd b", prose()
    texts = {1: f"{own} {prose()}", 2: f"{own}1\u00e9{passage}\u00e9 x", 3: f"{own}2\u0129{passage}\u00e8 y", 4: "\ufffd"}
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r for r in corpus_pipeline.drop_repeats(spark, docs, "").collect()}
    assert {i: r.text for i, r in found.items()} == {1: texts[1], 2: f"{own}1 x", 3: f"{own}2 y", 4: "\ufffd"}
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_clashing_columns_and_empty_tables(spark, tmp_path):
    rnd = random.Random(5)
    names = ["score", "spans", "kept", "n_bytes", "fingerprint", "base", "label", "_key"]
    rows = [(i, " ".join(str(rnd.randrange(10**6)) for _ in range(40)), 0, *(f"{n} {i}" for n in names)) for i in range(20)]
    docs = spark.createDataFrame([*rows, (20, "x " * 90_000, 0, *names)], f"doc_id long, text string, n_chars long, {', '.join(f'{n} string' for n in names)}")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        kept = {r.doc_id: r for r in found.collect()}
        assert set(range(20)) <= set(kept) and all(kept[i][3:] == rows[i][3:] for i in range(20))
    labels.limit(0).write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, f"{tmp_path}/none").count() == 21
