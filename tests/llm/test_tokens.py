"""Packing and piece encoding against the tokenizer libraries, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kelpie.llm import packing, pieces
from kelpie.llm.texts import WordStore

# Made up for the test: odd spacing, scripts, marks, special tokens and long words.
ODD = [
    None, "", " ", "  ", "a", " a  b ", "The cat's hat. THE CAT!! it's 12,345%%%", "x\n\ny\tz\r\n", "ß İ Σίσυφος ΟΔΟΣ",
    "é ́x Å", "日本語テキスト 한국어", "🙂🙂 ok", "▁a▁ ▁▁b", "<|endoftext|> <|ENDOFTEXT|>. <s></s>", "a" * 2000,
    "abcabcabd" * 200, "don't'll we'RE", "  q\u0085r", "x\x00y", "!!!a...b,,,c", "½ ² ٣ Ⅷ", "word " * 5000,
]


def odd_texts() -> list[str | None]:
    rnd = random.Random(5)
    return ODD + ["".join(rnd.choice(" abcdeéTh\n▁.,'1ñ") for _ in range(rnd.randrange(60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en") for i, t in enumerate(odd_texts())] + [(None, "no id", None), (1, "same id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_packed_pieces_hold_every_id_once(docs):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, np.frombuffer(r.ids, "<u4")))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    for i, text in enumerate(odd_texts()):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        if i != 1:
            parts = sorted(by_doc[i, len(expected)], key=lambda p: p[0])
            assert np.concatenate([ids for _, ids in parts]).tolist() == expected, text
    assert sum(r.doc_id is None for r in rows) == 1


def test_first_fit_decreasing_matches_a_plain_search():
    rnd = np.random.default_rng(3)
    for n in (1, 2, 7, 100):
        lengths = rnd.integers(1, 101, n)
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        room: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            b = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
            if b == len(room):
                room.append(100)
            assert (bins[i], offsets[i]) == (b, 100 - room[b])
            room[b] -= lengths[i]


def test_pieces_equal_the_library(docs):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    rows = pieces.decode_ids(pieces.encode_texts(docs, pieces.default_model()), pieces.default_model()).collect()
    found = {r.doc_id: r for r in rows if r.text != "same id"}
    assert len(rows) == docs.count()
    for i, text in enumerate(odd_texts()):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == expected, text
        assert found[i].text == library.decode(expected), text


def test_empty_tables(docs):
    none = docs.limit(0)
    assert packing.pack_documents(none).count() == 0
    assert pieces.encode_texts(none, pieces.default_model()).count() == 0


def test_word_store_forgets_rare_words_only():
    encoded: Counter = Counter()

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded.update(words)
        return np.array([int(w) for w in words for _ in range(int(w) % 3)], np.int32), np.array([int(w) % 3 for w in words])

    store, rnd = WordStore(encode, 100), random.Random(4)
    for _ in range(200):
        words = [str(rnd.choice((rnd.randrange(20), rnd.randrange(5000)))) for _ in range(60)]
        ids, lengths = store.ids(words)
        assert ids.tolist() == [int(w) for w in words for _ in range(int(w) % 3)] and lengths.tolist() == [int(w) % 3 for w in words]
    assert max(encoded[str(w)] for w in range(20)) < 10 and len(store.index) < 200
