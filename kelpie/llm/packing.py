"""Pack tokenised documents into training sequences of fixed length with little padding.

Documents are tokenised where they are read and cut into pieces of at most one sequence.
The pieces are dealt at random into groups of bounded size, and each group is packed on its
own by first-fit decreasing: the longest piece first, each into the first sequence with
room for it. A tournament tree over the free room of the sequences finds that sequence in
logarithmic time. Groups are independent, so work and memory per task stay the same however
large the corpus is.

Nulls and odd rows: a null or empty text is a document without tokens, so only its end id
is packed. Repeated rows are packed as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kelpie.llm.texts import WordStore, binary_runs, read_documents, slices, sums

SEQUENCE_TOKENS = 2048
# Appended to every document.
END_ID = 1
# Text bytes packed together; about two thousand documents of usual length.
GROUP_BYTES = 6 << 20
# Words whose ids a worker process keeps, and parts of words that are encoded at once.
STORED_WORDS = 600_000
ENCODED_PARTS = 1 << 14
# Where a full stop or comma ends a word of letters.
MARKS = [(re.compile(rb"\%b(?<=[a-z].)(?= )" % mark), b" " + mark) for mark in (b".", b",")]
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Words:
    """Encodes distinct lower-case words (UTF-8) of a text split at spaces.

    The tokenizer splits a word after its last letter, so the punctuation behind it is encoded
    apart and the letters are shared by all words that hold them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        ends = [i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[ends] = True
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def split(self, text: bytes) -> list[bytes]:
        """The words of ``text`` with A-Z in lower case, unless that could make up a special token.

        A full stop or comma behind a letter is a word of its own, so that the one before it is
        found in the store.
        """
        low = text.lower()
        low = text if any(s in low for s in self.special) else low
        low = low.replace(b"\n", b" ") + b" "
        for pattern, apart in MARKS:
            low = pattern.sub(apart, low)
        return low.split(b" ")

    def _encode(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Runs of letters are joined for speed, since each ends with a marked token."""
        texts = [p.decode() for p in parts]
        letters = np.fromiter((t.isalpha() for t in texts), bool, len(texts))
        joined = " ".join(t for t, ok in zip(texts, letters) if ok)
        ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        others = [e.ids for e in self.tokenizer.encode_batch_fast([t for t, ok in zip(texts, letters) if not ok], add_special_tokens=False)]
        if len(ends) != letters.sum():  # a letter that the tokenizer splits off
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for f in found for i in f], np.int32), np.fromiter(map(len, found), np.int64, len(found))
        lengths = np.zeros(len(texts), np.int64)
        lengths[letters], lengths[~letters] = np.diff(ends, prepend=0), [len(o) for o in others]
        out = np.empty(lengths.sum(), np.int32)
        of_letters = np.repeat(letters, lengths)
        out[of_letters], out[~of_letters] = ids, [i for o in others for i in o]
        return out, lengths

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        cores = [w.rstrip(b".,!?;:%$*#&") for w in words]
        split = [(c, w[len(c) :]) if len(c) < len(w) and c[-1:].isalpha() else (w,) for w, c in zip(words, cores)]
        parts = [p for word in split for p in word]
        # The tokenizer's own results are large, so only some parts are encoded at once.
        found = [self._encode(parts[at : at + ENCODED_PARTS]) for at in range(0, len(parts), ENCODED_PARTS)]
        ids, lengths = map(np.concatenate, zip(*found))
        return ids, sums(lengths, np.fromiter(map(len, split), np.int64, len(split)))


@lru_cache(maxsize=1)
def _word_store(definition: str) -> tuple[_Words, WordStore]:
    """One store per worker process, so that later tasks find the words of earlier ones."""
    words_of = _Words(definition)
    return words_of, WordStore(words_of, STORED_WORDS)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and cut each into pieces of at most ``capacity`` ids.

    Returns one row per piece: ``start`` ids of its document lie before it, ``length`` are in
    it, ``ids`` holds them as little-endian 32-bit integers. The tokenizer must split texts at
    white space, as word-based ones do.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, store = _word_store(definition)
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            split = [words_of.split(t or b"") for t in texts]
            ids, lengths = store.ids([w for words in split for w in words])
            n_ids = sums(lengths, np.fromiter(map(len, split), np.int64, len(split)))
            ends = np.cumsum(n_ids)
            ids = np.insert(ids, ends, END_ID).astype("<u4")
            totals = n_ids + 1
            pieces = -(-totals // capacity)
            doc = np.repeat(np.arange(len(totals)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, totals[doc] - start)
            data = binary_runs(ids, length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(totals[doc]), data],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenise, PIECE)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there.

    ``tree`` is a tournament tree: leaf ``size + b`` holds the free room of bin ``b`` and each
    inner node the larger of its two children, so following the left child whenever it has
    room leads to the first bin that fits.
    """
    size = 1 << max(0, int(len(lengths) - 1).bit_length())
    tree = [capacity] * (2 * size)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < size:
            node *= 2
            if tree[node] < length:
                node += 1
        bins[item], offsets[item] = node - size, capacity - tree[node]
        tree[node] -= length
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece (a row with ``length``) a ``sequence_id`` and its ``offset`` there.

    The pieces are dealt at random into ``groups`` groups, each packed alone. All other
    columns are kept.
    """
    out = f"{pieces.schema.simpleString()[7:-1]},sequence_id:bigint,offset:bigint"

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), capacity)
        sequence = pa.array((key[0].as_py() << 32) + bins)
        return table.drop_columns(["_group"]).append_column("sequence_id", sequence).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack_group, out)


def group_count(docs: DataFrame) -> int:
    """Groups of about ``GROUP_BYTES`` of text each."""
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(64))).first()[0] or 0
    return max(1, round(size / GROUP_BYTES))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece, with its ids and its place in a sequence."""
    return pack(cut_documents(docs, tokenizer or default_tokenizer(), capacity), group_count(docs), capacity)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the stored documents lies in the packed sequences, with a checksum of its ids."""
    docs = read_documents(spark, folder, "doc_id", "text")
    pieces = cut_documents(docs, default_tokenizer()).withColumn("ids", F.crc32("ids"))
    placed = pack(pieces.withColumnRenamed("ids", "ids_crc32"), group_count(docs))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
