"""Encode texts to the pieces of a byte-pair SentencePiece model, and decode them, in numpy.

The model's vocabulary gives each pair of neighbouring symbols that may merge a rank: that of
the piece they make. Texts are split into words, of which each distinct one is encoded once.
All words of a batch lie in one flat array of symbols. Each round finds the lowest pair rank
of every word, merges the leftmost pair with that rank in all words at once, and closes the
gaps; words without a pair left are done. The result equals that of the sentencepiece
library.

Nulls and odd rows: a null text is encoded as an empty one, which has the begin and end ids
only. Characters that the vocabulary lacks become their UTF-8 bytes. Repeated rows are encoded
each, other columns are ignored.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kelpie.llm.texts import WordStore, binary_runs, read_documents, slices, sums

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
# Longer words are merged one pair at a time from a queue: the rounds would take time in the
# square of their length.
LONG_WORD = 300
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """The merge table and the pieces of a serialised model."""

    def __init__(self, model: bytes):
        lib = SentencePieceProcessor(model_proto=model)
        if lib.normalize(" ﬁ  a ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}":
            raise ValueError("only models that leave the text as it is are supported")
        self.size, self.begin, self.end = lib.get_piece_size(), lib.bos_id(), lib.eos_id()
        pieces = [lib.id_to_piece(i) for i in range(self.size)]
        plain = {p: i for i, p in enumerate(pieces) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("pieces that span words are not supported")
        ranks = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in plain.values()}, reverse=True))}
        self.char_id = np.full(0x110000, -1, np.int32)
        for p, i in plain.items():
            if len(p) == 1:
                self.char_id[ord(p)] = i
        table = {
            plain[p[:k]] * self.size + plain[p[k:]]: (ranks[lib.get_score(i)], i)
            for p, i in plain.items()
            for k in range(1, len(p))
            if p[:k] in plain and p[k:] in plain
        }
        self.pairs = np.array(sorted(table), np.int64)
        self.pair_rank, self.pair_piece = np.array([table[k] for k in self.pairs.tolist()], np.int32).reshape(-1, 2).T.copy()
        self.byte_id = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.surface = [b"" if lib.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.surface[lib.unk_id()] = " ⁇ ".encode()
        for b, i in enumerate(self.byte_id.tolist()):
            self.surface[i] = bytes([b])

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; ``NO_PAIR`` where they don't merge."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_rank[at], NO_PAIR), self.pair_piece[at]

    def _merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words (runs of equal ``word``) until no pair is left; their symbols and words."""
        rank, piece = np.full(len(symbols), NO_PAIR, np.int32), np.zeros(len(symbols), np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], piece[inner] = self._look_up(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(first, append=len(word))
            lowest = np.minimum.reduceat(rank, first)
            live = np.repeat(lowest < NO_PAIR, lengths)
            if not live.all():
                done.append((symbols[~live], word[~live]))
                lengths, lowest = lengths[lowest < NO_PAIR], lowest[lowest < NO_PAIR]
                symbols, word, rank, piece = symbols[live], word[live], rank[live], piece[live]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, lengths))
            at = hits[np.flatnonzero(np.diff(word[hits], prepend=-1))]
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, rank, piece = symbols[keep], word[keep], rank[keep], piece[keep]
            rank[at] = NO_PAIR
            for left in (at - 1, at):
                left = left[(left >= 0) & (left + 1 < len(word))]
                left = left[word[left] == word[left + 1]]
                rank[left], piece[left] = self._look_up(symbols[left], symbols[left + 1])
        symbols, word = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_queue(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one long word, in time near its length."""
        ids, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, piece = self._look_up(symbols[:-1], symbols[1:])
        queue = [(r, i, ids[i], ids[i + 1], p) for i, (r, p) in enumerate(zip(rank.tolist(), piece.tolist())) if r < NO_PAIR]
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = merged, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    r, p = self._look_up(np.array([ids[a]]), np.array([ids[b]]))
                    if r[0] < NO_PAIR:
                        heapq.heappush(queue, (int(r[0]), a, ids[a], ids[b], int(p[0])))
        return np.array([i for i in ids if i is not None], np.int32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in turn, and the number of ids of each."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        # A character that is no piece stands as its negative, and merges with nothing.
        symbols = np.where(self.char_id[chars] >= 0, self.char_id[chars], -chars - 1)
        long = np.repeat(lengths > LONG_WORD, lengths)
        parts = [self._merge_rounds(symbols[~long], word[~long])]
        for w in np.flatnonzero(lengths > LONG_WORD).tolist():
            ids = self._merge_queue(symbols[word == w])
            parts.append((ids, np.full(len(ids), w)))
        symbols, word = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        missing = np.flatnonzero(symbols < 0)
        if len(missing):
            data = [chr(-c - 1).encode() for c in symbols[missing].tolist()]
            n_bytes = np.ones(len(symbols), np.int64)
            n_bytes[missing] = list(map(len, data))
            spread = np.repeat(symbols, n_bytes)
            spread[spread < 0] = self.byte_id[np.frombuffer(b"".join(data), np.uint8)]
            symbols, word = spread, np.repeat(word, n_bytes)
        return symbols, np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space put before every text."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode(errors="replace")


def words_of(text: str) -> list[str]:
    """The parts of a text that merge on their own: each begins with the spaces before it."""
    if not text:
        return []
    if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
        return WORD.findall(SPACE + text.replace(" ", SPACE))
    return [SPACE + w for w in text.split(" ")]


@lru_cache(maxsize=1)
def _piece_store(model: bytes) -> tuple[PieceModel, WordStore]:
    """One store per worker process, so that later tasks find the words of earlier ones."""
    pieces = PieceModel(model)
    return pieces, WordStore(pieces.encode_words, 300_000)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Encode ``text``: ``doc_id`` and ``ids``, with begin and end, as little-endian 32-bit integers."""
    with open(model, "rb") as f:
        proto = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, store = _piece_store(proto)
        for batch in slices(batches):
            split = [words_of(t or "") for t in batch.column("text").to_pylist()]
            ids, lengths = store.ids([w for words in split for w in words])
            counts = sums(lengths, np.fromiter(map(len, split), np.int64, len(split)))
            ends = np.cumsum(counts)
            around = np.stack([ends - counts, ends], 1).ravel()
            ids = np.insert(ids, around, np.tile([pieces.begin, pieces.end], len(ends)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), binary_runs(ids.astype("<u4"), counts + 2)], names=["doc_id", "ids"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, which the model's ``ids`` stand for, to ``doc_id`` and ``ids``."""
    with open(model, "rb") as f:
        proto = f.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = _piece_store(proto)
        for batch in slices(batches, "ids"):
            texts = [pieces.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every stored document's ids, and the digest of the text they decode to."""
    encoded = encode_texts(read_documents(spark, folder, "doc_id", "text"), default_model())
    return decode_ids(encoded, default_model()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
