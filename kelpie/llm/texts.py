"""Helpers shared by the text operators: reading, slicing and encoding batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text bytes handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 2 << 20


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The stored documents; null texts become empty ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return documents.select(*(columns or documents.columns)).withColumn("text", F.coalesce("text", F.lit("")))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``limit`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
    # The worker may wait for its next task for long.
    pa.default_memory_pool().release_unused()


def whole_groups(
    batches: Iterator[pa.RecordBatch], column: str, limit: int, size: Callable[[pa.RecordBatch], int] = lambda b: b.nbytes
) -> Iterator[pa.Table]:
    """Tables of about ``limit`` bytes, or of another ``size``, that hold all rows of each value of a column the input is sorted by."""
    held: list[pa.RecordBatch] = []
    held_size = 0
    for batch in batches:
        held.append(batch)
        held_size += size(batch)
        if held_size >= limit:
            table = pa.Table.from_batches(held)
            values = table.column(column).to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                held_size = sum(map(size, held))
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


class _Index(dict[str | bytes, int]):
    """Numbers words as they are first looked up and remembers the new ones."""

    def __init__(self, known: Iterable[tuple[str | bytes, int]] = ()) -> None:
        super().__init__(known)
        self.new: list = []

    def __missing__(self, word: str | bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


# Longer words are not kept when a store is full.
LONG_WORD = 32


class WordStore:
    """Token ids of words, where every distinct word is encoded once.

    ``encode`` takes a list of distinct words and returns all their ids in turn and the
    number of ids of each. When the store holds ``limit`` words, or many bytes for that, only the
    most used half stays, without overlong words. So its memory is bounded, and frequent words are
    not encoded again.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 200_000):
        self.encode, self.limit = encode, limit
        self.index, self.n_bytes = _Index(), 0
        self.flat, self.used = np.empty(1 << 16, np.int32), 0
        self.starts, self.lengths, self.uses = (np.empty(0, np.int64) for _ in range(3))

    def _trim(self) -> None:
        """Forget all but the most used words. Their uses are halved, so that later ones can take over."""
        words = list(self.index)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        kept = np.sort(np.argsort(np.where(sizes > LONG_WORD, 0, -self.uses), kind="stable")[: self.limit // 2])
        kept = kept[sizes[kept] <= LONG_WORD]
        self.n_bytes = int(sizes[kept].sum())
        self.index = _Index(zip([words[k] for k in kept.tolist()], range(len(kept))))
        starts, self.lengths, self.uses = self.starts[kept], self.lengths[kept], self.uses[kept] // 2
        ends = np.cumsum(self.lengths)
        self.starts, self.used = ends - self.lengths, int(self.lengths.sum())
        self.flat = self.flat[np.arange(self.used) + np.repeat(starts - self.starts, self.lengths)]

    def _add(self, words: list) -> None:
        ids, lengths = self.encode(words)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        self.flat[self.used : self.used + len(ids)] = ids
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(lengths), np.int64)])
        self.used += len(ids)

    def ids(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in turn, and the number of ids of each word."""
        if len(self.index) > self.limit or self.n_bytes > LONG_WORD * self.limit:
            self._trim()
        which = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if self.index.new:
            self._add(self.index.new)
            self.n_bytes += sum(map(len, self.index.new))
            self.index.new = []
        self.uses += np.bincount(which, minlength=len(self.uses))
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[which] - ends + lengths, lengths)
        return self.flat[at], lengths


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; ``counts`` holds the length of each run."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def binary_runs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as a binary column; ``counts`` holds the length of each run."""
    offsets = np.concatenate([[0], np.cumsum(counts) * values.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


MODULUS = 1 << 64
BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    for k in range(bits):
        out[1 << k : 2 << k] = out[: 1 << k] * np.uint64(pow(base, 1 << k, MODULUS))
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that all bits of the result depend on all bits of the value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class RunHasher:
    """64-bit hashes of many runs of bytes of ``data`` at once, which may overlap.

    Differences of one running polynomial sum; each is moved to a common power by the inverse
    of its base, so equal runs have equal hashes wherever they lie.
    """

    def __init__(self, data: np.ndarray):
        bits = max(16, int(len(data)).bit_length())
        symbols = mixed(np.arange(1, 257, dtype=np.uint64))[data]
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * _powers(BASE, bits)[: len(data)], dtype=np.uint64)])
        self.back = _powers(pow(BASE, -1, MODULUS), bits)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.back[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on."""
        return mixed((self.total[length:] - self.total[:-length]) * self.back[: len(self.total) - length])


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RunHasher(data).runs(starts, ends)
