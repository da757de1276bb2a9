"""Score texts with a byte model that weights the contexts of all depths up to ``DEPTH``.

A text is a row of bytes and an end. Each is coded as eight yes-no decisions, given the bytes
before it, whatever words they belong to. For each decision there is a tree of contexts: the root
knows nothing, and every level below looks one byte further back. Every node gives the
Krichevsky-Trofimov estimate of the outcomes counted there, and all estimates on the path of a
context are weighted by how well they code the corpus (context tree weighting). A decision that a
context has not seen is coded as in the context above it.

Slices of the corpus are reduced to their distinct steps, a context and the next byte. Steps whose last
``HEAD`` bytes of context are equal meet in one bucket, which sums them over the corpus and weights the
tree below those bytes; only the small tree above them is gathered. Each slice then gets the values of
its own steps back, in the order in which it sent them. Sorted steps differ little, so a few bits hold
each, and no step is ever a row of its own.

Beside the score stands a plain baseline: the log probability of the words by their own smoothed
frequency.

Nulls and odd rows: a null text is an empty one, and has only the end token. A document without id
is trained on. Repeated rows count, and are scored, each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kelpie.llm.texts import mixed, read_documents, run_hashes, slices, sums
from kelpie.workspace import new_area

# Bytes of context. A step, these and the next byte, must fit into a signed 64-bit number.
DEPTH = 6
HEAD = 3
# A byte that UTF-8 never holds: it ends a text, and stands before its first byte.
TEXT_END = b"\xfe"
SPACES = bytes([32, *range(9, 14)])
# Words 0, white space 1, ends of texts 2.
KIND_OF = np.isin(np.arange(256), list(SPACES)).astype(np.int8)
KIND_OF[TEXT_END[0]] = 2
# Text that a task counts and scores at once, and text for each bucket of steps.
SLICE_BYTES = BUCKET_BYTES = 8 << 20
# Steps that are weighted at once, unless the same bytes of context hold more.
RUN_STEPS = 1 << 18
# Words hashed at once, which takes fifty times the room of their text.
HASHED_WORDS = 100_000
BELOW_HEAD = 8 * (DEPTH + 1 - HEAD)


def lowered(batch: pa.Table) -> list[bytes]:
    return [(t or b"").lower() for t in batch.column("text").cast(pa.binary()).to_pylist()]


def find_steps(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The steps of all ``texts`` in turn, and how many each has: one for every byte and its end.

    The byte before the next one is the highest of a step, so steps with like contexts sort together.
    """
    apart = TEXT_END * DEPTH
    data = np.frombuffer(apart + apart.join(texts) + apart, np.uint8)
    counts = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    # Between two texts only the first end is coded.
    coded = np.ones(len(data) - DEPTH, bool)
    ends = np.cumsum(counts + DEPTH - 1) - DEPTH
    for more in range(1, DEPTH):
        coded[ends + more] = False
    steps = np.zeros((counts.sum(), 8), np.uint8)
    for back in range(DEPTH + 1):
        steps[:, DEPTH + 1 - back if back else 0] = data[DEPTH - back : len(data) - back][coded]
    return steps.view("<i8").ravel(), counts


def find_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts`` in turn, and how many each has."""
    data = np.frombuffer(TEXT_END + TEXT_END.join(texts) + TEXT_END, np.uint8)
    kinds = KIND_OF[data]
    turns = np.flatnonzero(np.diff(kinds)) + 1
    starts, ends = turns[:-1], turns[1:]
    inside = kinds[starts] == 0
    starts, ends = starts[inside], ends[inside]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text = np.searchsorted(np.cumsum(lengths + 1), starts, side="left")
    hashes = [np.empty(0, np.uint64)]
    for first in range(0, len(starts), HASHED_WORDS):
        a, b = starts[first : first + HASHED_WORDS], ends[first : first + HASHED_WORDS]
        hashes.append(run_hashes(data[a[0] : b[-1]], a - a[0], b - a[0]))
    return np.concatenate(hashes).view(np.int64), np.bincount(text, minlength=len(texts))


def compact(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room: their bytes by place, compressed."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def restored(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``compact`` was given."""
    places = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8)
    return places.reshape(8, size).T.copy().view("<i8").ravel()


def cut_slices(docs: DataFrame) -> DataFrame:
    """``docs`` in slices: each a row with its number ``part`` and its compressed ``docs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_arrays([batch.column("row")[:1], pa.array([sink.getvalue().to_pybytes()])], names=["part", "docs"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text", "learn")
    return numbered.mapInArrow(cut, "part long, docs binary")


def by_bucket(keys: np.ndarray, is_word: bool, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each of the sorted ``keys``, and the order that sorts them by bucket, then key."""
    bucket = (mixed((keys if is_word else keys >> BELOW_HEAD).view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    return bucket, np.argsort(bucket, kind="stable")


def count_slices(sliced: DataFrame, buckets: int) -> DataFrame:
    """The distinct steps and words of each slice by bucket, and how often the documents to learn from hold them."""

    def rows(texts: list[bytes], learn: np.ndarray, is_word: bool) -> list[tuple]:
        found, counts = (find_words if is_word else find_steps)(texts)
        others = np.sort(found[np.repeat(~learn, counts)])
        found.sort()
        starts = first_of_each(found)
        keys = found[starts]
        c = np.diff(starts, append=len(found)) - np.searchsorted(others, keys, "right") + np.searchsorted(others, keys)
        bucket, order = by_bucket(keys, is_word, buckets)
        keys, c, bucket = keys[order], c[order], bucket[order]
        cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(keys)]
        return [(is_word, bucket[a], b - a, compact(np.diff(keys[a:b], prepend=0)), compact(c[a:b])) for a, b in zip(cuts, cuts[1:])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, docs in ((p, d) for b in batches for p, d in zip(b.column("part"), b.column("docs"))):
            table = pa.ipc.open_stream(docs.as_buffer()).read_all()
            texts, learn = lowered(table), table.column("learn").to_numpy()
            counted = rows(texts, learn, False) + rows(texts, learn, True)
            columns = [pa.array([part.as_py()] * len(counted)), *map(pa.array, zip(*counted))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "is_word", "bucket", "size", "keys", "c"])
            del table, texts
            pa.default_memory_pool().release_unused()

    return sliced.mapInArrow(count, "part long, is_word boolean, bucket long, size long, keys binary, c binary")


def first_of_each(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value begins among sorted ones."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def sum_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all slices, sorted, and the sums of their counts."""
    found, c = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(found)
    found, c = found[order], c[order]
    starts = first_of_each(found)
    return found[starts], np.add.reduceat(c, starts)


def gather_buckets(counted: DataFrame) -> DataFrame:
    """One row per bucket: what each slice ``held`` of it, its sums ``keys`` and ``c``, and the ``heads`` of its steps."""

    def gather(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        held = [np.cumsum(restored(k, n)) for k, n in zip(table.column("keys").to_pylist(), sizes)]
        keys, c = sum_counts(held, [restored(x, n) for x, n in zip(table.column("c").to_pylist(), sizes)])
        is_word = table.column("is_word")[0].as_py()
        heads = [] if is_word else [weigh_heads(keys[run], c[run]) for run in whole_heads(keys)]
        names = ("number", "a", "b", "weighted")
        row = {
            "is_word": is_word,
            "bucket": table.column("bucket")[0].as_py(),
            "held": [{"part": p, "size": n, "keys": k} for p, n, k in zip(*(table.column(x).to_pylist() for x in ("part", "size", "keys")))],
            "size": len(keys),
            "keys": compact(np.diff(keys, prepend=0)),
            "c": compact(c),
            "total": int(c.sum()),
            "known": int((c > 0).sum()),
            "heads": dict(zip(names, map(np.concatenate, zip(*heads)))) if heads else None,
        }
        pa.default_memory_pool().release_unused()
        return pa.Table.from_pylist([row], schema)

    held = pa.list_(pa.struct({"part": pa.int64(), "size": pa.int64(), "keys": pa.binary()}))
    heads = pa.struct({"number": pa.list_(pa.int64()), "a": pa.list_(pa.int64()), "b": pa.list_(pa.int64()), "weighted": pa.list_(pa.float64())})
    number, data = pa.int64(), pa.binary()
    schema = pa.schema({"is_word": pa.bool_(), "bucket": number, "held": held, "size": number, "keys": data, "c": data, "total": number, "known": number, "heads": heads})
    return counted.groupBy("is_word", "bucket").applyInArrow(gather, from_arrow_schema(schema))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, after moving the argument up by five."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))
    y = x + 5
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


# Most counts are small.
_LOG_GAMMAS = {start: _log_gamma(np.arange(1 << 12) + start) for start in (0.5, 1.0)}


def _log_gamma_from(start: float, n: np.ndarray) -> np.ndarray:
    known = _LOG_GAMMAS[start]
    out = known[np.minimum(n, len(known) - 1)]
    large = np.flatnonzero(n >= len(known))
    out[large] = _log_gamma(n[large] + start)
    return out


def estimate(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``a`` zeros and ``b`` ones: the log probability of all of them, and that of a one next."""
    return _log_gamma_from(0.5, a) + _log_gamma_from(0.5, b) - _log_gamma_from(1.0, a + b) - np.log(np.pi), (b + 0.5) / (a + b + 1)


def climb(node: np.ndarray, context: np.ndarray, a: np.ndarray, b: np.ndarray, weighted: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Weight the trees from the given contexts up, ``levels`` bytes.

    Rows are sorted by decision ``node``, then ``context``; ``weighted`` is the log probability of
    their data. Returns nodes and contexts at the top, and zeros, ones, the weighted log
    probability and the numbers of children on every level, the given one first.
    """
    tree = [(a, b, weighted, None)]
    for _ in range(levels):
        context = context >> 8
        starts = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(context, prepend=-1) != 0))
        children = np.diff(starts, append=len(node))
        node, context = node[starts], context[starts]
        a, b, below = (np.add.reduceat(x, starts) for x in (a, b, weighted))
        weighted = np.logaddexp(estimate(a, b)[0], below) - np.log(2)
        tree.append((a, b, weighted, children))
    return node, context, tree


def descend(tree: list[tuple], mix: np.ndarray) -> np.ndarray:
    """Carry ``mix`` from the top of a tree to the contexts at its bottom, which are left out.

    Its rows: the weighted sum of the estimates so far, the weight that is left for deeper
    contexts, and the last estimate with data.
    """
    for a, b, weighted, children in reversed(tree[1:]):
        own, one = estimate(a, b)
        seen = a + b > 0
        share = np.where(seen, np.exp(own - np.log(2) - weighted), 0)
        total, left, last = mix
        mix = np.repeat(np.stack([total + left * share * one, left * (1 - share), np.where(seen, one, last)]), children, axis=1)
    return mix


def decisions(steps: np.ndarray, c: np.ndarray) -> Iterator[tuple]:
    """For each of a byte's eight bits: the order that sorts ``steps`` by decision and context, the
    bits in it, how many steps share each decision and context, and the tree above those up to
    ``HEAD`` bytes of context, as ``climb`` gives it."""
    symbol, context = steps & 255, steps >> 8
    for level in range(8):
        node = 1 << level | symbol >> (8 - level)
        order = np.argsort(node.astype(np.uint8), kind="stable")
        node, near, bit, n = node[order], context[order], symbol[order] >> (7 - level) & 1, c[order]
        starts = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(near, prepend=-1) != 0))
        b = np.add.reduceat(n * bit, starts)
        a = np.add.reduceat(n, starts) - b
        yield order, bit, np.diff(starts, append=len(order)), climb(node[starts], near[starts], a, b, estimate(a, b)[0], DEPTH - HEAD)


def numbered(node: np.ndarray, context: np.ndarray) -> np.ndarray:
    return node << 8 * HEAD | context


def weigh_heads(steps: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number, zeros, ones and weighted log probability of every decision in the contexts of
    ``HEAD`` bytes; ``steps`` are sorted and hold all with the same ones."""
    found = [(numbered(node, context), *tree[-1][:3]) for _, _, _, (node, context, tree) in decisions(steps, c)]
    return tuple(map(np.concatenate, zip(*found)))


def mix_heads(number: np.ndarray, a: np.ndarray, b: np.ndarray, weighted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted numbers of ``weigh_heads``, and the mix of all shallower contexts for each."""
    if not len(number):
        return number, np.empty((3, 0))
    order = np.argsort(number)
    number = number[order]
    node, _, tree = climb(number >> 8 * HEAD, number & (1 << 8 * HEAD) - 1, a[order], b[order], weighted[order], HEAD)
    return number, descend(tree, np.repeat([[0.0], [1.0], [0.5]], len(node), axis=1))


def code_steps(steps: np.ndarray, c: np.ndarray, heads: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log10 probability of the last byte of each of the sorted ``steps``."""
    total = np.zeros(len(steps))
    for order, bit, same, (node, context, tree) in decisions(steps, c):
        # With as many bytes as HEAD the mix goes on where that of the shallower contexts ends.
        mix = descend(tree, heads[1][:, np.searchsorted(heads[0], numbered(node, context))])
        a, b = tree[0][:2]
        one = np.repeat(mix[0] + mix[1] * np.where(a + b > 0, estimate(a, b)[1], mix[2]), same)
        total[order] += np.log10(np.where(bit == 1, one, 1 - one))
    return total


def whole_heads(keys: np.ndarray) -> list[slice]:
    """Cut sorted steps into runs of about ``RUN_STEPS`` that part none with the same last bytes of context."""
    ends = np.append(np.flatnonzero(np.diff(keys >> BELOW_HEAD)) + 1, len(keys))
    wanted = np.minimum(np.arange(RUN_STEPS, len(keys) + RUN_STEPS, RUN_STEPS), len(keys))
    cuts = np.unique(ends[np.searchsorted(ends, wanted)]).tolist()
    return [slice(a, b) for a, b in zip([0, *cuts], cuts)]


def value_slices(gathered: DataFrame) -> DataFrame:
    """For each slice and bucket the ``values`` of its keys in order: log10 probabilities of steps, counts of words."""
    found = gathered.where("not is_word").select("heads.*").toArrow()
    columns = [c.combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in found.columns]
    heads = gathered.sparkSession.sparkContext.broadcast(mix_heads(*columns))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            keys, values = np.cumsum(restored(row["keys"], row["size"])), restored(row["c"], row["size"])
            if not row["is_word"]:
                coded = [code_steps(keys[run], values[run], heads.value) for run in whole_heads(keys)]
                values = np.concatenate(coded).astype("<f4").view("<i4")
            for held in row["held"]:
                own = compact(values[np.searchsorted(keys, np.cumsum(restored(held["keys"], held["size"])))])
                columns = [[held["part"]], [row["is_word"]], [row["bucket"]], [held["size"]], [own]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["part", "is_word", "bucket", "size", "values"])

    return gathered.select("is_word", "bucket", "held", "size", "keys", "c").mapInArrow(value, "part long, is_word boolean, bucket long, size long, values binary")


def is_held_out() -> Column:
    """A seventh of the documents, chosen by id, that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that it is computed once."""
    area = new_area(df.sparkSession, label)
    df.write.parquet(area)
    return df.sparkSession.read.parquet(area)


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """The byte model's and the word baseline's score of every document, learned from those that ``learn`` marks."""
    docs = docs.withColumn("learn", learn)
    ends, size = docs.agg(F.count_if("learn"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = size // BUCKET_BYTES + 1
    sliced = stored(cut_slices(docs), "sliced-texts")
    gathered = stored(gather_buckets(count_slices(sliced, buckets)), "counts")
    n_words, known = gathered.where("is_word").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "known")]).first()
    total, distinct = n_words + ends, known + (ends > 0)

    def score(slice_: pa.Table, values: pa.Table) -> pa.Table:
        texts = pa.ipc.open_stream(slice_.column("docs")[0].as_buffer()).read_all()
        found, values = lowered(texts), values.sort_by("bucket").to_pylist()

        def look_up(is_word: bool) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
            """For runs of texts: which they are, how many steps or words each has, and the value of each of those."""
            keys, counts = (find_words if is_word else find_steps)(found)
            every = np.sort(keys)
            every = every[first_of_each(every)]
            value = np.empty(len(every), np.int64)
            if len(every):
                sent = [restored(v["values"], v["size"]) for v in values if v["is_word"] == is_word]
                value[by_bucket(every, is_word, buckets)[1]] = np.concatenate(sent)
            value = value if is_word else value.astype("<i4").view("<f4")
            ends = np.cumsum(counts)
            cuts = [0, *(np.flatnonzero(np.diff(ends // RUN_STEPS)) + 1).tolist(), len(counts)]
            for a, b in zip(cuts, cuts[1:]):
                part = keys[ends[a] - counts[a] : ends[b - 1]]
                order = np.argsort(part)
                each = np.empty(len(part))
                each[order] = value[np.searchsorted(every, part[order])]
                yield slice(a, b), counts[a:b], each

        score, base, n_found, n_known = np.zeros((4, len(found)))
        for run, counts, each in look_up(False):
            score[run] = sums(each, counts)
        for run, counts, c in look_up(True):
            n_found[run], n_known[run] = counts, sums(c > 0, counts)
            base[run] = sums(np.log10((c + 1) / (total + distinct + 1)), counts)
        columns = {
            "doc_id": texts.column("doc_id"),
            "n_tokens": n_found.astype(np.int64) + 1,
            "n_known": n_known.astype(np.int64) + (ends > 0),
            "train_tokens": np.full(len(found), total),
            "base_score": base + np.log10((ends + 1) / (total + distinct + 1)),
            "score": score,
        }
        pa.default_memory_pool().release_unused()
        return pa.table(columns)

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return sliced.groupBy("part").cogroup(value_slices(gathered).groupBy("part")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The byte model's and the word baseline's score of every stored document."""
    scored = score_documents(read_documents(spark, folder, "doc_id", "text"), ~is_held_out())
    return scored.select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
