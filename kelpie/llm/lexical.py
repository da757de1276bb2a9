"""Rank documents for passages of text by the weighted terms that they share.

Documents and terms span a grid, whose cell holds the impact of a term on a document: its frequency
there, saturated and set against the document's length. A K2-treap stores a block of the grid: a
quadtree of the cells that aren't empty, in which every node knows the largest impact below it. A
passage follows the row of each of its terms down the tree at once, over ever smaller ranges of
documents. The sum of the weighted maxima bounds the score of a range, so the best ranges are opened
first, and those that can't reach the best documents found so far are never opened.

Documents are read once for each block of passages, which holds ``ITEM_BYTES`` of text on average
however many passages there are. Only terms of the passages enter the grid; no other can change a
score, but for the length of documents, which counts all terms. A task sends on the best documents
of each passage only, and the best of those are picked at the end.

Terms are compared by 64-bit hashes. Scores are whole numbers, so they don't depend on any order.

Nulls and odd rows: a null or empty text has no terms. Such documents are never ranked and don't
count, and such passages get no rows. Repeated documents are ranked each, repeated passages once.
Documents without an id are ranked last among equals. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.llm.texts import binary_runs, run_hashes, slices
from kelpie.workspace import new_area

BEST = 10
# Text of the passages that are searched together, on average.
ITEM_BYTES = 1 << 20
# Documents of one treap, and ranges that are opened at once.
BLOCK_DOCUMENTS = 1 << 13
OPENED = 512

# What belongs to a term, with A-Z in lower case; zero separates terms.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
FOUND = "doc_id long, n_terms long, terms binary, counts binary"


def find_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of ``texts`` in turn, and how many each text has."""
    data = TERM_BYTES[np.frombuffer(b" " + b"".join(t + b" " for t in texts), np.uint8)]
    turns = np.flatnonzero(np.diff(data > 0)) + 1
    starts, ends = turns[::2], turns[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return run_hashes(data, starts, ends), np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _texts(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit in front of every bit of 32-bit values."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | values << np.uint64(shift)) & np.uint64(mask)
    return values


# Of the quadrants marked in a number of four bits, how many come before each.
BEFORE = np.array([[bin(marks & (1 << q) - 1).count("1") for q in range(4)] for marks in range(16)])


class Treap:
    """A quadtree over the filled cells of a grid of terms (rows) and documents (columns).

    Nodes are stored level by level. Of each it holds the largest impact below (``largest``), the
    quadrants with cells (``marks``) and the place of the first of them (``first``). Node -1 is empty.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, width: int, height: int):
        self.depth = max(1, int(max(width, height, 2) - 1).bit_length())
        places = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(places)
        places, largest = places[order], impacts[order]
        levels = [(largest, np.zeros(len(places), np.int64), np.zeros(len(places), np.int64))]
        for _ in range(self.depth):
            above = places >> np.uint64(2)
            first = np.flatnonzero(np.diff(above, prepend=~above[:1]))
            marks = np.add.reduceat(1 << (places & np.uint64(3)).astype(np.int64), first)
            largest = np.maximum.reduceat(largest, first)
            levels.append((largest, marks, first))
            places = above[first]
        start, parts = 0, []
        for largest, marks, first in reversed(levels):
            start += len(largest)
            parts.append((largest, marks, first + start))
        self.largest, self.marks, self.first = (np.append(np.concatenate(p), 0) for p in zip(*parts))

    def best(self, rows: np.ndarray, weights: np.ndarray, least: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the highest sums of weighted impacts over ``rows``, and the sums.

        Leaves out sums below ``least`` and those that are sure to come after ``wanted`` others;
        columns as good as the last wanted one all return.
        """
        nodes, level = np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64)
        start, bound = np.zeros(1, np.int64), np.array([weights.sum() * self.largest[0]])
        columns, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            open_ = bound >= least
            nodes, level, start, bound = nodes[open_], level[open_], start[open_], bound[open_]
            if not len(bound):
                return columns, sums
            now = np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else np.arange(len(bound))
            parent, below = nodes[now], level[now] + 1
            lower_half = rows >> (self.depth - below)[:, None] & 1
            opened = []
            for side in (0, 1):
                quadrant = 2 * lower_half + side
                marks = self.marks[parent]
                child = np.where(marks >> quadrant & 1, self.first[parent] + BEFORE[marks, quadrant], -1)
                opened.append((child, below, 2 * start[now] + side, self.largest[child] @ weights))
            opened = [np.concatenate(x) for x in zip(*opened)]
            done = opened[1] == self.depth
            enough = done & (opened[3] >= least)
            columns, sums = np.append(columns, opened[2][enough]), np.append(sums, opened[3][enough])
            if len(sums) > wanted:
                least = max(least, int(np.partition(sums, -wanted)[-wanted]))
                columns, sums = columns[sums >= least], sums[sums >= least]
            rest = np.ones(len(bound), bool)
            rest[now] = False
            nodes, level, start, bound = (np.concatenate([a[rest], b[~done]]) for a, b in zip((nodes, level, start, bound), opened))


def find_postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For every document its number of terms, and which of the ordered ``vocabulary`` it holds how often."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, n_terms = find_terms(_texts(batch))
            place = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            text = np.repeat(np.arange(batch.num_rows), n_terms)[known]
            held, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
            n_held = np.bincount(held // len(vocabulary), minlength=batch.num_rows)
            columns = [pa.array(n_terms), binary_runs((held % len(vocabulary)).astype("<i4"), n_held), binary_runs(counts.astype("<i4"), n_held)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND)


def _joined(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(column).to_pylist()), "<i4").astype(np.int64)


def document_frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sum((np.bincount(_joined(b, "terms"), minlength=size) for b in batches), np.zeros(size, np.int64))
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], names=["term", "n"])

    found = postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return out


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Join and cut record batches to ``size`` rows each; the last may have fewer."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - sum(b.num_rows for b in held))
            held.append(part)
            batch = batch.slice(part.num_rows)
            if sum(b.num_rows for b in held) == size:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)


def rank_block(docs: DataFrame, items: pa.Table, wanted: int) -> DataFrame | None:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for a bounded number of passages."""
    spark = docs.sparkSession
    hashes, n_terms = find_terms(_texts(items))
    if not len(hashes):
        return None
    vocabulary = np.unique(hashes)
    cuts = np.cumsum(n_terms)[:-1]
    rows = [np.unique(np.searchsorted(vocabulary, part)) for part in np.split(hashes, cuts)]

    area = new_area(spark, "postings")
    find_postings(docs, vocabulary).write.parquet(area)
    postings = spark.read.schema(FOUND).parquet(area).where("n_terms > 0")
    n, length = postings.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequencies = document_frequencies(postings, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in frequencies.tolist()])
    shared = spark.sparkContext.broadcast([(row, weights[row]) for row in rows])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)) for _ in passages]
        for block in blocks(batches, BLOCK_DOCUMENTS):
            held = np.array([len(t) // 4 for t in block.column("terms").to_pylist()])
            document, tf = np.repeat(np.arange(len(held)), held), _joined(block, "counts")
            if not len(tf):
                continue
            damping = 10 + 90 * block.column("n_terms").to_numpy() * n // length
            impacts = 1_000_000_000 * tf // (1000 * tf + 8 * damping[document])
            treap = Treap(_joined(block, "terms"), document, impacts, len(held), len(vocabulary))
            ids, nameless = block.column("doc_id").fill_null(0).to_numpy(), block.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            for i, (row, weight) in enumerate(passages):
                best = found[i]
                least = int(best[1][-1]) if len(best[1]) == wanted else 1
                columns, sums = treap.best(row, weight, least, wanted)
                if len(columns):
                    all_ = [np.append(a, b) for a, b in zip(best, (ids[columns], sums, nameless[columns]))]
                    order = np.lexsort((all_[0], all_[2], -all_[1]))[:wanted]
                    found[i] = tuple(x[order] for x in all_)
        for i, (doc_ids, sums, nameless) in enumerate(found):
            columns = [pa.array(np.full(len(sums), i)), pa.array(doc_ids, mask=nameless), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    best = postings.mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
    names = spark.createDataFrame(pa.table({"item": np.arange(items.num_rows), "item_id": items.column("item_id")}))
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, wanted: int = BEST) -> DataFrame:
    """The ``wanted`` best of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``)."""
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil(size / ITEM_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, n_blocks)))
    found = [rank_block(docs, items.where(block == k).toArrow(), wanted) for k in range(n_blocks)]
    empty = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for part in found:
        empty = empty.union(part) if part else empty
    return empty


# The same ranking, by scoring every document that shares a term.
RANKED_DOCUMENTS_SQL = r"""
WITH spelled AS (
    SELECT doc_id AS id, 'document' AS side, text FROM documents
    UNION ALL SELECT item_id, 'item', text FROM (SELECT DISTINCT item_id, text FROM benchmark)
), terms AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM spelled
), held AS (
    SELECT side, id, term, count(*) AS tf FROM terms GROUP BY ALL
), lengths AS (
    SELECT id, sum(tf)::BIGINT AS n FROM held WHERE side = 'document' GROUP BY id
), corpus AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM lengths
), damped AS (
    SELECT id, 100 - 90 + (90 * n * docs) // length AS m FROM lengths, corpus
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM held, corpus WHERE side = 'document' GROUP BY term
), scored AS (
    SELECT i.id AS item_id, d.id AS doc_id, sum(w * ((1000000000 * d.tf) // (1000 * d.tf + 8 * m)))::BIGINT AS score
    FROM held i JOIN held d ON i.term = d.term AND i.side = 'item' AND d.side = 'document'
    JOIN weights ON weights.term = d.term JOIN damped ON damped.id = d.id
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored QUALIFY rank <= 10
"""


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best stored documents for each stored benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
