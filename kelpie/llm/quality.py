"""Score the quality of documents by logistic regression on hashed word n-grams.

Words are runs of letters and digits, or of punctuation. Each gives three features: itself,
the pair with the word before it, and the shapes of the last three words (length, case,
repetition of the word before, punctuation as written). Features are hashed to a fixed number
of weights, and a document's score depends on their mean weight, so its length does not matter.

The weights are learned by follow-the-regularised-leader updates, one document at a time, from
a sample of labelled documents whose number ``TRAIN_DOCUMENTS`` bounds. Scoring reads every
text whole and needs no shuffle.

Nulls and odd rows: a null or empty text has no features and is scored by the learned bias.
Rows without a label are not learned from; of several labels of one document the least counts.
Without any labels every score is one half. Repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.texts import mixed, read_documents, run_hashes, slices, sums

TRAIN_DOCUMENTS = 8000
WEIGHT_BITS = 18
EPOCHS = 4
KEEP_SCORE = 0.7

# Byte classes: 0 white space, 1 letters and digits (and all beyond ASCII), 2 punctuation.
CLASSES = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
UPPER = np.array([65 <= b <= 90 for b in range(256)], np.int64)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The weight numbers of all features of ``texts`` in turn, and how many each text has."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    kinds = CLASSES[data]
    edges = np.flatnonzero(np.diff(kinds, prepend=0))
    ends = np.append(edges[1:], len(data))
    words = kinds[edges] > 0
    starts, ends = edges[words], ends[words]
    own = run_hashes(data, starts, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    text = np.repeat(np.arange(len(texts)), counts)

    uppers = np.concatenate([[0], np.cumsum(UPPER[data])])
    upper = uppers[ends] - uppers[starts]
    repeated = np.concatenate([[False], own[1:] == own[:-1]])
    length = np.minimum(ends - starts, 12)
    shape = (length * 4 + (upper > 0) + (upper > 1)) * 2 + repeated
    shape = np.where(kinds[starts] == 2, own, shape.astype(np.uint64))

    def before(values: np.ndarray, n: int) -> np.ndarray:
        """The value ``n`` words earlier in the same text, or zero."""
        out = np.zeros_like(values)
        out[n:] = np.where(text[n:] == text[:-n], values[:-n], np.uint64(0))
        return out

    pair = mixed(before(own, 1) + np.uint64(1)) ^ own
    shapes = mixed(mixed(mixed(before(shape, 2)) ^ before(shape, 1)) ^ shape)
    found = np.stack([own, mixed(pair), shapes], 1).ravel()
    return (found >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), counts * 3


class Follower:
    """Follow-the-regularised-leader logistic regression with a learning rate per weight."""

    def __init__(self, size: int, rate: float = 2.0, l1: float = 1e-4, l2: float = 1e-3):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / (self.l2 + (1 + np.sqrt(n)) / self.rate))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + slope**2


# The mean of a document's feature weights is small, so it is scaled.
SCALE = 20.0


def learn_weights(labelled: DataFrame) -> np.ndarray:
    """Learn from rows of ``text`` and ``label`` (0 or 1); the last weight is the bias.

    ``labelled`` must be of bounded size: it is learned from in one task.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at_column, value_column = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                at, counts = np.unique(features([text or b""])[0], return_counts=True)
                at_column.append(at.astype("<i4").tobytes())
                value_column.append((counts * SCALE / max(1, counts.sum())).astype("<f4").tobytes())
            columns = [batch.column("_order"), batch.column("label"), pa.array(at_column), pa.array(value_column)]
            yield pa.RecordBatch.from_arrays(columns, names=["order", "label", "at", "value"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Follower((1 << WEIGHT_BITS) + 1)
        bias, one = np.array([1 << WEIGHT_BITS], "<i4"), np.ones(1, "<f4")
        columns = ("order", "at", "value", "label")
        examples = [row for b in batches for row in zip(*(b.column(c).to_pylist() for c in columns))]
        examples.sort(key=lambda row: row[0])
        for _ in range(EPOCHS):
            for _, at, value, label in examples:
                model.learn(np.append(np.frombuffer(at, "<i4"), bias), np.append(np.frombuffer(value, "<f4"), one), label)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype("<f4").tobytes()])], names=["weights"])

    ordered = labelled.select("text", F.col("label").cast("long"), F.xxhash64("text", "label").alias("_order"))
    found = ordered.mapInArrow(extract, "order long, label long, at binary, value binary")
    return np.frombuffer(found.repartition(1).mapInArrow(fit, "weights binary").first()[0], "<f4")


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability that a document is good, to all columns of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            at, counts = features([t or b"" for t in texts])
            mean = sums(weights[at].astype(float), counts) / np.maximum(counts, 1)
            found = 1 / (1 + np.exp(-(SCALE * mean + weights[-1])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, "_score"])

    scored = docs.mapInArrow(score, f"{docs.schema.simpleString()[7:-1]},_score:double")
    return scored.withColumn("score", F.col("_score")).drop("_score")


def is_held_out() -> Column:
    """A quarter of the documents, chosen by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "quality", size: int = TRAIN_DOCUMENTS) -> DataFrame:
    """At most ``size`` labelled documents that are not held out, chosen by a hash of their id."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
    one_each = known.groupBy("doc_id").agg(F.min(label).alias("label"))
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(2 * size)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every stored document, learned from the stored labels."""
    docs = read_documents(spark, folder, "doc_id", "text")
    weights = learn_weights(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = score_texts(docs, weights)
    predicted = (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
