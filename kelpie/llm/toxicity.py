"""Score the toxicity of documents by comparing two Kneser-Ney models of their spelling.

One model is learned from documents labelled toxic and one from ordinary ones. Both predict each
byte of a word from the bytes before it in that word, at most ``GRAM_BYTES`` with itself, so
varied endings of an abusive stem count together. A document's evidence is the difference of the
two log likelihoods divided by its length. A logistic curve turns it into a probability; it is
fitted on the examples, each weighed by models that were learned without it.

Where the toxic examples lack an expression, both models fall back to shorter contexts, and in the
end to one distribution that they share. Lower orders count in how many different surroundings an
expression occurs, not how often, so a text copied a thousand times weighs little more than one.

The models are learned from a sample of labelled documents whose number ``TRAIN_DOCUMENTS`` bounds.
Grams are counted by Spark, and only their distinct counts are gathered. Scoring reads every text
whole and needs no shuffle.

Nulls and odd rows: a text without words, as a null or empty one, gets the share of toxic documents
among the examples. Without examples of both kinds so does every text, and zero without any. Rows
with an unknown label or no id are not learned from; of several labels of one document the least
counts. Repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.texts import read_documents, slices
from kelpie.workspace import cut_lineage

TRAIN_DOCUMENTS = 12_000
# The examples are dealt into folds; each is weighed by models learned from the other folds.
FOLDS = 4
GRAM_BYTES = 4
DISCOUNT = 0.75
TOXIC_SCORE = 0.5

SPACE = 32
# Letters and digits, A-Z in lower case, and all bytes beyond ASCII; anything else separates words.
SPELLED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else SPACE for b in range(256)], np.uint8)


def find_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The grams of ``texts`` in turn, one for each byte of their words and each word's end, and the text of each.

    A gram is a number made of the byte and those before it in its word, the space in front
    included; the last byte is the lowest.
    """
    data = SPELLED[np.frombuffer(b" " + b"".join(t + b" " for t in texts), np.uint8)]
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    kept = np.append(True, (data[1:] != SPACE) | (data[:-1] != SPACE))
    data, text = data[kept].astype(np.int64), text[kept[1:]]
    grams, inside = data.copy(), np.ones(len(data), bool)
    for back in range(1, GRAM_BYTES):
        before = np.concatenate([np.zeros(back, np.int64), data[:-back]])[: len(data)]
        grams |= np.where(inside, before, 0) << 8 * back
        inside &= before != SPACE
    return grams[1:], text


def n_bytes(grams: np.ndarray) -> np.ndarray:
    return sum((grams >> 8 * k > 0).astype(np.int64) for k in range(GRAM_BYTES))


def last(grams: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return grams & (1 << 8 * size) - 1


@dataclass
class Comparison:
    """How much likelier grams are in toxic texts than in ordinary ones, as log ratios.

    ``seen`` holds all known grams in order and ``ratio`` their log ratios. For any other gram the
    ratio of its context in ``lack`` is added to that of the gram without its first byte.
    """

    seen: np.ndarray
    ratio: np.ndarray
    context: np.ndarray
    lack: np.ndarray

    def ratios(self, grams: np.ndarray) -> np.ndarray:
        out, at, size = np.zeros(len(grams)), np.arange(len(grams)), n_bytes(grams)
        while len(at):
            place = np.searchsorted(self.seen, grams).clip(max=len(self.seen) - 1)
            known = self.seen[place] == grams
            out[at[known]] += self.ratio[place[known]]
            at, grams, size = at[~known], grams[~known], size[~known]
            place = np.searchsorted(self.context, grams >> 8).clip(max=len(self.context) - 1)
            out[at] += np.where(self.context[place] == grams >> 8, self.lack[place], 0)
            rest = size > 1
            at, size = at[rest], size[rest] - 1
            grams = last(grams[rest], size)
        return out


def _totals(of: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(of, row, size) for row in counts])


def compare(grams: np.ndarray, counts: np.ndarray) -> Comparison:
    """Learn from the distinct ``grams``, in order, and how often both classes hold them, toxic first."""
    size, levels = n_bytes(grams), []
    longer, of_longer = np.empty(0, np.int64), np.empty((2, 0))
    for order in range(GRAM_BYTES, 0, -1):
        own = size == order
        found, which = np.unique(np.concatenate([grams[own], last(longer, order)]), return_inverse=True)
        # A gram within longer ones counts once for each byte that stands before it.
        level = _totals(which, np.concatenate([counts[:, own], of_longer > 0], 1), len(found))
        levels.append((found, level))
        longer, of_longer = found, level

    parts, shorter, chance = [], np.zeros(1, np.int64), np.full((2, 1), 1 / 256)
    for order, (found, level) in enumerate(reversed(levels), 1):
        contexts, which = np.unique(found >> 8, return_inverse=True)
        total = _totals(which, level, len(contexts))
        left = np.where(total > 0, DISCOUNT * _totals(which, level > 0, len(contexts)) / np.maximum(total, 1), 1)
        below = chance[:, np.searchsorted(shorter, last(found, order - 1))]
        chance = np.maximum(level - DISCOUNT, 0) / np.maximum(total, 1)[:, which] + left[:, which] * below
        shorter = found
        parts.append((found, np.log(chance[0] / chance[1]), contexts, np.log(left[0] / left[1])))
    seen, ratio, context, lack = map(np.concatenate, zip(*parts))
    by_gram, by_context = np.argsort(seen), np.argsort(context)
    return Comparison(seen[by_gram], ratio[by_gram], context[by_context], lack[by_context])


def evidence(texts: list[bytes], comparison: Comparison) -> np.ndarray:
    """The mean log ratio over the bytes of each text; not a number for texts without words."""
    grams, text = find_grams(texts)
    distinct, which = np.unique(grams, return_inverse=True)
    total = np.bincount(text, comparison.ratios(distinct)[which], len(texts))
    n = np.bincount(text, minlength=len(texts))
    return np.where(n > 0, total / np.maximum(n, 1), np.nan)


def fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and height of the logistic curve that gives the ``labels`` of ``values`` best, by Newton's method."""
    middle, spread = values.mean(), values.std() or 1.0
    x = np.stack([(values - middle) / spread, np.ones(len(values))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - labels) + 1e-3 * w)
    return w[0] / spread, w[1] - w[0] * middle / spread


@dataclass
class Model:
    """``share`` is that of toxic documents among the examples; the rest is None without both kinds."""

    share: float
    comparison: Comparison | None = None
    curve: tuple[float, float] = (0.0, 0.0)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not self.comparison:
            return np.full(len(texts), self.share)
        found = evidence(texts, self.comparison)
        chance = 1 / (1 + np.exp(-np.clip(self.curve[0] * found + self.curve[1], -35, 35)))
        return np.where(np.isnan(found), self.share, chance)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def count_grams(examples: DataFrame) -> DataFrame:
    """Every distinct ``gram`` of each ``fold``, and how often ``toxic`` and ``ordinary`` texts hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, text = find_grams(_texts(batch))
            kind = batch.column("fold").to_numpy() * 2 + batch.column("label").to_numpy()
            distinct, n = np.unique(kind[text] << 8 * GRAM_BYTES | grams, return_counts=True)
            kind, toxic = distinct >> 8 * GRAM_BYTES, (distinct >> 8 * GRAM_BYTES) % 2
            columns = [last(distinct, GRAM_BYTES), kind // 2, n * toxic, n * (1 - toxic)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["gram", "fold", "toxic", "ordinary"])

    found = examples.select("text", "label", "fold").mapInArrow(count, "gram long, fold long, toxic long, ordinary long")
    return found.groupBy("gram", "fold").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def learn_model(labelled: DataFrame) -> Model:
    """Learn from ``doc_id``, ``text`` and ``label`` (1: toxic, 0: ordinary) of a bounded number of documents."""
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    examples = cut_lineage(labelled.select("doc_id", "text", F.col("label").cast("long"), fold))
    share = examples.agg(F.avg("label")).first()[0] or 0.0
    counted = count_grams(examples).toArrow()
    grams, which = np.unique(counted.column("gram").to_numpy(), return_inverse=True)
    by_fold = np.zeros((FOLDS, 2, len(grams)))
    for row, name in enumerate(("toxic", "ordinary")):
        by_fold[counted.column("fold").to_numpy(), row, which] = counted.column(name).to_numpy()
    counts = by_fold.sum(0)
    without = [counts - part for part in by_fold]
    if not all(part.any(1).all() for part in without):
        return Model(share)
    others = [compare(grams[part.any(0)], part[:, part.any(0)]) for part in without]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, fold = _texts(batch), batch.column("fold").to_numpy()
            found = np.full(len(texts), np.nan)
            for k in np.unique(fold):
                found[fold == k] = evidence([t for t, f in zip(texts, fold) if f == k], others[k])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(found)], names=["doc_id", "label", "value"])

    weighed = examples.mapInArrow(weigh, "doc_id long, label long, value double")
    one_each = weighed.where(~F.isnan("value")).groupBy("doc_id").agg(F.min("label").alias("label"), F.min("value").alias("value")).toArrow()
    return Model(share, compare(grams, counts), fit_curve(one_each.column("value").to_numpy(), one_each.column("label").to_numpy()))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is toxic, of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(_texts(batch)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def is_held_out() -> Column:
    """A fifth of the documents, chosen by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = TRAIN_DOCUMENTS) -> DataFrame:
    """At most ``size`` labelled documents that are not held out, chosen by a hash of their id."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
    one_each = known.groupBy("doc_id").agg(F.min("toxic").alias("label"))
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every stored document, learned from the stored labels."""
    docs = read_documents(spark, folder, "doc_id", "text")
    model = learn_model(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return score_texts(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", predicted)
