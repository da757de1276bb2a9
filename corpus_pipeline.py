"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` names the stages in order. Each takes the session, the documents that the stage
before kept, and the folder of the stored tables. ``run`` applies them to the stored documents
and writes what each returns, so a later stage never repeats the work of an earlier one.

Nulls and odd rows: a null text is an empty one, which is kept. Without documents every stage returns
none, and without labels all documents count as good. Of repeated rows one is kept. Further columns
pass through all stages but the last unchanged, whatever their names; ``n_chars`` follows the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm import packing, private_data, quality, repeats, simhash
from kelpie.llm.texts import read_documents
from kelpie.workspace import new_area


def beside(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` to the texts of ``docs`` while all other columns are set aside, so that none can clash."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = work(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others")))
    return found.select(*[F.col(f"_others.`{c}`").alias(c) if c in others else F.col(c) for c in docs.columns])


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality, by a classifier learned from the stored labels."""
    labels = quality.labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    if labels.isEmpty():
        return docs
    weights = quality.learn_weights(labels)
    return beside(docs, lambda docs: quality.score_texts(docs, weights).where(F.col("score") >= quality.KEEP_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints lie close together."""
    return beside(docs, simhash.keep_one_of_each)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur elsewhere, with the characters that they begin or end within."""

    def remove(docs: DataFrame) -> DataFrame:
        return repeats.remove_repeats(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string"))

    return with_length(beside(docs, remove))


def redact_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_length(beside(docs, private_data.redact))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("personal data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; the pieces of documents in packed sequences."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        area = new_area(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(area)
        docs = spark.read.parquet(area)
    return docs
