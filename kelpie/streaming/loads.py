"""Restartable streaming loads and stream metrics.

Every query reads files with Structured Streaming's file source, keeps its progress in a
checkpoint folder under the shared root, and writes each micro-batch idempotently:

- appends go to a folder named after the stream and its micro-batch
  (``stream=<id>/epoch=<number>``) written with ``overwrite``, so a batch re-run after a
  failure replaces its own output and nothing else; readers take the table as the union of
  these folders, and several streams can write to one table;
- keyed upserts rewrite the touched key buckets and record the stream's micro-batch in the
  same version of the table; a re-delivered micro-batch at or below it is skipped.

A stream's id is that of its checkpoint, so it outlives restarts, and a new checkpoint,
whose micro-batches count from zero again, is a new stream.

Stateful metrics use Spark's streaming aggregation (state kept in the checkpoint), with
the complete result written per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kelpie.operators import keyed
from kelpie.operators.keyed_table import KeyedTable, reject_null_keys
from kelpie.sources.landings import LISTING_COLUMNS, scan_landings

STAMP = "last_upd_timestamp"
STREAM, EPOCH = "stream", "epoch"


class Epoch(NamedTuple):
    """One micro-batch: the id of its stream and its number there."""

    stream: str
    number: int


def table_glob(folder: str, table: str) -> str:
    """A pattern naming a table stored as ``<folder>/<table>.parquet``.

    A stream's file source lists a folder or a pattern; the pattern also covers a table
    stored as a folder of files.
    """
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder or a pattern) as they appear."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, Epoch], None], output_mode: str = "append"
) -> None:
    """Process everything available now, then stop; progress is saved in ``checkpoint`` so
    the next run resumes after the last committed micro-batch."""
    started: Future[str] = Future()  # the id is known once the query has started
    query: StreamingQuery = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch, number: handler(batch, Epoch(started.result(), number)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    started.set_result(query.id)
    query.awaitTermination()


def write_epoch(df: DataFrame, target: str, epoch: Epoch) -> None:
    """Write one micro-batch's rows under its own epoch folder, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(f"{target}/{STREAM}={epoch.stream}/{EPOCH}={epoch.number}")


def read_epochs(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """A table written micro-batch by micro-batch, read back whole."""
    return spark.read.parquet(target).select(*columns)


def append_landings(lines: DataFrame, target: str, checkpoint: str) -> None:
    """Append every landing arriving on a stream of landed lines, exactly once.

    Each micro-batch's landings are parsed and stamped with the time the micro-batch is
    written. A landing's lines arrive together, as one landed file.
    """

    def handle(batch: DataFrame, epoch: Epoch) -> None:
        rows = scan_landings(batch).withColumn(STAMP, F.current_timestamp())
        write_epoch(rows, target, epoch)

    run_until_caught_up(lines, checkpoint, handle)


def upsert_batches(updates: DataFrame, table: KeyedTable, checkpoint: str, order: list[str]) -> None:
    """Apply update batches from a stream to a keyed table, one micro-batch at a time.

    Within a micro-batch, each id keeps its row from the greatest batch, then ``order``;
    it replaces the stored row or is inserted, stamped with the micro-batch's write time.
    The table records the last micro-batch it applied of this stream, and a re-delivered micro-batch at or
    below it is skipped, so a restart never applies a batch twice.
    """

    def handle(batch: DataFrame, epoch: Epoch) -> None:
        if epoch.number <= table.applied_batch(epoch.stream):
            return
        rows = reject_null_keys(batch, ["id"])
        won = keyed.pick_per_key(rows, ["id"], order)
        table.upsert(won.select(*LISTING_COLUMNS, F.current_timestamp().alias(STAMP)), *epoch)

    run_until_caught_up(updates, checkpoint, handle)


def dedupe_first_arrival(rows: DataFrame, key: str, arrival: str, target: str, checkpoint: str) -> None:
    """Keep only the first arrival of each key from a stream.

    A streaming aggregation per key (state in the checkpoint's state store) keeps the
    key's best row so far (least ``arrival``, ties to the greatest remaining columns, null
    lowest) and the first and last micro-batch times that saw the key. The micro-batch
    time is fixed per micro-batch and replayed unchanged after a failure. In update mode a
    micro-batch emits only the keys it touched; those whose first and last times are both
    this micro-batch's are new, and their best row is written. Each micro-batch costs work
    in proportion to itself, all of it JVM-side.
    """
    columns = rows.columns
    rest = [c for c in columns if c not in (key, arrival)]
    since_epoch = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(arrival))
    order = F.struct((-since_epoch).alias("_first_arrival"), *[F.col(c) for c in rest])
    best = F.max(F.struct(order.alias("_order"), F.struct(*[F.col(c) for c in columns]).alias("_row")))
    seen = rows.where(F.col(key).isNotNull()).withColumn("_batch_time", F.current_timestamp())
    per_key = seen.groupBy(key).agg(
        F.min("_batch_time").alias("_first_batch"), F.max("_batch_time").alias("_last_batch"), best.alias("_best")
    )

    def handle(batch: DataFrame, epoch: Epoch) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch"))
        write_epoch(new.select(*[F.col(f"_best._row.{c}").alias(c) for c in columns]), target, epoch)

    run_until_caught_up(per_key, checkpoint, handle, output_mode="update")


def complete_results(aggregated: DataFrame, target: str, checkpoint: str) -> None:
    """Run a streaming aggregation in complete mode, writing the full result per micro-batch."""

    def handle(batch: DataFrame, epoch: Epoch) -> None:
        write_epoch(batch, target, epoch)

    run_until_caught_up(aggregated, checkpoint, handle, output_mode="complete")


def latest_epoch(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The result written by the last micro-batch of a complete-mode query.

    That is the one written last, whichever stream wrote it. It is found from the file
    listing alone (the ``binaryFile`` source lists files and their partition folders without
    opening them), and only its folder is then read, through a partition filter.
    """
    listed = spark.read.format("binaryFile").load(target)
    last = listed.agg(F.max(F.struct("modificationTime", EPOCH, STREAM)).alias("last")).first()["last"]
    written = (F.col(STREAM) == F.lit(last[STREAM])) & (F.col(EPOCH) == F.lit(last[EPOCH]))
    return spark.read.parquet(target).where(written).select(*columns)
