"""Loading CSV files into named targets, in the order of their runs, and going on after failures.

A run takes the path of a CSV file, a target and a load mode: ``append`` and ``insert`` add every
record, ``overwrite`` replaces the content, and ``upsert`` replaces the stored rows of each id by the
file's last record of it. Every target is a :class:`~kelpie.operators.stored_table.StoredTable`, so a
run that fails changes nothing.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kelpie.operators.keyed import pick_per_key
from kelpie.operators.stored_table import StoredTable
from kelpie.plans.loads import STAMP, lines, runs, succeeded
from kelpie.sources.landings import LANDING, LISTING_COLUMNS, file_lines, landing_records, parse_records
from kelpie.workspace import cut_lineage, new_area

LOAD_MODES = ("append", "upsert", "insert", "overwrite")
# Targets that are loaded, and paths that are looked up, at the same time.
PARALLEL_TARGETS = 4


def check_mode(mode: str) -> None:
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; known are {', '.join(LOAD_MODES)}")


def load_records(table: StoredTable, records: DataFrame, mode: str, order: list[str], load: str = "", **labels: Column) -> int:
    """Load parsed records into a table, stamped with the load time; returns the rows written.

    Later records, by ``order``, win an upsert; records without an id are left out of it. ``labels``
    are further columns to store with each row, or another load time. The table's log names the ``load``.
    """
    check_mode(mode)
    if mode == "upsert":
        records = pick_per_key(records.where("id is not null").select(*LISTING_COLUMNS, *order), ["id"], order)
    labels = {STAMP: F.current_timestamp()} | labels
    stamped = records.select(*LISTING_COLUMNS, *[c.alias(n) for n, c in labels.items()])
    before = table.version().rows if table.latest_number() else 0
    if mode == "overwrite" or not table.latest_number():
        return table.replace(stamped, load=load).rows
    if mode == "upsert":
        return int(table.upsert(stamped, ["id"], load=load).details["written"])
    return table.append(stamped, load=load).rows - before


def load_csv(spark: SparkSession, path: str, target: str, mode: str = "append", **labels: Column) -> int:
    """Load the CSV file at ``path`` into the table stored at ``target``, which need not exist yet."""
    records = parse_records(landing_records(file_lines(spark, path)))
    return load_records(StoredTable(spark, target), records, mode, ["line_no"], path, **labels)


def load_runs(table: StoredTable, own: Sequence[Row], files: dict[str, list[str]]) -> list[int]:
    """Load the CSV files of several runs of one load mode in one write; returns the rows that each run wrote.

    The table ends up as if the runs had been loaded one after the other. Each has a load time of its
    own: that of the write and the run's place in it, in microseconds. ``files`` names the files at
    each input path.
    """
    spark, mode = table.spark, own[0].load_mode
    turns = [(file, turn, run.run_id) for turn, run in enumerate(own) for file in files[run.input_path]]
    wanted = spark.createDataFrame(turns, "file_name string, turn int, run_id bigint")
    records = parse_records(landing_records(file_lines(spark, sorted({run.input_path for run in own}))))
    records = cut_lineage(records.join(F.broadcast(wanted), "file_name"))
    # An upsert stores one record of each id.
    rows = F.count_distinct("id") if mode == "upsert" else F.count(F.lit(1))
    written = {r.turn: r.rows for r in records.groupBy("turn").agg(rows.alias("rows")).collect()}
    if mode == "overwrite":
        # Each run replaces the one before it, so only the last one stays.
        records = records.where(F.col("turn") == len(own) - 1)
    load_time = F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.col("turn"))
    load = f"runs {', '.join(str(run.run_id) for run in own)}"
    load_records(table, records, mode, ["turn", "run_id", "line_no"], load, **{STAMP: load_time, "run_id": F.col("run_id")})
    return [written.get(turn, 0) for turn in range(len(own))]


def target_folder(root: str, target: str) -> str:
    """A folder for a target of any name: its readable part and a digest."""
    return f"{root}/{re.sub(r'[^A-Za-z0-9]+', '-', target)[-40:].strip('-')}-{hashlib.sha256(target.encode()).hexdigest()[:12]}"


OUTCOME = "run_id long, target string, load_mode string, input_path string, succeeded boolean, rows_written long, reason string"


def replay_runs(wanted: DataFrame, root: str) -> DataFrame:
    """Run logged loads again, in the order they started, into tables below ``root``; what came of each.

    ``wanted`` has ``run_id``, ``started_at``, ``input_path``, ``target`` and ``load_mode``. The first run
    of a target creates it. Later ones reopen it, and those that follow each other with the same load
    mode are stored in one write. A run that fails changes nothing and is reported with its reason, and
    the others go on: if a write of several runs fails, each half of them is tried again. Only runs into
    one target depend on each other, so several targets are loaded at the same time. Stored rows carry
    the ``run_id`` that last wrote them.
    """
    spark = wanted.sparkSession
    runs = wanted.orderBy("started_at", "run_id").collect()

    def reason(error: Exception) -> str:
        return str(error).split("\n")[0]

    def look_up(path: str) -> tuple[list[str], str | None]:
        try:
            return spark.read.text(path).inputFiles(), None
        except Exception as error:
            return [], reason(error)

    def load(own: list[Row]) -> list[tuple[int | None, str | None]]:
        """For each of some runs of one target and load mode, the rows written or why it failed."""
        first = own[0]
        try:
            check_mode(first.load_mode)
            target = target_folder(root, first.target)
            if len(own) > 1:
                return [(n, None) for n in load_runs(StoredTable(spark, target), own, files)]
            label = F.lit(first.run_id).cast("bigint")
            return [(load_csv(spark, first.input_path, target, first.load_mode, run_id=label), None)]
        except Exception as error:
            if len(own) == 1:
                return [(None, reason(error))]
        half = len(own) // 2
        return load(own[:half]) + load(own[half:])

    def replay(own: list[Row]) -> list[tuple]:
        found = [(run, (None, missing[run.input_path])) for run in own if missing[run.input_path]]
        own = [run for run in own if not missing[run.input_path]]
        for part in (own[:1], own[1:]):
            for _, same in groupby(part, lambda run: run.load_mode):
                same = list(same)
                found += zip(same, load(same))
        return [(r.run_id, r.target, r.load_mode, r.input_path, why is None, n, why) for r, (n, why) in found]

    by_target: dict[str, list[Row]] = {}
    for run in runs:
        by_target.setdefault(run.target, []).append(run)
    with ThreadPoolExecutor(PARALLEL_TARGETS) as pool:
        paths = list({run.input_path for run in runs})
        looked_up = dict(zip(paths, pool.map(look_up, paths)))
        files = {path: found for path, (found, _) in looked_up.items()}
        missing = {path: why for path, (_, why) in looked_up.items()}
        outcomes = [o for part in pool.map(replay, by_target.values()) for o in part]
    return spark.createDataFrame(outcomes, OUTCOME)


def read_targets(outcomes: DataFrame, root: str) -> DataFrame:
    """All rows of the targets that any run wrote, with their ``target`` and ``run_id``."""
    spark = outcomes.sparkSession
    found = spark.createDataFrame([], f"target string, run_id bigint, {', '.join(f'{c} string' for c in LISTING_COLUMNS)}")
    for r in outcomes.where("succeeded").select("target").distinct().collect():
        rows = StoredTable(spark, target_folder(root, r.target)).read()
        found = found.unionByName(rows.select(F.lit(r.target).alias("target"), "run_id", *LISTING_COLUMNS))
    return found


def pending_loads(landed: DataFrame, log: DataFrame) -> DataFrame:
    """For each landed file and load mode without a successful run: the attempts so far, the last
    one's start and status, and when the file first landed."""
    files = landed.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))
    wanted = files.select("file_name", "first_landed_at", F.explode(F.array(*[F.lit(m) for m in LOAD_MODES])).alias("load_mode"))
    attempts = log.groupBy("file_name", "load_mode").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(succeeded(F.col("status"))).alias("done"),
        F.max(F.struct("started_at", "run_id", "status")).alias("last"),
    )
    out = wanted.join(attempts, ["file_name", "load_mode"], "left").where(~F.coalesce(F.col("done"), F.lit(False)))
    return out.select(
        "file_name", "load_mode", "first_landed_at",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.started_at").alias("last_started_at"),
        F.col("last.status").alias("last_status"),
    )


def log_attempts(log: StoredTable, files: DataFrame, mode: str, load: str, status: str) -> None:
    """Add an attempt for each of ``files`` to the run log, all belonging to one ``load``."""
    last = log.read().agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
    now = F.current_timestamp().cast("timestamp_ntz")
    columns = {"request_id": F.lit(load), "load_mode": F.lit(mode), "started_at": now, "status": F.lit(status)}
    numbered = files.select((F.monotonically_increasing_id() + last + 1).alias("run_id"), "file_name", *[c.alias(n) for n, c in columns.items()])
    log.append(numbered)


def settle_attempts(log: StoredTable, table: StoredTable, mode: str) -> None:
    """Log the success of loads that the table holds, but that a stop kept out of the run log."""
    if not table.latest_number():
        return
    stored = table.log().select(F.col("details.load").alias("request_id")).where("request_id is not null").distinct()
    attempts = log.read().where(F.col("load_mode") == mode)
    settled = attempts.where(succeeded(F.col("status"))).select("request_id")
    for load in attempts.join(stored, "request_id", "left_semi").join(settled, "request_id", "left_anti").select("request_id").distinct().collect():
        log_attempts(log, attempts.where(F.col("request_id") == load.request_id).select("file_name").distinct(), mode, load.request_id, "SUCCEEDED")


def resume_loads(landed: DataFrame, log: StoredTable, root: str) -> DataFrame:
    """Load every pending file into the table of its mode below ``root``, and log each attempt.

    Files are loaded as they landed last, in the order in which they did, all of one mode in one
    write. Returns what was pending. An attempt is logged before it starts and when it ends, and
    the table names the load it belongs to, so a rerun after a stop at any point loads no file twice.
    """
    spark = landed.sparkSession
    tables = {mode: StoredTable(spark, f"{root}/{mode}") for mode in LOAD_MODES}
    for mode, table in tables.items():
        settle_attempts(log, table, mode)
    pending = cut_lineage(pending_loads(landed, log.read()))
    last = landed.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    for mode, table in tables.items():
        files = pending.where(F.col("load_mode") == mode).select("file_name")
        if files.isEmpty():
            continue
        own = last.join(files, "file_name", "left_semi")
        if mode == "overwrite":
            # Each file replaces the one before it, so only the last one stays.
            own = own.orderBy(F.desc("landed_at"), F.desc("file_name")).limit(1)
        load = uuid.uuid4().hex
        log_attempts(log, files, mode, load, "RUNNING")
        records = parse_records(landing_records(landed.join(own, list(LANDING), "left_semi")))
        load_records(table, records, mode, ["landed_at", "file_name", "line_no"], load)
        log_attempts(log, files, mode, load, "SUCCEEDED")
    return pending


def job_resume_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files that a stop left unloaded, per load mode; returns those files."""
    area = new_area(spark, "resumed-loads")
    log = StoredTable(spark, f"{area}/log")
    log.replace(runs(spark, folder))
    return resume_loads(lines(spark, folder), log, area)


RESUME_LOADS_SQL = """
WITH f AS (SELECT file_name, min(landed_at) AS first_landed_at FROM listing_lines GROUP BY file_name),
m AS (SELECT unnest(['append', 'upsert', 'insert', 'overwrite']) AS load_mode),
r AS (SELECT file_name, load_mode, count(*) AS attempts,
             bool_or(coalesce(upper(trim(status)) = 'SUCCEEDED', false)) AS done,
             arg_max(started_at, (started_at, run_id)) AS last_started_at,
             arg_max(status, (started_at, run_id)) AS last_status
      FROM load_runs GROUP BY file_name, load_mode)
SELECT f.file_name, m.load_mode, first_landed_at, coalesce(attempts, 0) AS attempts, last_started_at, last_status
FROM f CROSS JOIN m LEFT JOIN r ON r.file_name = f.file_name AND r.load_mode = m.load_mode
WHERE NOT coalesce(done, false)
"""
