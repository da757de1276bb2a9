"""Loads from CSV paths into named targets, and loads that go on after failures and stops."""

from __future__ import annotations

import csv
import io

import pytest
from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F
from kelpie.plans import loads, replays
from kelpie.sources import landings
from kelpie.sources.landings import LISTING_COLUMNS, landing_records, parse_records


def write_csv(path, rows: list[tuple[str | None, str]]) -> str:
    """A file of listings that hold an id and a name only."""
    out = io.StringIO()
    writer = csv.writer(out, delimiter=";", lineterminator="\r\n")
    writer.writerow(LISTING_COLUMNS)
    writer.writerows([(i, None, name) for i, name in rows])
    path.write_bytes(b"\xef\xbb\xbf" + out.getvalue().encode())
    return str(path)


def test_files_read_in_blocks(spark, tmp_path, monkeypatch):
    """Records that span lines survive however the file is cut."""
    monkeypatch.setattr(landings, "CHUNK_LINES", 700)
    rows = [(str(i), f"line\n\n{i}" if i % 3 else f"a;{i}") for i in range(600)]
    path = write_csv(tmp_path / "a.csv", rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        lines = landings.file_lines(spark, path)
        assert spark.read.text(path).rdd.getNumPartitions() > 3 and lines.where("line_no = 0").count() == 1
        found = parse_records(landing_records(lines)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.id, r.name) for r in found] == rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pending_files(spark, scale):
    assert_same_rows(replays.job_resume_loads(spark, data_dir(scale)), replays.RESUME_LOADS_SQL, data_dir(scale))
