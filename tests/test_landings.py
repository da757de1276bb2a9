"""Landed-line CSV parsing against Python's csv module as a brute-force reader."""

from __future__ import annotations

import csv
import io
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from conftest import data_dir
from kelpie.sources import landings
from kelpie.sources.landings import LISTING_COLUMNS, landing_records, parse_records, scan_landings

HEADER = ";".join(LISTING_COLUMNS)
T0 = datetime(2024, 1, 1, 0, 0, 0, 123456)
T1 = datetime(2024, 1, 2, 0, 0, 0)


def brute_force(rows):
    """Reference reading: per landing, distinct lines by line_no joined with line feeds."""
    files = {}
    for fn, la, no, line in rows:
        files.setdefault((fn, la), {})[no] = line
    out = []
    for (fn, la), lines in files.items():
        text = []
        for no in sorted(lines):
            line = lines[no]
            if line.endswith("\r"):
                line = line[:-1]
            if no == 0 and line.startswith("\ufeff"):
                line = line[1:]
            text.append(line)
        records = [r for r in csv.reader(io.StringIO("\n".join(text), newline=""), delimiter=";") if r]
        for r in records[1:]:
            r = (r + [None] * 14)[:14]
            out.append(tuple(None if v == "" else v for v in r) + (fn, la))
    return Counter(out)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no bigint, line string")


# Made-up listing lines exercising the CSV rules: BOM, carriage returns, quoted
# separators, quoted line feeds, doubled quotes, quotes that are ordinary text, blank lines,
# short and long records, empty fields and copies of a line.
ODD_FILE = [
    "\ufeff" + HEADER + "\r",
    '007;;"";x\r',
    '2;"x;y"; z ;a;b;c;d;e;f;g;h;i;j;k\r',
    "3;short\r",
    "\r",
    '5;"l1\r',
    'l2";q\r',
    '6;"say ""hi""";q\r',
    "4;a;b;c;d;e;f;g;h;i;j;k;l;m;extra;more\r",
    '8;"a\r',
    "\r",
    'b";c\r',
    '10;a 12" pan;x\r',
    '11;"c"d"e;f\r',
    '12;g"h;"i\r',
    'j"k";l" m;"n\r',
    'o""p";q\r',
    '13;r" s;t\r',
]


def odd_rows():
    rows = [("f/odd.csv", T0, i, line) for i, line in enumerate(ODD_FILE)]
    rows.append(("f/odd.csv", T0, 3, ODD_FILE[3]))
    rows += [("f/odd.csv", T1, i, line) for i, line in enumerate(ODD_FILE)]
    rows += [("f/plain.csv", T0, 0, HEADER), ("f/plain.csv", T0, 1, "9;s")]
    return rows


def test_odd_records_match_brute_force(spark):
    rows = odd_rows()
    got = Counter(tuple(r) for r in scan_landings(lines_df(spark, rows)).collect())
    assert got == brute_force(rows)


def test_quoted_line_feed_and_doubled_quotes(spark):
    out = {r["id"]: r for r in scan_landings(lines_df(spark, odd_rows())).where("landed_at = '2024-01-01 00:00:00.123456'").collect()}
    assert out["5"]["shape"] == "l1\nl2"
    assert out["6"]["shape"] == 'say "hi"'
    assert out["007"]["shape"] is None and out["007"]["name"] is None
    assert out["2"]["shape"] == "x;y" and out["2"]["name"] == " z "
    assert out["8"]["shape"] == "a\n\nb"


def test_records_cross_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(landings, "CHUNK_LINES", 2)
    rows = odd_rows()
    got = Counter(tuple(r) for r in scan_landings(lines_df(spark, rows)).collect())
    assert got == brute_force(rows)


def test_a_quote_within_a_field_is_text(spark):
    # A made-up file whose second record measures in inches.
    rows = [("f/pans.csv", T0, i, line) for i, line in enumerate([HEADER, "1;a", '2;a 12" pan;x', "3;b"])]
    out = {r["id"]: r for r in scan_landings(lines_df(spark, rows)).collect()}
    assert sorted(out) == ["1", "2", "3"]
    assert out["2"]["shape"] == 'a 12" pan' and out["2"]["name"] == "x"


def test_raw_text_and_field_counts(spark):
    recs = parse_records(landing_records(lines_df(spark, odd_rows()))).where(
        "landed_at = '2024-01-01 00:00:00.123456'"
    )
    by_line = {r["line_no"]: r for r in recs.collect()}
    assert by_line[5]["raw"] == '5;"l1\r\nl2";q'
    assert by_line[5]["field_count"] == 3
    assert by_line[3]["field_count"] == 2
    assert by_line[8]["field_count"] == 16
    assert 4 not in by_line


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_landed_tables_match_brute_force(spark, scale):
    path = f"{data_dir(scale)}/listing_lines.parquet"
    rows = duckdb.sql(f"SELECT file_name, landed_at, line_no, line FROM '{path}'").fetchall()
    got = Counter(tuple(r) for r in scan_landings(spark.read.parquet(path)).collect())
    assert got == brute_force(rows)


def test_plain_and_multiline_csv_reads(spark):
    import os
    import tempfile

    from kelpie.sources.files import read_delimited

    # A made-up CSV file exercising empty fields, quoted separators, short and long
    # records, a quoted line feed and doubled quotes.
    folder = tempfile.mkdtemp(prefix="kelpie-csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('id;a;b\n007;;""\n2;"x;y"; z \n3;short\n4;a;b;extra\n5;"l1\nl2";q\n6;"say ""hi""";q\n')
    plain = {r["id"]: (r["a"], r["b"]) for r in read_delimited(spark, folder).collect()}
    assert plain["007"] == (None, None)
    assert plain["2"] == ("x;y", " z ")
    assert plain["3"] == ("short", None)
    assert plain["4"] == ("a", "b")
    assert "5" in plain and plain["5"][0] != "l1\nl2"
    assert plain["6"][1] == "q"
    whole = {r["id"]: (r["a"], r["b"]) for r in read_delimited(spark, folder, multiline=True, escape='"').collect()}
    assert whole["5"] == ("l1\nl2", "q")
    assert whole["6"] == ('say "hi"', "q")
    assert len(whole) == 6


def test_lines_are_scanned_once(spark, sf001):
    df = scan_landings(spark.read.parquet(f"{sf001}/listing_lines.parquet"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1
