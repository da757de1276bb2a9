"""Landing loads against brute-force versions that apply landings one at a time."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from conftest import assert_same_rows, data_dir
from kelpie.plans import loads as D
from kelpie.sources.landings import LISTING_COLUMNS


def landed(folder):
    path = f"{folder}/listing_lines.parquet"
    return duckdb.sql(f"SELECT file_name, landed_at, line_no, line FROM '{path}'").fetchall()


def records_by_landing(folder):
    """Per landing, in landing order: its records in file order (brute-force reading)."""
    rows = landed(folder)
    out = {}
    for landing in sorted({(fn, la) for fn, la, _, _ in rows}, key=lambda k: (k[1], k[0])):
        subset = [r for r in rows if (r[0], r[1]) == landing]
        import csv
        import io

        lines = {}
        for _, _, no, line in subset:
            lines[no] = line
        text = []
        for no in sorted(lines):
            line = lines[no][:-1] if lines[no].endswith("\r") else lines[no]
            text.append(line[1:] if no == 0 and line.startswith("\ufeff") else line)
        recs = [r for r in csv.reader(io.StringIO("\n".join(text), newline=""), delimiter=";") if r][1:]
        out[landing] = [tuple(None if v == "" else v for v in (r + [None] * 14)[:14]) for r in recs]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_load_equals_sequential_application(spark, scale):
    folder = data_dir(scale)
    snapshot = duckdb.sql(f"SELECT * FROM '{folder}/listing_snapshot.parquet'").fetchall()
    table = {r[0]: (tuple(r[:14]), None) for r in snapshot}
    for k, (landing, recs) in enumerate(records_by_landing(folder).items()):
        for rec in recs:
            if rec[0] is not None:
                table[rec[0]] = (rec, k)
    got = D.job_upsert_load(spark, folder).collect()
    assert len(got) == len(table)
    stamps = {}
    for r in got:
        values, k = table[r["id"]]
        assert tuple(r[c] for c in LISTING_COLUMNS) == values
        if k is None:
            original = [s for s in snapshot if s[0] == r["id"]][0][14]
            assert r["last_upd_timestamp"].replace(tzinfo=None) == original
        else:
            stamps.setdefault(k, set()).add(r["last_upd_timestamp"])
    assert all(len(v) == 1 for v in stamps.values())
    order = sorted(stamps)
    assert all(min(stamps[a]) < min(stamps[b]) for a, b in zip(order, order[1:]))


def test_append_load_appends_every_landing(spark, sf0001):
    got = D.job_append_load(spark, sf0001).collect()
    expected = Counter(rec for recs in records_by_landing(sf0001).values() for rec in recs)
    assert Counter(tuple(r[c] for c in LISTING_COLUMNS) for r in got) == expected
    assert len({r["last_upd_timestamp"] for r in got}) == len(records_by_landing(sf0001))


def test_append_rejects_other_schema_and_keeps_table(spark, sf0001):
    from kelpie.operators.writers import SchemaMismatch, append_table
    from kelpie.workspace import new_area

    target = new_area(spark, "append-check")
    df = spark.createDataFrame([("1", "a")], "id string, v string")
    append_table(df, target)
    append_table(df, target)
    with pytest.raises(SchemaMismatch):
        append_table(spark.createDataFrame([(1, "a")], "id int, v string"), target)
    assert spark.read.parquet(target).count() == 2


def test_sql_load_keeps_existing_table(spark, sf0001):
    import uuid

    from kelpie.workspace import new_area

    records = D.scan_csv(spark, sf0001)
    table = f"sql_load_{uuid.uuid4().hex[:8]}"
    location = new_area(spark, "sql-load")
    D.sql_load(spark, records, table, location, f"v_{uuid.uuid4().hex[:8]}")
    D.sql_load(spark, records, table, location, f"v_{uuid.uuid4().hex[:8]}")
    got = Counter(tuple(r) for r in spark.table(table).collect())
    once = Counter(tuple(r) for r in records.select(*LISTING_COLUMNS).collect())
    assert got == Counter({k: 2 * v for k, v in once.items()})


def test_warehouse_load_holds_last_landing(spark, sf0001):
    got = Counter(tuple(r) for r in D.job_warehouse_load(spark, sf0001).collect())
    last = list(records_by_landing(sf0001).values())[-1]
    assert got == Counter(last)


def test_warehouse_load_writes_every_landing_in_order(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(D, "overwrite_jdbc", lambda rows, *target: written.append(Counter(tuple(r) for r in rows.collect())))
    D.warehouse_load(D.scan_csv(spark, sf0001), D.lines(spark, sf0001), "jdbc:unused", "listings")
    assert written == [Counter(records) for records in records_by_landing(sf0001).values()]


def test_quarantine_splits_every_record(spark, sf0001):
    from kelpie.sources.landings import landing_records, parse_records

    records = parse_records(landing_records(D.lines(spark, sf0001)))
    good, bad = D.quarantine_split(records)
    assert good.count() + bad.count() == records.count()
    reasons = {r["reason"] for r in bad.collect()}
    assert reasons <= {"field_count", "missing_id"}
    for r in bad.collect():
        assert (r["field_count"] != 14) == (r["reason"] == "field_count")


def test_landing_quality_and_reconciliation(spark, sf0001):
    per = {(r["file_name"], r["landed_at"]): r for r in D.landing_quality(spark, sf0001).collect()}
    for landing, recs in records_by_landing(sf0001).items():
        row = per[landing]
        assert row["records"] == len(recs)
        assert row["id_completeness"] == pytest.approx(sum(r[0] is not None for r in recs) / len(recs))
    recon = D.load_reconciliation(spark, sf0001).collect()
    firsts = {}
    for (fn, la), recs in records_by_landing(sf0001).items():
        if fn not in firsts or la < firsts[fn][0]:
            firsts[fn] = (la, len(recs))
    for r in recon:
        expected = firsts.get(r["file_name"], (None, None))[1]
        assert r["records"] == expected
        assert r["matches"] == (r["rows_written"] is not None and r["rows_written"] == expected)


@pytest.mark.parametrize(
    "fn, sql",
    [
        (D.referential_integrity, D.REFERENTIAL_INTEGRITY_SQL),
        (D.job_dispatch_event, D.DISPATCH_EVENT_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_log_queries_match_sql(spark, fn, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(fn(spark, folder), sql, folder)


def test_dispatch_rejects_non_objects(spark):
    # Made-up invocation events.
    events = spark.createDataFrame(
        [
            (1, "a", '{"SPARK_SCRIPT": "s.py", "INPUT_PATH": "in", "output_path": "out", "x": 1}'),
            (2, "b", '{"input_path": "low", "INPUT_PATH": "up"}'),
            (3, "c", "[1, 2]"),
            (4, "d", "not json"),
        ],
        "run_id long, request_id string, event_body string",
    )
    got = {r["run_id"]: r for r in D.dispatch_arguments(events).collect()}
    assert set(got) == {1, 2}
    assert got[1]["input_path"] == "in" and got[1]["script"] == "s.py" and got[1]["script_bucket"] is None
    assert got[2]["input_path"] == "low"


def test_landing_quality_keeps_header_only_landings(spark, monkeypatch):
    from datetime import datetime

    from kelpie.sources.landings import LISTING_COLUMNS as COLS

    header = ";".join(COLS)
    # Made-up landed files: one with only a header, one with a single record.
    lines = spark.createDataFrame(
        [("a.csv", datetime(2024, 1, 1), 0, header), ("b.csv", datetime(2024, 1, 1), 0, header),
         ("b.csv", datetime(2024, 1, 1), 1, "1;s;n;h;g;n;Private room;5;1;1;2020-01-01;1;1;1")],
        "file_name string, landed_at timestamp_ntz, line_no bigint, line string",
    )
    monkeypatch.setattr(D, "lines", lambda spark, folder: lines)
    got = {r["file_name"]: r for r in D.landing_quality(spark, "unused").collect()}
    assert got["a.csv"]["records"] == 0 and got["a.csv"]["id_completeness"] is None
    assert got["b.csv"]["records"] == 1 and got["b.csv"]["room_type_compliance"] == 1.0


def test_warehouse_load_empty_last_landing(spark, monkeypatch):
    from datetime import datetime

    from kelpie.sources.landings import LISTING_COLUMNS as COLS

    header = ";".join(COLS)
    # Made-up landed files: the later one holds only a header.
    lines = spark.createDataFrame(
        [("a.csv", datetime(2024, 1, 1), 0, header), ("a.csv", datetime(2024, 1, 1), 1, "1;x"),
         ("b.csv", datetime(2024, 1, 2), 0, header)],
        "file_name string, landed_at timestamp_ntz, line_no bigint, line string",
    )
    monkeypatch.setattr(D, "lines", lambda spark, folder: lines)
    assert D.job_warehouse_load(spark, "unused").count() == 0


def test_quarantine_matches_brute_force(spark, sf001):
    import csv
    import io

    rows = landed(sf001)
    expected = Counter()
    for landing in {(fn, la) for fn, la, _, _ in rows}:
        lines = {no: line for fn, la, no, line in rows if (fn, la) == landing}
        text = []
        for no in sorted(lines):
            line = lines[no][:-1] if lines[no].endswith("\r") else lines[no]
            text.append(line[1:] if no == 0 and line.startswith("\ufeff") else line)
        records = [r for r in csv.reader(io.StringIO("\n".join(text), newline=""), delimiter=";") if r][1:]
        for r in records:
            if len(r) != 14:
                expected[(landing[0], landing[1], "field_count", len(r))] += 1
            elif r[0].strip() == "":
                expected[(landing[0], landing[1], "missing_id", 14)] += 1
    got = Counter(
        (r["file_name"], r["landed_at"], r["reason"], r["field_count"])
        for r in D.quarantine_bad_records(spark, sf001).collect()
    )
    assert got == expected


def test_equal_landing_times_stamp_in_file_order(spark):
    from datetime import datetime

    from kelpie.sources.landings import LISTING_COLUMNS as COLS
    from kelpie.sources.landings import scan_landings

    header = ";".join(COLS)
    at = datetime(2024, 3, 1)
    # Made-up landings arriving at the same instant.
    lines = spark.createDataFrame(
        [("b.csv", at, 0, header), ("b.csv", at, 1, "2;y"), ("a.csv", at, 0, header), ("a.csv", at, 1, "1;x")],
        "file_name string, landed_at timestamp_ntz, line_no bigint, line string",
    )
    records = scan_landings(lines)
    stamped = {r["id"]: r[D.STAMP] for r in D.stamp_by_landing(records, lines).collect()}
    assert stamped["1"] < stamped["2"]
