"""The command-line runner lists plan jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from kelpie import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "review_quality.quality_report" in listed and "loads.job_upsert_load" in listed


def test_runs_a_job(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="kelpie-cli-"), "entropy")
    assert cli.main(["review_quality.review_entropy", sf0001, out]) == 0
    assert {r["instance"] for r in spark.read.parquet(out).collect()} == {
        "marketplace", "product_category", "star_rating", "insight",
    }
