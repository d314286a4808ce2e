"""The command-line runner: job discovery and a real run writing a result."""

from __future__ import annotations

import os
import subprocess
import sys

from salesmart.__main__ import job_names
from salesmart.plans import jobs


def test_every_job_is_listed():
    names = job_names()
    assert "top_products" in names and "star_build" in names and "sale_anomalies" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_run_writes_the_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "yearly")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "salesmart", "yearly_trends", sf0001, "--out", out,
         "--master", "local[2]"],
        cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    got = spark.read.parquet(out)
    want = jobs.yearly_trends(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
