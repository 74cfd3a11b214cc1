"""The command line runs a job over a table folder and writes its result."""

import os
import tempfile

from cardlake.__main__ import job_names, main
from conftest import data_dir


def test_every_job_is_offered():
    names = job_names()
    assert "authorize_transactions" in names and "nightly_card_batch" in names and len(names) >= 60


def test_cli_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "spend")
    assert main(["daily_spend", data_dir("sf0.001"), "--write", out]) == 0
    assert spark.read.parquet(out).count() > 0
