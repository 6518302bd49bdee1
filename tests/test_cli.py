"""The command line writes reports, jobs and SQL results."""

from __future__ import annotations

import os
import tempfile

from mailscope.__main__ import main

from .conftest import folder


def test_report_job_and_sql(spark):
    out = tempfile.mkdtemp(prefix="cli-")
    data = folder("sf0.001")
    assert main(["report", "15", data, "--out", os.path.join(out, "r")]) == 0
    assert spark.read.parquet(os.path.join(out, "r")).first()["total_count"] > 0
    assert main(["job", "thread_exchanges", data, "--out", os.path.join(out, "j")]) == 0
    assert spark.read.parquet(os.path.join(out, "j")).count() == 10
    sql = "SELECT count(*) AS n FROM exploded WHERE receiver_type = 'bcc'"
    assert main(["sql", sql, data, "--out", os.path.join(out, "s")]) == 0
    assert spark.read.parquet(os.path.join(out, "s")).first()["n"] > 0
