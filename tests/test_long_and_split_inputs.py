"""Very long header values and quotes, tables stored as part files, and small answers by hand."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from mailscope.operators.ingest import quoted_block
from mailscope.plans import jobs
from tests.conftest import folder


def test_long_quote_is_read_whole(spark):
    # A reply made up for this test.
    block = "\nFrom: Ann" + "\n> line of the quote" * 100_000
    body = f"Thanks\n -----Original Message-----{block}\n\nafter the quote"
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(quoted_block(F.col("body"))).first()[0] == block


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The small archive with its tables as folders of part files."""
    there = tmp_path_factory.mktemp("parts")
    for name in ("mail_files", "mail_store"):
        table = spark.read.parquet(f"{folder('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{there}/{name}.parquet")
    shutil.copy(f"{folder('sf0.001')}/parser_rules.parquet", there)
    return os.fspath(there)


@pytest.mark.parametrize(
    "job", [jobs.streaming_daily_volume, jobs.streaming_hourly_messages, jobs.streaming_daily_received]
)
def test_streams_read_single_files_and_part_files(spark, split_tables, job):
    single = sorted(map(repr, job(spark, folder("sf0.001")).collect()))
    parts = sorted(map(repr, job(spark, split_tables).collect()))
    assert single and single == parts


def test_sample_sql_counts_deliveries_once(spark):
    where = folder("sf0.001")
    found = jobs.adhoc_sql_over_views(spark, where).collect()
    assert sum(r["deliveries"] for r in found) == jobs.explode_recipients(spark, where).count()
    assert sum(r["messages"] for r in found) == jobs.load_message_store(spark, where).count()


def test_fastest_responses_with_negative_times(spark):
    where = folder("sf0.01")
    times = [r[0] for r in jobs.reply_latencies(spark, where).select("response_time_in_millis").dropna().collect()]
    found = jobs.fastest_responses(spark, where, k=3, include_negative=True).collect()
    assert [r["response_time_in_millis"] for r in found] == sorted(times)[:3]
    assert found[0]["response_time_in_millis"] < 0
