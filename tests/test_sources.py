"""Raw file scans, store round trips and SQL over the views. Message files
written here are made up for the test."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailscope.operators import ingest as ig
from mailscope.operators import reports as rp
from mailscope.operators.deliveries import explode_recipients
from mailscope.plans.catalog import export_reports
from mailscope.sources.archive import read_table, scan_corpus
from mailscope.sources.store import dedupe_messages, load_message_store, read_messages, write_messages
from mailscope.sources.views import adhoc_sql, register_views

from .conftest import folder
from .test_ingest import REPLY, RULES


def test_scan_corpus_and_ingest(spark):
    root = tempfile.mkdtemp(prefix="corpus-")
    files = {
        "1/100.txt": REPLY,
        "1/101.txt": REPLY.replace("<r1@", "<r2@").replace("\r\n", "\n"),
        "2/7.txt": "no header at all\n",
        "2/7.cats": "1,1,1\n",
        "2/_kept.txt": REPLY.replace("<r1@", "<r3@"),
        "3/notes.txt.bak": REPLY,
    }
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)
    scanned = scan_corpus(spark, root)
    names = sorted(os.path.basename(r["path"]) for r in scanned.collect())
    assert names == ["100.txt", "101.txt", "7.txt", "_kept.txt"]
    ok = ig.ingest_mail_corpus(scanned, RULES)
    assert sorted(r["header"]["id"] for r in ok.collect()) == [
        "<r1@example.com>", "<r2@example.com>", "<r3@example.com>"
    ]
    assert ig.rejected_messages(scanned, RULES).count() == 1


def test_missing_folder_is_an_error(spark):
    with pytest.raises(Exception, match="(?i)not.*exist|FileNotFound|no such"):
        scan_corpus(spark, os.path.join(tempfile.mkdtemp(prefix="corpus-"), "gone")).collect()
    assert scan_corpus(spark, tempfile.mkdtemp(prefix="corpus-")).isEmpty()


def test_ingest_to_store_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ingested-"), "store")
    files = read_table(spark, folder("sf0.001"), "mail_files")
    rules = ig.load_parser_rules(read_table(spark, folder("sf0.001"), "parser_rules"))
    ig.ingest_to_store(files, rules, out)
    store = read_messages(spark, os.path.join(out, "status=accepted"))
    direct = ig.ingest_mail_corpus(files, rules)
    assert Counter(tuple(r) for r in rp.daily_volume(store).collect()) == Counter(
        tuple(r) for r in rp.daily_volume(direct).collect())
    rejected = spark.read.parquet(os.path.join(out, "status=rejected"))
    assert rejected.count() == ig.rejected_messages(files, rules).count()


def test_write_and_read_both_formats(spark):
    m = load_message_store(read_table(spark, folder("sf0.001"), "mail_store"))
    want = Counter(tuple(r) for r in rp.daily_received_per_person(explode_recipients(m)).collect())
    for fmt in ("json", "parquet"):
        out = os.path.join(tempfile.mkdtemp(prefix=f"store-{fmt}-"), "store")
        write_messages(m, out, fmt=fmt, partition_by_month=(fmt == "parquet"))
        back = read_messages(spark, out, fmt=fmt)
        assert back.count() == m.count()
        got = Counter(tuple(r) for r in rp.daily_received_per_person(explode_recipients(back)).collect())
        assert got == want


def test_dedupe_keeps_one_per_id(spark):
    m = load_message_store(read_table(spark, folder("sf0.01"), "mail_store"))
    d = dedupe_messages(m)
    n_ids = m.where(F.col("header.id").isNotNull()).select("header.id").distinct().count()
    n_null = m.where(F.col("header.id").isNull()).count()
    assert d.count() == n_ids + n_null
    earliest = {r[0]: r[1] for r in m.groupBy("header.id").agg(F.min("header.timestamp")).collect()}
    for r in d.where(F.col("header.id").isNotNull()).collect():
        assert r["header"]["timestamp"] == earliest[r["header"]["id"]]


def test_sql_over_views(spark):
    m = load_message_store(read_table(spark, folder("sf0.001"), "mail_store"))
    register_views(spark, m)
    got = adhoc_sql(
        spark,
        "SELECT e.header.from.domain AS d, count(*) AS n FROM emails e "
        "JOIN exploded x ON x.id = e.header.id AND x.sender = e.header.from.id "
        "WHERE x.receiver_type = 'bcc' GROUP BY 1",
    ).collect()
    assert sum(r["n"] for r in got) > 0
    assert adhoc_sql(spark, "SELECT count(*) FROM emails WHERE date IS NOT NULL").first()[0] > 0


def test_export_reports(spark):
    m = load_message_store(read_table(spark, folder("sf0.001"), "mail_store"))
    out = tempfile.mkdtemp(prefix="reports-")
    written = export_reports(m, out)
    assert [w[0] for w in written] == list(range(1, 21))
    assert all(os.path.isdir(w[2]) for w in written)
    assert spark.read.parquet(written[14][2]).first()["total_count"] > 0
