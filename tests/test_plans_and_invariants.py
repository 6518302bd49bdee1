"""Physical plans stay in the JVM and prune columns; report totals agree."""

from __future__ import annotations

from collections import Counter

import pytest

from mailscope.operators import reports as rp
from mailscope.operators.deliveries import classify_messages, explode_recipients
from mailscope.plans import jobs
from mailscope.sources.archive import read_table
from mailscope.sources.store import load_message_store

from .conftest import folder

BATCH_JOBS = [
    "explode_recipients", "classify_messages", "reply_latencies", "daily_received_per_person",
    "top_direct_receivers", "top_broadcast_senders", "fastest_responses", "daily_volume",
    "hourly_volume", "daily_direct_sent", "hourly_indirect_received", "bcc_counts",
    "domain_counts", "top_charsets", "attachment_counts", "top_threads", "top_connections",
    "traffic_shares", "cross_domain_flows", "bcc_share_by_sender", "cross_domain_share_by_domain",
    "attachment_share_by_month", "weekday_hour_volume", "direct_and_broadcast_leaders",
    "reciprocal_connections", "person_activity", "thread_exchanges", "thread_summary",
    "duplicate_message_ids", "store_validation", "approx_distinct_correspondents",
    "approx_daily_distinct_receivers", "approx_response_time_quantiles",
    "approx_heavy_connections", "current_mail_files", "split_headers_body",
    "extract_message_metadata", "normalize_message_times", "extract_participants",
    "classify_subjects", "extract_body_text", "extract_quoted_originals", "ingest_mail_corpus",
    "rejected_messages", "late_arrivals", "matched_responses_all",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
STORE_REPORTS = [n for n in BATCH_JOBS[:34] if n not in ("store_validation",)]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_pairing(spark, name):
    plan = physical(getattr(jobs, name)(spark, folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIRING_NODES), plan


@pytest.mark.parametrize("name", STORE_REPORTS)
def test_reports_never_read_bodies(spark, name):
    plan = physical(getattr(jobs, name)(spark, folder("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans
    for line in scans:
        assert "body:struct<text" not in line, line


def test_invariants(spark):
    m = load_message_store(read_table(spark, folder("sf0.01"), "mail_store"))
    d = explode_recipients(m)
    slots = classify_messages(m).agg({"recipient_slots": "sum"}).first()[0]
    deliveries = d.count()
    receipts = rp.daily_received_per_person(d).agg({"n": "sum"}).first()[0]
    assert slots >= deliveries >= receipts
    daily = rp.daily_volume(m).agg({"receive_count": "sum"}).first()[0]
    hourly = rp.hourly_volume(m).agg({"receive_count": "sum"}).first()[0]
    assert daily == hourly == slots
    total = rp.bcc_counts(d).first()["total_count"]
    for source, direct, indirect in (
        (m, rp.daily_direct_sent, rp.daily_indirect_sent),
        (m, rp.hourly_direct_sent, rp.hourly_indirect_sent),
        (d, rp.daily_direct_received, rp.daily_indirect_received),
        (d, rp.hourly_direct_received, rp.hourly_indirect_received),
    ):
        n = (direct(source).agg({"n": "sum"}).first()[0]
             + indirect(source).agg({"n": "sum"}).first()[0])
        assert n == total
    # Counting on messages gives what counting delivery rows gives.
    for report, role, direct, grain in ((rp.daily_direct_sent, "sender", True, "date"),
                                        (rp.hourly_indirect_sent, "sender", False, "hour")):
        on_messages = Counter(tuple(r) for r in report(m).collect())
        on_rows = Counter(tuple(r) for r in rp.traffic_by(d, role, direct, grain).collect())
        assert on_messages == on_rows
