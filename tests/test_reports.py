"""The numbered reports on small tables built for the test: a volume table of
twenty messages (made-up names) with known totals, and edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from mailscope.operators import people as pe
from mailscope.operators import reports as rp
from mailscope.operators.deliveries import classify_messages, explode_recipients
from mailscope.plans.catalog import find_report, run_report

from .builders import at, message, messages_df

S = "sam@example.com"
P = [f"p{i}@example.com" for i in range(1, 7)]
A, B, C = "al@example.org", "bea@example.org", "cyd@example.org"


@pytest.fixture(scope="module")
def volume(spark):
    """20 messages: 4 + 7 from S to six people under one shared id on two
    days, 7 from A to B and 2 from C to A on a third day; all with an
    attachment; 16 replies on three subjects (7, 6 and 3)."""
    rows = []
    subjects = ["alpha"] * 7 + ["beta"] * 6 + ["gamma"] * 3 + [None] * 4
    i = 0
    for n, day, sender, to, shared in (
        (4, at(1999, 10, 18), S, P, True),
        (7, at(1999, 11, 18), S, P, True),
        (7, at(2001, 3, 20), A, [B], False),
        (2, at(2001, 3, 20), C, [A], False),
    ):
        for _ in range(n):
            subj = subjects[i]
            rows.append(
                message(
                    f"v/{i}",
                    id="<shared@example.com>" if shared else f"<m{i}@example.com>",
                    ts=day,
                    sender=sender,
                    to=to,
                    subject=subj or "plain",
                    reply=subj is not None,
                    attachment="box.pst",
                )
            )
            i += 1
    return messages_df(spark, rows)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_volume_table(volume):
    d = explode_recipients(volume)
    assert d.count() == 75
    assert rp.daily_received_per_person(d).count() == 8
    assert rows(rp.daily_volume(volume).orderBy("date")) == [
        (dt.date(1999, 10, 18), 24), (dt.date(1999, 11, 18), 42), (dt.date(2001, 3, 20), 9)]
    assert Counter(rows(rp.daily_direct_sent(volume).select("sender", "n"))) == Counter(
        [(A, 7), (C, 2)])
    assert sorted(r[2] for r in rows(rp.daily_indirect_sent(volume))) == [24, 42]
    hourly = Counter()
    for s, _, n in rows(rp.hourly_direct_sent(volume)):
        hourly[s] += n
    assert hourly == Counter({A: 7, C: 2})
    assert sum(r[2] for r in rows(rp.hourly_indirect_sent(volume))) == 66
    assert Counter(rows(rp.daily_direct_received(d).select("receiver", "n"))) == Counter(
        [(A, 2), (B, 7)])
    assert len(rows(rp.daily_indirect_received(d))) == 12
    per_p = Counter()
    for r, _, n in rows(rp.hourly_indirect_received(d)):
        per_p[r] += n
    assert per_p == Counter({p: 11 for p in P})
    assert rows(rp.attachment_counts(volume)) == [(20, 20)]
    assert [r[1] for r in rows(rp.top_threads(volume))] == [7, 6, 3]
    assert rp.top_connections(d).count() == 8


def test_hours_are_true_hours(spark):
    m = messages_df(spark, [
        message("h/1", id="<1@x.example>", ts=at(2001, 1, 1, 23, 30), sender=A, to=[B]),
        message("h/2", id="<2@x.example>", ts=at(2001, 1, 2, 4, 30), sender=A, to=[B, C]),
    ])
    assert sorted(rows(rp.hourly_volume(m))) == [(4, 2), (23, 1)]
    # In New York the first message is on 1 January at 18:30, the second at 23:30.
    assert sorted(rows(rp.hourly_volume(m, zone="America/New_York"))) == [(18, 1), (23, 2)]
    assert sorted(rows(rp.daily_volume(m, zone="America/New_York"))) == [(dt.date(2001, 1, 1), 3)]
    assert sorted(rows(rp.daily_volume(m))) == [(dt.date(2001, 1, 1), 1), (dt.date(2001, 1, 2), 2)]


def test_direct_definitions_and_edges(spark):
    m = messages_df(spark, [
        message("e/1", id="<1@x.example>", ts=at(2001, 1, 1), sender=A, to=[B, B]),
        message("e/2", id="<2@x.example>", ts=at(2001, 1, 1), sender=A, to=[B]),
        message("e/3", id="<3@x.example>", ts=at(2001, 1, 1), sender=A, to=None, cc=None, bcc=None),
        message("e/4", id="<4@x.example>", ts=None, sender=None, to=[], cc=[C], bcc=[C]),
        message("e/5", id="<5@x.example>", ts=at(2001, 1, 1), sender=A, to=[A]),
    ])
    c = {r["path"]: (r["is_direct"], r["recipient_slots"]) for r in classify_messages(m).collect()}
    assert c == {"e/1": (False, 2), "e/2": (True, 1), "e/3": (False, 0), "e/4": (False, 2),
                 "e/5": (True, 1)}
    d = explode_recipients(m)
    direct = {(r["id"], r["receiver"]): r["is_direct"] for r in d.collect()}
    assert direct[("<1@x.example>", B)] is True
    assert d.where("id = '<4@x.example>'").count() == 2
    assert rows(rp.top_direct_receivers(m)) == [(A, 1), (B, 1)]
    broadcast = dict(rows(rp.top_broadcast_senders(m)))
    assert broadcast == {A: 2, None: 2}
    assert rows(rp.bcc_counts(d)) == [(1, d.count())]
    assert rows(rp.domain_counts(d))[0][0] >= 1


def test_fastest_responses_and_negatives(spark):
    m = messages_df(spark, [
        message("r/1", id="<1@x.example>", ts=at(2001, 1, 1, 12, 1), sender=A, to=[B],
                subject="x", reply=True, sent_at=at(2001, 1, 1, 12, 0)),
        message("r/2", id="<2@x.example>", ts=at(2001, 1, 1, 12, 2), sender=A, to=[B],
                subject="y", reply=True, sent_at=at(2001, 1, 1, 12, 0)),
        message("r/3", id="<3@x.example>", ts=at(2001, 1, 1, 11, 0), sender=A, to=[B],
                subject="z", reply=True, sent_at=at(2001, 1, 1, 12, 0)),
        message("r/4", id="<4@x.example>", ts=None, sender=A, to=[B],
                subject="w", reply=True, sent_at=at(2001, 1, 1, 12, 0)),
        message("r/5", id="<5@x.example>", ts=at(2001, 1, 1, 12, 1), sender=A, to=[B],
                subject="v", reply=False, sent_at=at(2001, 1, 1, 12, 0)),
    ])
    assert [r[2] for r in rows(rp.fastest_responses(m))] == [60000, 120000]
    assert [r[2] for r in rows(rp.fastest_responses(m, include_negative=True))] == [
        -3600000, 60000, 120000]


def test_leaders_with_ties(spark):
    m = messages_df(spark, [
        message("l/1", id="<1@x.example>", ts=at(2001, 1, 1), sender=A, to=[B]),
        message("l/2", id="<2@x.example>", ts=at(2001, 1, 1), sender=A, cc=[C]),
        message("l/3", id="<3@x.example>", ts=at(2001, 1, 1), sender=B, to=[A, C]),
        message("l/4", id="<4@x.example>", ts=at(2001, 1, 1), sender=C, to=[A, A], bcc=[B]),
    ])
    got = sorted(rows(pe.direct_and_broadcast_leaders(m)))
    assert got == [("broadcast_sender", B, 1), ("broadcast_sender", C, 1),
                   ("direct_receiver", B, 1), ("direct_receiver", C, 1)]


def test_report_catalog(volume):
    assert find_report("17").name == "top_charsets"
    assert find_report("bcc_counts").code == 15
    with pytest.raises(KeyError):
        find_report(21)
    assert rows(run_report(18, volume)) == [(20, 20)]
