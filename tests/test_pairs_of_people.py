"""Quoted originals, exchanges and influence against plain-Python versions.

All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np

from mailscope.operators.exchanges import pair_exchanges
from mailscope.operators.influence import contact_influence
from mailscope.operators.quotes import link_quoted_originals
from mailscope.plans import jobs

from .builders import addr, message, messages_df
from .conftest import folder

PARSED = """path string, timestamp timestamp, `from` struct<id:string,domain:string>,
to array<struct<id:string,domain:string>>, cc array<struct<id:string,domain:string>>,
bcc array<struct<id:string,domain:string>>, subject string, sent_at timestamp, quoted_subject string"""


def key(subject):
    return re.sub(r"\s+", " ", re.sub(r"^(?:(?:re|fwd?):\s*)+", "", (subject or "").lower())).strip()


def originals(rows):
    """Each reply against every message."""
    people = lambda m: {a[0].lower() for part in m[3:6] for a in part or [] if a[0]}
    for r in rows:
        fits = []
        for o in rows:
            if r[7] and r[1] and o[1] and r[2] and o[2] and o[1] < r[1] and key(r[8]) and key(o[6]) == key(r[8]):
                offset = (r[7] - o[1].replace(second=0, microsecond=0)).total_seconds() / 60
                if offset % 15 == 0 and -720 <= offset <= 840:
                    if o[2][0].lower() in people(r) and r[2][0].lower() in people(o):
                        fits.append((-o[1].timestamp(), o[0], int(offset), round((r[1] - o[1]) / dt.timedelta(milliseconds=1))))
        if fits:
            yield r[0], *min(fits)[1:]


def test_quoted_originals_of_busy_and_quiet_pairs(spark):
    draw = random.Random(5)
    start = dt.datetime(2001, 3, 1)
    rows, names = [], ["a@x.org", "A@x.org", "b@x.org", "c@x.org"]
    for i in range(1500):
        sender, other = ("a@x.org", "B@x.org") if i % 3 else draw.sample(names, 2)
        at = start + dt.timedelta(seconds=draw.choice([60, 1]) * draw.randrange(9000))
        quotes = draw.random() < 0.5
        sent = (at - dt.timedelta(minutes=draw.randrange(-700, 2000))).replace(second=0)
        subject = draw.choice(["Plan", "re: plan", "RE: FW:  Plan ", "Other", "", None])
        if i % 2:
            sender, other = other, sender
        lists = [[addr(other)], [addr(x) for x in draw.sample(names, 2)], None]
        draw.shuffle(lists)
        rows.append((f"p{i}", at if i % 50 else None, addr(sender) if i % 49 else None, *lists, subject,
                     sent if quotes else None, draw.choice(["Plan", "Re: plan", "other", "", None]) if quotes else None))
    found = link_quoted_originals(spark.createDataFrame(rows, PARSED)).collect()
    expected = Counter(originals(rows))
    assert len(expected) > 100 and Counter(map(tuple, found)) == expected


def test_quoted_originals_of_an_archive(spark):
    for name in ("sf0.01", "odd"):
        found = jobs.link_quoted_originals(spark, folder(name)).collect()
        assert found and len({r["path"] for r in found}) == len(found)
        assert all(r["response_time_in_millis"] > 0 and r["offset_minutes"] % 15 == 0 for r in found)


def test_exchanges_end_after_a_pause(spark):
    def at(hours):
        return dt.datetime(2001, 3, 1) + dt.timedelta(hours=hours)

    rows = [
        message("1", "<1>", at(0), "b", ["a", "a", "c"]),
        message("2", "<2>", at(24), "a", ["b"]),  # exactly the gap
        message("3", "<3>", at(25), "a", [], ["b"]),
        message("3-copy", "<3>", at(90), "a", ["b"]),
        message("4", "<4>", at(30), "b", [], [], ["a"]),
        message("5", "<5>", at(54.1), "b", ["a"]),  # a new exchange, never answered
        message("6", "<6>", at(100), "c", ["c", "b"]),
        message("7", "<7>", at(100), "b", ["c"]),
        message("8", None, at(100), "b", ["c"]),
        message("9", "<9>", None, "b", ["c"]),
        message("10", "<10>", at(100), None, ["c"]),
    ]
    found = {tuple(r) for r in pair_exchanges(messages_df(spark, rows)).collect()}
    assert found == {("a", "b", at(0), at(30), 4, 2), ("b", "c", at(100), at(100), 2, 1)}


def dense_scores(rows, damping):
    people = sorted({x for _, s, r in rows for x in (s, r)})
    place = {p: i for i, p in enumerate(people)}
    ids = defaultdict(set)
    for i, s, r in rows:
        if s != r:
            ids[s, r].add(i)
    n = len(people)
    walk = np.zeros((n, n))
    for (s, r), messages in ids.items():
        walk[place[r], place[s]] = len(messages)
    sums = walk.sum(axis=0)
    walk = np.where(sums > 0, walk / np.where(sums > 0, sums, 1), 1 / n)
    return dict(zip(people, np.linalg.solve(np.eye(n) - damping * walk, np.full(n, (1 - damping) / n))))


def test_influence_equals_a_dense_solution(spark):
    draw = random.Random(3)
    crowd = [(str(draw.randrange(900)), f"p{int(draw.random() ** 3 * 60)}", f"p{draw.randrange(80)}") for _ in range(1500)]
    crowd += [(None, "hub", f"p{i}") for i in range(80)] + [("x", "loner", "loner"), ("x", None, "gone"), ("x", "gone", None)]
    pendulum = [("1", "hub", f"leaf{i}") for i in range(9)] + [("2", f"leaf{i}", "hub") for i in range(9)]
    for rows, damping in ((crowd, 0.85), (pendulum, 0.85), (crowd[:50], 0.5), ([("1", "a", "a")], 0.85)):
        table = spark.createDataFrame(rows, "id string, sender string, receiver string")
        found = {r["address"]: r["score"] for r in contact_influence(table, damping).collect()}
        exact = dense_scores([r for r in rows if None not in r[1:]], damping)
        assert found.keys() == exact.keys() and abs(sum(found.values()) - 1) < 1e-9
        assert max(abs(found[p] / exact[p] - 1) for p in exact) < 0.001
    assert contact_influence(table.limit(0)).isEmpty()
