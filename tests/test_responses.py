"""Response matching against a brute-force search, on cases built for the
test (all names made up)."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from mailscope.operators.responses import _in_reach, matched_responses_all, narrowed

from .builders import at, message, messages_df

PEOPLE = ["ann@example.com", "bo@example.com", "cy@example.org", "di@example.net"]
SUBJECTS = ["budget plan", "Re: budget plan", "RE: FW: budget plan 2", "plan", "Fwd: lunch",
            "lunch friday", "", "re: re: plan budget extra", "Budget"]


def words(text):
    t = re.sub(r"(?i)^((re|fwd?):\s*)+", "", (text or "").lower())
    return set(re.findall(r"[^\W_]+", t))


def brute(rows):
    best = {}
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], r)
    msgs = list(by_id.values())
    for o, r in itertools.permutations(msgs, 2):
        wo = words(o["subject"])
        if not wo or o["sender"] == r["sender"]:
            continue
        if r["sender"] not in o["rcpts"] or o["sender"] not in r["rcpts"]:
            continue
        if not r["ts"] > o["ts"] or not wo <= words(r["subject"]):
            continue
        key = (r["ts"], r["id"])
        if o["id"] not in best or key < best[o["id"]][0]:
            best[o["id"]] = (key, r["sender"])
    return {
        o: (k[1], s, int((k[0] - by_id[o]["ts"]).total_seconds() * 1000))
        for o, (k, s) in best.items()
    }


@pytest.mark.parametrize("bucket_micros", [60_000_000, 3_600_000_000, 86_400_000_000])
def test_matches_brute_force(spark, bucket_micros):
    rng = random.Random(11)
    rows, specs = [], []
    for i in range(400):
        sender = rng.choice(PEOPLE)
        rcpts = rng.sample([p for p in PEOPLE], rng.randint(1, 3))
        # Times cluster so that equal instants and responses days later both occur.
        ts = at(2001, 1, 1 + rng.randint(0, 6), rng.choice([9, 9, 10, 23]), rng.choice([0, 0, 30]))
        subject = rng.choice(SUBJECTS)
        mid = f"<{i % 390}@example.com>"
        rows.append(message(f"m/{i}", id=mid, ts=ts, sender=sender, to=rcpts[:1], cc=rcpts[1:],
                            subject=subject))
        specs.append({"id": mid, "sender": sender, "rcpts": set(rcpts) - {sender}, "ts": ts,
                      "subject": subject, "path": f"m/{i}"})
    # Copies of one id keep the earliest timestamp, then the smallest path.
    specs.sort(key=lambda r: (r["ts"], r["path"]))
    got = {
        r["original_id"]: (r["response_id"], r["responder"], r["response_time_in_millis"])
        for r in matched_responses_all(messages_df(spark, rows), bucket_micros).collect()
    }
    assert got == brute(specs)


def test_word_in_every_subject_of_a_busy_pair(spark):
    """The project name stands in all subjects; each response still finds its own original."""
    ana, bo = "ana@x.test", "bo@x.test"  # made up for the test
    rows = []
    for i in range(30):
        rows.append(message(f"o{i}", f"o{i}", at(2001, 1, 1, 1, i), ana, to=[bo], subject=f"falcon part{i}"))
        rows.append(message(f"r{i}", f"r{i}", at(2001, 1, 1, 2, i), bo, to=[ana], subject=f"falcon part{i} done"))
    got = matched_responses_all(messages_df(spark, rows)).collect()
    assert {(r.original_id, r.response_id, r.response_time_in_millis) for r in got} == {
        (f"o{i}", f"r{i}", 3_600_000) for i in range(30)
    }


def test_nothing_is_written_as_uncompressed_checkpoints(spark, tmp_path):
    # Made-up mail. Such checkpoints also run their last step twice.
    rows = [message("a", "<a>", at(2001, 1, 1), PEOPLE[0], [PEOPLE[1]], subject="plan"),
            message("b", "<b>", at(2001, 1, 2), PEOPLE[1], [PEOPLE[0]], subject="re: plan")]
    earlier = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        found = matched_responses_all(messages_df(spark, rows)).collect()
    finally:
        if earlier:
            spark.sparkContext.setCheckpointDir(earlier)
    assert [(r["original_id"], r["response_id"]) for r in found] == [("<a>", "<b>")]
    assert not list(tmp_path.rglob("rdd-*"))


def test_only_people_who_share_a_subject_word_both_ways_are_looked_at(spark):
    ana, bo, cy = "ana@x.test", "bo@x.test", "cy@x.test"  # made up for the test
    rows = [
        (0, "o", ana, at(2001, 1, 1), [bo, cy], ["budget", "plan"]),
        (1, "r", bo, at(2001, 1, 2), [cy, ana], ["budget", "new", "plan"]),
        (2, "other words", cy, at(2001, 1, 3), [ana], ["lunch"]),
        (3, "one way", ana, at(2001, 1, 3), [cy], ["report"]),
        (4, "no words", cy, at(2001, 1, 4), [ana], []),
    ]
    flat = spark.createDataFrame(
        rows, "n long, id string, sender string, ts timestamp, rcpts array<string>, words array<string>"
    )
    found = {r["id"]: (r["asked"], r["answered"]) for r in _in_reach(flat).collect()}
    assert found == {"o": ([bo], [bo]), "r": ([ana], [ana])}


def test_copies_are_compared_without_domains_and_repeated_recipients(spark):
    ana, bo = "ana@x.test", "bo@x.test"  # made up for the test
    row = message("a", "<a>", at(2001, 1, 1), ana, to=[bo, ana], cc=[bo], subject="plan")
    rows = narrowed(messages_df(spark, [row, message("b", "<b>", None, None, to=[], subject=None)]))
    assert "domain" not in rows.schema.simpleString()
    assert [(r["path"], r["sender"], r["rcpts"], r["subject"]) for r in rows.orderBy("path").collect()] == [
        ("a", ana, [bo, ana], "plan"), ("b", None, [], None)
    ]
