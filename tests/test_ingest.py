"""Ingestion of raw message text, on small files written for the test.

All names, addresses and message text below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from mailscope.operators import ingest as ig

RULES = ig.ParserRules(
    keywords=("Message-ID", "Date", "From", "To", "Subject", "Cc", "Bcc", "Content-Type",
              "X-FileName"),
    skips=("Mime-Version", "Content-Transfer-Encoding", "X-From", "X-To", "X-cc", "X-bcc",
           "X-Origin", "X-Folder"),
)

T0 = dt.datetime(2001, 6, 1, 15, 0, 0)

# A reply with a quoted original; folded To line; CRLF line ends.
REPLY = (
    "Message-ID: <r1@example.com>\r\n"
    "Date: Fri, 1 Jun 2001 07:01:00 -0700 (PDT)\r\n"
    "From: ann@example.com\r\n"
    "To: bo@example.com,\r\n"
    "\tcy@example.org\r\n"
    "Subject: RE: Budget plan\r\n"
    "Cc: di@example.net\r\n"
    "Mime-Version: 1.0\r\n"
    "Content-Type: text/plain; charset=us-ascii\r\n"
    "Bcc: di@example.net\r\n"
    "X-To: Bo, Cy\r\n"
    "X-FileName: ann.nsf\r\n"
    "\r\n"
    "Agreed.\r\n"
    "\r\n"
    " -----Original Message-----\r\n"
    "From: \tBo\r\n"
    "Sent:\tFriday, June 01, 2001 1:56 PM\r\n"
    "To:\tAnn\r\n"
    "Subject:\tBudget plan\r\n"
)

ODD = {
    "a/empty.txt": "",
    "a/prose.txt": "\n\nJust some words: without a header.\nMore words.\n",
    "a/nobody.txt": "Message-ID: <n1@example.com>\nDate: 2011-12-03T10:15:30Z\nFrom: x@example.com\n",
    "a/lower.txt": (
        "message-id: <l1@example.com>\ndate: 2011-12-03T10:15:30+01:00[Europe/Paris]\n"
        "from: \"Doe, Jo\" <jo@example.com>\nto: \"Doe, Jo\" <jo@example.com>, ann.@host, "
        "pat.o'day@example.museum, undisclosed-recipients:;\nsubject: Fwd: x\n"
        "Subject: second subject\ncontent-type: text/plain; charset=\"UTF-8\"; format=flowed\n"
        "X-Unknown: whatever\n\nDate: not a header line in the body\n\nreal text\n"
    ),
    "a/rfw.txt": (
        "Message-ID: <f1@example.com>\nDate: Tue, 3 Jun 2008 11:05:30 GMT\nFrom: a@b.example.com\n"
        "Subject: Re: FW: x\nContent-Type: text/plain\n\n  \nbody\n"
    ),
    "a/short.txt": (
        "Message-ID: <s1@example.com>\nDate: Thu, 19 Apr 2001\nFrom: a@b.example.com\n"
        "Subject: Re:\n\n -----Original Message-----\nSent: Mon 3/5/2001 9:07 PM\n\n"
    ),
    "a/local.txt": "Message-ID: <t1@example.com>\nDate: 2011-12-03T10:15:30\nFrom: q@example.com\n\nx",
    "a/skip.txt.bak": "Message-ID: <bak@example.com>\n",
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [("a/reply.txt", REPLY, T0)]
    rows += [(p, raw, T0) for p, raw in ODD.items()]
    # A rewritten version and an exact repeat of the reply.
    rows.append(("a/reply.txt", "X-Added: 1\r\n" + REPLY, T0 - dt.timedelta(days=1)))
    rows.append(("a/reply.txt", REPLY, T0))
    return spark.createDataFrame(rows, "path string, raw string, modified_at timestamp")


def by_path(df):
    return {r["path"]: r for r in df.collect()}


def test_current_files(files):
    cur = by_path(ig.current_mail_files(files))
    assert sorted(cur) == sorted(["a/reply.txt", *[p for p in ODD if p.endswith("txt")]])
    assert cur["a/reply.txt"]["raw"] == REPLY


def test_split(files):
    s = by_path(ig.split_headers_body(ig.current_mail_files(files), RULES.skips))
    names = [h["name"] for h in s["a/reply.txt"]["headers"]]
    assert names == ["message-id", "date", "from", "to", "subject", "cc", "content-type", "bcc",
                     "x-filename"]
    to = [h["value"] for h in s["a/reply.txt"]["headers"] if h["name"] == "to"][0]
    assert to == "bo@example.com,\tcy@example.org"
    assert s["a/empty.txt"]["headers"] == [] and s["a/empty.txt"]["body_raw"] is None
    assert s["a/nobody.txt"]["body_raw"] is None
    assert s["a/prose.txt"]["headers"] == []
    subj = [h["value"] for h in s["a/lower.txt"]["headers"] if h["name"] == "subject"]
    assert subj == ["Fwd: x"]


def test_metadata(files):
    split = ig.split_headers_body(ig.current_mail_files(files))
    m = by_path(ig.extract_message_metadata(split))
    r = m["a/reply.txt"]
    assert (r["id"], r["content_type"], r["charset"], r["attachment"]) == (
        "<r1@example.com>", "text/plain", "us-ascii", "ann.nsf")
    assert m["a/lower.txt"]["charset"] == "UTF-8"
    assert m["a/rfw.txt"]["charset"] is None and m["a/rfw.txt"]["content_type"] == "text/plain"
    assert m["a/empty.txt"]["id"] is None


def test_times(files):
    split = ig.split_headers_body(ig.current_mail_files(files))
    t = by_path(ig.normalize_message_times(split))
    assert t["a/reply.txt"]["timestamp"] == dt.datetime(2001, 6, 1, 14, 1)
    assert t["a/lower.txt"]["timestamp"] == dt.datetime(2011, 12, 3, 9, 15, 30)
    assert t["a/nobody.txt"]["timestamp"] == dt.datetime(2011, 12, 3, 10, 15, 30)
    assert t["a/rfw.txt"]["timestamp"] == dt.datetime(2008, 6, 3, 11, 5, 30)
    assert t["a/short.txt"]["timestamp"] is None
    assert t["a/local.txt"]["timestamp"] == dt.datetime(2011, 12, 3, 10, 15, 30)
    ny = by_path(ig.normalize_message_times(split, zone="America/New_York"))
    assert ny["a/local.txt"]["timestamp"] == dt.datetime(2011, 12, 3, 15, 15, 30)


def test_participants(files):
    split = ig.split_headers_body(ig.current_mail_files(files))
    p = by_path(ig.extract_participants(split))
    r = p["a/reply.txt"]
    assert r["from"]["id"] == "ann@example.com"
    assert [a["id"] for a in r["to"]] == ["bo@example.com", "cy@example.org"]
    assert [a["domain"] for a in r["cc"]] == ["example.net"]
    odd = p["a/lower.txt"]
    assert odd["from"]["id"] == "jo@example.com"
    assert [a["id"] for a in odd["to"]] == ["jo@example.com", "pat.o'day@example.museum"]
    assert odd["dropped"] == 2
    assert p["a/empty.txt"]["to"] == [] and p["a/empty.txt"]["from"] is None


def test_subjects(files):
    split = ig.split_headers_body(ig.current_mail_files(files))
    s = by_path(ig.classify_subjects(split))
    assert tuple(s["a/reply.txt"]["subject"]) == ("Budget plan", False, True)
    assert tuple(s["a/lower.txt"]["subject"]) == ("Fwd: x", False, False)
    assert tuple(s["a/rfw.txt"]["subject"]) == ("FW: x", False, True)
    assert tuple(s["a/short.txt"]["subject"]) == ("", False, True)
    assert s["a/empty.txt"]["subject"] is None


def test_body_text(files):
    split = ig.split_headers_body(ig.current_mail_files(files), RULES.skips)
    b = by_path(ig.extract_body_text(split, RULES))
    assert b["a/lower.txt"]["text"] == "real text"
    assert b["a/rfw.txt"]["text"] == "body"
    assert b["a/reply.txt"]["text"].startswith("Agreed.\n\n -----Original Message-----\n")
    assert b["a/nobody.txt"]["text"] is None


def test_quoted(files):
    split = ig.split_headers_body(ig.current_mail_files(files))
    q = by_path(ig.extract_quoted_originals(split))
    assert sorted(q) == ["a/reply.txt", "a/short.txt"]
    r = q["a/reply.txt"]
    assert r["sent_at"] == dt.datetime(2001, 6, 1, 13, 56)
    assert (r["quoted_from"], r["quoted_to"], r["quoted_subject"]) == ("Bo", "Ann", "Budget plan")
    assert q["a/short.txt"]["sent_at"] == dt.datetime(2001, 3, 5, 21, 7)


def test_accepted_and_rejected_cover_all(files):
    acc = by_path(ig.ingest_mail_corpus(files, RULES))
    rej = by_path(ig.rejected_messages(files, RULES))
    assert not set(acc) & set(rej)
    assert set(acc) | set(rej) == {p for p in ["a/reply.txt", *ODD] if p.endswith("txt")}
    assert set(rej) == {"a/empty.txt", "a/prose.txt", "a/short.txt"}
    assert "missing_timestamp" in rej["a/short.txt"]["issues"]
    assert set(rej["a/empty.txt"]["issues"]) >= {"missing_id", "missing_timestamp", "missing_sender"}
    reply = acc["a/reply.txt"]
    latency = reply["header"]["timestamp"] - reply["body"]["sent_at"]
    assert latency == dt.timedelta(minutes=5)


def test_options(files):
    opts = ig.IngestOptions(attachment_header="Cc", lowercase_addresses=True, line_sep="")
    acc = by_path(ig.ingest_mail_corpus(files, RULES, options=opts))
    reply = acc["a/reply.txt"]
    assert reply["header"]["attachment"] == "di@example.net"
    assert reply["body"]["text"].startswith("Agreed. -----Original Message-----")
    lower = by_path(ig.ingest_mail_corpus(files, RULES, options=ig.IngestOptions(lowercase_addresses=True)))
    assert lower["a/lower.txt"]["header"]["to"][1]["id"] == "pat.o'day@example.museum"


def test_only_line_feeds_end_quoted_fields(spark):
    quote = "\u2028From: wrong\rFrom: wrong\x85From: wrong"
    raw = f"Subject: x\n\n-----Original Message-----\nTo: bo{quote}\nFrom: right{quote}\n\nFrom: late\n"
    files = spark.createDataFrame([("q.txt", raw, T0)], "path string, raw string, modified_at timestamp")
    found = ig.extract_quoted_originals(ig.split_headers_body(files)).first()
    assert (found["quoted_from"], found["quoted_to"]) == (f"right{quote}", f"bo{quote}")


def test_fields_that_are_not_listed_count_as_absent(spark, files):
    listed = ig.ParserRules(RULES.keywords, RULES.skips, ("id", "date", "From", "to", "subject"))
    kept = by_path(ig.ingest_mail_corpus(files, listed))["a/reply.txt"]["header"]
    full = by_path(ig.ingest_mail_corpus(files, RULES))["a/reply.txt"]["header"]
    assert (kept["cc"], kept["bcc"], kept["content_type"], kept["charset"], kept["attachment"]) == ([], [], None, None, None)
    assert kept["to"] == full["to"] and kept["subject"] == full["subject"] and full["cc"]
    assert ig.ingest_mail_corpus(files, ig.ParserRules(fields=("id", "date"))).isEmpty()


def test_versions_of_short_results_are_chosen_without_shuffling_texts(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [  # made-up versions: two differ at the latest time, one is repeated
        ("a.txt", "Subject: old\n\nzz", T0),
        ("a.txt", "Subject: re: b\n\n1", later),
        ("a.txt", "Subject: re: c\n\n0", later),
        ("a.txt", "Subject: re: c\n\n0", later),
        ("b.txt", "Subject: first\n\nz", T0),
        ("b.txt", "Subject: a\n\n", later),
        ("b.txt.bak", "Subject: other\n\n", later),
    ]
    files = spark.createDataFrame(rows, "path string, raw string, modified_at timestamp")
    for table in (files, files.where("path != 'a.txt'"), files.limit(0)):
        split = ig.split_headers_body(ig.current_mail_files(table))
        got = ig.of_current_files(table, ig.classify_subjects)
        assert by_path(got.drop("modified_at")) == by_path(ig.classify_subjects(split))
    parsed = ig.of_all_versions(files, ig.normalize_message_times)
    assert "Exchange" not in parsed._jdf.queryExecution().executedPlan().toString()
    untied = ig.of_current_files(files.where("path != 'a.txt'"), ig.normalize_message_times)
    assert "raw" not in untied._jdf.queryExecution().toString()
