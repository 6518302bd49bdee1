"""Column expressions against plain-Python statements of the same rules, on
randomly assembled strings (all made up for the test, including broken
addresses and dates)."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F
from mailscope.functions.subjects import subject_words, thread_key
from mailscope.functions.timestamps import parse_date_header

ADDRESS = re.compile(r"[A-Za-z0-9._%+'-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
PIECES = ["ann", "Bo", "o'day", ".", "@", "example", ".com", ".museum", ",", " ", "\t", '"',
          "Doe, Jo", "<", ">", "x@y", "z.@host", "-", "_", "é", ";"]


def py_tokens(value):
    out, cur, quoted = [], [], False
    for ch in value:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def py_list(value):
    found = [ADDRESS.search(t) for t in py_tokens(value or "")]
    return [m.group(0) for m in found if m]


def py_dropped(value):
    return sum(1 for t in py_tokens(value or "") if t.strip(" \t\n\r\f\v") and not ADDRESS.search(t))


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def test_rfc_and_iso_dates(spark):
    rng = random.Random(9)
    cases = []
    for _ in range(300):
        y, mo, d = rng.randint(1979, 2002), rng.randint(1, 12), rng.randint(1, 31)
        h, mi, s = rng.randint(0, 23), rng.randint(0, 59), rng.randint(0, 59)
        off = rng.choice([-8, -7, -6, -5, 0, 1, 2])
        month = rng.choice([MONTHS[mo - 1], MONTHS[mo - 1].upper(), MONTHS[mo - 1].lower()])
        text = f"{rng.choice(['Tue, ', ''])}{d} {month} {y} {h:02d}:{mi:02d}:{s:02d} {off:+03d}00"
        text += rng.choice([" (PST)", "", " (GMT)"])
        try:
            local = dt.datetime(y, mo, d, h, mi, s)
            want = local - dt.timedelta(hours=off)
        except ValueError:
            want = None
        cases.append((text, want))
        iso = f"{y:04d}-{mo:02d}-{min(d, 28):02d}T{h:02d}:{mi:02d}:{s:02d}"
        cases.append((iso + "Z", dt.datetime(y, mo, min(d, 28), h, mi, s)))
        cases.append((iso + f"{off:+03d}:00[Etc/Zone]", dt.datetime(y, mo, min(d, 28), h, mi, s)
                      - dt.timedelta(hours=off)))
    cases += [("Thu, 19 Apr 2001", None), ("2011", None), ("", None), (None, None),
              ("Tue, 3 Jun 2008 11:05:30 GMT", dt.datetime(2008, 6, 3, 11, 5, 30))]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = [r[0] for r in df.select(parse_date_header(F.col("v"))).collect()]
    assert got == [c[1] for c in cases]


def test_subject_keys_and_words(spark):
    subjects = ["Re: RE:  Budget   plan", "FW: fwd: Re:x y", "re:", "Budget plan", "  Re: Ünïcode wörds 12",
                None, "Fwd:Re:  a_b-c"]
    df = spark.createDataFrame([(s,) for s in subjects], "s string")
    rows = df.select(thread_key(F.col("s")).alias("k"), subject_words(F.col("s")).alias("w")).collect()

    def py_key(s):
        if s is None:
            return None
        k = re.sub(r"^((re|fwd?):\s*)+", "", s.lower())
        k = re.sub(r"\s+", " ", k).strip(" ")
        return k or None

    for s, r in zip(subjects, rows):
        assert r["k"] == py_key(s), s
        body = re.sub(r"^((re|fwd?):\s*)+", "", (s or "").lower())
        assert sorted(r["w"]) == sorted(set(re.findall(r"[^\W_]+", body))), s
