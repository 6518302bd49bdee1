"""Building small message tables for tests. Every name and address used with
these helpers is made up for the tests."""

from __future__ import annotations

import datetime as dt

from mailscope.schema import MESSAGE


def addr(a: str | None):
    if a is None:
        return None
    return (a, a.split("@", 1)[1] if "@" in a else None)


def message(
    path,
    id=None,
    ts=None,
    sender=None,
    to=(),
    cc=(),
    bcc=(),
    subject=None,
    reply=False,
    forward=False,
    attachment=None,
    charset="us-ascii",
    sent_at=None,
    text="",
):
    header = (
        id,
        ts,
        addr(sender),
        None if to is None else [addr(a) for a in to],
        None if cc is None else [addr(a) for a in cc],
        None if bcc is None else [addr(a) for a in bcc],
        None if subject is None and not reply and not forward else (subject, forward, reply),
        "text/plain",
        charset,
        attachment,
    )
    return (path, header, (text, sent_at))


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE)


def at(y, mo, d, h=12, mi=0, s=0):
    return dt.datetime(y, mo, d, h, mi, s)
