"""Parsing instants from mail text, and viewing instants in a time zone.

Parsers first check the exact shape with a regular expression and only then
convert, so that loose inputs (a bare year, a date without a time) are never
accepted by accident. Offsets in the text are honoured; text without an offset
is read in an explicit zone, never in the session's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, in calendar order; matched on their first three letters.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_ISO_CORE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
ISO_WITH_OFFSET = rf"^{_ISO_CORE}(?:Z|[+-]\d{{2}}:?\d{{2}})(?:\[[^\]]*\])?$"
ISO_LOCAL = rf"^{_ISO_CORE}$"

# 'Tue, 5 Jan 1999 08:16:49 -0800 (PST)', '3 Jun 2008 11:05:30 GMT', ...
RFC_DATE = (
    r"^(?:[A-Za-z]+,?[ \t]+)?(\d{1,2})[ \t]+([A-Za-z]{3})[ \t]+(\d{4})[ \t]+"
    r"(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?[ \t]+([+-]\d{4}|GMT)(?:[ \t]*\([A-Za-z]*\))?$"
)

# 'Monday, March 05, 2001 9:07 AM'
QUOTED_LONG = (
    r"^[A-Za-z]+,[ \t]*([A-Za-z]+)[ \t]+(\d{1,2}),[ \t]*(\d{4})[ \t]+"
    r"(\d{1,2}):(\d{2})[ \t]*([AaPp][Mm])$"
)
# 'Mon 3/5/2001 9:07 AM'
QUOTED_SHORT = (
    r"^[A-Za-z]{3}[ \t]+(\d{1,2})/(\d{1,2})/(\d{4})[ \t]+"
    r"(\d{1,2}):(\d{2})[ \t]*([AaPp][Mm])$"
)

FULL_MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _month_number(name: Column, names: list[str]) -> Column:
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.lower(name))
    return F.when(pos > 0, pos.cast("int"))


def _make_ts(y, mo, d, h, mi, s, zone: Column) -> Column:
    return F.try_make_timestamp(
        years=y, months=mo, days=d, hours=h, mins=mi, secs=s, timezone=zone
    )


def parse_iso_instant(text: Column, zone: str = "UTC") -> Column:
    """ISO 8601 date-time to an instant.

    Accepts an offset of ``Z``, ``+hh:mm`` or ``+hhmm``, an optional fraction
    and an optional ``[Region]`` suffix (ignored). Text without an offset is
    read in ``zone``. Anything else, such as a date without a time, is null.
    """
    s = F.trim(text)
    return (
        F.when(
            s.rlike(ISO_WITH_OFFSET),
            F.try_to_timestamp(F.regexp_replace(s, r"\[[^\]]*\]$", "")),
        )
        .when(s.rlike(ISO_LOCAL), F.try_to_timestamp(F.concat(s, F.lit(" " + zone))))
    )


def parse_rfc_date(text: Column) -> Column:
    """'[Weekday,] d Mon yyyy H:m[:s] (+hhmm|GMT) [(ABC)]' to an instant."""
    s = F.trim(text)

    def g(i: int) -> Column:
        return F.regexp_extract(s, RFC_DATE, i)

    offset = g(7)
    zone = F.when(offset == "GMT", F.lit("UTC")).otherwise(
        F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(offset, 4, 2))
    )
    secs = F.coalesce(F.nullif(g(6), F.lit("")).try_cast("int"), F.lit(0)).cast("decimal(8,6)")
    ts = _make_ts(
        g(3).try_cast("int"),
        _month_number(g(2), MONTHS),
        g(1).try_cast("int"),
        g(4).try_cast("int"),
        g(5).try_cast("int"),
        secs,
        zone,
    )
    return F.when(s.rlike(RFC_DATE), ts)


def parse_date_header(text: Column, zone: str = "UTC") -> Column:
    """A Date header value, in any accepted shape, to an instant (or null)."""
    return F.coalesce(parse_rfc_date(text), parse_iso_instant(text, zone))


def _twelve_hour(hour: Column, half: Column) -> Column:
    h = hour.try_cast("int")
    pm = F.lower(half) == "pm"
    return F.when((h >= 1) & (h <= 12), (h % 12) + F.when(pm, 12).otherwise(0))


def parse_quoted_sent(text: Column, zone: str = "UTC") -> Column:
    """The 'Sent:' time of a quoted original, a local time read in ``zone``.

    Shapes: 'Monday, March 05, 2001 9:07 AM' and 'Mon 3/5/2001 9:07 AM'.
    """
    s = F.trim(text)
    tz = F.lit(zone)

    def lg(i: int) -> Column:
        return F.regexp_extract(s, QUOTED_LONG, i)

    def sg(i: int) -> Column:
        return F.regexp_extract(s, QUOTED_SHORT, i)

    long_ts = _make_ts(
        lg(3).try_cast("int"),
        _month_number(lg(1), FULL_MONTHS),
        lg(2).try_cast("int"),
        _twelve_hour(lg(4), lg(6)),
        lg(5).try_cast("int"),
        F.lit(0).cast("decimal(8,6)"),
        tz,
    )
    short_ts = _make_ts(
        sg(3).try_cast("int"),
        sg(1).try_cast("int"),
        sg(2).try_cast("int"),
        _twelve_hour(sg(4), sg(6)),
        sg(5).try_cast("int"),
        F.lit(0).cast("decimal(8,6)"),
        tz,
    )
    return F.when(s.rlike(QUOTED_LONG), long_ts).when(s.rlike(QUOTED_SHORT), short_ts)


def local_time(ts: Column, zone: str = "UTC") -> Column:
    """The wall-clock time of an instant in ``zone`` (a timestamp without zone)."""
    return F.convert_timezone(
        F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz")
    )


def local_date(ts: Column, zone: str = "UTC") -> Column:
    """Calendar date of an instant seen in ``zone``; null for null."""
    return F.to_date(local_time(ts, zone))


def local_hour(ts: Column, zone: str = "UTC") -> Column:
    """Hour of day, 0 to 23, of an instant seen in ``zone``; null for null."""
    return F.hour(local_time(ts, zone)).cast("int")


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds, sign kept."""
    return F.unix_millis(later) - F.unix_millis(earlier)
