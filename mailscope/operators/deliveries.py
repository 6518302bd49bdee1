"""Per-message projections and the one-row-per-recipient delivery table.

All of these are narrow: no shuffle, one pass over the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.timestamps import local_date, local_hour, millis_between
from mailscope.schema import ADDRESS_LIST, DELIVERY_COLUMNS

def _empty_list() -> Column:
    return F.array().cast(ADDRESS_LIST)


def address_list(name: str) -> Column:
    """A header recipient list (``to``, ``cc`` or ``bcc``), empty when null."""
    return F.coalesce(F.col(f"header.{name}"), _empty_list())


def with_time_columns(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add top-level ``timestamp`` (the header instant) and ``date`` (its
    calendar date in ``zone``)."""
    ts = F.col("header.timestamp")
    return messages.withColumns({"timestamp": ts, "date": local_date(ts, zone)})


def distinct_ids(addresses: Column) -> Column:
    """Distinct non-null ids of an address list, in first-seen order."""
    return F.array_distinct(
        F.filter(F.transform(addresses, lambda a: a["id"]), lambda i: i.isNotNull())
    )


def _sorted_by_id(addresses: Column) -> Column:
    """Non-null addresses sorted by id and, within an id, last element first."""
    indexed = F.transform(
        addresses,
        lambda a, i: F.named_struct(
            F.lit("id"), a["id"], F.lit("neg_pos"), -i, F.lit("domain"), a["domain"]
        ),
    )
    return F.array_sort(F.filter(indexed, lambda a: a["id"].isNotNull()))


def _tagged(addresses: Column, kind: str) -> Column:
    return F.transform(
        addresses,
        lambda a: F.named_struct(
            F.lit("receiver"),
            a["id"],
            F.lit("receiver_domain"),
            F.coalesce(a["domain"], F.lit("")),
            F.lit("receiver_type"),
            F.lit(kind),
        ),
    )


def _has_unique_ids(addresses: Column) -> Column:
    """True when every element has an id and no id repeats (the usual case)."""
    ids = F.transform(addresses, lambda a: a["id"])
    return (F.size(F.array_compact(ids)) == F.size(ids)) & (
        F.size(F.array_distinct(ids)) == F.size(ids)
    )


def _last_per_id(sorted_col: Column, kind: str) -> Column:
    """One (receiver, receiver_domain, receiver_type) per distinct id of a list
    sorted by :func:`_sorted_by_id` (a column, so it is sorted once); a
    repeated id takes the domain of its last element. O(n log n) per list."""
    firsts = F.filter(
        sorted_col,
        lambda a, i: (i == 0) | (F.get(sorted_col, i - 1)["id"] != a["id"]),
    )
    return _tagged(firsts, kind)


def is_direct_distinct() -> Column:
    """Direct by distinct ids: one distinct id in ``to``, ``cc`` and ``bcc`` empty."""
    return (
        (F.size(distinct_ids(address_list("to"))) == 1)
        & (F.size(address_list("cc")) == 0)
        & (F.size(address_list("bcc")) == 0)
    )


def explode_recipients(messages: DataFrame) -> DataFrame:
    """Deliveries: one row per message, recipient type and distinct address.

    For each of ``to``, ``cc`` and ``bcc``, every distinct non-null id (exact,
    case-sensitive) gives one row; an id in two lists gives two rows, and a
    message without recipients gives none. ``is_direct`` is computed per
    message before the fan-out, so a filter on it runs below the generator.
    """
    h = "header."
    kinds = ("to", "cc", "bcc")
    # A list whose ids are already unique is used as it is; only lists with
    # repeated or missing ids are sorted, in their own projection, once.
    sorted_lists = messages.select(
        "*",
        *[
            F.when(~_has_unique_ids(address_list(n)), _sorted_by_id(address_list(n))).alias(
                f"_s_{n}"
            )
            for n in kinds
        ],
    )
    recipients = F.concat(
        *[
            F.when(F.col(f"_s_{n}").isNull(), _tagged(address_list(n), n)).otherwise(
                _last_per_id(F.col(f"_s_{n}"), n)
            )
            for n in kinds
        ]
    )
    per_message = sorted_lists.select(
        F.col(h + "id").alias("id"),
        F.col(h + "charset").alias("charset"),
        F.col(h + "content_type").alias("content_type"),
        F.col(h + "timestamp").alias("tstamp"),
        F.col(h + "subject.text").alias("subject"),
        F.col(h + "from.id").alias("sender"),
        F.col(h + "from.domain").alias("sender_domain"),
        is_direct_distinct().alias("is_direct"),
        F.coalesce(F.col(h + "subject.is_reply"), F.lit(False)).alias("is_reply"),
        F.coalesce(F.col(h + "subject.is_forward"), F.lit(False)).alias("is_forward"),
        F.col(h + "attachment").isNotNull().alias("has_attachment"),
        F.col("body.sent_at").alias("origin_tstamp"),
        recipients.alias("_r"),
    )
    # inline_outer plus a null filter (rather than inline) keeps Spark from
    # adding a size(...) > 0 pre-filter that would evaluate the lists twice.
    exploded = per_message.select("*", F.inline_outer("_r")).drop("_r")
    return exploded.where(F.col("receiver").isNotNull()).select(*DELIVERY_COLUMNS)


def with_delivery_time(deliveries: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``date`` and ``hour`` (0-23) of ``tstamp`` seen in ``zone``."""
    return deliveries.withColumns(
        {"date": local_date(F.col("tstamp"), zone), "hour": local_hour(F.col("tstamp"), zone)}
    )


def recipient_slots() -> Column:
    """Raw length of to + cc + bcc, repeats included."""
    sizes = [F.size(address_list(n)) for n in ("to", "cc", "bcc")]
    return (sizes[0] + sizes[1] + sizes[2]).cast("int")


def is_direct_raw() -> Column:
    """Direct by raw elements: ``to`` has exactly one element, cc and bcc empty."""
    return (
        (F.size(address_list("to")) == 1)
        & (F.size(address_list("cc")) == 0)
        & (F.size(address_list("bcc")) == 0)
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Per message: sender, direct flag by raw lists, and recipient slots.

    ``To: a, a`` is not direct here (two raw elements); a message without
    recipients is not direct and has 0 slots.
    """
    return messages.select(
        "path",
        F.col("header.id").alias("id"),
        F.col("header.from.id").alias("sender"),
        is_direct_raw().alias("is_direct"),
        recipient_slots().alias("recipient_slots"),
    )


def reply_latencies(messages: DataFrame) -> DataFrame:
    """Replies with a quoted send time, and how long they took.

    ``response_time_in_millis`` is the reply's header time minus the quoted
    original's send time; negative values (clock skew) are kept, and a reply
    without a header time gives null.
    """
    return messages.where(
        F.col("header.subject.is_reply") & F.col("body.sent_at").isNotNull()
    ).select(
        "path",
        F.col("header.id").alias("id"),
        F.col("header.subject.text").alias("subject_text"),
        millis_between(F.col("header.timestamp"), F.col("body.sent_at")).alias(
            "response_time_in_millis"
        ),
    )
