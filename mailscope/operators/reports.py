"""The twenty numbered reports.

Reports over messages take the loaded message table; reports over deliveries
take the output of :func:`~mailscope.operators.deliveries.explode_recipients`.
Sender-side delivery counts (reports 7 to 10) and delivered charsets (report
17) are computed on the messages themselves, since every delivery of a
message shares its sender, time and charset.
Each returns a lazy DataFrame; aggregations run as partial (map-side) plus
final aggregates, so a hot sender or receiver is collapsed before the shuffle.
Rankings break ties by the other output columns, ascending, nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.timestamps import local_date, local_hour
from mailscope.operators.deliveries import (
    address_list,
    classify_messages,
    distinct_ids,
    is_direct_distinct,
    is_direct_raw,
    recipient_slots,
    reply_latencies,
    with_delivery_time,
)


def daily_received_per_person(deliveries: DataFrame, zone: str = "UTC") -> DataFrame:
    """Receipts per person and day (report 1).

    A receipt is a distinct (id, receiver) pair, so a person on both cc and
    bcc, or a message stored twice under one id, counts once. It is dated by
    the earliest non-null delivery time, seen in ``zone``.
    """
    receipts = deliveries.groupBy("id", "receiver").agg(F.min("tstamp").alias("first_ts"))
    return (
        receipts.select(local_date(F.col("first_ts"), zone).alias("date"), "receiver")
        .groupBy("date", "receiver")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_direct_receivers(messages: DataFrame) -> DataFrame:
    """Every person ranked by direct messages received (report 2).

    Direct means a single raw ``to`` element and empty cc and bcc; the
    receiver is that element's id.
    """
    direct = messages.where(is_direct_raw())
    return (
        direct.groupBy(F.get(F.col("header.to"), 0)["id"].alias("receiver"))
        .agg(F.count(F.lit(1)).alias("direct_count"))
        .orderBy(F.desc("direct_count"), F.asc_nulls_last("receiver"))
    )


def top_broadcast_senders(messages: DataFrame) -> DataFrame:
    """Every sender ranked by recipient slots of their non-direct messages
    (report 3). Recipient-less messages count with weight 0."""
    return (
        classify_messages(messages)
        .where(~F.col("is_direct"))
        .groupBy("sender")
        .agg(F.sum("recipient_slots").cast("bigint").alias("indirect_count"))
        .orderBy(F.desc("indirect_count"), F.asc_nulls_last("sender"))
    )


def fastest_responses(
    messages: DataFrame, k: int = 5, include_negative: bool = False
) -> DataFrame:
    """The ``k`` replies with the smallest response times, fastest first (report 4).

    Null times are dropped, and negative ones (clock skew) unless
    ``include_negative``. Runs as a top-k, without a full sort.
    """
    lat = reply_latencies(messages).where(F.col("response_time_in_millis").isNotNull())
    if not include_negative:
        lat = lat.where(F.col("response_time_in_millis") >= 0)
    return (
        lat.select("id", "subject_text", "response_time_in_millis")
        .orderBy(
            F.asc("response_time_in_millis"),
            F.asc_nulls_last("id"),
            F.asc_nulls_last("subject_text"),
        )
        .limit(k)
    )


def _volume(messages: DataFrame, key) -> DataFrame:
    c = messages.select(key.alias("_k"), recipient_slots().alias("slots"))
    return c.groupBy("_k").agg(F.sum("slots").cast("bigint").alias("receive_count"))


def daily_volume(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Recipient slots per calendar day (report 5); null dates form one row."""
    return _volume(messages, local_date(F.col("header.timestamp"), zone)).withColumnRenamed(
        "_k", "date"
    )


def hourly_volume(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Recipient slots per hour of day, 0 to 23, across all days (report 6)."""
    return _volume(messages, local_hour(F.col("header.timestamp"), zone)).withColumnRenamed(
        "_k", "hour"
    )


def traffic_by(
    deliveries: DataFrame, role: str, direct: bool, grain: str, zone: str = "UTC"
) -> DataFrame:
    """Deliveries counted per person and time bucket (reports 7 to 14).

    ``role`` is ``sender`` or ``receiver``; ``direct`` keeps direct or
    indirect deliveries; ``grain`` is ``date`` or ``hour`` (true hour 0-23).
    """
    if role not in ("sender", "receiver") or grain not in ("date", "hour"):
        raise ValueError(f"unknown role or grain: {role}, {grain}")
    kept = deliveries.where(F.col("is_direct") if direct else ~F.col("is_direct"))
    timed = with_delivery_time(kept.select(role, "tstamp"), zone)
    return timed.groupBy(role, grain).agg(F.count(F.lit(1)).alias("n"))


def sent_traffic(messages: DataFrame, direct: bool, grain: str, zone: str = "UTC") -> DataFrame:
    """Deliveries per sender and time bucket, counted on the messages.

    A message makes one delivery per distinct id in each of its lists, and
    all of a message's deliveries share its sender, time and direct flag, so
    summing those counts per message gives exactly what counting delivery
    rows gives -- without fanning the messages out. Groups whose messages
    make no delivery are not reported.
    """
    if grain not in ("date", "hour"):
        raise ValueError(f"unknown grain: {grain}")
    n = sum((F.size(distinct_ids(address_list(k))) for k in ("to", "cc", "bcc")), F.lit(0))
    flag = is_direct_distinct()
    ts = F.col("header.timestamp")
    bucket = local_date(ts, zone) if grain == "date" else local_hour(ts, zone)
    return (
        messages.where(flag if direct else ~flag)
        .select(F.col("header.from.id").alias("sender"), bucket.alias(grain), n.alias("d"))
        .groupBy("sender", grain)
        .agg(F.sum("d").cast("bigint").alias("n"))
        .where(F.col("n") > 0)
    )


def daily_direct_sent(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Direct deliveries per sender and day (report 7)."""
    return sent_traffic(messages, True, "date", zone)


def daily_indirect_sent(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Indirect deliveries per sender and day (report 8)."""
    return sent_traffic(messages, False, "date", zone)


def hourly_direct_sent(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Direct deliveries per sender and hour of day (report 9)."""
    return sent_traffic(messages, True, "hour", zone)


def hourly_indirect_sent(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Indirect deliveries per sender and hour of day (report 10)."""
    return sent_traffic(messages, False, "hour", zone)


def daily_direct_received(deliveries: DataFrame, zone: str = "UTC") -> DataFrame:
    """Direct deliveries per receiver and day (report 11)."""
    return traffic_by(deliveries, "receiver", True, "date", zone)


def daily_indirect_received(deliveries: DataFrame, zone: str = "UTC") -> DataFrame:
    """Indirect deliveries per receiver and day (report 12)."""
    return traffic_by(deliveries, "receiver", False, "date", zone)


def hourly_direct_received(deliveries: DataFrame, zone: str = "UTC") -> DataFrame:
    """Direct deliveries per receiver and hour of day (report 13)."""
    return traffic_by(deliveries, "receiver", True, "hour", zone)


def hourly_indirect_received(deliveries: DataFrame, zone: str = "UTC") -> DataFrame:
    """Indirect deliveries per receiver and hour of day (report 14)."""
    return traffic_by(deliveries, "receiver", False, "hour", zone)


def bcc_counts(deliveries: DataFrame) -> DataFrame:
    """One row: bcc deliveries and all deliveries (report 15)."""
    return deliveries.agg(
        F.count_if(F.col("receiver_type") == "bcc").alias("bcc_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def domain_counts(deliveries: DataFrame) -> DataFrame:
    """One row: deliveries within the sender's domain and leaving it (report 16).

    Domains compare as exact strings; a receiver without a domain has ``''``
    and so counts as different; a null sender domain is in neither count.
    """
    return deliveries.agg(
        F.count_if(F.col("sender_domain") == F.col("receiver_domain")).alias("same_domain"),
        F.count_if(F.col("sender_domain") != F.col("receiver_domain")).alias(
            "different_domain"
        ),
    )


def top_charsets(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` charsets of the most delivered messages (report 17).

    Counts distinct (id, charset) pairs of messages that have at least one
    delivery, i.e. name at least one recipient id; messages without
    recipients are not counted. Counted on the messages, without fanning out.
    """
    n = sum((F.size(distinct_ids(address_list(k_))) for k_ in ("to", "cc", "bcc")), F.lit(0))
    return (
        messages.where(n > 0)
        .select(F.col("header.id").alias("id"), F.col("header.charset").alias("charset"))
        .distinct()
        .groupBy("charset")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("charset"))
        .limit(k)
    )


def attachment_counts(messages: DataFrame) -> DataFrame:
    """One row: messages naming an attachment, and all messages (report 18).

    The attachment is the ``X-FileName`` header, which in mail exported from
    an archive names the mailbox file, so most messages have one.
    """
    return messages.agg(
        F.count("header.attachment").alias("attachment_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def top_threads(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` exact subject lines with the most replies (report 19)."""
    return (
        messages.where(F.coalesce(F.col("header.subject.is_reply"), F.lit(False)))
        .groupBy(F.col("header.subject.text").alias("subject_text"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("subject_text"))
        .limit(k)
    )


def top_connections(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed sender-receiver pairs with the most distinct messages
    (report 20). Self-mail is included; a null id counts as one value."""
    return (
        deliveries.select("sender", "receiver", "id")
        .distinct()
        .groupBy("sender", "receiver")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("sender"), F.asc_nulls_last("receiver"))
        .limit(k)
    )
